"""Toxic sentences, learned from labels of whole documents.

A document is a bag of sentences and toxic if at least one of them is. Each
sentence gets a probability from the words and word beginnings in it; noisy-or
combines them to that of the document, and its error trains the sentence
weights. The same weights then point to the sentences that offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import documents
from churnlab.llm.text_arrays import lower_ascii, span_hashes, text_slices, word_spans
from churnlab.llm.training_text import held_out, labelled_sample
from churnlab.session import ship_package
from churnlab.sources.tables import read_table

BUCKET_BITS = 20
# Documents of each label that training uses at most.
TRAINING_DOCS = 4_000
# Bytes of a word's beginnings that count as features beside the word itself.
BEGINNINGS = (4, 5)
# First step of the log-odds of any sentence.
BIAS_RATE = 0.1
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
_WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def text_sentences(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of texts as features, slice by slice.

    Yields the first row, features (one row per word), the first word of each
    sentence, the first sentence of each text, and the byte where each
    sentence's first word begins. Sentences without words are left out.
    """
    for first, offsets, data in text_slices(texts):
        low = lower_ascii(data)
        starts, ends, words = word_spans(low, offsets, _WORD_BYTES)
        features = np.stack([span_hashes(low, starts, ends), *(span_hashes(low, starts, np.minimum(ends, starts + n)) + np.uint64(n) * np.uint64(1 << 60)
                                                                for n in BEGINNINGS)], axis=1) >> np.uint64(64 - BUCKET_BITS)
        passed = np.concatenate([[0], np.cumsum(SENTENCE_ENDS[data])])[starts]
        new = np.diff(passed, prepend=-1) != 0
        new[words[:-1][np.diff(words) > 0]] = True
        sentences = np.flatnonzero(new)
        yield first, features.astype(np.int64), sentences, np.searchsorted(sentences, words), starts[sentences] - offsets[
            np.searchsorted(offsets, starts[sentences], side="right") - 1]


@dataclass
class ToxicityModel:
    """Log-odds that a word feature adds to its sentence, and those of any sentence."""

    weights: np.ndarray
    bias: float

    def sentence_logits(self, features: np.ndarray, sentences: np.ndarray) -> np.ndarray:
        if not len(sentences):
            return np.zeros(0)
        return self.bias + np.add.reduceat(self.weights[features].sum(axis=1, dtype=np.float64), sentences)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Probability that each text is toxic, and its offending sentences: text and probability."""
        scores, offending = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for first, features, sentences, rows, at in text_sentences(texts):
            logits = self.sentence_logits(features, sentences)
            # Minus the log-probability of no toxic sentence. Only what a sentence's words add to the chance of any
            # sentence counts, so that a text isn't toxic for being long.
            added = np.maximum(np.logaddexp(0, logits) - np.logaddexp(0, self.bias), 0)
            clean = np.concatenate([[0.0], np.cumsum(added)])
            scores[first: first + len(rows) - 1] = -np.expm1(clean[rows[:-1]] - clean[rows[1:]])
            for s in np.flatnonzero(logits >= 0):
                row = int(np.searchsorted(rows, s, side="right")) - 1
                text = texts[first + row].as_py().encode()
                end = int(at[s + 1]) if s + 1 < rows[row + 1] else len(text)
                offending[first + row].append({"sentence": text[int(at[s]): end].decode(errors="ignore").strip(),
                                               "score": float(1 / (1 + np.exp(-min(logits[s], 50))))})
        return np.clip(scores, 0, 1), offending


def train_toxicity(texts: pa.Array, labels: np.ndarray, epochs: int = 8, rate: float = 0.5, caution: float = 1.0,
                   seed: int = 0) -> ToxicityModel:
    """Fit sentence weights to document labels. Without texts of both labels, the model finds nothing toxic.

    ``caution`` slows down features until much speaks for them, so that common
    word beginnings are learned before single words.
    """
    model = ToxicityModel(np.zeros(1 << BUCKET_BITS), -6.0)
    bags = []  # distinct features, their places (one row per word), first word of each sentence, label
    for first, features, sentences, rows, _ in text_sentences(texts):
        ends = np.append(sentences, len(features))
        for row in range(len(rows) - 1):
            a, b = rows[row], rows[row + 1]
            if b > a:
                used, place = np.unique(features[ends[a]: ends[b]], return_inverse=True)
                bags.append((used.astype(np.int32), place.astype(np.int32), sentences[a:b] - ends[a], labels[first + row]))
    if len({bag[-1] for bag in bags}) < 2:
        return model
    seen = np.full(1 << BUCKET_BITS, caution)  # squared gradients so far
    bias_seen = caution
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            used, place, sentences, toxic = bags[i]
            logits = np.clip(model.bias + np.add.reduceat(model.weights[used][place].sum(axis=1), sentences), -30, 30)
            chance = max(-np.expm1(-np.logaddexp(0, logits).sum()), 1e-9)
            slope = (1.0 if not toxic else -(1 - chance) / chance) / (1 + np.exp(-logits))
            if np.abs(slope).max() < 1e-4:
                continue
            per_word = np.repeat(slope, np.diff(np.append(sentences, len(place))))
            change = np.bincount(place.ravel(), np.repeat(per_word, place.shape[1]), len(used))
            seen[used] += change ** 2
            model.weights[used] -= rate * change / np.sqrt(seen[used])
            bias_seen += slope.sum() ** 2
            model.bias -= BIAS_RATE * slope.sum() / np.sqrt(bias_seen)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, test: Column | None = None) -> DataFrame:
    """Probability that each document is toxic, and the sentences that make it so.

    Reads ``doc_id`` and ``text``, and ``doc_id`` and ``toxic`` (0 or 1) of ``labels``;
    documents selected by ``test`` aren't learned from. Returns ``doc_id``, ``held_out``,
    ``score``, ``predicted`` and ``offending`` (sentence and score, each at least 0.5) for every
    input row. A text without words, empty or null, scores 0. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    test = F.lit(False) if test is None else test
    model = spark.sparkContext.broadcast(train_toxicity(*labelled_sample(docs, labels, "toxic", ~test, TRAINING_DOCS)))
    found = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = model.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array(offending, found)],
                                             names=["doc_id", "held_out", "score", "offending"])

    return (docs.select("doc_id", "text", test.alias("held_out"))
            .mapInArrow(run, "doc_id long, held_out boolean, score double, offending array<struct<sentence: string, score: double>>")
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of the labels is kept for testing."""
    return score_toxicity(documents(spark, base_dir), read_table(spark, base_dir, "labels"), held_out(5, 0))

"""Document quality from supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed to learned
vectors; a document is their average, and a softmax layer turns it into class
probabilities. Training is plain numpy gradient descent. For scoring, each
vector is first multiplied by the output layer, so a document costs one number
per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import documents
from churnlab.llm.text_arrays import mix, span_hashes, text_slices, word_spans
from churnlab.llm.training_text import held_out, labelled_sample
from churnlab.session import ship_package
from churnlab.sources.tables import read_table

BUCKET_BITS = 18
DIMENSIONS = 8
# Documents of each label that training uses at most, whole.
TRAINING_DOCS = 1_000
# Documents at or above this probability of good quality are accepted.
ACCEPTED = 0.7


def text_ngrams(texts: pa.Array) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """Hashed n-grams of texts, slice by slice: first row, then buckets and where each text's n-grams begin and end, per kind.

    N-grams that would reach into the next text belong to none.

    Two neighbouring words are known by the difference of their hashes, so that
    any word said twice in a row gives the same n-gram.
    """
    down = np.uint64(64 - BUCKET_BITS)
    for first, offsets, data in text_slices(texts):
        starts, ends, words = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        pairs = mix((hashes[1:] - hashes[:-1]) | np.uint64(1 << 63))
        wide = data.astype(np.uint32)
        three = wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16
        four = three[:-1] | wide[3:] << 24
        chars = [(g * np.uint32(odd)) >> np.uint32(32 - BUCKET_BITS) for g, odd in ((three, 0x9E3779B1), (four, 0x85EBCA77))]
        kinds = [((hashes >> down).astype(np.int64), words, 0), ((pairs >> down).astype(np.int64), words, 1), (chars[0], offsets, 2), (chars[1], offsets, 3)]
        yield first, [(buckets, begin := np.minimum(at[:-1], len(buckets)), np.maximum(at[1:] - beyond, begin)) for buckets, at, beyond in kinds]


@dataclass
class QualityModel:
    """Log-odds that each n-gram adds to a document's average, and those of a document without any.

    ``learned`` is false where the labels taught nothing, so that scores say nothing either.
    """

    weights: np.ndarray
    bias: float
    learned: bool = True

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality of each text."""
        logits = np.full(len(texts), self.bias)
        for first, kinds in text_ngrams(texts):
            rows = len(kinds[0][1])
            total, count = np.zeros(rows), np.zeros(rows)
            for buckets, begin, end in kinds:
                sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
                total += sums[end] - sums[begin]
                count += end - begin
            logits[first: first + rows] += total / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def _bags(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number of each text with n-grams, its distinct n-grams, and the share that each has of all."""
    for first, kinds in text_ngrams(texts):
        for row in range(len(kinds[0][1])):
            own, times = np.unique(np.concatenate([buckets[begin[row]: end[row]] for buckets, begin, end in kinds]), return_counts=True)
            if len(own):
                yield first + row, own.astype(np.int32), (times / times.sum()).astype(np.float32)


def train_quality(texts: pa.Array, labels: np.ndarray, epochs: int = 6, rate: float = 0.3, seed: int = 0) -> QualityModel:
    """Fit embeddings and a softmax layer on all n-grams of labelled texts. Without texts of both labels, all score alike."""
    rng = np.random.default_rng(seed)
    bags = list(_bags(texts))
    labels = labels[[row for row, *_ in bags]].astype(np.int64)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, learned=False)
    balance = len(labels) / (2 * np.bincount(labels, minlength=2))
    seen = np.full(1 << BUCKET_BITS, 1e-8, dtype=np.float32)  # squared gradients so far: frequent n-grams take smaller steps
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(len(labels)), max(len(labels) // 32, 1)):
            sizes = [len(bags[i][1]) for i in batch]
            used, place = np.unique(np.concatenate([bags[i][1] for i in batch]), return_inverse=True)
            # One row per document of the batch: the shares of all n-grams used in it.
            shares = np.zeros((len(batch), len(used)), dtype=np.float32)
            shares[np.repeat(np.arange(len(batch)), sizes), place] = np.concatenate([bags[i][2] for i in batch])
            mean = shares @ vectors[used]
            logits = mean @ output + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = (chance - np.eye(2)[labels[batch]]) * balance[labels[batch], None] / len(batch)
            change = shares.T @ (error @ output.T).astype(np.float32)
            seen[used] += (change ** 2).mean(axis=1)
            vectors[used] -= step * change / np.sqrt(seen[used])[:, None]
            output -= step * mean.T @ error
            bias -= step * error.sum(axis=0)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def _learned(docs: DataFrame, labels: DataFrame, test: Column | None):
    """Model learned from ``labels`` outside ``test``, sent to all tasks."""
    ship_package(docs.sparkSession)
    keep = F.lit(True) if test is None else ~test
    return docs.sparkSession.sparkContext.broadcast(train_quality(*labelled_sample(docs, labels, "quality", keep, TRAINING_DOCS)))


def score_quality(docs: DataFrame, labels: DataFrame, test: Column | None = None) -> DataFrame:
    """Probability that each document is of good quality, learned from ``labels``.

    Reads ``doc_id`` and ``text``, and ``doc_id`` and ``quality`` (1 is good) of
    ``labels``; documents selected by ``test`` aren't learned from. Returns ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` for every input row. Null and empty texts get
    the score of a document without n-grams; with labels of one kind only, all
    documents score 0.5. An empty table gives an empty result.
    """
    model = _learned(docs, labels, test)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(model.value.score(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), score], names=["doc_id", "held_out", "score"])

    return (docs.select("doc_id", "text", (F.lit(False) if test is None else test).alias("held_out"))
            .mapInArrow(run, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def keep_good_quality(docs: DataFrame, labels: DataFrame, test: Column | None = None) -> DataFrame:
    """The rows of ``docs``, whole, whose text :func:`score_quality` accepts.

    Without usable labels of both kinds nothing tells good texts from bad, and all rows stay.
    """
    model = _learned(docs, labels, test)
    if not model.value.learned:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.value.score(batch.column("text")) >= ACCEPTED))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for quality; a quarter of the labels is kept for testing."""
    return score_quality(documents(spark, base_dir), read_table(spark, base_dir, "labels"), held_out(4, 2))

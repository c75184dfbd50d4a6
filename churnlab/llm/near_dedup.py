"""Near-duplicate documents by fast similarity sketches.

A set's n-grams are thrown into the coordinates of its sketch, round after
round with a new hash, until none is empty; the smallest hash of the earliest
round stays. Two sets agree in each coordinate with the chance of their
similarity, closely around it even for small sets, at about the cost of one
hash per n-gram. Sets that agree in a whole band of coordinates become
candidates, and are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import documents, saved
from churnlab.llm.similar_groups import Comparison, link_groups, name_components, set_identity
from churnlab.llm.text_arrays import mix, word_shingles
from churnlab.session import ship_package

# Coordinates that form one band.
BAND = 4
# Chance at most of missing a pair just at the threshold.
MISSED = 1e-5
# Standard deviations by which a sketch may understate a similarity before its text isn't fetched.
SLACK = 5.0


def band_count(percent: int) -> int:
    """Bands needed so that sets ``percent`` alike share one with a chance of at least 1 - ``MISSED``."""
    return max(1, ceil(log(MISSED) / log(1 - min(percent / 100, 0.999) ** BAND)))


def sketch_sets(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row per set, none of them empty, of ``coordinates`` hashes."""
    sketches = np.full((len(sets), coordinates), np.iinfo(np.uint64).max)
    empty = np.ones(len(sets) * coordinates, dtype=bool)
    owner, ngrams = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate([*sets, np.zeros(0, np.uint64)])
    for turn in range(2 * coordinates):
        hashes = mix(ngrams + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        # In the first turns each n-gram falls into one coordinate; later ones offer all to the coordinate of that turn.
        at = (hashes >> np.uint64(32)) * np.uint64(coordinates) >> np.uint64(32) if turn < coordinates else np.uint64(turn - coordinates)
        at = owner * coordinates + at.astype(np.int64)
        new = empty[at]
        np.minimum.at(sketches.reshape(-1), at[new], hashes[new])
        empty[at] = False
        unfinished = empty.reshape(len(sets), coordinates).any(axis=1)
        if not unfinished.any():
            break
        left = unfinished[owner]
        owner, ngrams = owner[left], ngrams[left]
    return sketches


def likely_links(sizes: np.ndarray, sketches: list[bytes], labels: np.ndarray, probes: np.ndarray, percent: int) -> np.ndarray:
    """Group sets whose sketches agree in nearly enough coordinates; others are alone."""
    marks = np.frombuffer(b"".join(sketches), dtype=np.uint8).reshape(len(sketches), -1)
    share = percent / 100
    needed = (share - SLACK * (share * (1 - share) / marks.shape[1]) ** 0.5) * marks.shape[1]
    groups = np.arange(len(sizes))
    for i in range(len(sizes) - 1):
        fits = (labels[i + 1:] != labels[i]) & (probes[i + 1:] | probes[i])
        fits &= (np.minimum(sizes[i + 1:], sizes[i]) * 100 >= percent * np.maximum(sizes[i + 1:], sizes[i]))
        near = i + 1 + np.flatnonzero(fits)
        near = near[(marks[near] == marks[i]).sum(axis=1) >= needed]
        joined = np.unique(groups[near])
        joined = joined[joined != groups[i]]
        if len(joined):
            groups[np.isin(groups, joined)] = groups[i]
    return groups


def link_in_full(sets: list[np.ndarray], labels: np.ndarray, probes: np.ndarray, percent: int) -> np.ndarray:
    """Component labels after linking similar sets; smaller labels replace larger ones."""
    labels, sizes = labels.copy(), np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    held = np.zeros(len(values), dtype=np.int64)
    for x in np.flatnonzero(probes):
        if (labels == labels[x]).all():
            break
        own = places[starts[x]: starts[x] + sizes[x]]
        held[own] = 1
        overlap = np.add.reduceat(held[places], starts)
        held[own] = 0
        linked = np.unique(labels[overlap * (100 + percent) >= percent * (sizes + sizes[x])])
        labels[np.isin(labels, linked)] = linked.min()
    return labels


def _describe(width: int, bands: int):
    """Size, identity, band values and sketch of each text's set; bands only where a task meets a set for the first time."""
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("set_id", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()

        def rows(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
            identities = [set_identity(s) for s in sets]
            filled = np.flatnonzero([len(s) > 0 for s in sets])
            hashes = sketch_sets([sets[i] for i in filled], bands * BAND)
            parts = hashes.reshape(-1, bands, BAND) * np.arange(1, 2 * BAND, 2, dtype=np.uint64)
            parts = mix(parts.sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)
            values, sketches = [None] * len(sets), [None] * len(sets)
            for i, part, marks in zip(filled, parts, (hashes & np.uint64(255)).astype(np.uint8)):
                sketches[i] = marks.tobytes()
                if identities[i] not in seen:
                    values[i] = part
                    if len(seen) < 1_000_000:
                        seen.add(identities[i])
            return pa.RecordBatch.from_pydict({"doc_id": ids, "size": [len(s) for s in sets], "set_id": identities, "bands": values,
                                               "sketch": sketches}, schema=schema)

        for batch in batches:
            sets, first, held = [], 0, 0
            for row, ngrams in word_shingles(batch.column("text"), width):
                sets.append(ngrams)
                held += len(ngrams)
                if held > 1 << 18 or row == len(batch) - 1:
                    yield rows(batch.column("doc_id").slice(first, len(sets)), sets)
                    sets, first, held = [], row + 1, 0
    return run


def find_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose sets of ``width``-word n-grams are similar, and the document of each that stays.

    Two documents link when their sets' intersection is at least ``percent``
    hundredths of the union; links are confirmed on the full sets. Reads
    ``doc_id`` and ``text``. Returns ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is the document's
    own), one row per input row. Letters A-Z count as lower-case. A text shorter
    than ``width`` words is one n-gram; a null or wordless text has none, links to
    nothing and stays. Texts of null ids link to others but never name a
    component. Ids are taken to be unique; repeated rows get equal results. An
    empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    described = saved(docs.mapInArrow(_describe(width, band_count(percent)), "doc_id long, size long, set_id long, bands array<long>, sketch binary"),
                      "near-sketches")
    members = described.select(F.explode("bands").alias("group"), "set_id", "size", F.lit(True).alias("early"))
    components = link_groups(docs, described.drop("bands"), members, Comparison(width, percent, likely_links, link_in_full))
    return name_components(described, components).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicates among all documents: five-word n-grams, similarity of at least 0.85."""
    return find_near_duplicates(documents(spark, base_dir), percent=85)

"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become signs of rotated principal components, rotated so that little
is lost by rounding. A code is cut into substrings, each with a table of its
own. If two codes differ in at most r bits, some substring differs in at most
r divided by the number of substrings; probing every table that far finds every
code within r. Those are ranked by inner product of the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.common import saved
from churnlab.session import ship_package
from churnlab.sources.tables import read_table

# Vectors that the codes and the radius are learned from, at most.
SAMPLE = 8_192
# Rotations learned from different starts; each adds one bit per dimension (64 at most).
ROTATIONS = 4
# Share of the sample's true neighbours that the radius must reach.
REACHED = 0.98
# Vectors, and queries, that one task holds.
BLOCK = 8_192

_NEAR = np.bitwise_count(np.arange(65_536, dtype=np.uint16))  # bits set in each 16-bit value


@dataclass
class Codes:
    """A learned code: ``centre`` and ``weights`` give the bits, ``radius`` the Hamming distance searched."""

    centre: np.ndarray
    weights: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        bits = (vectors - self.centre) @ self.weights > 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 16)))
        return np.packbits(bits, axis=1).view(np.uint16)


def _rotate(centred: np.ndarray, rng: np.random.Generator, turns: int = 40) -> np.ndarray:
    """Projection whose signs lose little: principal components, turned towards the corners of a cube."""
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :64]
    parts = centred @ axes
    turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(turns):
        left, _, right = np.linalg.svd(np.where(parts @ turn > 0, 1.0, -1.0).T @ parts)
        turn = (left @ right).T
    return axes @ turn


def learn_codes(sample: np.ndarray, k: int, seed: int = 0) -> Codes:
    """Learn codes from ``sample`` and the radius that reaches its true ``k`` nearest neighbours."""
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    codes = Codes(centre, np.hstack([_rotate(sample - centre, rng) for _ in range(ROTATIONS)]), 0)
    words = codes.encode(sample)
    distances = []
    for i in range(min(len(sample), 256)):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        nearest = np.argsort(-scores)[: min(k, len(sample) - 1)]
        distances.append(_NEAR[words[nearest] ^ words[i]].sum(axis=1, dtype=np.int64))
    found = np.concatenate(distances)
    codes.radius = int(np.quantile(found, REACHED)) if len(found) else codes.weights.shape[1]
    return codes


class MultiIndex:
    """Tables of a block of codes, one per 16-bit substring: its values, and the codes under each."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.tables = []
        for column in words.T:
            values, counts = np.unique(column, return_counts=True)
            self.tables.append((values, np.argsort(column, kind="stable"), counts))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes within ``radius`` of ``code``."""
        found = np.zeros(len(self.words), dtype=bool)
        for (values, members, counts), part in zip(self.tables, code):
            found[members[np.repeat(_NEAR[values ^ part] <= radius // len(code), counts)]] = True
            if found.all():
                break
        at = np.flatnonzero(found)
        return at[_NEAR[self.words[at] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, codes: Codes, k: int):
    """The ``k`` best of a block for each query: query ids, ids and scores.

    Where fewer than ``k`` codes lie within the radius, it widens until enough do.
    """
    index, out = MultiIndex(codes.encode(vectors)), []
    for query_id, query, code in zip(query_ids, queries, codes.encode(queries)):
        radius = codes.radius
        while True:
            at = index.within(code, radius)
            at = at[ids[at] != query_id]
            if len(at) >= k or radius >= 16 * len(code):
                break
            radius += 8
        scores = (vectors[at] * query).sum(axis=1)
        best = np.lexsort((ids[at], -scores))[:k]
        out.append((np.full(len(best), query_id), ids[at][best], scores[best]))
    return [np.concatenate(c) for c in zip(*out)]


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows found for every row that ``is_query`` selects, among all other rows.

    Reads ``vec_id`` and ``embedding``; nearness is the inner product in double
    precision, ties go to the smaller id. Returns ``query_id``, ``rank``, ``vec_id``
    and ``score``. Rows without an id, and vectors that are null, zero, not wholly
    finite, or of another length than most, take no part. Every row is indexed; codes
    are learned from at most ``SAMPLE`` rows. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], empty)
    usable = usable.filter(F.size("embedding") == lengths["length"])
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"]
    codes = learn_codes(sample.combine_chunks().flatten().to_numpy().reshape(len(sample), -1), k)

    # Each task compares one block of vectors with one block of queries.
    blocks = lengths["count"] // BLOCK + 1
    rows = usable.filter(is_query).count() // BLOCK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    sides = (usable.select("*", F.lit(False).alias("asks"), own(blocks).alias("block"), every(rows).alias("row"))
             .union(usable.filter(is_query).select("*", F.lit(True).alias("asks"), every(blocks).alias("block"), own(rows).alias("row"))))

    def search(rows: pa.Table) -> pa.Table:
        asks, ids = rows["asks"].to_numpy(), rows["vec_id"].to_numpy()
        values = rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.all() or not asks.any():
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = search_block(ids[~asks], values[~asks], ids[asks], values[asks], codes, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = saved(sides.groupBy("block", "row").applyInArrow(search, "query_id long, vec_id long, score double"), "nearest-found")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)

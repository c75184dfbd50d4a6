"""Pack documents into training sequences of several permitted lengths.

Best fit, longest piece first: a piece goes into the open sequence that it
fills best. Where none has room, a sequence of the length that promises the
fewest paid slots per word is opened, judged by filling it with the pieces
still waiting. Last, each sequence shrinks to the smallest permitted length
that holds its contents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import documents, saved, word_count
from churnlab.session import ship_package

CAPACITIES = (256, 512, 1024, 2048, 4096)
# Pieces packed together by one task; more pieces make more groups, not larger ones.
GROUP_PIECES = 20_000


def pack_lengths(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES,
                 cost: Callable[[int], float] = float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the final length of each sequence.

    ``lengths`` must not exceed the largest capacity. ``cost`` prices a sequence of
    a given length; the default counts its slots.
    """
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    waiting = np.bincount(lengths, minlength=capacities[-1] + 1).tolist()
    lengths_left = sum(1 << i for i, n in enumerate(waiting) if n)  # bit i: a piece of length i waits
    gaps, rooms = 0, {}  # bit g of gaps: some open sequence has g free slots; rooms: which ones
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    filled: list[int] = []
    size: list[int] = []

    def content(first: int, capacity: int) -> int:
        """Words in a new sequence of ``capacity``, filled greedily from the waiting pieces."""
        room, used = capacity - first, {}
        while room > 0:
            fits = lengths_left & ((2 << room) - 2)
            while fits and waiting[fits.bit_length() - 1] <= used.get(fits.bit_length() - 1, 0):
                fits ^= 1 << (fits.bit_length() - 1)
            if not fits:
                break
            best = fits.bit_length() - 1
            n = min(room // best, waiting[best] - used.get(best, 0))
            used[best] = used.get(best, 0) + n
            room -= n * best
        return capacity - room

    for i in order:
        n = int(lengths[i])
        waiting[n] -= 1
        if not waiting[n]:
            lengths_left ^= 1 << n
        if above := gaps >> n:
            gap = n + (above & -above).bit_length() - 1
            at = rooms[gap].pop()
            if not rooms[gap]:
                gaps ^= 1 << gap
        else:
            gap = min((c for c in capacities if c >= n), key=lambda c: (cost(c) / max(content(n, c), 1), c))
            at = len(filled)
            filled.append(0)
            size.append(gap)
        sequence[i], offset[i] = at, filled[at]
        filled[at] += n
        rooms.setdefault(gap - n, []).append(at)
        gaps |= 1 << (gap - n)
    ends = np.array(filled, dtype=np.int64)
    return sequence, offset, np.array(capacities)[np.searchsorted(capacities, ends)] if len(ends) else ends


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Place of every document's words in sequences of the permitted lengths.

    Reads ``doc_id`` and ``text``, measured in words. Documents longer than the
    largest capacity are cut into pieces of that length and a rest. Returns
    one row per piece: ``doc_id``, ``start`` (its first word), ``length``,
    ``sequence_id``, ``position`` (its first slot) and ``capacity`` of the sequence. A
    null or wordless text is one piece of length 0. Repeated rows are packed
    each. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    longest = max(capacities)
    pieces = saved(
        docs.select("doc_id", word_count(F.col("text")).alias("words"), F.monotonically_increasing_id().alias("row"))
        .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("words") - 1, F.lit(0)),
                                                  F.lit(longest).cast("long"))))
        .select("row", "doc_id", "start", F.least(F.col("words") - F.col("start"), F.lit(longest)).alias("length")),
        "packing-pieces")
    groups = pieces.count() // GROUP_PIECES + 1

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
        sequence, offset, capacity = pack_lengths(rows["length"].to_numpy(), capacities)
        return pa.table({"doc_id": rows["doc_id"], "start": rows["start"], "length": rows["length"],
                         "sequence_id": rows["group"].to_numpy() * (1 << 32) + sequence, "position": offset,
                         "capacity": capacity[sequence]})

    # Stored row numbers spread repeated rows, and rows without an id, like all others.
    return (pieces.withColumn("group", F.pmod(F.xxhash64("row", "start"), F.lit(groups))).drop("row")
            .groupBy("group").applyInArrow(pack_group, "doc_id long, start long, length long, sequence_id long, "
                                                        "position long, capacity long"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 256 to 4,096 words."""
    return pack_documents(documents(spark, base_dir))

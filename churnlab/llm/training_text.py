"""Bounded samples of labelled texts for the classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """Whether a document's id falls into the part kept for testing, by its CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, keep: Column, per_class: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each label, picked by a hash of the id.

    ``keep`` selects the documents that may be learned from; null labels are left out.
    """
    known = labels.filter(keep & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("y"))
    mixed = F.xxhash64("doc_id")
    chosen = None
    for y in (0, 1):
        part = known.filter(F.col("y") == y).orderBy(mixed, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "y").toArrow()  # 2 * per_class rows at most
    rows = rows.sort_by([("doc_id", "ascending")])
    return rows["text"].combine_chunks(), rows["y"].to_numpy().astype(np.float64)

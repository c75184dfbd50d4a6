"""Partition-independent pseudo-random numbers from a seed and a key.

``stable_hash(tag, key)`` is the first eight hex digits of ``md5("tag:key")``
as an integer in [0, 2^32). Unlike ``rand()`` it does not depend on how rows
are partitioned, so draws repeat exactly on any cluster layout. It can
collide, so orderings always break ties by the key itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2 ** 32


def stable_hash(tag: str | Column, key: Column) -> Column:
    t = F.lit(str(tag)) if not isinstance(tag, Column) else tag
    digest = F.md5(F.concat_ws(":", t.cast("string"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def stable_uniform(tag: str | Column, key: Column) -> Column:
    """A draw in [0, 1) from ``stable_hash``."""
    return stable_hash(tag, key) / F.lit(float(HASH_RANGE))

"""Latest row per key, as a map-side-combinable aggregate.

``max(struct(order_cols..., payload...))`` keeps the newest row of each key.
Unlike ``row_number()`` over a window it aggregates partially before the
shuffle, so a key with millions of extracts is reduced on every mapper and
never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.cleaning import customer_key
from churnlab.sources.tables import RAW_COLUMNS


def latest_per_key(df: DataFrame, key: Column | str, order: Sequence[str],
                   payload: Sequence[str], key_name: str = "customer_key",
                   count_name: str | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order`` (then by ``payload``, for a fixed choice).

    Returns ``key_name``, the ``order`` and ``payload`` columns and, if asked,
    the number of input rows of the key.
    """
    k = F.col(key) if isinstance(key, str) else key
    fields = list(dict.fromkeys(list(order) + list(payload)))
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    aggs = [F.max(packed).alias("_latest")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(k.alias(key_name)).agg(*aggs)
    cols = [F.col(key_name)] + [F.col(f"_latest.f{i}").alias(c) for i, c in enumerate(fields)]
    if count_name:
        cols.append(F.col(count_name))
    return out.select(*cols)


# Fields compared, after the extract time, to choose among distinct rows of one
# customer exported at the same time (greatest wins; NULL is smallest). They are
# the fields later extracts change, so every job picks the same row whatever
# other columns it reads.
TIE_BREAK = ["Churn", "tenure", "Contract", "customerID"]


def current_rows(subscribers: DataFrame, columns: Sequence[str] = tuple(RAW_COLUMNS),
                 count_name: str | None = None) -> DataFrame:
    """Current subscriber rows: per trimmed upper-cased customerID, the latest extract.

    Among distinct rows sharing the latest ``extracted_at`` the one greatest
    by :data:`TIE_BREAK`, then by the remaining selected columns, is kept.
    """
    order = ["extracted_at"] + TIE_BREAK
    payload = [c for c in columns if c not in order]
    out = latest_per_key(subscribers, customer_key("customerID"), order, payload, count_name=count_name)
    keep = ["customer_key"] + [c for c in out.columns if c in columns and c != "customer_key"]
    if count_name:
        keep.append(count_name)
    return out.select(*dict.fromkeys(keep))

"""Scored rows: deployed churn scores joined to observed labels.

The score log is the largest table. Each scoring event is kept once (retried
deliveries are exact copies sharing ``score_id``), invalid probabilities are
dropped, and the event is joined to its customer's current subscriber row,
whose ``Churn`` gives the label. The dedup and the join share one hash
partitioning by customer key, heavy customers being cut into parts (see
:mod:`churnlab.operators.skew`), so the score log is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.cleaning import churn_flag, clean_monthly_charges, customer_key, impute_total_charges
from churnlab.operators.current import current_rows
from churnlab.operators.skew import PART_ROWS, copy_to_parts, heavy_keys, spread
from churnlab.sources.fs import fingerprint, size
from churnlab.sources.tables import read_subscribers, read_table, table_path

SCORE_COLUMNS = ["score_id", "customer_id", "run_id", "scored_at", "ingested_at", "churn_probability"]


def valid_probability(p: Column) -> Column:
    """Non-null, not NaN and within [0, 1]."""
    return p.isNotNull() & ~F.isnan(p) & (p >= 0.0) & (p <= 1.0)


def read_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_log").select(*SCORE_COLUMNS)


def _subscriber_side(subscribers: DataFrame, columns: Sequence[str]) -> DataFrame:
    raw = ["Churn"] + [c for c in columns if c != "Churn"]
    if "TotalCharges" in raw and "MonthlyCharges" not in raw:
        raw.append("MonthlyCharges")
    cur = current_rows(subscribers, raw)
    out = [F.col("customer_key"), churn_flag("Churn").alias("label")]
    for c in columns:
        if c == "MonthlyCharges":
            out.append(clean_monthly_charges("MonthlyCharges").alias(c))
        elif c == "TotalCharges":
            out.append(impute_total_charges().alias(c))
        else:
            out.append(F.col(c))
    return cur.select(*out)


_HEAVY: dict = {}
# Bytes of the stored score log, some 200,000 events, that one task deduplicates and joins in memory.
TASK_BYTES = 4 << 20


def join_tasks(spark: SparkSession, base_dir: str) -> int | None:
    """Tasks for the scored join, so that a task's share stays the same as the log grows; None where the session's number is enough."""
    tasks = size(spark, table_path(base_dir, "score_log")) // TASK_BYTES
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def heavy_customers(spark: SparkSession, base_dir: str, part_rows: int = PART_ROWS) -> DataFrame | None:
    """Customers of the score log that are cut into parts (``customer_key``, ``parts``), found once per input version; None without any.

    One pass over a single column with map-side counting; the result's size is
    bounded (see :mod:`churnlab.operators.skew`).
    """
    path = table_path(base_dir, "score_log")
    tag = (path, fingerprint(spark, path), part_rows)
    if tag not in _HEAVY:
        keyed = read_scores(spark, base_dir).select(customer_key("customer_id").alias("customer_key"))
        _HEAVY[tag] = [tuple(r) for r in heavy_keys(keyed, "customer_key", part_rows).collect()]
    # From an Arrow table the rows become part of the plan, which needs no job to read them.
    return spark.createDataFrame(pa.table(list(zip(*_HEAVY[tag])), ["customer_key", "parts"])) if _HEAVY[tag] else None


def join_scores(scores: DataFrame, labelled: DataFrame, heavy: DataFrame | None, tasks: int | None = None) -> DataFrame:
    """Deduplicate score events by ``score_id`` and join them to one labelled row per customer key.

    Copies of an event are identical rows, so the dedup is a ``distinct``
    (a hash aggregate on the row). One shuffle by customer key and part
    serves both the dedup and the join; copies share a part. Without heavy
    customers it also serves later grouping by customer. ``tasks`` is the
    number of its partitions, by default the session's.
    """
    keyed = scores.withColumn("customer_key", customer_key("customer_id"))
    number = [tasks] if tasks else []
    if heavy is None:
        return keyed.repartition(*number, "customer_key").distinct().join(labelled, "customer_key")
    keyed = spread(keyed, "customer_key", heavy, F.col("score_id"))
    return (keyed.repartition(*number, "customer_key", "part").distinct()
            .join(copy_to_parts(labelled, "customer_key", heavy), ["customer_key", "part"]).drop("part"))


def scored_rows(spark: SparkSession, base_dir: str, subscriber_columns: Sequence[str] = (),
                part_rows: int = PART_ROWS) -> DataFrame:
    """Valid, deduplicated score events with ``label`` and chosen current-subscriber columns.

    Columns: score_id, customer_key, run_id, scored_at, p, label, then
    ``subscriber_columns`` (charges cleaned as in the cleaning job).
    """
    scores = (read_scores(spark, base_dir)
              .filter(valid_probability(F.col("churn_probability")))
              .select("score_id", "customer_id", "run_id", "scored_at",
                      F.col("churn_probability").alias("p")))
    labelled = _subscriber_side(read_subscribers(spark, base_dir), list(subscriber_columns))
    joined = join_scores(scores, labelled, heavy_customers(spark, base_dir, part_rows), join_tasks(spark, base_dir))
    return joined.select("score_id", "customer_key", "run_id", "scored_at", "p", "label",
                         *subscriber_columns)


def latest_score_per_run_customer(scored: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Per (run_id, customer_key): latest ``scored_at`` row, ties by larger ``score_id``."""
    payload = ["p", "label"] + [c for c in extra if c not in ("p", "label")]
    fields = ["scored_at", "score_id"] + payload
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    agg = scored.groupBy("run_id", "customer_key").agg(F.max(packed).alias("_latest"))
    return agg.select("run_id", "customer_key",
                      *[F.col(f"_latest.f{i}").alias(c) for i, c in enumerate(fields)])

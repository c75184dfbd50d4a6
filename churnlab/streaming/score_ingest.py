"""Clean score table from a stream of score-log files.

Retried deliveries (exact copies sharing ``score_id``) are dropped with
streaming deduplication whose state is bounded by a watermark on the
ingestion time; rows with a NULL, NaN or out-of-range probability go to a
rejected table with the reason. Progress is checkpointed, and the sink is
idempotent per micro-batch, so a restart at any point ends with the same
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.streaming.sinks import read_batches, write_batch

SCORE_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()), T.StructField("customer_id", T.StringType()),
    T.StructField("run_id", T.StringType()), T.StructField("scored_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("churn_probability", T.DoubleType()),
])
COLUMNS = [f.name for f in SCORE_SCHEMA.fields]


def rejection_reason(p: F.Column) -> F.Column:
    return (F.when(p.isNull(), "null").when(F.isnan(p), "nan")
            .when((p < 0.0) | (p > 1.0), "out_of_range"))


def score_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                 dedup_window: str = "2 days") -> DataFrame:
    """The landing folder as a deduplicated stream of score events."""
    reader = spark.readStream.schema(SCORE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.parquet(landing)
    return (events.withWatermark("ingested_at", dedup_window)
            .dropDuplicatesWithinWatermark(["score_id"]))


def run_ingest(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int | None = None,
               max_batches: int | None = None) -> None:
    """Process the files available in ``landing`` (or stop after ``max_batches``), resuming from the checkpoint."""
    stream = score_stream(spark, landing, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", rejection_reason(F.col("churn_probability"))).persist()
        write_batch(tagged.filter(F.col("reason").isNull()).select(*COLUMNS), f"{out_dir}/clean", batch_id)
        write_batch(tagged.filter(F.col("reason").isNotNull()).select(*COLUMNS, "reason"),
                    f"{out_dir}/rejected", batch_id)
        tagged.unpersist()

    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    if max_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.start()
        try:
            done = 0
            while done < max_batches:
                query.processAllAvailable() if files_per_batch is None else _wait_one(query)
                done += 1
        finally:
            query.stop()


def _wait_one(query) -> None:
    import time
    last = query.lastProgress["batchId"] if query.lastProgress else -1
    while query.isActive:
        p = query.lastProgress
        if p and p["batchId"] > last:
            return
        time.sleep(0.2)


def clean_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCORE_SCHEMA.fields)
    return read_batches(spark, f"{out_dir}/clean", schema).select(*COLUMNS)


def rejected_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCORE_SCHEMA.fields) + ", reason string"
    return read_batches(spark, f"{out_dir}/rejected", schema).select(*COLUMNS, "reason")

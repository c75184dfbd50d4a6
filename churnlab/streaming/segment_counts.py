"""Daily score counts per run and risk segment, kept current by a stream.

Events are deduplicated by ``score_id`` and counted in one-day event-time
windows of ``scored_at``. The watermark allows rows up to ``lateness`` late
and bounds both the deduplication and the window state. Each micro-batch
emits the windows it changed (update mode) into an idempotent batch sink;
the current table takes the newest value of each (run, day, segment).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.bands import DEFAULT_BANDS, band_of
from churnlab.streaming.score_ingest import SCORE_SCHEMA
from churnlab.streaming.sinks import latest_by_key, read_batches, write_batch

KEYS = ["run_id", "day", "segment"]


def run_segment_counts(spark: SparkSession, landing: str, out_dir: str, bands=DEFAULT_BANDS,
                       lateness: str = "7 days", files_per_batch: int | None = None) -> None:
    reader = spark.readStream.schema(SCORE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = (reader.parquet(landing).withWatermark("scored_at", lateness)
              .dropDuplicatesWithinWatermark(["score_id"]))
    p = F.col("churn_probability")
    counts = (events.withColumn("segment", band_of(p, bands)["segment"])
              .groupBy("run_id", F.window("scored_at", "1 day").alias("w"), "segment")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(p).alias("sum_p")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("run_id", F.to_date(F.to_utc_timestamp(F.col("w.start"), F.current_timezone())).alias("day"),
                           "segment", "n", "sum_p")
        write_batch(out, f"{out_dir}/counts", batch_id)

    query = (counts.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def segment_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, f"{out_dir}/counts", "run_id string, day date, segment string, n long, sum_p double")
    return latest_by_key(rows, KEYS).select(*KEYS, "n", "sum_p")

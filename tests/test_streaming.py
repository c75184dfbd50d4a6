"""Streaming jobs over small arrival files built by the test, with a stop and restart."""

import datetime as dt

from pyspark.sql import functions as F

from churnlab.streaming.score_ingest import SCORE_SCHEMA, clean_scores, rejected_scores, run_ingest
from churnlab.streaming.segment_counts import run_segment_counts, segment_counts

T0 = dt.datetime(2025, 3, 1, 12, 0)


def _rows():
    # Made-up score events: a retried copy, NaN, NULL, out-of-range and a late arrival.
    h = dt.timedelta(hours=1)
    return [
        [(1, "A", "r1", T0, T0, 0.1), (2, "B", "r1", T0, T0, 0.9), (2, "B", "r1", T0, T0, 0.9)],
        [(3, "C", "r1", T0 + h, T0 + h, float("nan")), (4, "D", "r2", T0 + h, T0 + h, None)],
        [(5, "E", "r2", T0 + 2 * h, T0 + 2 * h, 1.5), (6, "F", "r2", T0 - 3 * 24 * h, T0 + 2 * h, 0.5)],
        [(2, "B", "r1", T0, T0, 0.9), (7, "G", "r1", T0 + 3 * h, T0 + 3 * h, 0.2)],
    ]


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCORE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i}")


def test_ingest_survives_restart(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    batches = _rows()
    _land(spark, landing, batches[:2])
    run_ingest(spark, f"{landing}/part-*", out)
    _land(spark, landing, batches)
    run_ingest(spark, f"{landing}/part-*", out)
    run_ingest(spark, f"{landing}/part-*", out)
    clean = clean_scores(spark, out)
    assert sorted(r.score_id for r in clean.collect()) == [1, 2, 6, 7]
    reasons = {r.score_id: r.reason for r in rejected_scores(spark, out).collect()}
    assert reasons == {3: "nan", 4: "null", 5: "out_of_range"}


def test_segment_counts_equal_batch_counts(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    batches = _rows()
    _land(spark, landing, batches[:3])
    run_segment_counts(spark, f"{landing}/part-*", out)
    _land(spark, landing, batches)
    run_segment_counts(spark, f"{landing}/part-*", out)
    got = {(r.run_id, str(r.day), r.segment): r.n for r in segment_counts(spark, out).collect()}
    assert got[("r1", "2025-03-01", "Safe")] == 1  # id 1
    assert got[("r1", "2025-03-01", "Monitor")] == 1  # id 7: 0.2 opens the Monitor band
    assert got[("r1", "2025-03-01", "Critical")] == 1  # id 2 once despite three copies
    assert got[("r2", "2025-02-26", "At Risk")] == 1  # late row still counted
    assert got[("r1", "2025-03-01", None)] == 1 and got[("r2", "2025-03-01", None)] == 2

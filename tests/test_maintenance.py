"""Maintained tables: upsert laws, ingest behaviour, split round trip and run history re-logging."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from churnlab.operators import upsert
from churnlab.plans import maintenance, modeling, subscribers
from churnlab.sources.tables import SUBSCRIBER_SCHEMA

D1, D2 = dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 1)


def _extract(spark, rows):
    # Made-up extract rows: (customerID, tenure, Contract, Churn, extracted_at); other columns empty.
    full = []
    for cid, tenure, contract, churn, ts in rows:
        r = {f.name: None for f in SUBSCRIBER_SCHEMA.fields}
        r.update(customerID=cid, tenure=tenure, Contract=contract, Churn=churn, extracted_at=ts)
        full.append(tuple(r[f.name] for f in SUBSCRIBER_SCHEMA.fields))
    return spark.createDataFrame(full, SUBSCRIBER_SCHEMA)


def _table(df):
    return sorted((r.customer_key, r.tenure, r.Contract, r.Churn, r.n_extracts) for r in df.collect())


def test_upserts_commute_and_reapply_is_a_no_op(spark, tmp_path):
    old = _extract(spark, [("SUB-1", 5, "Month-to-month", "No", D1), ("sub-2 ", 9, "One year", "No", D1)])
    new = _extract(spark, [("SUB-1", 6, "Two year", "Yes", D2), ("SUB-3", 1, "Month-to-month", "No", D2),
                           ("SUB-3", 1, "Month-to-month", "No", D2)])
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    maintenance.apply_extract(spark, a, old, "old")
    t1 = maintenance.apply_extract(spark, a, new, "new")
    maintenance.apply_extract(spark, b, new, "new")
    t2 = maintenance.apply_extract(spark, b, old, "old")
    assert _table(t1) == _table(t2)
    assert _table(t1) == [("SUB-1", 6, "Two year", "Yes", 2), ("SUB-2", 9, "One year", "No", 1),
                          ("SUB-3", 1, "Month-to-month", "No", 2)]
    again = maintenance.apply_extract(spark, a, new, "new")
    assert _table(again) == _table(t1)


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = str(tmp_path / "t")
    maintenance.apply_extract(spark, table, _extract(spark, [(f"SUB-{i}", 1, "One year", "No", D1) for i in range(200)]), "a")
    before = set(upsert.read_current(spark, table).inputFiles())
    after = maintenance.apply_extract(spark, table, _extract(spark, [("SUB-7", 2, "One year", "Yes", D2)]), "b")
    kept = before & set(after.inputFiles())
    assert len(before - kept) == 1 and len(set(after.inputFiles()) - kept) == 1 and len(kept) > 10
    assert after.count() == 200 and [r.tenure for r in after.filter("customer_key = 'SUB-7'").collect()] == [2]


def test_an_empty_first_batch_makes_an_empty_table(spark, tmp_path):
    table = str(tmp_path / "t")
    assert upsert.read_current(spark, table) is None
    assert maintenance.apply_extract(spark, table, _extract(spark, []), "none").count() == 0
    assert upsert.is_applied(spark, table, "none") and not upsert.is_applied(spark, table, "a")
    full = maintenance.apply_extract(spark, table, _extract(spark, [("SUB-1", 1, "One year", "No", D1)]), "a")
    assert _table(full) == [("SUB-1", 1, "One year", "No", 1)]


def test_ingest_fails_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException):
        maintenance.ingest_subscribers(spark, str(tmp_path / "missing"), str(tmp_path / "out"))


def test_ingest_rerun_gives_same_rows_and_a_report(spark, sf0001, tmp_path):
    src = f"{sf0001}/subscribers.parquet"
    first, report = maintenance.ingest_subscribers(spark, src, str(tmp_path / "out"), expected_rows=7043)
    rows = sorted(map(tuple, first.collect()), key=repr)
    issues = {(r.issue, r.detail) for r in report.collect()}
    assert ("row_count", str(len(rows))) in issues and ("extra_column", "extracted_at") in issues
    second, _ = maintenance.ingest_subscribers(spark, src, str(tmp_path / "out"))
    assert sorted(map(tuple, second.collect()), key=repr) == rows


def test_ingest_of_csv_gives_the_rows_of_the_parquet_table(spark, sf0001, tmp_path):
    columns = ["customerID", "tenure", "MonthlyCharges", "TotalCharges", "Churn"]
    rows = spark.read.parquet(f"{sf0001}/subscribers.parquet").select(columns)
    rows.write.csv(str(tmp_path / "subscribers.csv"), header=True, ignoreLeadingWhiteSpace=False,
                   ignoreTrailingWhiteSpace=False)
    rows.write.parquet(str(tmp_path / "subscribers.parquet"))
    from_csv = maintenance.subscriber_ingest(spark, str(tmp_path), file_format="csv").select(columns)
    from_parquet = maintenance.subscriber_ingest(spark, str(tmp_path)).select(columns)
    assert from_csv.count() > 0
    assert sorted(map(tuple, from_csv.collect()), key=repr) == sorted(map(tuple, from_parquet.collect()), key=repr)


def test_schema_issues_report_missing_target_and_id(spark):
    df = spark.createDataFrame([(1,)], "tenure int")
    issues = {(r.issue, r.detail) for r in subscribers.schema_issues(df).collect()}
    assert ("no_target", "Churn") in issues and ("no_id", "customerID") in issues
    assert ("missing_column", "gender") in issues


def test_split_round_trip_reads_one_partition(spark, sf001, tmp_path):
    from churnlab.models.workspace import workspace
    ws = workspace(spark, sf001)
    path = str(tmp_path / "splits")
    modeling.write_splits(ws.featured.select(*modeling.ROUNDTRIP_COLUMNS), path)
    val = modeling.read_split(spark, path, "val")
    plan = val._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(split" in plan
    want = ws.featured.filter("split = 'val'").select(*modeling.ROUNDTRIP_COLUMNS)
    assert sorted(map(tuple, val.select(*modeling.ROUNDTRIP_COLUMNS).collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)


def test_csv_extract_is_typed_by_name(spark, tmp_path):
    from churnlab.operators.cleaning import clean_subscribers
    from churnlab.sources.tables import read_subscriber_csv
    path = tmp_path / "extract.csv"
    # Made-up extract lines: a blank tenure and a blank total must not fail the read.
    path.write_text("customerID,SeniorCitizen,tenure,MonthlyCharges,TotalCharges,Churn\n"
                    "A-1,0,12,50.5,606.00,Yes\n"
                    "A-2,1, ,20.0, ,No\n")
    df = read_subscriber_csv(spark, str(path))
    assert dict(df.dtypes) == {"customerID": "string", "SeniorCitizen": "int", "tenure": "int",
                               "MonthlyCharges": "double", "TotalCharges": "string", "Churn": "string"}
    rows = clean_subscribers(df).orderBy("customerID").collect()
    assert [r.tenure for r in rows] == [12, None]
    assert [r.TotalCharges for r in rows] == [606.0, 20.0]
    assert [r.Churn for r in rows] == [1, 0]
    with pytest.raises(AnalysisException):
        read_subscriber_csv(spark, str(tmp_path / "missing.csv")).count()


def test_csv_files_as_users_write_them(spark, tmp_path):
    from churnlab.sources.tables import read_subscriber_csv
    # Made-up extracts: line breaks, doubled quotes and edge spaces in values, and columns in another order.
    (tmp_path / "a.csv").write_text('customerID,PaymentMethod,tenure,note\n"A-1","Mailed ""check"",\nlate",12,x\nA-2, spaced ,x7,\n', newline="")
    (tmp_path / "b.csv").write_text('tenure,customerID,extracted_at\r\n3,"B-1",2025-03-01T00:00:00.123456Z\r\n,"",\r\n', newline="")
    df = read_subscriber_csv(spark, str(tmp_path))
    assert df.columns == ["customerID", "tenure", "PaymentMethod", "extracted_at", "note"]
    got = sorted(map(tuple, df.select("customerID", "tenure", "PaymentMethod", "note", F.unix_micros("extracted_at")).collect()), key=repr)
    assert got == sorted([("A-1", 12, 'Mailed "check",\nlate', "x", None), ("A-2", None, " spaced ", None, None),
                          ("B-1", 3, None, None, 1740787200123456), (None, None, None, None, None)], key=repr)
    (tmp_path / "c.csv").write_text("1,2\n")
    with pytest.raises(Exception, match="no header line"):
        read_subscriber_csv(spark, str(tmp_path)).collect()


def test_split_round_trip_as_csv(spark, sf001, tmp_path):
    from churnlab.models.workspace import workspace
    ws = workspace(spark, sf001)
    rows = ws.featured.select(*modeling.ROUNDTRIP_COLUMNS)
    path = str(tmp_path / "splits_csv")
    modeling.write_splits(rows, path, fmt="csv")
    schema = rows.drop("split").schema
    back = modeling.read_split(spark, path, "test", fmt="csv", schema=schema).select(*modeling.ROUNDTRIP_COLUMNS)
    assert dict(back.dtypes) == dict(rows.dtypes)
    want = rows.filter("split = 'test'")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_current_table_follows_the_content_of_its_extract(spark, tmp_path):
    rows = [("SUB-1", 5, "One year", "No", D1), ("sub-1", 6, "One year", "No", D2), ("SUB-2", 1, "Two year", "No", D1)]
    for extract, counts in ((rows, [1, 2]), (rows[::-1], [1, 2]), (rows + [("SUB-2", 2, "Two year", "Yes", D2)], [2, 2]), (rows[:1], [1])):
        _extract(spark, extract).write.mode("overwrite").parquet(str(tmp_path / "subscribers.parquet"))
        got = maintenance.current_subscribers(spark, str(tmp_path))
        assert sorted(r.n_extracts for r in got.collect()) == counts

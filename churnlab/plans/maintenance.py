"""Jobs that maintain tables: subscriber ingest and the current-subscriber table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.cleaning import customer_key
from churnlab.operators.cleaning import clean_subscribers
from churnlab.operators.current import TIE_BREAK
from churnlab.operators.upsert import upsert
from churnlab.plans.subscribers import schema_issues
from churnlab.session import input_tag, work_path
from churnlab.sources.tables import RAW_COLUMNS, SUBSCRIBER_SCHEMA, content_tag, read_subscriber_csv, table_path

CURRENT_COLUMNS = ["customer_key", "customerID", "Contract", "tenure", "Churn", "extracted_at", "n_extracts"]


def ingest_subscribers(spark: SparkSession, source: str, target: str,
                       expected_rows: int | None = None, file_format: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Read an extract with the declared schema, validate it, clean every row and write both.

    ``file_format`` is ``parquet``, or ``csv`` for text files with a header.
    The validation report never stops the job; a missing ``source`` does.
    ``target`` is replaced on every run (``cleaned`` and ``validation``
    folders), so a rerun on the same input gives the same rows.
    """
    if file_format == "csv":
        raw = stored = read_subscriber_csv(spark, source)
    else:
        raw, stored = spark.read.schema(SUBSCRIBER_SCHEMA).parquet(source), spark.read.parquet(source)
    report = schema_issues(stored, expected_rows=expected_rows)
    report.coalesce(1).write.mode("overwrite").parquet(f"{target}/validation")
    clean_subscribers(raw).write.mode("overwrite").parquet(f"{target}/cleaned")
    return spark.read.parquet(f"{target}/cleaned"), spark.read.parquet(f"{target}/validation")


def subscriber_ingest(spark: SparkSession, base_dir: str, file_format: str = "parquet") -> DataFrame:
    """Cleaned rows of the subscriber extract in ``base_dir``, a Parquet table or ``subscribers.csv``."""
    source = f"{base_dir.rstrip('/')}/subscribers.csv" if file_format == "csv" else table_path(base_dir, "subscribers")
    target = work_path(spark, "subscriber_ingest", input_tag(source))
    cleaned, _ = ingest_subscribers(spark, source, target, file_format=file_format)
    return cleaned


def extract_batch(extract: DataFrame) -> DataFrame:
    """An extract reduced to one row per key with its input row count, ready to upsert."""
    keyed = extract.select(customer_key("customerID").alias("customer_key"), *RAW_COLUMNS, "extracted_at",
                           F.lit(1).cast("long").alias("n_extracts"))
    return keyed


def apply_extract(spark: SparkSession, table: str, extract: DataFrame, batch_id: str) -> DataFrame:
    """Upsert one extract into the current-subscriber table at ``table``.

    A newer extract replaces a customer's row, an older one is ignored, and a
    batch applied twice changes nothing.
    """
    return upsert(spark, table, extract_batch(extract), batch_id, "customer_key", ["extracted_at", *TIE_BREAK],
                  "n_extracts")


def current_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the subscriber extract into the maintained current table and return it.

    The extract holds every row so far, so one with other rows starts a table of its
    own instead of counting known rows again; one only written anew changes nothing.
    """
    source = table_path(base_dir, "subscribers")
    extract = spark.read.schema(SUBSCRIBER_SCHEMA).parquet(source)
    content = content_tag(extract)
    table = work_path(spark, "current_subscribers", input_tag(source), content)
    return apply_extract(spark, table, extract, content).select(*CURRENT_COLUMNS)


CURRENT_SUBSCRIBERS_SQL = """
SELECT customer_key, customerID, Contract, tenure, Churn, extracted_at, n_extracts FROM (
  SELECT *, upper(trim(customerID)) AS customer_key,
         row_number() OVER (PARTITION BY upper(trim(customerID))
                            ORDER BY extracted_at DESC, Churn DESC NULLS LAST, tenure DESC NULLS LAST,
                                     Contract DESC NULLS LAST, customerID DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY upper(trim(customerID))) AS n_extracts
  FROM subscribers) WHERE rn = 1"""


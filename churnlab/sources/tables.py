"""Table readers with declared schemas.

Tables are Parquet files named ``<name>.parquet`` below a base folder. Raw
subscriber extracts may also arrive as CSV with a header, read as text and
then typed by name, so a malformed number never fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 21 columns of a raw subscriber extract, in file order.
RAW_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]

_INT_COLUMNS = {"SeniorCitizen", "tenure"}
_DOUBLE_COLUMNS = {"MonthlyCharges"}


def _raw_type(name: str) -> T.DataType:
    if name in _INT_COLUMNS:
        return T.IntegerType()
    if name in _DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


# Declared schema of a subscriber extract: the raw columns plus the export time.
SUBSCRIBER_SCHEMA = T.StructType(
    [T.StructField(c, _raw_type(c), True) for c in RAW_COLUMNS]
    + [T.StructField("extracted_at", T.TimestampType(), True)]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def content_tag(table: DataFrame) -> str:
    """Tag of a table's rows, whatever their order, files and times of writing."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in table.columns]).cast("decimal(38,0)")
    n, total = table.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{n}-{int(total or 0) % (1 << 64):016x}"


def read_subscribers(spark: SparkSession, base_dir: str, declared: bool = True) -> DataFrame:
    """Read the raw subscriber extract, with the declared schema by default."""
    reader = spark.read.schema(SUBSCRIBER_SCHEMA) if declared else spark.read
    return reader.parquet(table_path(base_dir, "subscribers"))


# Columns that a CSV extract may have, at most.
WIDEST = 64


def read_subscriber_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV extracts, each with a header line: every field as text, then typed by name.

    Files may order their columns differently or lack some. Quoted values may hold commas, line breaks and doubled quotes,
    so one task reads a file whole: deliver a large extract as many files. An empty field or text is null. Numbers and
    times that can't be parsed become null; ``TotalCharges`` stays text for the cleaning step. A missing path fails, and
    so does a file without a header, which is known by at least two subscriber columns.
    """
    fields = [f"c{i}" for i in range(WIDEST)]
    rows = (spark.read.schema(", ".join(f"{f} string" for f in fields)).options(header=False, multiLine=True, escape='"', encoding="UTF-8").csv(path)
            .select(F.array(*[F.nullif(F.col(f), F.lit("")) for f in fields]).alias("fields"), F.col("_metadata.file_path").alias("file")))
    named = F.transform("fields", F.trim)
    is_header = F.size(F.array_intersect(named, F.array(*map(F.lit, SUBSCRIBER_SCHEMA.fieldNames())))) > 1
    headers = rows.filter(is_header).groupBy("file").agg(F.first(named).alias("header"))
    present = {r[0] for r in headers.select(F.explode("header")).distinct().collect()} - {None}  # column names, however many files
    header = F.expr("coalesce(header, cast(raise_error(concat('no header line in ', file)) AS array<string>))")
    data = rows.filter(~is_header).join(F.broadcast(headers), "file", "left").select("fields", header.alias("header"))  # one row per file
    types = {f.name: f.dataType.simpleString() for f in SUBSCRIBER_SCHEMA.fields}
    ordered = [c for c in types if c in present] + sorted(present - types.keys())
    value = lambda name: F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)
    return data.select(*[value(c).try_cast(types.get(c, "string")).alias(c) for c in ordered])

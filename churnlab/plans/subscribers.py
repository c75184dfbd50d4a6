"""Jobs over the raw subscriber extract: cleaning, features, profiling, portfolio views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions.cleaning import churn_flag
from churnlab.functions.features import ENGINEERED_FEATURES
from churnlab.operators.cleaning import add_features, clean_subscribers as _clean, median_monthly_charge
from churnlab.operators.current import current_rows
from churnlab.plans.sqlparts import CURRENT_SUBSCRIBERS_CTE
from churnlab.sources.tables import RAW_COLUMNS, read_subscribers

# ---------------------------------------------------------------- cleaning

CLEAN_SUBSCRIBERS_SQL = """
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
       MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection,
       TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod,
       CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
       coalesce(CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END,
                CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) AS TotalCharges,
       CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS Churn,
       extracted_at
FROM subscribers"""


def clean_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned subscriber rows, one per input row."""
    return _clean(read_subscribers(spark, base_dir))


ENGINEER_FEATURES_SQL = """
WITH c AS (""" + CLEAN_SUBSCRIBERS_SQL + """),
m AS (SELECT quantile_cont(MonthlyCharges, 0.5) AS med FROM c),
f AS (SELECT c.*, TotalCharges / nullif(tenure + 1, 0) AS avg_monthly_charge FROM c)
SELECT customerID, extracted_at,
  CASE WHEN tenure IS NULL OR tenure < 0 THEN NULL WHEN tenure <= 12 THEN '0-12'
       WHEN tenure <= 24 THEN '13-24' WHEN tenure <= 48 THEN '25-48'
       WHEN tenure <= 72 THEN '49-72' ELSE '72+' END AS tenure_group,
  CASE WHEN tenure <= 6 THEN 1 ELSE 0 END AS is_new_customer,
  MonthlyCharges / nullif(TotalCharges + 1, 0) AS monthly_to_total_ratio,
  avg_monthly_charge,
  CASE WHEN avg_monthly_charge > 0 THEN MonthlyCharges / avg_monthly_charge ELSE 1.0 END AS charge_consistency,
  CASE WHEN MonthlyCharges > (SELECT med FROM m) THEN 1 ELSE 0 END AS high_monthly_charge,
  ((PhoneService IS NOT DISTINCT FROM 'Yes')::INT + (MultipleLines IS NOT DISTINCT FROM 'Yes')::INT
   + (OnlineSecurity IS NOT DISTINCT FROM 'Yes')::INT + (OnlineBackup IS NOT DISTINCT FROM 'Yes')::INT
   + (DeviceProtection IS NOT DISTINCT FROM 'Yes')::INT + (TechSupport IS NOT DISTINCT FROM 'Yes')::INT
   + (StreamingTV IS NOT DISTINCT FROM 'Yes')::INT + (StreamingMovies IS NOT DISTINCT FROM 'Yes')::INT
   + (InternetService IS DISTINCT FROM 'No')::INT) AS service_count,
  (OnlineSecurity IS NOT DISTINCT FROM 'Yes' OR TechSupport IS NOT DISTINCT FROM 'Yes')::INT AS has_premium_support,
  (StreamingTV IS NOT DISTINCT FROM 'Yes' OR StreamingMovies IS NOT DISTINCT FROM 'Yes')::INT AS has_streaming,
  CASE WHEN Contract = 'One year' THEN 1 WHEN Contract = 'Two year' THEN 2 ELSE 0 END AS contract_value,
  coalesce(contains(lower(PaymentMethod), 'automatic'), false)::INT AS auto_payment,
  (Partner IS NOT DISTINCT FROM 'Yes' OR Dependents IS NOT DISTINCT FROM 'Yes')::INT AS has_family,
  (SeniorCitizen IS NOT DISTINCT FROM 1 AND Partner IS NOT DISTINCT FROM 'No'
   AND Dependents IS NOT DISTINCT FROM 'No')::INT AS is_senior_alone
FROM f"""


def engineer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The thirteen derived features of every cleaned subscriber row.

    The median monthly charge is fitted on the same rows, as one aggregate.
    """
    cleaned = clean_subscribers(spark, base_dir)
    featured = add_features(cleaned, median_monthly_charge(cleaned))
    return featured.select("customerID", "extracted_at", *ENGINEERED_FEATURES)


# ---------------------------------------------------------------- validation and profile

# Problem kinds reported by the schema check.
ISSUE_ROW_COUNT = "row_count"
ISSUE_MISSING = "missing_column"
ISSUE_EXTRA = "extra_column"
ISSUE_NO_TARGET = "no_target"
ISSUE_NO_ID = "no_id"

_ISSUE_SCHEMA = T.StructType([T.StructField("issue", T.StringType()), T.StructField("detail", T.StringType())])


def schema_issues(df: DataFrame, expected_columns=tuple(RAW_COLUMNS), expected_rows: int | None = None,
                  target: str = "Churn", id_column: str = "customerID") -> DataFrame:
    """One row per problem found; zero rows means valid. Never raises on bad data.

    Column checks read only the schema; the row count costs one ``count``
    (partial counts per file split, then a sum) and runs only when an
    expected count is given.
    """
    present = list(df.columns)
    issues = []
    if expected_rows is not None:
        actual = df.count()
        if actual != expected_rows:
            issues.append((ISSUE_ROW_COUNT, str(actual)))
    issues += [(ISSUE_MISSING, c) for c in expected_columns if c not in present]
    issues += [(ISSUE_EXTRA, c) for c in present if c not in expected_columns]
    if target not in present:
        issues.append((ISSUE_NO_TARGET, target))
    if id_column not in present:
        issues.append((ISSUE_NO_ID, id_column))
    return df.sparkSession.createDataFrame(issues, _ISSUE_SCHEMA)


def validate_schema(spark: SparkSession, base_dir: str, expected_rows: int | None = None) -> DataFrame:
    """Schema and row-count issues of the stored subscriber table."""
    stored = read_subscribers(spark, base_dir, declared=False)
    return schema_issues(stored, expected_rows=expected_rows)


VALIDATE_SCHEMA_SQL = """
WITH present AS (SELECT column_name AS name FROM (DESCRIBE subscribers)),
expected AS (SELECT unnest(['customerID','gender','SeniorCitizen','Partner','Dependents','tenure',
  'PhoneService','MultipleLines','InternetService','OnlineSecurity','OnlineBackup','DeviceProtection',
  'TechSupport','StreamingTV','StreamingMovies','Contract','PaperlessBilling','PaymentMethod',
  'MonthlyCharges','TotalCharges','Churn']) AS name)
SELECT 'missing_column' AS issue, name AS detail FROM expected WHERE name NOT IN (SELECT name FROM present)
UNION ALL SELECT 'extra_column', name FROM present WHERE name NOT IN (SELECT name FROM expected)
UNION ALL SELECT 'no_target', 'Churn' WHERE 'Churn' NOT IN (SELECT name FROM present)
UNION ALL SELECT 'no_id', 'customerID' WHERE 'customerID' NOT IN (SELECT name FROM present)"""


def cleaning_comparison(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row comparing a raw subscriber table with its cleaned form.

    Null and NaN are missing, texts never are. Each table is read once, by an
    aggregate that adds up in every task.
    """
    def missing(df: DataFrame) -> F.Column:
        each = [(F.col(c).isNull() | F.isnan(c)) if t in ("double", "float") else F.col(c).isNull() for c, t in df.dtypes]
        return F.coalesce(F.sum(sum((x.cast("long") for x in each[1:]), each[0].cast("long"))), F.lit(0).cast("long"))

    names = lambda found: F.array(*map(F.lit, sorted(found))).cast("array<string>")
    types = F.create_map(*[F.lit(x) for pair in clean.dtypes for x in pair])
    before = raw.agg(F.count(F.lit(1)).alias("raw_rows"), missing(raw).alias("missing_before"))
    after = clean.agg(F.count(F.lit(1)).alias("clean_rows"), missing(clean).alias("missing_after"),
                      F.count_if(F.col("Churn") == 1).alias("churners"), F.count_if(F.col("Churn") == 0).alias("stayers"))
    return before.crossJoin(after).select(  # one row each
        "raw_rows", F.lit(len(raw.columns)).alias("raw_cols"), "clean_rows", F.lit(len(clean.columns)).alias("clean_cols"),
        names(set(raw.columns) - set(clean.columns)).alias("columns_removed"),
        names(set(clean.columns) - set(raw.columns)).alias("columns_added"), "missing_before", "missing_after",
        types.alias("types_after"), "churners", "stayers",
        F.try_divide(F.col("churners"), F.col("clean_rows")).alias("churn_rate"))


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What cleaning changed in the stored subscriber table: sizes, columns, missing values, types, labels."""
    return cleaning_comparison(read_subscribers(spark, base_dir, declared=False), clean_subscribers(spark, base_dir))


def profile_table(df: DataFrame, target: str = "Churn") -> DataFrame:
    """Per column: type, row and column counts, NULL count; label counts and churn rate.

    All counts come from one aggregate pass; the wide result is unpivoted to a
    row per column. NaN and blank strings are values, not NULLs.
    """
    spark = df.sparkSession
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(names)]
    has_target = target in names
    if has_target:
        t = F.col(target).cast("string")
        aggs += [F.count_if(t.eqNullSafe("Yes")).alias("_yes"), F.count_if(t.eqNullSafe("No")).alias("_no"),
                 F.count(t).alias("_labelled")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"{i}, `_null_{i}`" for i in range(len(names)))
    long = wide.selectExpr("_rows", *(["_yes", "_no", "_labelled"] if has_target else []),
                           f"stack({len(names)}, {stack}) as (_ord, n_null)")
    meta = spark.createDataFrame(
        [(i, n, f.dataType.simpleString()) for i, (n, f) in enumerate(zip(names, df.schema.fields))],
        "_ord int, column string, type string")
    out = long.join(F.broadcast(meta), "_ord")
    yes = F.col("_yes") if has_target else F.lit(None).cast("long")
    no = F.col("_no") if has_target else F.lit(None).cast("long")
    rate = (F.when(F.col("_labelled") > 0, F.col("_yes") / F.col("_labelled"))
            if has_target else F.lit(None).cast("double"))
    return out.select("column", "type", F.col("_rows").alias("n_rows"),
                      F.lit(len(names)).cast("int").alias("n_cols"),
                      F.col("n_null").cast("long").alias("n_null"),
                      yes.alias("n_yes"), no.alias("n_no"), rate.alias("churn_rate"))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_table(read_subscribers(spark, base_dir, declared=False))


TABLE_PROFILE_SQL = """
WITH nulls AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM subscribers)
               ON COLUMNS(*) INTO NAME "column" VALUE n_null),
types AS (SELECT column_name AS "column",
            CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
              WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS type
          FROM (DESCRIBE subscribers)),
t AS (SELECT count(*) AS n_rows, count(*) FILTER (WHERE Churn = 'Yes') AS n_yes,
             count(*) FILTER (WHERE Churn = 'No') AS n_no, count(Churn) AS labelled FROM subscribers)
SELECT types."column", types.type, t.n_rows, (SELECT count(*) FROM types)::INT AS n_cols,
       nulls.n_null::BIGINT AS n_null, t.n_yes, t.n_no,
       CASE WHEN t.labelled > 0 THEN t.n_yes / t.labelled END AS churn_rate
FROM types JOIN nulls ON types."column" = nulls."column", t"""


# ---------------------------------------------------------------- portfolio views

def current_subscribers_frame(spark: SparkSession, base_dir: str, columns=tuple(RAW_COLUMNS) + ("extracted_at",),
                              count_name: str | None = None) -> DataFrame:
    return current_rows(read_subscribers(spark, base_dir), list(columns), count_name=count_name)


def portfolio_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer count, churners and churn rate of the current subscriber base."""
    cur = current_subscribers_frame(spark, base_dir, ["extracted_at", "Churn"])
    agg = cur.agg(F.count(F.lit(1)).alias("customers"), F.sum(churn_flag("Churn")).cast("long").alias("churners"))
    return agg.select("customers", F.coalesce("churners", F.lit(0)).alias("churners"),
                      F.try_divide(100.0 * F.col("churners"), F.col("customers")).alias("churn_rate_pct"))


PORTFOLIO_KPIS_SQL = "WITH " + CURRENT_SUBSCRIBERS_CTE + """
SELECT count(*) AS customers, count(*) FILTER (WHERE Churn = 'Yes') AS churners,
       100.0 * count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate_pct
FROM current_subscribers"""

# Dimensions reported by the churn breakdown.
CHURN_DIMENSIONS = ["Contract", "TechSupport", "InternetService", "PaymentMethod"]


def churn_by_dimension(spark: SparkSession, base_dir: str, dimensions=tuple(CHURN_DIMENSIONS)) -> DataFrame:
    """Count and churn rate per value of each dimension, in one scan.

    Each current row is stacked once per dimension and the grouping is
    partially aggregated before the shuffle, so the shuffle carries at most
    one row per (mapper, dimension, value).
    """
    dims = list(dimensions)
    cur = current_subscribers_frame(spark, base_dir, ["extracted_at", "Churn", *dims])
    pairs = ", ".join(f"'{d}', `{d}`" for d in dims)
    long = cur.select(churn_flag("Churn").alias("_y"),
                      F.expr(f"stack({len(dims)}, {pairs}) as (dimension, value)"))
    agg = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("customers"),
                                                 F.sum("_y").cast("long").alias("churners"))
    return agg.select("dimension", "value", "customers", "churners",
                      (100.0 * F.col("churners") / F.col("customers")).alias("churn_rate_pct"))


CHURN_BY_DIMENSION_SQL = "WITH " + CURRENT_SUBSCRIBERS_CTE + """,
long AS (SELECT 'Contract' AS dimension, Contract AS value, Churn FROM current_subscribers
  UNION ALL SELECT 'TechSupport', TechSupport, Churn FROM current_subscribers
  UNION ALL SELECT 'InternetService', InternetService, Churn FROM current_subscribers
  UNION ALL SELECT 'PaymentMethod', PaymentMethod, Churn FROM current_subscribers)
SELECT dimension, value, count(*) AS customers, count(*) FILTER (WHERE Churn = 'Yes') AS churners,
       100.0 * count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate_pct
FROM long GROUP BY dimension, value"""

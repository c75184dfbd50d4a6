"""Jobs preparing model data: split, split report and round trip, encoding, scaling, weights, resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.models import prepare
from churnlab.models.workspace import workspace
from churnlab.plans.sqlparts import CURRENT_SUBSCRIBERS_CTE
from churnlab.session import input_tag, work_path


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, val or test for every current subscriber, exact stratified sizes, seed 42."""
    return workspace(spark, base_dir).featured.select("customer_key", "label", "split")


def split_summary(split: DataFrame, good_variance: float = 0.5) -> DataFrame:
    """Per split: size, share, churners and churn rate; population variance of the rates and a verdict."""
    g = split.groupBy("split").agg(F.count(F.lit(1)).alias("size"),
                                   F.sum(F.col("label").cast("long")).alias("churners"))
    from pyspark.sql import Window
    w = Window.partitionBy()
    rate = 100.0 * F.col("churners") / F.col("size")
    out = g.select("split", "size", (100.0 * F.col("size") / F.sum("size").over(w)).alias("percent"),
                   "churners", (F.col("size") - F.col("churners")).alias("non_churners"), rate.alias("churn_rate_pct"))
    var = F.var_pop("churn_rate_pct").over(w)
    return out.withColumn("rate_variance", var).withColumn(
        "verdict", F.when(F.col("rate_variance") < good_variance, "Good").otherwise("Check stratification"))


def split_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_summary(stratified_split(spark, base_dir))


ROUNDTRIP_COLUMNS = ["customer_key", "split", "label", "tenure", "MonthlyCharges", "TotalCharges"]


def write_splits(featured_split: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write all rows to one folder, one partition per split, replacing earlier output; no index column.

    ``fmt`` is ``parquet`` or ``csv`` (with a header line).
    """
    writer = featured_split.write.mode("overwrite").partitionBy("split")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported split format {fmt!r}")


def read_split(spark: SparkSession, path: str, split: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read one split back; the partition filter prunes the other folders.

    CSV needs the written ``schema`` (without ``split``) to restore the types.
    """
    if fmt == "csv":
        reader = spark.read.option("header", True)
        if schema is not None:
            from pyspark.sql import types as T
            reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField("split", T.StringType())]))
        df = reader.csv(path)
    else:
        df = spark.read.parquet(path)
    return df.filter(F.col("split") == split)


def split_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = workspace(spark, base_dir)
    path = work_path(spark, "split_tables", input_tag(base_dir))
    write_splits(ws.featured.select(*ROUNDTRIP_COLUMNS), path)
    parts = [read_split(spark, path, s).select(*ROUNDTRIP_COLUMNS) for s in prepare.SPLITS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of the sixteen categorical columns in code-point order over all splits."""
    return prepare.category_table(workspace(spark, base_dir).featured)


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population deviation of the sixteen numeric columns over train rows."""
    ws = workspace(spark, base_dir)
    return prepare.scaler_table(ws.featured.filter(F.col("split") == "train"))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label and the 32 encoded and scaled features per customer key and split."""
    return workspace(spark, base_dir).matrix.select("customer_key", "split", "label", "features")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.class_weight_table(workspace(spark, base_dir).split("train"))


def random_undersample(spark: SparkSession, base_dir: str) -> DataFrame:
    train = workspace(spark, base_dir).split("train").select("customer_key", F.col("label").cast("int").alias("label"))
    return prepare.undersample(train).select("customer_key", "label")


_TENURE_GROUP_SQL = ("CASE WHEN tenure IS NULL OR tenure < 0 THEN NULL WHEN tenure <= 12 THEN '0-12' "
                     "WHEN tenure <= 24 THEN '13-24' WHEN tenure <= 48 THEN '25-48' "
                     "WHEN tenure <= 72 THEN '49-72' ELSE '72+' END")

LABEL_ENCODE_SQL = "WITH " + CURRENT_SUBSCRIBERS_CTE + ",\nlong AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", coalesce({_TENURE_GROUP_SQL if c == 'tenure_group' else c}, 'nan') AS value "
    f"FROM current_subscribers" for c in prepare.CATEGORICAL) + """),
counts AS (SELECT "column", value, count(*) AS n FROM long GROUP BY ALL)
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY value) - 1)::INT AS code, n
FROM counts"""


# The seeded split in SQL: ranks by the first 8 hex digits of md5('42:' || key) within each
# label, sizes 70/15/15 with floors, label quotas shared by largest remainder (ties to label 0).
_SPLIT_CTE = CURRENT_SUBSCRIBERS_CTE + """,
lab AS (SELECT customer_key, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label,
               ('0x' || substr(md5('42:' || customer_key), 1, 8))::BIGINT AS h FROM current_subscribers),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY h, customer_key) AS rk FROM lab),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0
        FROM lab),
s1 AS (SELECT *, floor(0.7 * n)::BIGINT AS ntr FROM tot),
s2 AS (SELECT *, (ntr * n1)::DOUBLE / n AS e1, (ntr * n0)::DOUBLE / n AS e0 FROM s1),
s3 AS (SELECT *, floor(e1)::BIGINT AS f1, floor(e0)::BIGINT AS f0 FROM s2),
s4 AS (SELECT *, CASE WHEN ntr - f1 - f0 > 0 AND (e1 - f1) > (e0 - f0) THEN f1 + 1 ELSE f1 END AS tr1,
              CASE WHEN ntr - f1 - f0 > 0 AND NOT ((e1 - f1) > (e0 - f0)) THEN f0 + 1 ELSE f0 END AS tr0 FROM s3),
s5 AS (SELECT *, n - ntr AS rest, n1 - tr1 AS r1, n0 - tr0 AS r0, floor(0.5 * (n - ntr))::BIGINT AS nva FROM s4),
s6 AS (SELECT *, (nva * r1)::DOUBLE / rest AS v1e, (nva * r0)::DOUBLE / rest AS v0e FROM s5),
s7 AS (SELECT *, floor(v1e)::BIGINT AS g1, floor(v0e)::BIGINT AS g0 FROM s6),
q AS (SELECT tr1, tr0,
        CASE WHEN nva - g1 - g0 > 0 AND (v1e - g1) > (v0e - g0) THEN g1 + 1 ELSE g1 END AS va1,
        CASE WHEN nva - g1 - g0 > 0 AND NOT ((v1e - g1) > (v0e - g0)) THEN g0 + 1 ELSE g0 END AS va0 FROM s7),
splits AS (SELECT r.customer_key, r.label,
             CASE WHEN r.rk <= CASE WHEN r.label = 1 THEN q.tr1 ELSE q.tr0 END THEN 'train'
                  WHEN r.rk <= CASE WHEN r.label = 1 THEN q.tr1 + q.va1 ELSE q.tr0 + q.va0 END THEN 'val'
                  ELSE 'test' END AS split
           FROM ranked r, q)"""

STRATIFIED_SPLIT_SQL = "WITH " + _SPLIT_CTE + "\nSELECT customer_key, label, split FROM splits"

SPLIT_REPORT_SQL = "WITH " + _SPLIT_CTE + """,
g AS (SELECT split, count(*) AS size, sum(label)::BIGINT AS churners FROM splits GROUP BY split),
r AS (SELECT split, size, 100.0 * size / sum(size) OVER () AS percent, churners, size - churners AS non_churners,
             100.0 * churners / size AS churn_rate_pct FROM g)
SELECT *, var_pop(churn_rate_pct) OVER () AS rate_variance,
       CASE WHEN var_pop(churn_rate_pct) OVER () < 0.5 THEN 'Good' ELSE 'Check stratification' END AS verdict
FROM r"""

CLASS_WEIGHTS_SQL = "WITH " + _SPLIT_CTE + """,
c AS (SELECT label, count(*) AS count FROM splits WHERE split = 'train' GROUP BY label)
SELECT label, count, sum(count) OVER () / (2.0 * count) AS balanced_weight,
       CASE WHEN sum(count) FILTER (WHERE label = 1) OVER () > 0
            THEN (sum(count) FILTER (WHERE label = 0) OVER ())::DOUBLE / sum(count) FILTER (WHERE label = 1) OVER ()
       END AS pos_weight
FROM c"""

RANDOM_UNDERSAMPLE_SQL = "WITH " + _SPLIT_CTE + """,
tr AS (SELECT s.customer_key, s.label, l.h FROM splits s JOIN lab l USING (customer_key) WHERE s.split = 'train'),
c AS (SELECT label, count(*) AS cnt FROM tr GROUP BY label),
m AS (SELECT label AS min_label, cnt AS n_min FROM c ORDER BY cnt, label LIMIT 1),
rk AS (SELECT tr.*, row_number() OVER (PARTITION BY label ORDER BY h, customer_key) AS r FROM tr)
SELECT customer_key, label FROM rk, m WHERE label = min_label OR r <= n_min"""


def _standardize_sql() -> str:
    from churnlab.plans.subscribers import CLEAN_SUBSCRIBERS_SQL, ENGINEER_FEATURES_SQL
    clean_current = (CLEAN_SUBSCRIBERS_SQL.replace("SELECT customerID,", "SELECT customer_key, customerID,")
                     .replace("FROM subscribers", "FROM current_subscribers"))
    feats = (ENGINEER_FEATURES_SQL.replace(CLEAN_SUBSCRIBERS_SQL, clean_current)
             .replace("SELECT customerID, extracted_at,\n  CASE WHEN tenure",
                      "SELECT customer_key, SeniorCitizen, tenure, MonthlyCharges, TotalCharges,\n  CASE WHEN tenure"))
    parts = "\nUNION ALL ".join(
        f"SELECT '{c}' AS \"column\", avg({c}::DOUBLE) AS mean, stddev_pop({c}::DOUBLE) AS sd, count({c}) AS n_train "
        f"FROM tr" for c in prepare.NUMERIC)
    return ("WITH " + _SPLIT_CTE + ",\nfeat AS (" + feats + "),\n"
            "tr AS (SELECT feat.* FROM feat JOIN splits USING (customer_key) WHERE splits.split = 'train'),\n"
            "st AS (" + parts + ")\n"
            "SELECT \"column\", mean, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS std, n_train FROM st")


STANDARDIZE_SQL = _standardize_sql()


def _featured_current_sql(columns) -> str:
    from churnlab.plans.subscribers import CLEAN_SUBSCRIBERS_SQL, ENGINEER_FEATURES_SQL
    clean_current = (CLEAN_SUBSCRIBERS_SQL.replace("SELECT customerID,", "SELECT customer_key, customerID,")
                     .replace("FROM subscribers", "FROM current_subscribers"))
    return (ENGINEER_FEATURES_SQL.replace(CLEAN_SUBSCRIBERS_SQL, clean_current)
            .replace("SELECT customerID, extracted_at,\n  CASE WHEN tenure",
                     "SELECT customer_key, " + ", ".join(columns) + ",\n  CASE WHEN tenure"))


SPLIT_ROUNDTRIP_SQL = ("WITH " + _SPLIT_CTE + ",\nfeat AS (" + _featured_current_sql(["tenure", "MonthlyCharges",
                                                                                       "TotalCharges"]) + ")\n"
                       "SELECT customer_key, split, label, tenure, MonthlyCharges, TotalCharges "
                       "FROM feat JOIN splits USING (customer_key)")


def _assemble_sql() -> str:
    raw = [c for c in prepare.FEATURE_ORDER if c not in prepare.ENGINEERED_FEATURES]
    order = {c: i for i, c in enumerate(prepare.FEATURE_ORDER)}
    cats = "\nUNION ALL ".join(
        f"SELECT customer_key, '{c}' AS col, {order[c]} AS ord, coalesce({c}::VARCHAR, 'nan') AS v FROM feat"
        for c in prepare.CATEGORICAL)
    nums = "\nUNION ALL ".join(
        f"SELECT customer_key, '{c}' AS col, {order[c]} AS ord, {c}::DOUBLE AS x FROM feat" for c in prepare.NUMERIC)
    return ("WITH " + _SPLIT_CTE + ",\nfeat AS (" + _featured_current_sql(raw) + "),\n"
            "cat AS (" + cats + "),\n"
            "codes AS (SELECT col, v, row_number() OVER (PARTITION BY col ORDER BY v) - 1 AS code\n"
            "          FROM (SELECT DISTINCT col, v FROM cat)),\n"
            "num AS (" + nums + "),\n"
            "tr AS (SELECT num.* FROM num JOIN splits USING (customer_key) WHERE splits.split = 'train'),\n"
            "stats AS (SELECT col, avg(x) AS mean, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS sd\n"
            "          FROM tr GROUP BY col),\n"
            "long AS (SELECT customer_key, ord, code::DOUBLE AS val FROM cat JOIN codes USING (col, v)\n"
            "         UNION ALL SELECT customer_key, ord, (x - mean) / sd FROM num JOIN stats USING (col))\n"
            "SELECT s.customer_key, s.split, s.label::DOUBLE AS label, list(val ORDER BY ord) AS features\n"
            "FROM long JOIN splits s USING (customer_key) GROUP BY s.customer_key, s.split, s.label")


ASSEMBLE_FEATURES_SQL = _assemble_sql()

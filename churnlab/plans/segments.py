"""Risk segments: assignment, profiles, campaign value per segment and budget allocation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.functions.bands import Costs, band_of, bands_frame, load_bands, load_costs
from churnlab.operators.medians import exact_medians
from churnlab.operators.scored import latest_score_per_run_customer, read_scores, scored_rows
from churnlab.plans.sqlparts import DEFAULT_BAND_CASE, SCORED_ROWS_CTE
from churnlab.session import checkpoint_root
from churnlab.sources.tables import RAW_COLUMNS

PROFILE_COLUMNS = ["tenure", "MonthlyCharges", "TotalCharges"]
NUMBER_COLUMNS = ["SeniorCitizen", *PROFILE_COLUMNS]
PROFILED = [c for c in RAW_COLUMNS if c not in ("customerID", "Churn", "extracted_at")]


def _band_sql(band_set: str = "default") -> str:
    return f"""
bands AS (SELECT * FROM risk_bands WHERE band_set = '{band_set}'),
seg AS (SELECT x.*, (SELECT b.segment FROM bands b
          WHERE (x.p >= b.lower_bound AND x.p < b.upper_bound) OR (x.p = 1.0 AND b.upper_bound = 1.0)
          ORDER BY b.definition_order DESC LIMIT 1) AS segment FROM scored x)"""


def assign_segments(df: DataFrame, bands, p: str = "p") -> DataFrame:
    """Add segment, priority and action of each row's band (NULL outside every band)."""
    b = band_of(F.col(p), bands)
    return df.withColumns({"segment": b["segment"], "priority": b["priority"], "action": b["action"]})


def risk_segments(spark: SparkSession, base_dir: str, band_set: str = "default") -> DataFrame:
    """Segment, priority and action of every score event (kept once per score_id)."""
    bands = load_bands(spark, base_dir, band_set)
    scores = read_scores(spark, base_dir).dropDuplicates(["score_id"])
    out = assign_segments(scores.select("score_id", "run_id", F.col("churn_probability").alias("p")), bands)
    return out.select("score_id", "run_id", "p", "segment", "priority", "action")


RISK_SEGMENTS_SQL = """
WITH bands AS (SELECT * FROM risk_bands WHERE band_set = 'default'),
s AS (SELECT DISTINCT ON (score_id) score_id, run_id, churn_probability AS p FROM score_log),
m AS (SELECT s.*, (SELECT b.definition_order FROM bands b
        WHERE NOT isnan(s.p) AND s.p BETWEEN 0 AND 1
          AND ((s.p >= b.lower_bound AND s.p < b.upper_bound) OR (s.p = 1.0 AND b.upper_bound = 1.0))
        ORDER BY b.definition_order DESC LIMIT 1) AS d FROM s)
SELECT m.score_id, m.run_id, m.p, b.segment, b.priority, b.action
FROM m LEFT JOIN bands b ON b.definition_order = m.d"""


def _segmented(spark, base_dir, band_set="default", cols=()):
    bands = load_bands(spark, base_dir, band_set)
    return assign_segments(scored_rows(spark, base_dir, list(cols)), bands), bands


def _approximate_profiles(seg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (run, segment): size and medians by a quantile sketch of bounded size."""
    med = lambda c: F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy)
    return seg.groupBy("run_id", "segment").agg(
        F.count(F.lit(1)).alias("count"), med("tenure").alias("median_tenure"), med("MonthlyCharges").alias("median_monthly"),
        med("TotalCharges").alias("median_total"))


def count_values(seg: DataFrame, numbers: Sequence[str], texts: Sequence[str] = ()) -> DataFrame:
    """How often each value of the chosen columns occurs per (run, segment), stored.

    One row per ``feature`` and value, in ``value`` for ``numbers`` and in ``text`` for ``texts``; nulls are left out.
    The rows are read once, however many columns are counted.
    """
    none = F.lit(None)
    items = ([F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), none.cast("string").alias("text")) for c in numbers]
             + [F.struct(F.lit(c).alias("feature"), none.cast("double").alias("value"), F.col(c).alias("text")) for c in texts])
    checkpoint_root(seg.sparkSession)
    return (seg.select("run_id", "segment", F.inline(F.array(*items))).filter("value is not null or text is not null")
            .groupBy("run_id", "segment", "feature", "value", "text").agg(F.count("*").alias("n")).checkpoint())


def describe_numbers(counts: DataFrame) -> DataFrame:
    """Size, mean, extremes and exact median of every number column that :func:`count_values` counted."""
    keys = ["run_id", "segment", "feature"]
    numbers = counts.filter("value is not null")
    stats = numbers.groupBy(*keys).agg(F.sum("n").alias("n"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
                                       F.min("value").alias("min"), F.max("value").alias("max"))
    # Rows without a segment keep their place by a key that is never null.
    keyed = numbers.withColumn("in_segment", F.coalesce("segment", F.lit(""))).select("run_id", "in_segment", "feature", "value", "n")
    medians = exact_medians(keyed, ["run_id", "in_segment", "feature"]).withColumnsRenamed({"run_id": "m_run", "feature": "m_feature"})
    return (stats.join(medians, (F.col("run_id") == F.col("m_run")) & (F.coalesce("segment", F.lit("")) == F.col("in_segment"))
                       & (F.col("feature") == F.col("m_feature"))).select(*keys, "n", "mean", "min", "max", "median"))


def segment_profiles(spark: SparkSession, base_dir: str, band_set: str = "default") -> DataFrame:
    """Per (run, segment): size, share of the run, score statistics, means and exact medians."""
    seg, _ = _segmented(spark, base_dir, band_set, PROFILE_COLUMNS)
    numbers = describe_numbers(count_values(seg, ["p", *PROFILE_COLUMNS]))
    of = lambda feature, what: F.max(F.when(F.col("feature") == feature, F.col(what)))
    wide = numbers.groupBy("run_id", "segment").agg(
        of("p", "n").alias("count"), of("p", "mean").alias("mean_p"), of("p", "min").alias("min_p"), of("p", "max").alias("max_p"),
        *[of(c, what).alias(f"{what}_{name}") for c, name in zip(PROFILE_COLUMNS, ("tenure", "monthly", "total")) for what in ("mean", "median")])
    # Segments per run are few: this window sees a handful of rows per run.
    share = 100.0 * F.col("count") / F.sum("count").over(Window.partitionBy("run_id"))
    return wide.withColumn("percent", share).select(
        "run_id", "segment", "count", "percent", "mean_p", "min_p", "max_p", "mean_tenure", "median_tenure",
        "mean_monthly", "median_monthly", "mean_total", "median_total")


def segment_feature_profiles(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None, band_set: str = "default") -> DataFrame:
    """Each (run, segment) over chosen subscriber columns: mean and median of numbers, share of each value of texts.

    ``columns`` defaults to all but the customer, the label and the extract time; an unknown name raises ``ValueError``.
    """
    chosen = list(PROFILED if columns is None else columns)
    if unknown := [c for c in chosen if c not in PROFILED]:
        raise ValueError(f"unknown columns: {unknown}")
    seg, _ = _segmented(spark, base_dir, band_set, chosen)
    numeric = [c for c in chosen if c in NUMBER_COLUMNS]
    counts = count_values(seg, numeric, [c for c in chosen if c not in NUMBER_COLUMNS])
    keys, none = ["run_id", "segment", "feature"], F.lit(None)
    numbers = describe_numbers(counts).select(*keys, none.cast("string").alias("value"), "n", none.cast("double").alias("share"), "mean", "median")
    texts = counts.filter("text is not null")
    totals = texts.groupBy(*keys).agg(F.sum("n").alias("total")).withColumnsRenamed({k: f"t_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"t_{k}")) for k in keys]
    shares = texts.join(totals, same[0] & same[1] & same[2]).select(
        *keys, F.col("text").alias("value"), "n", (F.col("n") / F.col("total")).alias("share"), none.cast("double").alias("mean"), none.cast("double").alias("median"))
    return numbers.unionByName(shares)


SEGMENT_FEATURE_PROFILES_SQL = "WITH " + SCORED_ROWS_CTE + "," + _band_sql() + """,
wide AS (SELECT seg.run_id, seg.segment, seg.tenure::DOUBLE AS tenure, seg.MonthlyCharges, seg.TotalCharges, c.SeniorCitizen::DOUBLE AS SeniorCitizen,
                c.* EXCLUDE (customer_key, customerID, Churn, extracted_at, tenure, MonthlyCharges, TotalCharges, SeniorCitizen)
         FROM seg JOIN current_subscribers c USING (customer_key)),
num AS (UNPIVOT (SELECT run_id, segment, tenure, MonthlyCharges, TotalCharges, SeniorCitizen FROM wide)
        ON tenure, MonthlyCharges, TotalCharges, SeniorCitizen INTO NAME feature VALUE v),
txt AS (UNPIVOT (SELECT * EXCLUDE (tenure, MonthlyCharges, TotalCharges, SeniorCitizen) FROM wide)
        ON * EXCLUDE (run_id, segment) INTO NAME feature VALUE v)
SELECT run_id, segment, feature, NULL AS value, count(*) AS n, NULL AS share, avg(v) AS mean, quantile_cont(v, 0.5) AS median FROM num GROUP BY ALL
UNION ALL
SELECT run_id, segment, feature, v, count(*), count(*) / sum(count(*)) OVER (PARTITION BY run_id, segment, feature), NULL, NULL
FROM txt GROUP BY run_id, segment, feature, v"""


SEGMENT_PROFILES_SQL = "WITH " + SCORED_ROWS_CTE + "," + _band_sql() + """
SELECT run_id, segment, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS percent,
  avg(p) AS mean_p, min(p) AS min_p, max(p) AS max_p,
  avg(tenure) AS mean_tenure, quantile_cont(tenure, 0.5) AS median_tenure,
  avg(MonthlyCharges) AS mean_monthly, quantile_cont(MonthlyCharges, 0.5) AS median_monthly,
  avg(TotalCharges) AS mean_total, quantile_cont(TotalCharges, 0.5) AS median_total
FROM seg GROUP BY run_id, segment"""


def approx_segment_profiles(spark: SparkSession, base_dir: str, band_set: str = "default") -> DataFrame:
    """Segment profiles with sketch medians (bounded memory per group) for very large tables."""
    seg, _ = _segmented(spark, base_dir, band_set, PROFILE_COLUMNS)
    return _approximate_profiles(seg)


def segment_category_mix(spark: SparkSession, base_dir: str, column: str = "Contract",
                         band_set: str = "default") -> DataFrame:
    """Share of each value of ``column`` within each (run, segment), NULLs excluded."""
    seg, _ = _segmented(spark, base_dir, band_set, [column])
    counts = (seg.filter(F.col(column).isNotNull()).groupBy("run_id", "segment", column)
              .agg(F.count(F.lit(1)).alias("count")))
    share = F.col("count") / F.sum("count").over(Window.partitionBy("run_id", "segment"))
    return counts.withColumn("share", share)


SEGMENT_CATEGORY_MIX_SQL = "WITH " + SCORED_ROWS_CTE + "," + _band_sql() + """
SELECT run_id, segment, Contract, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, segment) AS share
FROM seg WHERE Contract IS NOT NULL GROUP BY run_id, segment, Contract"""


def segment_summary(spark: SparkSession, base_dir: str, band_set: str = "default") -> DataFrame:
    """Every band of the set for every run, zero-filled, with priority and action."""
    seg, bands = _segmented(spark, base_dir, band_set, [])
    prof = seg.groupBy("run_id", "segment").agg(F.count(F.lit(1)).alias("count"), F.avg("p").alias("mean_p"))
    runs = prof.select("run_id").distinct()
    grid = runs.crossJoin(F.broadcast(bands_frame(spark, bands)))
    out = grid.join(prof, ["run_id", "segment"], "left")
    total = F.sum(F.coalesce(F.col("count"), F.lit(0))).over(Window.partitionBy("run_id"))
    return out.select("run_id", "segment", F.coalesce("count", F.lit(0)).alias("count"),
                      F.coalesce(100.0 * F.col("count") / total, F.lit(0.0)).alias("percent"),
                      "mean_p", "priority", "action")


SEGMENT_SUMMARY_SQL = "WITH " + SCORED_ROWS_CTE + "," + _band_sql() + """,
prof AS (SELECT run_id, segment, count(*) AS cnt, avg(p) AS mean_p FROM seg GROUP BY ALL),
g AS (SELECT r.run_id, b.* FROM (SELECT DISTINCT run_id FROM scored) r CROSS JOIN bands b)
SELECT g.run_id, g.segment, coalesce(prof.cnt, 0) AS count,
  coalesce(100.0 * prof.cnt / sum(coalesce(prof.cnt, 0)) OVER (PARTITION BY g.run_id), 0) AS percent,
  prof.mean_p, g.priority, g.action
FROM g LEFT JOIN prof ON prof.run_id = g.run_id AND prof.segment = g.segment"""


def top_risk_customers(spark: SparkSession, base_dir: str, n: int = 100, band_set: str = "default") -> DataFrame:
    """The ``n`` highest-risk customers per run (latest score each), ranked, with segment.

    The rank filter lets Spark keep only the top ``n`` of each run on every
    mapper before the shuffle, so a run's full customer list never meets one task.
    """
    bands = load_bands(spark, base_dir, band_set)
    latest = latest_score_per_run_customer(scored_rows(spark, base_dir))
    w = Window.partitionBy("run_id").orderBy(F.desc("p"), F.asc("customer_key"))
    top = latest.withColumn("risk_rank", F.row_number().over(w)).filter(F.col("risk_rank") <= n)
    return top.select("run_id", "risk_rank", "customer_key", "p",
                      band_of(F.col("p"), bands)["segment"].alias("segment"))


TOP_RISK_CUSTOMERS_SQL = "WITH " + SCORED_ROWS_CTE + """,
lat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, customer_key
          ORDER BY scored_at DESC, score_id DESC) AS rn FROM scored) WHERE rn = 1),
r AS (SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY p DESC, customer_key) AS risk_rank,
             customer_key, p FROM lat)
SELECT run_id, risk_rank::INT AS risk_rank, customer_key, p, """ + DEFAULT_BAND_CASE + """ AS segment
FROM r WHERE risk_rank <= 100"""


def segment_value(seg: DataFrame, costs: Costs, groups=("run_id",)) -> DataFrame:
    """Expected churners, retained customers, campaign cost and savings per (run, segment).

    The expected count floors the exact sum of scores (summed as decimals), so
    float summation order cannot move it by one.
    """
    g = seg.groupBy(*groups, "segment").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col("p").cast("decimal(20,17)")).alias("_sum_p"))
    C, R, s = (F.lit(v).cast("double") for v in (costs.cost_of_churn, costs.cost_of_retention,
                                                  costs.retention_success_rate))
    expected = F.floor(F.col("_sum_p")).cast("long")
    out = g.withColumn("expected", expected).withColumn("retained", F.floor(F.col("expected") * s).cast("long"))
    investment = F.col("count") * R
    no_action = F.col("expected") * C
    with_action = investment + (F.col("expected") - F.col("retained")) * C
    savings = no_action - with_action
    return out.select(
        *groups, "segment", "count", "expected", "retained", investment.alias("investment"),
        no_action.alias("cost_no_action"), with_action.alias("cost_with_action"), savings.alias("savings"),
        F.when(investment != 0, 100.0 * savings / investment).otherwise(F.lit(0.0)).alias("roi_pct"),
        (savings > 0).alias("recommended"))


def segment_roi(spark: SparkSession, base_dir: str, scenario_id: int = 1, band_set: str = "default") -> DataFrame:
    seg, _ = _segmented(spark, base_dir, band_set, [])
    return segment_value(seg, load_costs(spark, base_dir, scenario_id))


_SEGMENT_ROI_CORE = "WITH " + SCORED_ROWS_CTE + "," + _band_sql() + """,
cost AS (SELECT * FROM cost_scenarios WHERE scenario_id = 1),
g AS (SELECT run_id, segment, count(*) AS count, floor(sum(p::DECIMAL(20,17)))::BIGINT AS expected
      FROM seg GROUP BY ALL),
v AS (SELECT g.*, floor(expected * retention_success_rate)::BIGINT AS retained,
        count * cost_of_retention AS investment, expected * cost_of_churn AS cost_no_action,
        count * cost_of_retention + (expected - floor(expected * retention_success_rate)) * cost_of_churn
          AS cost_with_action, budget
      FROM g CROSS JOIN cost),
roi AS (SELECT *, cost_no_action - cost_with_action AS savings,
          CASE WHEN investment <> 0 THEN 100.0 * (cost_no_action - cost_with_action) / investment ELSE 0 END
            AS roi_pct, cost_no_action - cost_with_action > 0 AS recommended FROM v)"""

SEGMENT_ROI_SQL = _SEGMENT_ROI_CORE + """
SELECT run_id, segment, count, expected, retained, investment, cost_no_action, cost_with_action, savings,
       roi_pct, recommended FROM roi"""


def allocate_budget(value: DataFrame, bands_df: DataFrame, budget: float | None) -> DataFrame:
    """Greedy choice of recommended segments by descending ROI within a budget.

    A segment that no longer fits is skipped and the scan goes on, so this is
    a left fold, not a running-sum filter. Each run's recommended segments (a
    handful of rows, bounded by the band count) are folded in one task.
    """
    rec = value.filter(F.col("recommended")).join(
        F.broadcast(bands_frame_columns(bands_df)), "segment", "left")
    items = F.array_sort(F.collect_list(F.struct(
        (-F.col("roi_pct")).alias("k1"), F.col("segment").alias("k2"), F.col("investment").alias("inv"),
        F.col("priority"), F.col("action"))))
    per_run = rec.groupBy("run_id").agg(items.alias("_items"))
    b = F.lit(budget).cast("double")
    init = F.struct(b.alias("left"), F.array().cast(
        "array<struct<segment:string,investment:double,remaining:double,priority:int,action:string>>").alias("picked"))

    def step(acc, x):
        fits = acc["left"].isNull() | (x["inv"] <= acc["left"])
        left = F.when(acc["left"].isNull(), acc["left"]).otherwise(acc["left"] - x["inv"])
        pick = F.struct(x["k2"].alias("segment"), x["inv"].alias("investment"), left.alias("remaining"),
                        x["priority"].alias("priority"), x["action"].alias("action"))
        return F.when(fits, F.struct(left.alias("left"), F.array_append(acc["picked"], pick).alias("picked"))
                      ).otherwise(acc)

    folded = per_run.select("run_id", F.aggregate("_items", init, step)["picked"].alias("_picked"))
    out = folded.select("run_id", F.posexplode("_picked").alias("_pos", "_c"))
    return out.select("run_id", F.col("_c.segment").alias("segment"), (F.col("_pos") + 1).cast("int").alias("choice"),
                      F.col("_c.investment").alias("investment"), F.col("_c.remaining").alias("remaining"),
                      F.coalesce(F.col("_c.priority"), F.lit(0)).alias("priority"),
                      F.coalesce(F.col("_c.action"), F.lit("Contact customer")).alias("action"))


def bands_frame_columns(bands_df: DataFrame) -> DataFrame:
    return bands_df.select("segment", "priority", "action")


def budget_allocation(spark: SparkSession, base_dir: str, scenario_id: int = 1,
                      band_set: str = "default") -> DataFrame:
    seg, bands = _segmented(spark, base_dir, band_set, [])
    costs = load_costs(spark, base_dir, scenario_id)
    return allocate_budget(segment_value(seg, costs), bands_frame(spark, bands), costs.budget)


BUDGET_ALLOCATION_SQL = "WITH RECURSIVE " + _SEGMENT_ROI_CORE[len("WITH "):] + """,
ordered AS (SELECT roi.*, b.priority, b.action,
              row_number() OVER (PARTITION BY run_id ORDER BY roi_pct DESC, segment) AS k
            FROM roi LEFT JOIN bands b USING (segment) WHERE recommended),
rec AS (
  SELECT run_id, k, segment, investment, priority, action,
         CASE WHEN budget IS NULL OR investment <= budget THEN budget - investment ELSE budget END AS left_,
         budget IS NULL OR investment <= budget AS picked
  FROM ordered WHERE k = 1
  UNION ALL
  SELECT o.run_id, o.k, o.segment, o.investment, o.priority, o.action,
         CASE WHEN r.left_ IS NULL OR o.investment <= r.left_ THEN r.left_ - o.investment ELSE r.left_ END,
         r.left_ IS NULL OR o.investment <= r.left_
  FROM rec r JOIN ordered o ON o.run_id = r.run_id AND o.k = r.k + 1)
SELECT run_id, segment, row_number() OVER (PARTITION BY run_id ORDER BY k)::INT AS choice, investment,
       left_ AS remaining, coalesce(priority, 0) AS priority, coalesce(action, 'Contact customer') AS action
FROM rec WHERE picked"""


# ---------------------------------------------------------------- customer explorer

# Default explorer filters.
DEFAULT_EXPLORER_SEGMENTS = ("At Risk", "Critical")
DEFAULT_EXPLORER_CONTRACTS = ("Month-to-month", "One year", "Two year")
SORT_COLUMNS = {"p", "tenure", "MonthlyCharges"}


def busiest_run(spark: SparkSession, base_dir: str) -> str:
    """The run with the most score events (one small grouped count)."""
    row = (read_scores(spark, base_dir).groupBy("run_id").count()
           .orderBy(F.desc("count"), F.asc("run_id")).first())
    return row["run_id"]


def explorer_rows(spark: SparkSession, base_dir: str, run_id: str | None = None,
                  segments=DEFAULT_EXPLORER_SEGMENTS, contracts=DEFAULT_EXPLORER_CONTRACTS,
                  tenure_range=(0, 72), band_set: str = "default", customer_id: str | None = None) -> DataFrame:
    """A run's latest score per customer, filtered by segment, contract and tenure range.

    ``customer_id`` (trimmed and upper-cased like every key) narrows the set to one customer.
    """
    run_id = run_id or busiest_run(spark, base_dir)
    bands = load_bands(spark, base_dir, band_set)
    scored = scored_rows(spark, base_dir, ["Contract", "tenure", "MonthlyCharges"]).filter(F.col("run_id") == run_id)
    if customer_id is not None:
        scored = scored.filter(F.col("customer_key") == customer_id.strip().upper())
    latest = latest_score_per_run_customer(scored, ["Contract", "tenure", "MonthlyCharges"])
    seg = latest.withColumn("segment", band_of(F.col("p"), bands)["segment"])
    lo, hi = tenure_range
    return seg.filter(F.col("segment").isin(list(segments)) & F.col("Contract").isin(list(contracts))
                      & F.col("tenure").between(lo, hi))


def explore_customers(spark: SparkSession, base_dir: str, run_id: str | None = None,
                      sort_by: str = "p", descending: bool = True, limit: int = 100, **filters) -> DataFrame:
    """The first ``limit`` filtered customers by the sort column, ties by key (a distributed top-k)."""
    if sort_by not in SORT_COLUMNS:
        raise ValueError(f"sort_by must be one of {sorted(SORT_COLUMNS)}")
    rows = explorer_rows(spark, base_dir, run_id, **filters)
    order = F.col(sort_by).desc() if descending else F.col(sort_by).asc()
    return (rows.orderBy(order, F.asc("customer_key")).limit(limit)
            .select("customer_key", "p", "segment", "Contract", "tenure", "MonthlyCharges"))


_EXPLORER_SQL = "WITH " + SCORED_ROWS_CTE + """,
run AS (SELECT run_id FROM score_log GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1),
lat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, customer_key
          ORDER BY scored_at DESC, score_id DESC) AS rn FROM scored WHERE run_id = (SELECT run_id FROM run))
        WHERE rn = 1),
f AS (SELECT customer_key, p, """ + DEFAULT_BAND_CASE + """ AS segment, Contract, tenure, MonthlyCharges FROM lat
      WHERE tenure BETWEEN 0 AND 72 AND Contract IN ('Month-to-month', 'One year', 'Two year')
        AND """ + DEFAULT_BAND_CASE + """ IN ('At Risk', 'Critical'))"""

EXPLORE_CUSTOMERS_SQL = _EXPLORER_SQL + "\nSELECT * FROM f ORDER BY p DESC, customer_key LIMIT 100"


def explorer_kpis(spark: SparkSession, base_dir: str, run_id: str | None = None, **filters) -> DataFrame:
    """Count, mean risk, critical and month-to-month counts of the filtered set (before any limit)."""
    rows = explorer_rows(spark, base_dir, run_id, **filters)
    return rows.agg(F.count(F.lit(1)).alias("customers"), (100.0 * F.avg("p")).alias("mean_risk_pct"),
                    F.count_if(F.col("segment") == "Critical").alias("critical"),
                    F.count_if(F.col("Contract") == "Month-to-month").alias("month_to_month"))


EXPLORER_KPIS_SQL = _EXPLORER_SQL + """
SELECT count(*) AS customers, 100.0 * avg(p) AS mean_risk_pct,
       count(*) FILTER (WHERE segment = 'Critical') AS critical,
       count(*) FILTER (WHERE Contract = 'Month-to-month') AS month_to_month FROM f"""

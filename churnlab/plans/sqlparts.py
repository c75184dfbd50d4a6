"""Shared pieces of the SQL statements that state what the jobs return, run by DuckDB in tests.

The SQL runs over the raw tables registered as views under their own names.
"""

# Current subscriber row per trimmed, upper-cased customer ID (latest extract).
CURRENT_SUBSCRIBERS_CTE = """
current_subscribers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, upper(trim(customerID)) AS customer_key,
           row_number() OVER (PARTITION BY upper(trim(customerID))
                              ORDER BY extracted_at DESC, Churn DESC NULLS LAST, tenure DESC NULLS LAST,
                                       Contract DESC NULLS LAST, customerID DESC NULLS LAST) AS rn
    FROM subscribers) WHERE rn = 1)"""

# Valid, deduplicated score events joined to the current subscriber's label.
SCORED_ROWS_CTE = CURRENT_SUBSCRIBERS_CTE + """,
scored AS (
  SELECT s.score_id, c.customer_key, s.run_id, s.scored_at, s.churn_probability AS p,
         CASE WHEN c.Churn = 'Yes' THEN 1 ELSE 0 END AS label,
         c.tenure, c.Contract,
         CASE WHEN isnan(c.MonthlyCharges) THEN NULL ELSE c.MonthlyCharges END AS MonthlyCharges,
         coalesce(CASE WHEN regexp_full_match(trim(c.TotalCharges), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(trim(c.TotalCharges) AS DOUBLE) END,
                  CASE WHEN isnan(c.MonthlyCharges) THEN NULL ELSE c.MonthlyCharges END) AS TotalCharges
  FROM (SELECT DISTINCT ON (score_id) * FROM score_log
        WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability)
          AND churn_probability BETWEEN 0 AND 1) s
  JOIN current_subscribers c ON upper(trim(s.customer_id)) = c.customer_key)"""

# Default risk band of a probability column ``p`` (latest matching band wins).
DEFAULT_BAND_CASE = """CASE WHEN p >= 0.8 THEN 'Critical' WHEN p >= 0.5 THEN 'At Risk'
     WHEN p >= 0.2 THEN 'Monitor' WHEN p >= 0 THEN 'Safe' END"""

"""Cohort retention jobs over the delivery purchase files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.operators import cohorts
from clientele.plans.common import dotted_date_sql, load, log
from clientele.runtime import new_run_dir
from clientele.sources import write_table

_FIRST_DATE = dotted_date_sql("first_purchase_date")
_PURCHASE_DATE = dotted_date_sql("purchase_date")

_COHORT_RETENTION_TEMPLATE = f"""
WITH f AS (
  SELECT user_id, product_line, {_FIRST_DATE} AS d FROM first_purchases
), p AS (
  SELECT user_id, {_PURCHASE_DATE} AS d FROM purchases
), cohort AS (
  SELECT @keys_select@ date_trunc('month', d) AS cm, count(*) AS cohort_size
  FROM f WHERE d IS NOT NULL AND @line_filter@
  GROUP BY ALL
), pairs AS (
  SELECT @keys_f@ date_trunc('month', f.d) AS cm,
         12 * (year(p.d) - year(f.d)) + month(p.d) - month(f.d) AS month_diff,
         f.user_id
  FROM f JOIN p USING (user_id)
  WHERE f.d IS NOT NULL AND p.d IS NOT NULL AND @line_filter_f@
)
SELECT @keys_out@ strftime(pairs.cm, '%m%Y') AS cohort_month,
       CAST(month_diff AS INTEGER) AS month_diff,
       CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(count(DISTINCT user_id) AS BIGINT) AS num_repurchasers,
       ((20000 * count(DISTINCT user_id) + cohort_size) // (2 * cohort_size)) / 10000.0
         AS retention_rate
FROM pairs JOIN cohort USING (@keys_using@ cm)
WHERE month_diff <> 0
GROUP BY @keys_out@ pairs.cm, month_diff, cohort_size
ORDER BY @keys_out@ pairs.cm, month_diff
"""


def _cohort_sql(line: str | None) -> str:
    if line is None:
        fill = {"keys_select": "product_line,", "keys_f": "f.product_line,",
                "keys_out": "product_line,", "keys_using": "product_line,",
                "line_filter_f": "f.product_line IS NOT NULL",
                "line_filter": "product_line IS NOT NULL"}
    else:
        fill = {"keys_select": "", "keys_f": "", "keys_out": "", "keys_using": "",
                "line_filter_f": f"f.product_line = '{line}'",
                "line_filter": f"product_line = '{line}'"}
    sql = _COHORT_RETENTION_TEMPLATE
    for key, value in fill.items():
        sql = sql.replace(f"@{key}@", value)
    return sql


RESTAURANT_RETENTION_SQL = _cohort_sql(cohorts.RESTAURANT)
RETAIL_RETENTION_SQL = _cohort_sql(cohorts.RETAIL)
ALL_LINES_RETENTION_SQL = _cohort_sql(None)

DAYS_TO_FIRST_REPURCHASE_SQL = f"""
WITH f AS (
  SELECT DISTINCT user_id, {_FIRST_DATE} AS d, product_line FROM first_purchases
), f2 AS (SELECT * FROM f WHERE d IS NOT NULL),
p AS (
  SELECT user_id, {_PURCHASE_DATE} AS d FROM purchases
), gaps AS (
  SELECT f2.user_id, f2.d, f2.product_line,
         (SELECT min(p.d) FROM p WHERE p.user_id = f2.user_id AND p.d >= f2.d) - f2.d AS gap
  FROM f2
)
SELECT strftime(date_trunc('month', d), '%m%Y') AS cohort_month, product_line,
       CAST(count(*) AS BIGINT) AS first_buyers,
       CAST(count(gap) AS BIGINT) AS returners,
       avg(gap)::DOUBLE AS avg_days
FROM gaps GROUP BY date_trunc('month', d), product_line
ORDER BY date_trunc('month', d), product_line
"""

PURCHASE_INTEGRITY_SQL = f"""
WITH ef AS (
  SELECT user_id, min({_FIRST_DATE}) AS fd FROM first_purchases GROUP BY user_id
)
SELECT 'first_bad_date' AS "check",
       CAST(count(*) FILTER (WHERE {_FIRST_DATE} IS NULL) AS BIGINT) AS "rows" FROM first_purchases
UNION ALL SELECT 'first_other_line', CAST(count(*) FILTER (
    WHERE product_line IS NULL OR product_line NOT IN ('Restaurant', 'Retail')) AS BIGINT)
  FROM first_purchases
UNION ALL SELECT 'first_repeated',
  CAST((SELECT count(*) FROM first_purchases)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM first_purchases)) AS BIGINT)
UNION ALL SELECT 'purchase_bad_date',
  CAST(count(*) FILTER (WHERE {_PURCHASE_DATE} IS NULL) AS BIGINT) FROM purchases
UNION ALL SELECT 'purchase_repeated',
  CAST((SELECT count(*) FROM purchases)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS BIGINT)
UNION ALL SELECT 'purchase_no_first', CAST(count(*) AS BIGINT) FROM purchases p
  WHERE NOT EXISTS (SELECT 1 FROM first_purchases f WHERE f.user_id = p.user_id)
UNION ALL SELECT 'purchase_before_first', CAST(count(*) AS BIGINT)
  FROM purchases p JOIN ef USING (user_id) WHERE {_PURCHASE_DATE} < ef.fd
"""

TYPED_PURCHASES_SQL = f"""
SELECT user_id, purchase_id, {_FIRST_DATE} AS purchase_date, venue_id, product_line,
       true AS is_first
FROM (SELECT DISTINCT * FROM first_purchases) WHERE {_FIRST_DATE} IS NOT NULL
UNION ALL
SELECT user_id, purchase_id, {_PURCHASE_DATE}, venue_id, product_line, false
FROM (SELECT DISTINCT * FROM purchases) WHERE {_PURCHASE_DATE} IS NOT NULL
"""


VENUE_REPURCHASE_RATES_SQL = f"""
WITH f AS (
  SELECT DISTINCT user_id, venue_id, {_FIRST_DATE} AS first_date FROM first_purchases
), p AS (
  SELECT user_id, venue_id, {_PURCHASE_DATE} AS d FROM purchases
), flags AS (
  SELECT f.venue_id, f.user_id,
         bool_or(p.d >= f.first_date) AS again,
         bool_or(p.d >= f.first_date AND p.venue_id = f.venue_id) AS again_here
  FROM f LEFT JOIN p ON p.user_id = f.user_id
  WHERE f.first_date IS NOT NULL AND f.user_id IS NOT NULL AND f.venue_id IS NOT NULL
  GROUP BY f.venue_id, f.user_id, f.first_date
)
SELECT venue_id, count(DISTINCT user_id) AS customers,
       count(DISTINCT user_id) FILTER (WHERE again) AS repurchasers,
       count(DISTINCT user_id) FILTER (WHERE again_here) AS same_venue_repurchasers,
       (count(DISTINCT user_id) FILTER (WHERE again))::DOUBLE / count(DISTINCT user_id)
         AS repurchase_rate,
       (count(DISTINCT user_id) FILTER (WHERE again_here))::DOUBLE / count(DISTINCT user_id)
         AS same_venue_rate
FROM flags GROUP BY venue_id
"""

REPURCHASE_SURVIVAL_SQL = f"""
WITH f AS (
  SELECT DISTINCT user_id, {_FIRST_DATE} AS d, product_line FROM first_purchases WHERE {_FIRST_DATE} IS NOT NULL
), p AS (SELECT user_id, {_PURCHASE_DATE} AS d FROM purchases),
ending AS (SELECT max(d) AS last FROM (SELECT d FROM f UNION ALL SELECT d FROM p)),
watched AS (
  SELECT f.product_line, min(p.d) - f.d AS gap, coalesce(min(p.d), any_value(last)) - f.d AS day
  FROM f CROSS JOIN ending LEFT JOIN p ON p.user_id = f.user_id AND p.d >= f.d GROUP BY f.user_id, f.d, f.product_line
), days AS (
  SELECT product_line, gap AS day, count(*) AS returned,
         (SELECT count(*) FROM watched o WHERE o.product_line = w.product_line AND o.day >= w.gap) AS at_risk
  FROM watched w WHERE gap IS NOT NULL GROUP BY product_line, gap
)
SELECT product_line, CAST(day AS INTEGER) AS day, at_risk, returned,
       (SELECT product(1 - o.returned / o.at_risk) FROM days o WHERE o.product_line = d.product_line AND o.day <= d.day) AS not_returned
FROM days d
"""

CUSTOMER_GROWTH_SQL = f"""
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', d)::DATE AS m
  FROM (SELECT user_id, {_FIRST_DATE} AS d FROM first_purchases UNION ALL SELECT user_id, {_PURCHASE_DATE} FROM purchases)
  WHERE d IS NOT NULL
), months AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM active
), marked AS (
  SELECT a.m, EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.m = a.m - INTERVAL 1 MONTH) AS stayed,
         EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.m < a.m) AS known
  FROM active a
), lost AS (
  SELECT (a.m + INTERVAL 1 MONTH)::DATE AS m, count(*) AS churned FROM active a
  WHERE NOT EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.m = a.m + INTERVAL 1 MONTH) GROUP BY 1
)
SELECT strftime(months.m, '%m%Y') AS month, count(marked.m) AS active, count(*) FILTER (WHERE NOT known) AS new_customers,
       count(*) FILTER (WHERE stayed) AS retained, count(*) FILTER (WHERE known AND NOT stayed) AS reactivated,
       coalesce(any_value(churned), 0) AS churned
FROM months LEFT JOIN marked USING (m) LEFT JOIN lost USING (m) GROUP BY months.m ORDER BY months.m
"""


def report_unparseable_dates(spark: SparkSession, job: str, first: DataFrame,
                             purchases: DataFrame) -> str:
    """Write the rows left out for unparseable dates, with their raw text."""
    path = write_table(cohorts.unparseable_purchase_dates(first, purchases),
                       f"{new_run_dir(spark, job)}/unparseable_dates")
    log.info("%s: rows left out for unparseable dates written to %s", job, path)
    return path


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of customers whose first purchase was from a restaurant."""
    first, purchases = load(spark, data_dir, "first_purchases", "purchases")
    report_unparseable_dates(spark, "cohort_retention", first, purchases)
    return cohorts.cohort_retention(first, purchases, cohorts.RESTAURANT)


def cohort_retention_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of customers whose first purchase was from a retail store."""
    first, purchases = load(spark, data_dir, "first_purchases", "purchases")
    return cohorts.cohort_retention(first, purchases, cohorts.RETAIL)


def cohort_retention_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention for every first-purchase product line in one pass."""
    first, purchases = load(spark, data_dir, "first_purchases", "purchases")
    return cohorts.cohort_retention(first, purchases, None)


def days_to_first_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort month and line: first buyers, returners and mean days to return."""
    first, purchases = load(spark, data_dir, "first_purchases", "purchases")
    return cohorts.days_to_first_repurchase(first, purchases)


def purchase_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts for each way the purchase files break the cohort assumptions."""
    first, purchases = load(spark, data_dir, "first_purchases", "purchases")
    return cohorts.purchase_integrity_report(first, purchases)


def load_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed purchase table and a quarantine of unparseable rows.

    Returns the typed table as read back from storage.
    """
    first, purchases = load(spark, data_dir, "first_purchases", "purchases")
    run = new_run_dir(spark, "load_purchase_files")
    write_table(cohorts.unparseable_purchase_dates(first, purchases), f"{run}/quarantine")
    typed = write_table(cohorts.typed_purchases(first, purchases), f"{run}/purchases")
    return spark.read.parquet(typed)


def venue_repurchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-purchase venue, the share of its customers who bought again, and there."""
    first, later = load(spark, data_dir, "first_purchases", "purchases")
    return cohorts.venue_repurchase_rates(first, later)


def repurchase_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers take to buy again, with recent customers counted only as long as they were watched."""
    return cohorts.repurchase_survival(*load(spark, data_dir, "first_purchases", "purchases"))


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, reactivated and lost delivery customers of every month."""
    return cohorts.customer_growth(*load(spark, data_dir, "first_purchases", "purchases"))

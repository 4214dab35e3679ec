"""Web-shop session jobs: traffic, funnel, product and flattening reports.

The default date ranges and the anchor product are those of the standard
reports; every operator takes them as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import (
    attribution,
    funnel,
    graphs,
    loading,
    products,
    recommendations,
    session_tables,
    sketches,
    traffic,
    warehouse,
)
from clientele.plans.common import compact_date_sql
from clientele.runtime import new_run_dir
from clientele.sources import read_table, write_partitioned
from clientele.sources.publishing import check_keys, publish_tables
from clientele.sources.schemas import (
    SESSION_FUNNEL,
    SESSION_PAGES,
    SESSION_PRODUCTS,
    SESSION_PURCHASE_REVENUE,
)


ANCHOR_PRODUCT = "Quokka Men's Classic Crewneck Navy"
EVERY_SHARD = {"first_shard": "", "last_shard": "99999999"}

_ANCHOR_SQL = ANCHOR_PRODUCT.replace("'", "''")
_MONTH = f"strftime({compact_date_sql('date')}, '%Y%m')"

SESSION_LENGTH_BY_DEVICE_SQL = f"""
SELECT device.deviceCategory AS device_category, {_MONTH} AS month, count(*) AS sessions,
       avg(totals.hits)::DOUBLE AS avg_hits, avg(totals.timeOnSite)::DOUBLE AS avg_time_on_site,
       sum(totals.bounces) / nullif(sum(totals.visits), 0) AS bounce_rate
FROM sessions GROUP BY ALL
"""

ATTRIBUTED_REVENUE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sessions), o AS (
  SELECT row_number() OVER () AS id, fullVisitorId AS v, visitStartTime AS t, {_MONTH} AS month,
         totals.totalTransactionRevenue AS revenue
  FROM d WHERE totals.transactions >= 1 AND totals.totalTransactionRevenue IS NOT NULL
), touches AS (
  SELECT DISTINCT id, month, revenue, visitStartTime AS moment, trafficSource.source AS source
  FROM o JOIN d ON d.fullVisitorId = o.v AND d.visitStartTime BETWEEN o.t - 2592000 AND o.t
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS n,
         row_number() OVER (PARTITION BY id ORDER BY moment, source NULLS FIRST) AS first_rank,
         row_number() OVER (PARTITION BY id ORDER BY source IS NOT DISTINCT FROM '(direct)', moment DESC,
                                                     source DESC NULLS LAST) AS last_rank
  FROM touches
)
SELECT 'first_touch' AS model, month, source, sum(revenue) / 1e6 AS revenue FROM ranked WHERE first_rank = 1 GROUP BY ALL
UNION ALL
SELECT 'last_non_direct', month, source, sum(revenue) / 1e6 FROM ranked WHERE last_rank = 1 GROUP BY ALL
UNION ALL
SELECT 'linear', month, source, sum(revenue / n) / 1e6 FROM ranked GROUP BY ALL
"""

# Hit and product rows of every session, unnested in plain SQL.
_HITS = f"""
hits_u AS (
  SELECT {_MONTH} AS month, trafficSource.source AS source, fullVisitorId, shard,
         unnest(hits) AS h
  FROM sessions
), products_u AS (
  SELECT month, source, fullVisitorId, shard, h.eCommerceAction.action_type AS action_type,
         unnest(h.product) AS p
  FROM hits_u
)"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""
SELECT {_MONTH} AS month,
       CASE WHEN visitNumber = 1 THEN 'new' ELSE 'returning' END AS visitor_type,
       count(*) AS sessions,
       count(*) FILTER (WHERE totals.transactions >= 1) AS purchase_sessions,
       (count(*) FILTER (WHERE totals.transactions >= 1))::DOUBLE / count(*) AS conversion_rate,
       sum(totals.totalTransactionRevenue) / 1e6 AS revenue
FROM sessions GROUP BY ALL
"""

SOURCE_MONTH_SUMMARY_SQL = f"""
SELECT {_MONTH} AS month, trafficSource.source AS source, count(*) AS sessions,
       CAST(sum(totals.visits) AS BIGINT) AS visits,
       CAST(sum(totals.bounces) AS BIGINT) AS bounces,
       sum(totals.bounces) / nullif(sum(totals.visits), 0) AS bounce_rate,
       CAST(sum(totals.transactions) AS BIGINT) AS transactions,
       sum(totals.totalTransactionRevenue) / 1e6 AS revenue
FROM sessions GROUP BY ALL
"""

DAILY_TRAFFIC_SUMMARY_SQL = f"""
SELECT {compact_date_sql('date')} AS day, count(*) AS sessions,
       count(DISTINCT fullVisitorId) AS visitors,
       CAST(sum(totals.pageviews) AS BIGINT) AS pageviews,
       CAST(sum(totals.transactions) AS BIGINT) AS transactions,
       sum(totals.totalTransactionRevenue) / 1e6 AS revenue
FROM sessions GROUP BY ALL
"""

VISITOR_TOTALS_SQL = f"""
SELECT fullVisitorId, count(*) AS sessions,
       CAST(sum(totals.pageviews) AS BIGINT) AS pageviews,
       CAST(sum(totals.transactions) AS BIGINT) AS transactions,
       sum(totals.totalTransactionRevenue) / 1e6 AS revenue,
       min({compact_date_sql('date')}) AS first_date, max({compact_date_sql('date')}) AS last_date
FROM sessions GROUP BY fullVisitorId
"""

LATE_SESSIONS_BY_SHARD_SQL = f"""
SELECT shard, date, count(*) AS sessions,
       CAST({compact_date_sql('shard')} - {compact_date_sql('date')} AS INTEGER) AS days_late
FROM sessions WHERE shard <> date GROUP BY shard, date
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT row_number() OVER () AS sid, * FROM sessions
), h AS (
  SELECT sid, unnest(hits) AS h FROM s
), p AS (
  SELECT sid, unnest(h.product) AS p FROM h WHERE h.eCommerceAction.action_type = '6'
), pr AS (
  SELECT sid, sum(p.productRevenue) AS product_revenue FROM p GROUP BY sid
), j AS (
  SELECT {_MONTH} AS month, s.totals.totalTransactionRevenue AS total, pr.product_revenue
  FROM s LEFT JOIN pr USING (sid)
)
SELECT month, count(total) AS sessions_with_total,
       count(product_revenue) AS sessions_with_products,
       count(*) FILTER (WHERE total IS NOT NULL AND product_revenue IS NULL) AS total_only,
       count(*) FILTER (WHERE total IS NULL AND product_revenue IS NOT NULL) AS products_only,
       count(*) FILTER (WHERE total < product_revenue) AS below_products,
       sum(total) / 1e6 AS session_revenue, sum(product_revenue) / 1e6 AS product_revenue_sum
FROM j GROUP BY month
"""

PRODUCT_REVENUE_BY_MONTH_SQL = f"""
WITH {_HITS}
SELECT month, p.v2ProductName AS product, count(*) AS purchase_rows,
       CAST(sum(p.productQuantity) AS BIGINT) AS units,
       sum(p.productRevenue) / 1e6 AS revenue
FROM products_u WHERE action_type = '6' GROUP BY ALL
"""

TOP_PURCHASED_PRODUCTS_SQL = f"""
WITH {_HITS},
units AS (
  SELECT p.v2ProductName AS product, sum(p.productQuantity) AS units
  FROM products_u WHERE action_type = '6' AND p.v2ProductName IS NOT NULL
  GROUP BY product HAVING sum(p.productQuantity) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, product) AS INTEGER) AS rank, product,
       CAST(units AS BIGINT) AS units
FROM units ORDER BY units DESC, product LIMIT 20
"""

PRODUCT_AFFINITY_PAIRS_SQL = f"""
WITH {_HITS},
buyers AS (
  SELECT DISTINCT p.v2ProductName AS anchor, fullVisitorId FROM products_u
  WHERE action_type = '6' AND p.v2ProductName IS NOT NULL
), bought AS (
  SELECT fullVisitorId, p.v2ProductName AS other, p.productQuantity AS q FROM products_u
  WHERE p.productRevenue IS NOT NULL AND p.v2ProductName IS NOT NULL
)
SELECT anchor, other, CAST(sum(q) AS BIGINT) AS quantity,
       count(DISTINCT fullVisitorId) AS buyers
FROM buyers JOIN bought USING (fullVisitorId)
WHERE anchor <> other
GROUP BY anchor, other
"""

FLATTEN_SESSION_HITS_SQL = """
WITH u AS (SELECT fullVisitorId, visitId, date, shard, unnest(hits) AS h FROM sessions)
SELECT fullVisitorId, visitId, date, shard, h.hitNumber AS hitNumber, h.time AS hit_time,
       h.type AS type, h.page.pagePath AS page_path,
       h.eCommerceAction.action_type AS action_type,
       CAST(coalesce(len(h.product), 0) AS INTEGER) AS products
FROM u
"""

FLATTEN_HIT_PRODUCTS_SQL = """
WITH u AS (SELECT fullVisitorId, visitId, date, shard, unnest(hits) AS h FROM sessions),
p AS (SELECT fullVisitorId, visitId, date, shard, h.hitNumber AS hitNumber,
             h.eCommerceAction.action_type AS action_type, unnest(h.product) AS p FROM u)
SELECT fullVisitorId, visitId, date, shard, hitNumber, action_type,
       p.v2ProductName AS v2ProductName, p.productSKU AS productSKU,
       p.productQuantity AS productQuantity, p.productPrice AS productPrice,
       p.productRevenue AS productRevenue
FROM p
"""

SESSION_COPIES_SQL = """
SELECT fullVisitorId, visitId, visitStartTime, shard, count(*) AS copies
FROM sessions
GROUP BY fullVisitorId, visitId, visitNumber, visitStartTime, date, totals, trafficSource,
         device, hits, channelGrouping, shard
"""


def _sessions(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    return read_table(spark, data_dir, "sessions", schema)


def monthly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, pageviews, transactions and revenue per month, first quarter of 2017."""
    return traffic.monthly_traffic_summary(_sessions(spark, data_dir))


def bounce_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, bounces and bounce rate per traffic source, July 2017."""
    return traffic.bounce_rate_by_source(_sessions(spark, data_dir))


def revenue_by_source_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per source by month and by week, June 2017."""
    return traffic.revenue_by_source_period(_sessions(spark, data_dir))


def pageviews_by_purchaser_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pageviews per visitor, purchasing against other sessions, June and July 2017."""
    return traffic.pageviews_by_purchaser_type(_sessions(spark, data_dir))


def transactions_per_purchaser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per purchasing visitor, July 2017."""
    return traffic.transactions_per_purchaser(_sessions(spark, data_dir))


def revenue_per_purchase_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per visit among sessions with a transaction count, July 2017."""
    return traffic.revenue_per_purchase_session(_sessions(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly view, add-to-cart and purchase counts and rates, first quarter of 2017."""
    return funnel.conversion_funnel(_sessions(spark, data_dir, SESSION_FUNNEL))


def funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly funnel per traffic source over all sessions."""
    return funnel.funnel_by_source(_sessions(spark, data_dir, SESSION_FUNNEL))


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, purchases and revenue per month for first against returning visits."""
    return traffic.new_vs_returning_monthly(_sessions(spark, data_dir))


def source_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, bounces, transactions and revenue per source and month."""
    return traffic.source_month_summary(_sessions(spark, data_dir))


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, visitors, pageviews, transactions and revenue per session day."""
    return traffic.daily_traffic_summary(_sessions(spark, data_dir))


def visitor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime activity and spend per visitor."""
    return traffic.visitor_totals(_sessions(spark, data_dir))


def session_length_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, mean hits, time on site and bounce rate per device category and month."""
    return traffic.session_length_by_device(_sessions(spark, data_dir))


def late_sessions_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions delivered in a shard other than their own day."""
    return traffic.late_sessions_by_shard(_sessions(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session revenue totals checked against purchase-hit product revenue, per month."""
    return traffic.revenue_reconciliation(_sessions(spark, data_dir, SESSION_PURCHASE_REVENUE))


def product_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per product per month from purchase hits."""
    return products.product_revenue_by_month(_sessions(spark, data_dir, SESSION_PRODUCTS))


def top_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the most units bought."""
    return products.top_purchased_products(_sessions(spark, data_dir, SESSION_PRODUCTS), 20)


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buyers of the anchor product also bought, July 2017."""
    return products.also_bought_products(_sessions(spark, data_dir, SESSION_PRODUCTS),
                                        ANCHOR_PRODUCT, "201707")


def product_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, what its buyers also bought, over all sessions."""
    return products.product_affinity_pairs(_sessions(spark, data_dir, SESSION_PRODUCTS))


def flatten_session_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one flat row per hit, partitioned by shard; return the written table."""
    flat = session_tables.flatten_session_hits(_sessions(spark, data_dir))
    path = write_partitioned(flat, f"{new_run_dir(spark, 'flatten_session_hits')}/hits")
    return spark.read.schema(flat.schema).parquet(path).select(*flat.columns)


def flatten_hit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one flat row per product in a hit, partitioned by shard; return it."""
    flat = session_tables.flatten_hit_products(_sessions(spark, data_dir, SESSION_PRODUCTS))
    path = write_partitioned(flat, f"{new_run_dir(spark, 'flatten_hit_products')}/products")
    return spark.read.schema(flat.schema).parquet(path).select(*flat.columns)


def dedup_session_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session table without repeated rows, partitioned by shard.

    Returns a report on the written rows: identity and copy count of each.
    """
    sessions = _sessions(spark, data_dir)
    write_partitioned(session_tables.distinct_sessions(sessions), f"{new_run_dir(spark, 'dedup_session_rows')}/sessions")
    return session_tables.session_copies(sessions)


def approx_monthly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and estimated distinct visitors per month (within 2%)."""
    return sketches.approx_monthly_visitors(_sessions(spark, data_dir))


def approx_pageview_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate pageview percentiles per session for each traffic source."""
    return sketches.approx_pageview_quantiles(_sessions(spark, data_dir))


def product_copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products grouped into communities linked by shared buyers."""
    return graphs.product_copurchase_components(_sessions(spark, data_dir, SESSION_PRODUCTS))


def page_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site pages ranked by a random-surfer score over in-session transitions."""
    return graphs.page_transition_rank(_sessions(spark, data_dir, SESSION_PAGES))


LOAD_SESSION_SHARDS_SQL = """
WITH v AS (
  SELECT shard, date,
         coalesce(fullVisitorId IS NOT NULL
                  AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
                  AND regexp_full_match(shard, '[0-9]{8}') AND try_strptime(shard, '%Y%m%d') IS NOT NULL,
                  false) AS valid
  FROM sessions
)
SELECT shard, count(*) FILTER (WHERE valid) AS rows,
       count(*) FILTER (WHERE valid AND date <> shard) AS late_rows,
       count(*) FILTER (WHERE NOT valid) AS rejected
FROM v GROUP BY shard
"""


def load_session_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid session rows into a shard-partitioned table, resumably; return the report."""
    run = new_run_dir(spark, "load_session_shards")
    return loading.load_session_shards(spark, _sessions(spark, data_dir), f"{run}/sessions",
                                       f"{run}/rejected")


def attribute_revenue_to_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue credited to the traffic sources of the 30 days before each order, by three models."""
    return attribution.attribute_revenue(read_table(spark, data_dir, "sessions"))


def build_session_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write visits, hits, products in hits, visitors and products as linked tables; return where they are.

    They are published together under ``target`` (by default a new folder) once
    no key repeats and none points nowhere; see ``sources.publishing``. The
    distinct visits are written once, and all tables read that copy.
    """
    run = new_run_dir(spark, "build_session_warehouse")
    visits = warehouse.keyed_visits(read_table(spark, data_dir, "sessions"))
    visits.write.parquet(f"{run}/distinct_visits")
    visits = spark.read.schema(visits.schema).parquet(f"{run}/distinct_visits")
    tables = {
        "visits": visits.drop("hits"),
        "hits": warehouse.hit_rows(visits),
        "hit_products": warehouse.hit_product_rows(visits),
        "visitors": lambda written: warehouse.visitor_rows(written["visits"]),
        "products": lambda written: warehouse.product_names(written["hit_products"]),
    }
    return publish_tables(spark, target or f"{run}/warehouse", tables, lambda written: check_keys(written, warehouse.KEYS, warehouse.REFERENCES))


def publish_web_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the eight standard reports for every month of shards and publish them together.

    Each report is one table with a ``period`` column, the month of the shards
    it was made from; all periods come from one pass. Returns the number of
    rows of every report and period, 0 where it is empty, and the table's
    ``location``. Readers of ``target`` (by default a new folder) see the
    earlier reports until all are written.
    """
    by = ["period"]
    sessions, hits, products_in_hits = (_sessions(spark, data_dir, schema).withColumn("period", F.substring("shard", 1, 6))
                                        for schema in (None, SESSION_FUNNEL, SESSION_PRODUCTS))
    reports = {
        "monthly_traffic_summary": traffic.monthly_traffic_summary(sessions, **EVERY_SHARD, by=by),
        "bounce_rate_by_source": traffic.bounce_rate_by_source(sessions, "", by),
        "revenue_by_source_period": traffic.revenue_by_source_period(sessions, "", by),
        "pageviews_by_purchaser_type": traffic.pageviews_by_purchaser_type(sessions, **EVERY_SHARD, by=by),
        "transactions_per_purchaser": traffic.transactions_per_purchaser(sessions, "", by),
        "revenue_per_purchase_session": traffic.revenue_per_purchase_session(sessions, "", by),
        "also_bought_products": products.also_bought_products(products_in_hits, ANCHOR_PRODUCT, None, by),
        "conversion_funnel": funnel.conversion_funnel(hits, **EVERY_SHARD, by=by),
    }
    published = publish_tables(spark, target or f"{new_run_dir(spark, 'publish_web_reports')}/reports", reports)
    places = {r.table_name: r.location for r in published.collect()}
    expected = sessions.select("period").distinct().select(
        F.explode(F.array(*(F.struct(F.lit(n).alias("report"), F.lit(place).alias("location")) for n, place in places.items()))).alias("r"), "period")
    rows = None
    for name, place in places.items():
        counts = spark.read.schema(reports[name].schema).parquet(place).groupBy(F.lit(name).alias("report"), "period").agg(F.count("*").alias("rows"))
        rows = counts if rows is None else rows.union(counts)
    return (expected.select("r.report", "period", "r.location").join(rows, ["report", "period"], "left")
            .select("report", "period", F.coalesce("rows", F.lit(0)).alias("rows"), "location"))


def recommend_products(spark: SparkSession, data_dir: str, before: str = "20170701") -> DataFrame:
    """Ten products for every visitor to see on the next visit, learnt from the sessions before a day."""
    return recommendations.recommend_products(_sessions(spark, data_dir, SESSION_PRODUCTS), before)

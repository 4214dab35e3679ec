"""Traffic, bounce, purchase and revenue summaries over web sessions.

Each session row carries a ``totals`` struct of counters. A NULL counter
means the event did not happen, so sums skip NULLs and stay NULL when no
session had the event. Money is stored in millionths of a unit and is
summed as an integer before one division. Repeated session rows count
every time they occur, except where a job counts distinct visitors.

Every summary is a single aggregation: partial aggregates are built
map-side, so a visitor or source holding a large share of the rows is
reduced before the shuffle. ``by`` names columns of the sessions to report
apart, in the same single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions import (
    format_year_month,
    format_year_week,
    parse_compact_date,
    ratio,
    scale_micros,
)
from clientele.sources import shard_prefix, shard_range

VISITS = "totals.visits"
PAGEVIEWS = "totals.pageviews"
BOUNCES = "totals.bounces"
TRANSACTIONS = "totals.transactions"
REVENUE = "totals.totalTransactionRevenue"
SOURCE = "trafficSource.source"


def session_month() -> Column:
    """``yyyyMM`` of the session's own day (not of the shard it arrived in)."""
    return format_year_month(parse_compact_date("date"))


def revenue_sum(c: Column | None = None) -> Column:
    return scale_micros(F.sum(F.col(REVENUE) if c is None else c))


def monthly_traffic_summary(sessions: DataFrame, first_shard: str = "20170101",
                            last_shard: str = "20170331", by: Sequence[str] = ()) -> DataFrame:
    """Visits, pageviews, transactions and revenue per month.

    Sessions come from shards ``first_shard``..``last_shard``; a late
    session is counted in its own month, which may lie outside the range.
    ``visits`` counts rows with a visitor id.
    """
    return (sessions.where(shard_range(first_shard, last_shard))
            .groupBy(*by, session_month().alias("month"))
            .agg(F.count("fullVisitorId").alias("visits"),
                 F.sum(F.col(PAGEVIEWS)).alias("views"),
                 F.sum(F.col(TRANSACTIONS)).alias("transactions"),
                 revenue_sum().alias("revenue"))
            .orderBy(*by, "month"))


def bounce_rate_by_source(sessions: DataFrame, shard_month: str = "201707", by: Sequence[str] = ()) -> DataFrame:
    """Visits, bounces and bounce fraction per traffic source, busiest first."""
    return (sessions.where(shard_prefix(shard_month))
            .groupBy(*by, F.col(SOURCE).alias("source"))
            .agg(F.sum(F.col(VISITS)).alias("total_visits"),
                 F.sum(F.col(BOUNCES)).alias("total_no_of_bounces"))
            .withColumn("bounce_rate", ratio("total_no_of_bounces", "total_visits"))
            .orderBy(*by, F.desc("total_visits"), "source"))


def revenue_by_source_period(sessions: DataFrame, shard_month: str = "201706", by: Sequence[str] = ()) -> DataFrame:
    """Revenue per source by month and by Monday-based week, stacked.

    Each session is expanded into its month row and its week row and the
    two are aggregated together in one pass. Weeks are clipped to the
    shards read, so a source's weeks add up to its month.
    """
    day = parse_compact_date("date")
    periods = F.array(
        F.struct(F.lit("Month").alias("time_type"), format_year_month(day).alias("time")),
        F.struct(F.lit("Week").alias("time_type"), format_year_week(day).alias("time")))
    return (sessions.where(shard_prefix(shard_month))
            .select(*by, F.explode(periods).alias("p"), F.col(SOURCE).alias("source"), F.col(REVENUE).alias("r"))
            .groupBy(*by, F.col("p.time_type").alias("time_type"), F.col("p.time").alias("time"),
                     "source")
            .agg(revenue_sum(F.col("r")).alias("revenue"))
            .orderBy(*by, F.desc("revenue"), "time_type", "time", "source"))


def pageviews_by_purchaser_type(sessions: DataFrame, first_shard: str = "20170601",
                                last_shard: str = "20170731", by: Sequence[str] = ()) -> DataFrame:
    """Monthly pageviews per visitor for purchasing and non-purchasing sessions.

    A session with one or more transactions is a purchase session; one with
    NULL transactions is not; one with 0 is in neither. A visitor can be in
    both classes. Months without purchase sessions are absent, and
    ``month_1`` repeats the month only when it had non-purchase sessions.
    """
    klass = (F.when(F.col(TRANSACTIONS) >= 1, F.lit("purchase"))
             .when(F.col(TRANSACTIONS).isNull(), F.lit("non_purchase")))
    per_class = (sessions.where(shard_range(first_shard, last_shard))
                 .select(*by, session_month().alias("month"), klass.alias("class"),
                         "fullVisitorId", F.col(PAGEVIEWS).alias("pageviews"))
                 .where(F.col("class").isNotNull())
                 .groupBy(*by, "month", "class")
                 .agg(ratio(F.sum("pageviews"), F.count_distinct("fullVisitorId")).alias("avg")))
    is_purchase = F.col("class") == "purchase"
    is_other = F.col("class") == "non_purchase"
    return (per_class.groupBy(*by, "month")
            .agg(F.max(F.when(is_purchase, F.col("avg"))).alias("avg_pageviews_purchase"),
                 F.count_if(is_purchase).alias("has_purchase"),
                 F.count_if(is_other).alias("has_other"),
                 F.max(F.when(is_other, F.col("avg"))).alias("avg_pageviews_non_purchase"))
            .where(F.col("has_purchase") > 0)
            .orderBy(*by, "month")
            .select(*by, "month", "avg_pageviews_purchase",
                    F.when(F.col("has_other") > 0, F.col("month")).alias("month_1"),
                    "avg_pageviews_non_purchase"))


def transactions_per_purchaser(sessions: DataFrame, shard_month: str = "201707", by: Sequence[str] = ()) -> DataFrame:
    """Monthly transactions per distinct visitor among sessions with a purchase."""
    return (sessions.where(shard_prefix(shard_month) & (F.col(TRANSACTIONS) >= 1))
            .groupBy(*by, session_month().alias("month"))
            .agg(ratio(F.sum(F.col(TRANSACTIONS)), F.count_distinct("fullVisitorId"))
                 .alias("avg_total_transactions_per_user")))


def revenue_per_purchase_session(sessions: DataFrame, shard_month: str = "201707", by: Sequence[str] = ()) -> DataFrame:
    """Monthly revenue per visit over sessions whose transaction count is recorded.

    Sessions with 0 transactions are included; the divisor is visits.
    """
    return (sessions.where(shard_prefix(shard_month) & F.col(TRANSACTIONS).isNotNull())
            .groupBy(*by, session_month().alias("month"))
            .agg(scale_micros(ratio(F.sum(F.col(REVENUE)), F.sum(F.col(VISITS))))
                 .alias("avg_revenue_by_user_per_visit")))


def new_vs_returning_monthly(sessions: DataFrame) -> DataFrame:
    """Sessions, purchasing sessions and revenue per month for first against later visits."""
    visitor_type = F.when(F.col("visitNumber") == 1, F.lit("new")).otherwise(F.lit("returning"))
    return (sessions.groupBy(session_month().alias("month"), visitor_type.alias("visitor_type"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col(TRANSACTIONS) >= 1).alias("purchase_sessions"),
                 revenue_sum().alias("revenue"))
            .select("month", "visitor_type", "sessions", "purchase_sessions",
                    ratio("purchase_sessions", "sessions").alias("conversion_rate"), "revenue"))


def source_month_summary(sessions: DataFrame) -> DataFrame:
    """Sessions, visits, bounces, transactions and revenue per source and month."""
    return (sessions.groupBy(session_month().alias("month"), F.col(SOURCE).alias("source"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum(F.col(VISITS)).alias("visits"),
                 F.sum(F.col(BOUNCES)).alias("bounces"),
                 F.sum(F.col(TRANSACTIONS)).alias("transactions"),
                 revenue_sum().alias("revenue"))
            .select("month", "source", "sessions", "visits", "bounces",
                    ratio("bounces", "visits").alias("bounce_rate"), "transactions", "revenue"))


def daily_traffic_summary(sessions: DataFrame) -> DataFrame:
    """Sessions, distinct visitors, pageviews, transactions and revenue per session day."""
    return (sessions.groupBy("date")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_distinct("fullVisitorId").alias("visitors"),
                 F.sum(F.col(PAGEVIEWS)).alias("pageviews"),
                 F.sum(F.col(TRANSACTIONS)).alias("transactions"),
                 revenue_sum().alias("revenue"))
            .select(parse_compact_date("date").alias("day"), "sessions", "visitors",
                    "pageviews", "transactions", "revenue"))


def visitor_totals(sessions: DataFrame) -> DataFrame:
    """Lifetime sessions, pageviews, transactions, spend and active dates per visitor."""
    return (sessions.groupBy("fullVisitorId")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum(F.col(PAGEVIEWS)).alias("pageviews"),
                 F.sum(F.col(TRANSACTIONS)).alias("transactions"),
                 revenue_sum().alias("revenue"),
                 F.min("date").alias("first"),
                 F.max("date").alias("last"))
            .select("fullVisitorId", "sessions", "pageviews", "transactions", "revenue",
                    parse_compact_date("first").alias("first_date"),
                    parse_compact_date("last").alias("last_date")))


def late_sessions_by_shard(sessions: DataFrame) -> DataFrame:
    """Sessions delivered in a shard other than their own day, per (shard, day)."""
    return (sessions.where(F.col("shard") != F.col("date"))
            .groupBy("shard", "date").agg(F.count(F.lit(1)).alias("sessions"))
            .withColumn("days_late", F.datediff(parse_compact_date("shard"),
                                                parse_compact_date("date"))))


def session_product_revenue() -> Column:
    """Sum of recorded product revenue in a session's purchase hits; NULL if none.

    Computed inside each row with array functions, so the check needs no
    unnest and no shuffle before the monthly aggregation.
    """
    purchase_hits = F.filter("hits", lambda h: h["eCommerceAction"]["action_type"] == "6")
    revenues = F.flatten(F.transform(
        purchase_hits,
        lambda h: F.coalesce(h["product"]["productRevenue"], F.array().cast("array<bigint>"))))
    known = F.filter(revenues, lambda x: x.isNotNull())
    return F.when(F.size(known) > 0,
                  F.aggregate(known, F.lit(0).cast("bigint"), lambda acc, x: acc + x))


def revenue_reconciliation(sessions: DataFrame) -> DataFrame:
    """Per month, session revenue totals checked against product revenue of purchase hits.

    Session totals include shipping, so a total below its products'
    revenue, or either side missing, is what the report flags.
    """
    total = F.col("total")
    products = F.col("product_revenue")
    return (sessions.select(session_month().alias("month"), F.col(REVENUE).alias("total"),
                            session_product_revenue().alias("product_revenue"))
            .groupBy("month")
            .agg(F.count(total).alias("sessions_with_total"),
                 F.count(products).alias("sessions_with_products"),
                 F.count_if(total.isNotNull() & products.isNull()).alias("total_only"),
                 F.count_if(total.isNull() & products.isNotNull()).alias("products_only"),
                 F.count_if(total < products).alias("below_products"),
                 scale_micros(F.sum(total)).alias("session_revenue"),
                 scale_micros(F.sum(products)).alias("product_revenue_sum")))


def session_length_by_device(sessions: DataFrame) -> DataFrame:
    """Sessions, mean hits, mean time on site and bounce rate per device and month.

    All shards; the month is the session's own. Time on site is NULL on
    bounces, so its mean is over sessions that did not bounce. The bounce
    rate is bounces over visits.
    """
    return (sessions.groupBy(F.col("device.deviceCategory").alias("device_category"),
                             session_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.avg("totals.hits").alias("avg_hits"),
                 F.avg("totals.timeOnSite").alias("avg_time_on_site"),
                 ratio(F.sum(BOUNCES), F.sum(VISITS)).alias("bounce_rate")))

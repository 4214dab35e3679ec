"""Approximate distinct counts and quantiles from mergeable sketches.

Both sketches are built per task and merged, so their memory does not
grow with the group size and a dominant group never needs one task to
hold its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.traffic import PAGEVIEWS, SOURCE, session_month

# HyperLogLog++ standard error; a 2% bound is four standard errors away.
VISITOR_RSD = 0.005
# Quantile sketch accuracy: ranks are off by at most 1/10000 of the group.
QUANTILE_ACCURACY = 10_000


def approx_monthly_visitors(sessions: DataFrame, rsd: float = VISITOR_RSD) -> DataFrame:
    """Exact session count and estimated distinct visitors per month.

    Repeated rows and a visitor with very many sessions add nothing to the
    estimate: the sketch only records which ids occurred.
    """
    return (sessions.groupBy(session_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.approx_count_distinct("fullVisitorId", rsd).alias("approx_visitors")))


def approx_pageview_quantiles(sessions: DataFrame,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sessions and approximate 50th, 90th and 99th percentile pageviews per source.

    Each percentile is a stored pageview count whose rank is within
    ``1 / accuracy`` of the group size of the exact rank; small groups are
    answered exactly.
    """
    q = F.percentile_approx(F.col(PAGEVIEWS), [0.5, 0.9, 0.99], accuracy)
    return (sessions.where(F.col(PAGEVIEWS).isNotNull())
            .groupBy(F.col(SOURCE).alias("source"))
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
            .select("source", "sessions", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))

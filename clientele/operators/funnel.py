"""Conversion funnel: product views, add-to-cart hits and purchased product rows.

The three stages are independent counts, not a per-visitor path: views and
carts count hits with action '2' and '3', purchases count product rows
inside hits with action '6' (a purchase hit with no products adds
nothing). A stage without rows is NULL rather than 0, and so is its rate.

All stages come from one unnest of the hits and one conditional
aggregation, so the sessions are scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions import percentage
from clientele.operators.traffic import SOURCE, session_month
from clientele.sources import shard_range

VIEW, ADD_TO_CART, PURCHASE = "2", "3", "6"


def _stage_counts(hits: DataFrame, keys: list[Column]) -> DataFrame:
    action = F.col("h.eCommerceAction.action_type")
    products = F.size("h.product")
    return (hits.groupBy(*keys)
            .agg(F.sum(F.when(action == VIEW, 1)).alias("num_product_view"),
                 F.sum(F.when(action == ADD_TO_CART, 1)).alias("num_addtocart"),
                 F.sum(F.when((action == PURCHASE) & (products > 0), products).cast("long"))
                 .alias("num_purchase"))
            .where(F.col("num_product_view").isNotNull())
            .withColumn("addtocart_rate", percentage("num_addtocart", "num_product_view"))
            .withColumn("purchase_rate", percentage("num_purchase", "num_product_view")))


def conversion_funnel(sessions: DataFrame, first_shard: str = "20170101",
                      last_shard: str = "20170331", by: Sequence[str] = ()) -> DataFrame:
    """Monthly funnel over shards ``first_shard``..``last_shard``, by month; apart for the columns ``by``."""
    hits = (sessions.where(shard_range(first_shard, last_shard))
            .select(*by, session_month().alias("month"), F.explode("hits").alias("h")))
    return _stage_counts(hits, [*map(F.col, by), F.col("month")]).orderBy(*by, "month")


def funnel_by_source(sessions: DataFrame) -> DataFrame:
    """Monthly funnel per traffic source over all sessions."""
    hits = sessions.select(session_month().alias("month"), F.col(SOURCE).alias("source"),
                           F.explode("hits").alias("h"))
    return _stage_counts(hits, [F.col("month"), F.col("source")])

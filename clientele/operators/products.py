"""Product-level views of purchase hits: revenue, best sellers and affinity.

Product rows live two levels deep (session -> hit -> product). They are
unnested with two ``explode`` calls; a hit with an empty or NULL product
list yields no row. Product names compare as stored bytes, so case and
spacing variants are different products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import scale_micros
from clientele.operators.funnel import PURCHASE
from clientele.operators.traffic import session_month
from clientele.sources import shard_prefix

PRODUCT_FIELDS = ["v2ProductName", "productSKU", "productQuantity", "productPrice",
                  "productRevenue"]


def product_rows(sessions: DataFrame, *session_cols) -> DataFrame:
    """One row per product inside a hit, with the hit's number and action code.

    ``session_cols`` are names or aliased expressions of session-level
    columns to carry along.
    """
    hits = sessions.select(*session_cols, F.explode("hits").alias("h"))
    keep = [c for c in hits.columns if c != "h"]
    return (hits.select(*keep,
                        F.col("h.hitNumber").alias("hitNumber"),
                        F.col("h.eCommerceAction.action_type").alias("action_type"),
                        F.explode("h.product").alias("p"))
            .select(*keep, "hitNumber", "action_type",
                    *[F.col(f"p.{f}").alias(f) for f in PRODUCT_FIELDS]))


def purchased_product_rows(sessions: DataFrame, *session_cols) -> DataFrame:
    """Product rows of hits whose action is a purchase."""
    return product_rows(sessions, *session_cols).where(F.col("action_type") == PURCHASE)


def product_revenue_by_month(sessions: DataFrame) -> DataFrame:
    """Purchase rows, units and revenue per product per month."""
    return (purchased_product_rows(sessions, session_month().alias("month"))
            .groupBy("month", F.col("v2ProductName").alias("product"))
            .agg(F.count(F.lit(1)).alias("purchase_rows"),
                 F.sum("productQuantity").alias("units"),
                 scale_micros(F.sum("productRevenue")).alias("revenue")))


def top_purchased_products(sessions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most units bought, ties by name.

    Units are summed per product in a distributed aggregation; only the
    top ``n`` rows are taken (a per-partition top-k merged once), and the
    ranks are numbered over those ``n`` rows.
    """
    units = (purchased_product_rows(sessions).where(F.col("v2ProductName").isNotNull())
             .groupBy(F.col("v2ProductName").alias("product"))
             .agg(F.sum("productQuantity").alias("units"))
             .where(F.col("units").isNotNull()))
    top = units.orderBy(F.desc("units"), "product").limit(n)
    order = Window.orderBy(F.desc("units"), "product")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "product", "units")


def _bought_others(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (visitor, product) quantity over rows with recorded product revenue."""
    return (rows.where(F.col("productRevenue").isNotNull() & F.col("v2ProductName").isNotNull())
            .groupBy(*by, "fullVisitorId", F.col("v2ProductName").alias("other"))
            .agg(F.sum("productQuantity").alias("quantity")))


def also_bought_products(sessions: DataFrame, anchor: str,
                         shard_month: str | None = "201707", by: Sequence[str] = ()) -> DataFrame:
    """Quantities of other products bought by visitors who bought ``anchor``.

    An anchor buyer has a purchase hit holding a product named exactly
    ``anchor``. Over all of those visitors' product rows with recorded
    revenue, other product names sum their quantities. Affinity is per
    visitor over the whole period, not per basket. Quantities are summed
    per (visitor, product) before the semi-join, so the join carries at
    most one row per visitor and product. ``by`` names columns of the
    sessions to report apart.
    """
    scoped = sessions.where(shard_prefix(shard_month)) if shard_month else sessions
    rows = product_rows(scoped, *by, "fullVisitorId")
    buyers = (rows.where((F.col("action_type") == PURCHASE)
                         & (F.col("v2ProductName") == F.lit(anchor)))
              .select(*by, "fullVisitorId").distinct())
    return (_bought_others(rows, by).where(F.col("other") != F.lit(anchor))
            .join(buyers, [*by, "fullVisitorId"], "left_semi")
            .groupBy(*by, F.col("other").alias("other_purchased_product"))
            .agg(F.sum("quantity").alias("quantity"))
            .orderBy(*by, F.desc("quantity"), "other_purchased_product"))


def product_affinity_pairs(sessions: DataFrame) -> DataFrame:
    """For every product A, quantities of other products bought by A's buyers.

    Each visitor's anchors (the distinct products they bought) form one
    sorted set; visitors with the same set are summed together per other
    product before the set is expanded into (anchor, other) rows. Most
    visitors buy one or two products, so the expansion runs over a few
    distinct sets instead of over every visitor. A visitor's set is
    bounded by the product catalogue, not by their number of sessions,
    and the per-(set, other) sums are reduced map-side, so a set shared
    by a huge number of visitors never has to fit one task.
    """
    rows = product_rows(sessions, "fullVisitorId")
    baskets = (rows.where((F.col("action_type") == PURCHASE)
                          & F.col("v2ProductName").isNotNull())
               .groupBy("fullVisitorId")
               .agg(F.array_sort(F.collect_set("v2ProductName")).alias("anchors")))
    # One (visitor, other) row is one buyer, so a row count per set is the
    # number of the set's buyers who bought the other product.
    per_set = (_bought_others(rows).join(baskets, "fullVisitorId")
               .groupBy("anchors", "other")
               .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("buyers")))
    return (per_set.select(F.explode("anchors").alias("anchor"), "other", "quantity", "buyers")
            .where(F.col("anchor") != F.col("other"))
            .groupBy("anchor", "other")
            .agg(F.sum("quantity").alias("quantity"), F.sum("buyers").alias("buyers")))

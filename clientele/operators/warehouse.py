"""The nested session table as flat tables that are linked by keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions import row_digest
from clientele.operators.session_tables import distinct_sessions
from clientele.operators.traffic import REVENUE, TRANSACTIONS

VISIT, HIT, PRODUCT = ["visit_key"], ["visit_key", "hit_index"], ["visit_key", "hit_index", "product_index"]
KEYS = {"visits": VISIT, "hits": HIT, "hit_products": PRODUCT, "visitors": ["fullVisitorId"], "products": ["productSKU"]}
REFERENCES = {("hits", "visits"): VISIT, ("hit_products", "hits"): HIT, ("visits", "visitors"): ["fullVisitorId"]}


def keyed_visits(sessions: DataFrame) -> DataFrame:
    """Each distinct session row once, with a ``visit_key`` that follows from its values alone."""
    return distinct_sessions(sessions).select(row_digest(*sessions.columns).alias("visit_key"), *sessions.columns)


def hit_rows(visits: DataFrame) -> DataFrame:
    """One row per element of ``hits``, numbered from 1 as ``hit_index``, without its products."""
    hits = visits.select("visit_key", F.posexplode("hits").alias("place", "hit"))
    return hits.select("visit_key", (F.col("place") + 1).alias("hit_index"), "hit.*").drop("product")


def hit_product_rows(visits: DataFrame) -> DataFrame:
    """One row per element of a hit's product list, numbered from 1 as ``product_index``."""
    hits = visits.select("visit_key", F.posexplode("hits.product").alias("hit", "products"))
    return (hits.select("visit_key", (F.col("hit") + 1).alias("hit_index"), F.posexplode("products").alias("place", "product"))
            .select("visit_key", "hit_index", (F.col("place") + 1).alias("product_index"), "product.*"))


def visitor_rows(visits: DataFrame) -> DataFrame:
    """One row per visitor: visits, when the first and the last began, orders and revenue (micro-units)."""
    return visits.groupBy("fullVisitorId").agg(
        F.count("*").alias("visits"), F.min("visitStartTime").alias("first_visit"), F.max("visitStartTime").alias("last_visit"),
        F.sum(TRANSACTIONS).alias("transactions"), F.sum(REVENUE).alias("revenue"))


def product_names(hit_products: DataFrame) -> DataFrame:
    """One row per product, named as it mostly is; ties go to the name that sorts first."""
    names = hit_products.where("productSKU IS NOT NULL").groupBy("productSKU", "v2ProductName").agg(F.count("*").alias("n"))
    usual = F.min(F.when(F.col("v2ProductName").isNotNull(), F.struct(-F.col("n"), "v2ProductName")))
    return names.groupBy("productSKU").agg(usual["v2ProductName"].alias("v2ProductName"), F.sum("n").alias("hit_rows"))

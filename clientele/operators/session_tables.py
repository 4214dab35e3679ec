"""Flat and cleaned derivatives of the nested session table.

Downstream jobs that do not want nested data read one of the flat tables:
one row per hit, or one row per product inside a hit. The
deduplication keeps one copy of session rows delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions import row_digest
from clientele.operators.products import product_rows
from clientele.runtime import shared_dir

SESSION_KEYS = ["fullVisitorId", "visitId", "date", "shard"]
IDENTITY = ["fullVisitorId", "visitId", "visitStartTime", "shard"]
# The hashes or digests of so many repeated rows are sent to every task; if there are more, whole rows are shuffled.
FEW_REPEATS = 1_000_000


def flatten_session_hits(sessions: DataFrame) -> DataFrame:
    """One row per hit; ``products`` is the length of its product list (0 if none)."""
    h = F.col("h")
    return (sessions.select(*SESSION_KEYS, F.explode("hits").alias("h"))
            .select(*SESSION_KEYS,
                    h["hitNumber"].alias("hitNumber"),
                    h["time"].alias("hit_time"),
                    h["type"].alias("type"),
                    h["page"]["pagePath"].alias("page_path"),
                    h["eCommerceAction"]["action_type"].alias("action_type"),
                    F.coalesce(F.size(h["product"]), F.lit(0)).cast("int").alias("products")))


def flatten_hit_products(sessions: DataFrame) -> DataFrame:
    """One row per product inside a hit, with its session and hit identity."""
    return product_rows(sessions, *SESSION_KEYS)


def session_copies(sessions: DataFrame) -> DataFrame:
    """One row per distinct session row: what identifies it, and in ``copies`` how many input rows were equal to it.

    Rows are equal when every column, nested values included, is equal;
    NULLs compare equal. A digest stands for the columns that are not returned.
    """
    return (sessions.groupBy(*IDENTITY, F.unhex(row_digest(*sessions.columns)).alias("digest"))
            .agg(F.count(F.lit(1)).alias("copies")).drop("digest"))


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """Session rows with exact repeats removed; applying it again changes nothing.

    Only hashes are shuffled to find the repeats. Rows whose hash is unique
    stay where they are; the others are compared as a whole.
    """
    shared_dir(sessions.sparkSession)
    marked = sessions.withColumn("hash", F.xxhash64(*sessions.columns))
    repeated = marked.groupBy("hash").count().where("count > 1").select("hash").checkpoint()
    if repeated.count() > FEW_REPEATS:
        return sessions.distinct()
    once, again = (marked.join(F.broadcast(repeated), "hash", how).select(*sessions.columns) for how in ("left_anti", "left_semi"))
    return once.union(again.distinct())

"""Abandoned carts in the session stream.

A shopper who puts a product into the cart and then, for 72 hours, neither buys
nor adds anything has left a cart behind. Sessions arrive up to two days late, so
a cart is reported once no later session can change it. Until then the shopper's
cart events are kept: one small row for each moment, never whole sessions.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.operators.funnel import ADD_TO_CART, PURCHASE
from clientele.sources import snapshots
from clientele.streaming.shards import LATENESS_DAYS, read_shards, run_available

HOUR_MS = 3_600_000
WAIT_HOURS = 72
# A session's day is local: it may begin up to 14 hours before the day does in UTC.
EARLIEST_DAY_HOURS = 14
END = "end"

SESSION_CARTS = ("fullVisitorId STRING, visitStartTime BIGINT, shard STRING, hits ARRAY<STRUCT<time: BIGINT, "
                 "eCommerceAction: STRUCT<action_type: STRING>, product: ARRAY<STRUCT<productSKU: STRING>>>>")
EVENTS = "fullVisitorId STRING, at BIGINT, added BOOLEAN, bought BOOLEAN, skus ARRAY<STRING>, told BOOLEAN"
CARTS = "fullVisitorId STRING, added_at BIGINT, products STRING"


def cart_events(sessions: DataFrame) -> DataFrame:
    """Every hit that adds to the cart or buys; ``at`` is its time in epoch milliseconds. Hits without a time are left out."""
    action = F.col("hit.eCommerceAction.action_type")
    added = action == ADD_TO_CART
    return (sessions.select("fullVisitorId", "visitStartTime", F.explode("hits").alias("hit"))
            .where(action.isin(ADD_TO_CART, PURCHASE) & F.col("hit.time").isNotNull())
            .select("fullVisitorId", (F.col("visitStartTime") * 1000 + F.col("hit.time")).alias("at"), added.alias("added"),
                    (~added).alias("bought"), F.when(added, F.col("hit.product.productSKU")).alias("skus"), F.lit(False).alias("told")))


def find_carts(events: DataFrame, complete_until: int | None = None, wait_ms: int = WAIT_HOURS * HOUR_MS) -> DataFrame:
    """``events``, one row for each visitor and moment, with ``cart``: the moment of the abandoned cart it belongs to.

    ``told`` marks carts that have been reported; ``settled`` marks those that
    can be reported now, because all events before ``complete_until`` (None:
    all events) are known.
    """
    moments = events.groupBy("fullVisitorId", "at").agg(
        F.max("added").alias("added"), F.max("bought").alias("bought"),
        F.array_compact(F.array_distinct(F.flatten(F.collect_set("skus")))).alias("skus"), F.max("told").alias("told"))
    # Latest first, so that what comes later is a running value.
    latest_first = Window.partitionBy("fullVisitorId").orderBy(F.desc("at"))
    here_on = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    nearest = lambda chosen, window: F.last(F.when(chosen, F.col("at")), ignorenulls=True).over(window)
    far = lambda moment: moment.isNull() | (moment > F.col("at") + wait_ms)
    timed = moments.withColumns({"next_add": nearest(F.col("added"), later), "next_purchase": nearest(F.col("bought"), here_on)})
    final = F.lit(True) if complete_until is None else F.col("at") + wait_ms < complete_until
    timed = timed.withColumn("settled", F.col("added") & ~F.col("told") & final & far(F.col("next_add")) & far(F.col("next_purchase")))
    timed = timed.withColumn("cart", nearest(F.col("told") | F.col("settled"), here_on))
    unsold = F.col("next_purchase").isNull() | (F.col("next_purchase") > F.col("cart"))
    return timed.withColumn("cart", F.when(F.col("added") & unsold & (F.col("at") >= F.col("cart") - wait_ms), F.col("cart")))


def _reported(found: DataFrame) -> DataFrame:
    """The settled carts with the products left in them."""
    products: Column = F.array_sort(F.array_distinct(F.flatten(F.collect_list("skus"))))
    return (found.where("cart IS NOT NULL").groupBy("fullVisitorId", F.col("cart").alias("added_at"))
            .agg(F.max("settled").alias("settled"), F.nullif(F.array_join(products, ","), F.lit("")).alias("products"))
            .where("settled").select("fullVisitorId", "added_at", "products"))


def _report(spark: SparkSession, carts_dir: str, name: str, new: DataFrame | None, complete_until: int | None) -> None:
    snapshots.refuse_late(spark, f"{carts_dir}/carts", name)
    before = snapshots.latest_before(spark, f"{carts_dir}/open", name)
    events = spark.read.schema(EVENTS).parquet(before) if before else spark.createDataFrame([], EVENTS)
    found = find_carts(events if new is None else events.unionByName(new), complete_until).checkpoint()
    _reported(found).write.mode("overwrite").parquet(snapshots.snapshot_path(f"{carts_dir}/carts", name))
    if complete_until is not None:
        # A cart that is still open began at most one wait ago, and its products at most two.
        still_open = found.where(F.col("at") >= complete_until - 2 * WAIT_HOURS * HOUR_MS)
        (still_open.withColumn("told", F.col("told") | F.col("settled")).select("fullVisitorId", "at", "added", "bought", "skus", "told")
         .write.mode("overwrite").parquet(snapshots.snapshot_path(f"{carts_dir}/open", name)))


def run_abandoned_carts(spark: SparkSession, landing_dir: str, checkpoint_dir: str, carts_dir: str,
                        files_per_batch: int | None = None) -> None:
    """Report abandoned carts while daily shards stream in; each comes once, when nothing can change it any more.

    A micro-batch writes the carts it settled and the events it leaves open,
    both under its own number. One that is run again after a stop starts from
    the batch before and replaces what it had written, so no cart is lost or
    doubled. Read the carts with ``abandoned_carts``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("shard")).first()[0]
        if newest is None:
            return
        day = datetime.datetime.strptime(newest, "%Y%m%d").replace(tzinfo=datetime.timezone.utc)
        first_open = day - datetime.timedelta(days=LATENESS_DAYS, hours=EARLIEST_DAY_HOURS)
        _report(spark, carts_dir, f"{batch_id:012d}", cart_events(batch), int(first_open.timestamp()) * 1000)
    run_available(read_shards(spark, landing_dir, files_per_batch, SESSION_CARTS).writeStream.foreachBatch(write), checkpoint_dir)


def close_abandoned_carts(spark: SparkSession, carts_dir: str) -> None:
    """Report the carts that are still open, as no more sessions will come. The stream cannot go on afterwards."""
    _report(spark, carts_dir, END, None, None)


def abandoned_carts(spark: SparkSession, carts_dir: str) -> DataFrame:
    """All carts reported so far: ``fullVisitorId``, ``added_at`` (epoch milliseconds) and ``products``."""
    batches = snapshots.committed_batches(spark, f"{carts_dir}/carts")
    folders = [snapshots.snapshot_path(f"{carts_dir}/carts", b) for b in batches]
    return spark.read.schema(CARTS).parquet(*folders) if folders else spark.createDataFrame([], CARTS)

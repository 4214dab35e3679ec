"""Streaming traffic totals, funnel, final daily totals and de-duplication.

Every job processes whatever shards are available and then stops
(``availableNow``), which suits a scheduled run; the same query with a
processing-time trigger runs continuously. Progress, aggregation state
and sink commits live under ``checkpoint_dir``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions import percentage, row_digest, scale_micros
from clientele.operators.funnel import ADD_TO_CART, PURCHASE, VIEW
from clientele.operators.session_tables import FEW_REPEATS
from clientele.operators.traffic import PAGEVIEWS, REVENUE, TRANSACTIONS, session_month
from clientele.runtime import shared_dir
from clientele.sources import snapshots
from clientele.sources.schemas import SESSION_FUNNEL, SESSIONS

# Sessions reach their shard at most this many days after their own day.
LATENESS_DAYS = 2
# Extra day of slack: a shard split over two micro-batches must not make its
# own late rows look later than the watermark.
WATERMARK_SLACK_DAYS = 1
END_MARKER_SCHEMA = "event_time TIMESTAMP"
PASSED = "digest BINARY, shard STRING"


def read_shards(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None,
                schema: str = SESSIONS) -> DataFrame:
    """A streaming DataFrame of session rows from the shard landing folder.

    Files are taken oldest first, so shards delivered in order are
    processed in order; ``files_per_batch`` caps one micro-batch.
    ``schema`` may name only the fields a job needs.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_available(writer, checkpoint_dir: str) -> None:
    query = (writer.option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _overwrite_with(result_dir: str, finish):
    """A foreachBatch sink that adds the batch's complete result to ``result_dir`` as its newest version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(snapshots.snapshot_path(result_dir, f"{batch_id:012d}"))
    return write


def current_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest complete result; a version that is still being written is never seen."""
    return spark.read.parquet(snapshots.latest_before(spark, result_dir))


def run_monthly_traffic(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                        result_dir: str, files_per_batch: int | None = None) -> None:
    """Keep monthly visits, pageviews, transactions and revenue current.

    The aggregation state holds one row per month; after every
    micro-batch the result table is replaced by the complete totals, so
    readers always see the totals over every shard processed so far.
    """
    totals = (read_shards(spark, landing_dir, files_per_batch)
              .groupBy(session_month().alias("month"))
              .agg(F.count("fullVisitorId").alias("visits"),
                   F.sum(PAGEVIEWS).alias("views"),
                   F.sum(TRANSACTIONS).alias("transactions"),
                   F.sum(REVENUE).alias("revenue_micros")))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("month", "visits", "views", "transactions",
                            scale_micros("revenue_micros").alias("revenue"))
    run_available(totals.writeStream.outputMode("complete")
         .foreachBatch(_overwrite_with(result_dir, finish)), checkpoint_dir)


def run_conversion_funnel(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                          result_dir: str, files_per_batch: int | None = None) -> None:
    """Keep the monthly view, add-to-cart and purchase funnel current."""
    hits = (read_shards(spark, landing_dir, files_per_batch, SESSION_FUNNEL)
            .select(session_month().alias("month"), F.explode("hits").alias("h")))
    action = F.col("h.eCommerceAction.action_type")
    products = F.size("h.product")
    counts = (hits.groupBy("month")
              .agg(F.sum(F.when(action == VIEW, 1)).alias("num_product_view"),
                   F.sum(F.when(action == ADD_TO_CART, 1)).alias("num_addtocart"),
                   F.sum(F.when((action == PURCHASE) & (products > 0), products).cast("long"))
                   .alias("num_purchase")))

    def finish(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("num_product_view").isNotNull())
                .withColumn("addtocart_rate", percentage("num_addtocart", "num_product_view"))
                .withColumn("purchase_rate", percentage("num_purchase", "num_product_view")))
    run_available(counts.writeStream.outputMode("complete")
         .foreachBatch(_overwrite_with(result_dir, finish)), checkpoint_dir)


def run_daily_traffic(spark: SparkSession, landing_dir: str, control_dir: str,
                      checkpoint_dir: str, output_dir: str,
                      files_per_batch: int | None = None) -> None:
    """Append each session day's final totals once no more of its sessions can arrive.

    The event time is the session's own day and the watermark trails the
    newest day seen by the allowed lateness, so a day is appended to
    ``output_dir`` exactly once, when complete. The file sink records its
    commits in the checkpoint, so a restart never appends a day twice.
    End-of-input markers written by ``close_daily_traffic`` to
    ``control_dir`` (a folder of this job, not the input) advance the
    watermark past the last days; they are dropped before counting.
    """
    sessions = (read_shards(spark, landing_dir, files_per_batch)
                .select(F.to_timestamp("date", "yyyyMMdd").alias("event_time"),
                        F.col(PAGEVIEWS).alias("pageviews"),
                        F.col(TRANSACTIONS).alias("transactions"),
                        F.col(REVENUE).alias("revenue"), F.lit(False).alias("marker")))
    # The control folder must exist before the stream starts.
    spark.createDataFrame([], END_MARKER_SCHEMA).write.mode("append").parquet(control_dir)
    markers = (spark.readStream.schema(END_MARKER_SCHEMA).option("maxFilesPerTrigger", 1)
               .parquet(control_dir)
               .select("event_time", F.lit(None).cast("bigint").alias("pageviews"),
                       F.lit(None).cast("bigint").alias("transactions"),
                       F.lit(None).cast("bigint").alias("revenue"), F.lit(True).alias("marker")))
    delay = f"{LATENESS_DAYS + WATERMARK_SLACK_DAYS} days"
    # Markers stay in the stream up to the aggregation (a filter would be
    # pushed below the watermark and hide them); they count as no session,
    # and their own group is dropped from the output.
    is_session = ~F.col("marker")
    days = (sessions.unionByName(markers)
            .withWatermark("event_time", delay)
            .groupBy("event_time")
            .agg(F.sum(F.when(is_session, 1)).alias("sessions"),
                 F.sum("pageviews").alias("pageviews"),
                 F.sum("transactions").alias("transactions"),
                 F.sum("revenue").alias("revenue_micros"))
            .where(F.col("sessions").isNotNull())
            .select(F.to_date("event_time").alias("day"), "sessions", "pageviews",
                    "transactions", scale_micros("revenue_micros").alias("revenue")))
    run_available(days.writeStream.outputMode("append").format("parquet")
         .option("path", output_dir), checkpoint_dir)


def close_daily_traffic(spark: SparkSession, control_dir: str, last_shard: str) -> None:
    """Declare that no shard after ``last_shard`` (``yyyyMMdd``) will arrive.

    Writes end-of-input markers whose time lies past every day that
    ``last_shard`` can still hold, so the next run appends those days. The
    markers go in two files, read in two micro-batches: the first moves
    the watermark, the second lets the aggregation emit what it closed.
    """
    end = (datetime.datetime.strptime(last_shard, "%Y%m%d")
           + datetime.timedelta(days=LATENESS_DAYS + WATERMARK_SLACK_DAYS + 1))
    for offset in (0, 1):
        stamp = end + datetime.timedelta(seconds=offset)
        (spark.createDataFrame([(stamp,)], END_MARKER_SCHEMA).coalesce(1)
         .write.mode("append").parquet(control_dir))


def _recent_passes(spark: SparkSession, output_dir: str, batch_id: str, first_day: datetime.date) -> DataFrame:
    """``digest`` and the latest shard that passed, over earlier batches and shards from ``first_day`` on.

    Batches come in shard order, so older ones are not even listed.
    """
    folders = []
    for earlier in reversed([b for b in snapshots.committed_batches(spark, output_dir) if b < batch_id]):
        shards = snapshots.partition_folders(spark, snapshots.snapshot_path(output_dir, earlier), "shard")
        recent = [folder for shard, folder in shards.items() if shard >= first_day.strftime("%Y%m%d")]
        if shards and not recent:
            break
        folders += recent
    passed = (spark.read.schema(PASSED).option("basePath", output_dir).parquet(*folders) if folders
              else spark.createDataFrame([], PASSED))
    return passed.groupBy("digest").agg(F.max("shard").alias("last"))


def run_dedup_sessions(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                       output_dir: str, files_per_batch: int | None = None) -> None:
    """Pass each session row on, but drop copies that are delivered again within two days.

    A copy equals, in every column but ``shard`` (the delivery day), a row that
    passed in the same shard or up to two days before. Rows are compared by a
    128-bit digest that is kept with them, so the output is also the job's
    memory: a batch reads the digests of the last two days and nothing else.
    Rows whose digest is new are written from where they were read; only those
    delivered before or more than once are brought together.
    Every micro-batch adds one version that counts once it is complete, and a
    batch that is run again replaces its own, so a restart neither drops a first
    copy nor passes a second one. Read the output with ``passed_sessions``.
    """
    shared_dir(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        name, own = f"{batch_id:012d}", [c for c in batch.columns if c != "shard"]
        first = batch.agg(F.min("shard")).first()[0]
        if first is None:
            return
        earliest = datetime.datetime.strptime(first, "%Y%m%d").date() - datetime.timedelta(days=LATENESS_DAYS)
        rows = batch.withColumn("digest", F.unhex(row_digest(*own)))
        repeated = (rows.groupBy("digest").agg(F.count("*").alias("n")).join(_recent_passes(spark, output_dir, name, earliest), "digest", "left")
                    .where("n > 1 OR last IS NOT NULL").select("digest", "last").checkpoint())
        few = repeated.count() <= FEW_REPEATS
        repeated = F.broadcast(repeated) if few else repeated
        copies = (rows.join(repeated, "digest")
                  .groupBy("digest").agg(F.array_sort(F.collect_set("shard")).alias("shards"), F.any_value(F.struct(*own)).alias("row"),
                                         F.any_value("last").alias("last")))
        days = lambda shard: F.unix_date(F.to_date(shard, "yyyyMMdd"))
        start = F.struct(F.col("last"), F.array().cast("array<string>").alias("passing"))
        passing = F.aggregate("shards", start, lambda seen, shard: F.when(
            seen["last"].isNull() | (days(shard) - days(seen["last"]) > LATENESS_DAYS),
            F.struct(shard.alias("last"), F.array_append(seen["passing"], shard).alias("passing"))).otherwise(seen))
        passed = copies.select("digest", "row.*", F.explode(passing["passing"]).alias("shard"))
        new = rows.join(repeated, "digest", "left_anti").select(*passed.columns)
        passed = new.union(passed.hint("rebalance", "shard")) if few else new.union(passed).hint("rebalance", "shard")
        passed.write.mode("overwrite").partitionBy("shard").parquet(
            snapshots.snapshot_path(output_dir, name))
    run_available(read_shards(spark, landing_dir, files_per_batch).writeStream.foreachBatch(write), checkpoint_dir)


def passed_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """The session rows that ``run_dedup_sessions`` has passed so far."""
    folders = [snapshots.snapshot_path(output_dir, b) for b in snapshots.committed_batches(spark, output_dir)]
    if not folders:
        return spark.createDataFrame([], SESSIONS)
    return spark.read.schema(SESSIONS).option("basePath", output_dir).parquet(*folders)

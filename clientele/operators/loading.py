"""Loading raw files into clean tables: validation, resumable loads, upserts.

Loads are written so that a stop at any point is repaired by running the
same call again: work is done in units (a group of shards, one batch)
whose output replaces, never appends to, what an earlier attempt left.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions import parse_dotted_date
from clientele.runtime import new_run_dir
from clientele.sources import overwrite_partitions, write_partitioned, write_table
from clientele.sources import snapshots
from clientele.sources.schemas import SESSIONS

log = logging.getLogger("clientele")

# Shards loaded per write; a stop loses at most one group's work.
SHARDS_PER_WRITE = 31


def is_calendar_day(c: str) -> Column:
    """``yyyyMMdd`` text naming a real calendar day."""
    return F.col(c).rlike("^[0-9]{8}$") & F.try_to_date(F.col(c), "yyyyMMdd").isNotNull()


def valid_session(sessions: DataFrame) -> Column:
    """A session row can be loaded: it has a visitor and real day and shard dates."""
    return (F.col("fullVisitorId").isNotNull() & is_calendar_day("date")
            & is_calendar_day("shard"))


def shard_load_report(spark: SparkSession, sessions: DataFrame, target: str) -> DataFrame:
    """Per delivered shard: rows in ``target``, those from another day, and invalid rows delivered."""
    valid = F.coalesce(valid_session(sessions), F.lit(False))
    delivered = (sessions.groupBy(F.col("shard").alias("delivered"))
                 .agg(F.count_if(~valid).alias("rejected")))
    table = (spark.read.schema(SESSIONS).parquet(target)
             if snapshots.partition_folders(spark, target, "shard")
             else spark.createDataFrame([], SESSIONS))
    loaded = (table.groupBy("shard")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("date") != F.col("shard")).alias("late_rows")))
    return (delivered.join(loaded, F.col("delivered") == F.col("shard"), "left")
            .select(F.col("delivered").alias("shard"), F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("late_rows", F.lit(0)).alias("late_rows"), "rejected"))


def load_session_shards(spark: SparkSession, sessions: DataFrame, target: str,
                        quarantine: str, shards_per_write: int = SHARDS_PER_WRITE) -> DataFrame:
    """Write valid session rows, unchanged, into ``target`` partitioned by shard.

    The input is read once and cut by shard. Shards are then written a group
    at a time with dynamic partition overwrite,
    and each finished group is recorded under ``target/_progress``. A rerun
    after a stop skips recorded groups and rewrites the interrupted one,
    whose partial files are replaced rather than added to, so every shard
    ends up written exactly once. Each delivery's invalid rows go to a
    snapshot of their own in ``quarantine``, named by a digest of the rows,
    so a rerun adds nothing. Returns the per-shard report.
    """
    valid = F.coalesce(valid_session(sessions), F.lit(False))
    progress = f"{target}/_progress"
    done = set()
    for batch in snapshots.committed_batches(spark, progress):
        done.update(r.shard for r in spark.read.parquet(snapshots.snapshot_path(progress, batch))
                    .select("shard").collect())
    # One name per calendar day: the list is bounded by the date range, not the rows.
    todo = sorted(r.shard for r in sessions.where(valid).select("shard").distinct().collect()
                  if r.shard not in done)
    waiting = sessions.where(valid & F.col("shard").isin(todo))
    cut = write_partitioned(waiting, f"{new_run_dir(spark, 'session_shards')}/sessions", "shard") if todo else None
    for i in range(0, len(todo), shards_per_write):
        group = todo[i:i + shards_per_write]
        rows = (spark.read.schema(sessions.schema).option("basePath", cut)
                .parquet(*(f"{cut}/shard={s}" for s in group)).select(*sessions.columns))
        overwrite_partitions(rows, target, "shard")
        (spark.createDataFrame([(s,) for s in group], "shard string").coalesce(1)
         .write.mode("overwrite").parquet(snapshots.snapshot_path(progress, group[0])))
        log.info("loaded shards %s..%s", group[0], group[-1])
    rejected = sessions.where(~valid)
    count, digest = rejected.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64(*rejected.columns).cast("decimal(38,0)"))).first()
    rejects = snapshots.snapshot_path(quarantine, f"{count}-{digest or 0}")
    if not snapshots.is_committed(spark, rejects):
        write_table(rejected, rejects, mode="overwrite")
    return shard_load_report(spark, sessions, target)


def replace_shards(batch: DataFrame, target: str) -> DataFrame:
    """Replace every shard present in ``batch`` wholesale; other shards keep their rows.

    Applying the same batch again leaves the same table.
    """
    overwrite_partitions(batch, target, "shard")
    return batch


def shard_row_counts(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Rows per shard of a shard-partitioned table."""
    return (spark.read.schema(schema).parquet(table)
            .groupBy("shard").agg(F.count(F.lit(1)).alias("rows")))


def split_parsed_dates(df: DataFrame, date_col: str, parsed: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose dotted date parses, with ``parsed`` added; rows whose date does not)."""
    with_date = df.withColumn(parsed, parse_dotted_date(date_col))
    return (with_date.where(F.col(parsed).isNotNull()),
            df.where(parse_dotted_date(date_col).isNull()))


def upsert_batch(spark: SparkSession, table_dir: str, batch_id: str, rows: DataFrame,
                 key: list[str]) -> str:
    """Merge ``rows`` into the table by ``key``: new keys inserted, known keys replaced.

    Only the batch's own rows are written, whatever the size of the table;
    ``current_table`` takes each key's newest row. A batch
    already committed is left as it is, so rerunning one batch or all of
    them after a stop changes nothing. Within the batch, rows sharing a key
    collapse to one (the largest row, so the choice is deterministic).
    A batch whose id sorts before a committed one is refused. Returns the
    path of the batch.
    """
    target = snapshots.snapshot_path(table_dir, batch_id)
    if snapshots.is_committed(spark, target):
        return target
    snapshots.refuse_late(spark, table_dir, batch_id)
    others = [c for c in rows.columns if c not in key]
    updates = (rows.groupBy(*key).agg(F.max(F.struct(*others)).alias("_row"))
               .select(*key, "_row.*"))
    (updates.select(F.lit(batch_id).alias("version"), F.struct(*key).alias("key"), F.struct(*rows.columns).alias("row"))
     .write.mode("overwrite").parquet(target))
    return target


def merge_purchase_batch(spark: SparkSession, table_dir: str, quarantine_dir: str,
                         batch_id: str, raw: DataFrame) -> str:
    """Parse one batch of raw purchases, quarantine bad dates, upsert by purchase id."""
    if not snapshots.is_committed(spark, snapshots.snapshot_path(table_dir, batch_id)):
        snapshots.refuse_late(spark, table_dir, batch_id)
    good, bad = split_parsed_dates(raw, "purchase_date", "parsed_date")
    target = snapshots.snapshot_path(quarantine_dir, batch_id)
    if not snapshots.is_committed(spark, target):
        bad.write.mode("overwrite").parquet(target)
    typed = good.select("user_id", "purchase_id", F.col("parsed_date").alias("purchase_date"),
                        "venue_id", "product_line")
    return upsert_batch(spark, table_dir, batch_id, typed, ["purchase_id"])


def current_table(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """A batch-merged table: of each key the row in the newest committed batch."""
    batches = snapshots.committed_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], schema)
    return (spark.read.parquet(*(snapshots.snapshot_path(table_dir, b) for b in batches))
            .groupBy("key").agg(F.max_by("row", "version").alias("row"))
            .select("row.*").to(spark.createDataFrame([], schema).schema))



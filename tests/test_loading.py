"""Resumable loads and batch upserts."""

import pytest
from pyspark.sql import functions as F

from clientele.operators import loading
from clientele.plans import web
from clientele.runtime import new_run_dir
from clientele.sources import snapshots
from clientele.sources.schemas import SESSIONS
from tests.compare import assert_matches_sql, rows_of


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_load_report_matches_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(web.load_session_shards(spark, data_dir), data_dir,
                       web.LOAD_SESSION_SHARDS_SQL)


def test_load_resumes_after_a_stop(spark, sf001):
    sessions = web._sessions(spark, sf001)
    run = new_run_dir(spark, "load_resume_test")
    target, quarantine = f"{run}/sessions", f"{run}/rejected"
    # A first attempt that loaded only the shards of 2016 before stopping.
    loading.load_session_shards(spark, sessions.where(F.col("shard") < "20170101"), target,
                                quarantine, shards_per_write=40)
    loading.load_session_shards(spark, sessions, target, quarantine, shards_per_write=40)
    loading.load_session_shards(spark, sessions, target, quarantine, shards_per_write=40)
    loaded = spark.read.schema(SESSIONS).parquet(target)
    valid = sessions.where(F.coalesce(loading.valid_session(sessions), F.lit(False)))
    assert loaded.count() == valid.count()
    assert loaded.exceptAll(valid).count() == 0 and valid.exceptAll(loaded).count() == 0


def test_upsert_is_idempotent(spark):
    run = new_run_dir(spark, "upsert_test")
    schema = "k string, v int"
    b1 = spark.createDataFrame([("a", 1), ("b", 1), ("b", 1)], schema)
    b2 = spark.createDataFrame([("b", 2), ("c", 2)], schema)
    loading.upsert_batch(spark, run, "01", b1, ["k"])
    loading.upsert_batch(spark, run, "02", b2, ["k"])
    loading.upsert_batch(spark, run, "01", b1, ["k"])
    loading.upsert_batch(spark, run, "02", b2, ["k"])
    assert snapshots.committed_batches(spark, run) == ["01", "02"]
    table = loading.current_table(spark, run, schema)
    assert sorted(rows_of(table)) == [("a", 1), ("b", 2), ("c", 2)]


def test_busy_partition_is_written_by_several_tasks(spark):
    """A shard holding most rows is split into several files; small shards mostly get one.

    A small shard that hashes to the busy shard's partition shares its
    split and gets several files too.
    """
    import os

    from clientele.sources import write_partitioned

    df = spark.range(0, 400_000).select(
        F.when(F.col("id") % 50 == 0, F.concat(F.lit("2017"), (F.col("id") % 7 + 10).cast("string")))
        .otherwise(F.lit("201701")).alias("shard"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1m")
    try:
        target = write_partitioned(df, f"{new_run_dir(spark, 'busy_partition')}/t", "shard")
    finally:
        spark.conf.set(key, before)
    root = target.replace("file:", "")
    files = {d: [f for f in os.listdir(os.path.join(root, d)) if f.endswith(".parquet")]
             for d in os.listdir(root) if d.startswith("shard=")}
    assert len(files["shard=201701"]) > 1
    small = [len(v) for d, v in files.items() if d != "shard=201701"]
    assert len(small) == 7 and sum(n == 1 for n in small) >= 4
    assert spark.read.parquet(target).count() == 400_000


def test_rejects_of_every_delivery_are_kept(spark, sf0001):
    sessions = web._sessions(spark, sf0001)
    run = new_run_dir(spark, "second_delivery_test")
    target, quarantine = f"{run}/sessions", f"{run}/rejected"
    first = sessions.where(F.col("shard") < "20170101")
    # The second delivery has visits whose day is broken on purpose.
    later = sessions.where(F.col("shard") >= "20170601")
    broken = later.withColumn("date", F.when(F.pmod(F.col("visitId"), F.lit(5)) == 0, "20170231").otherwise(F.col("date")))
    n_bad = broken.where("date = '20170231'").count()
    loading.load_session_shards(spark, first, target, quarantine)
    for _ in range(2):  # a rerun adds nothing
        report = loading.load_session_shards(spark, broken, target, quarantine)
    assert n_bad > 0 and report.agg(F.sum("rejected")).first()[0] == n_bad
    assert spark.read.parquet(quarantine).count() == n_bad
    assert spark.read.schema(SESSIONS).parquet(target).count() == first.count() + broken.count() - n_bad


def test_late_batches_are_refused(spark):
    run = new_run_dir(spark, "late_batch_test")
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    loading.upsert_batch(spark, run, "202003", rows, ["k"])
    with pytest.raises(ValueError, match="202002"):
        loading.upsert_batch(spark, run, "202002", rows, ["k"])
    loading.upsert_batch(spark, run, "202003", rows, ["k"])


def test_overlapping_targets_are_refused(spark, tmp_path, monkeypatch):
    from clientele.sources import overwrite_partitions, write_table

    source = tmp_path / "in put" / "t"
    spark.range(5).selectExpr("id", "'x' AS shard").write.parquet(str(source))
    df = spark.read.parquet(str(source))
    file = next(source.glob("*.parquet"))
    for target in (str(source), f"file:{source}", str(source.parent), f"{source}/sub", f"{tmp_path}/other/../in put/t", str(file)):
        for write in (lambda t: write_table(df, t, mode="overwrite"), lambda t: overwrite_partitions(df, t)):
            with pytest.raises(ValueError, match="overlaps"):
                write(target)
    write_table(df, str(tmp_path / "in put" / "t2"))
    assert df.count() == 5

"""Copies and abandoned carts in made-up streams of a few shards."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from clientele.runtime import new_run_dir
from clientele.sources import read_table
from clientele.streaming import carts, shards

HOUR = 3_600_000


def deliver(rows, landing, shard):
    rows.withColumn("shard", F.lit(shard)).coalesce(1).write.mode("append").partitionBy("shard").parquet(landing)


@pytest.mark.parametrize("files", [1, 128])
def test_copies_within_two_days_are_dropped(spark, sf001, files):
    sessions = read_table(spark, sf001, "sessions").where("shard = '20170110'").distinct().orderBy("fullVisitorId", "visitId").limit(20).checkpoint()
    odd = sessions.limit(1).withColumn("totals", F.expr("named_struct('visits', null, 'hits', 1L, 'pageviews', null, 'timeOnSite', null, "
                                                       "'bounces', 1L, 'transactions', null, 'totalTransactionRevenue', null, 'newVisits', null)"))
    moved = odd.withColumn("totals", F.col("totals").withField("newVisits", F.lit(1)).withField("bounces", F.lit(None).cast("long")))
    rows = sessions.union(odd).union(moved)  # two rows that differ only in which of two fields is null
    run = new_run_dir(spark, "dedup_copies_test")
    args = (spark, f"{run}/landing", f"{run}/checkpoint", f"{run}/out", files)
    for shard in ("20170130", "20170131", "20170201"):
        deliver(rows.union(rows), f"{run}/landing", shard)
    shards.run_dedup_sessions(*args)
    # a restart; the copy of 2 February comes three days after the one that passed
    for shard in ("20170202", "20170203", "20170220"):
        deliver(rows, f"{run}/landing", shard)
    shards.run_dedup_sessions(*args)
    shards.run_dedup_sessions(*args)
    passed = shards.passed_sessions(spark, f"{run}/out")
    assert {r["shard"]: r["count"] for r in passed.groupBy("shard").count().collect()} == {
        "20170130": 22, "20170202": 22, "20170220": 22}
    whole = lambda df: sorted(r[0] for r in df.select(F.to_json(F.struct(*[c for c in sessions.columns if c != "shard"]))).collect())
    assert whole(passed) == sorted(whole(rows) * 3)


def carts_by_hand(events):
    """(visitor, moment, products) of every abandoned cart among (visitor, moment, kind, skus)."""
    found, wait = set(), 72 * HOUR
    for v, t, kind, _ in events:
        own = [e for e in events if e[0] == v]
        if kind == "3" and not any(t <= e[1] <= t + wait and (e[2] == "6" or e[1] > t) for e in own):
            left = {s for _, b, k, skus in own if k == "3" and t - wait <= b <= t
                    and not any(e[2] == "6" and b <= e[1] <= t for e in own) for s in skus if s}
            found.add((v, t, ",".join(sorted(left)) or None))
    return found


def test_each_cart_comes_once(spark):
    chance, start, rows, events = random.Random(3), 1_485_907_200, [], []  # 1 February 2017
    for day, visitor in itertools.product(range(25), "abcde"):
        for _ in range(chance.choice([0, 0, 1, 2])):
            begin, hits = start + day * 86400 + chance.choice([0, 3600, 43200]), []
            for _ in range(chance.choice([1, 2])):
                kind, skus = chance.choice(["3", "3", "3", "6", "2"]), chance.choice([["x"], ["y", "x"], ["é", None], []])
                hits.append((chance.choice([0, 0, 1, None]), (kind,), [(s,) for s in skus]))
            shard = f"201702{1 + day + chance.choice([0, 0, 1, 2]):02d}"
            rows += [(visitor, begin, shard, hits)] * chance.choice([1, 1, 2])
            events += [(visitor, begin * 1000 + t, kind, skus) for t, (kind,), _ in hits if t is not None
                       for skus in [[s for (s,) in _]] if kind in "36"]
    sessions, expected = spark.createDataFrame(rows, carts.SESSION_CARTS), carts_by_hand(events)
    assert len(expected) > 5 and any(e[2] is None for e in expected)
    for files in (1, 5):
        run = new_run_dir(spark, "carts_test")
        reported = []
        for first, last in (("20170201", "20170212"), ("20170213", "20170231")):
            for shard in sorted({r[2] for r in rows if first <= r[2] <= last}):
                deliver(sessions.where(F.col("shard") == shard), f"{run}/landing", shard)
            carts.run_abandoned_carts(spark, f"{run}/landing", f"{run}/checkpoint", f"{run}/carts", files)
            reported.append(carts.abandoned_carts(spark, f"{run}/carts").count())
        assert 0 < reported[0] < reported[1] < len(expected)
        carts.close_abandoned_carts(spark, f"{run}/carts")
        carts.close_abandoned_carts(spark, f"{run}/carts")
        found = [tuple(r) for r in carts.abandoned_carts(spark, f"{run}/carts").collect()]
        assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("few", [shards.FEW_REPEATS, 0])
def test_new_rows_are_written_as_they_were_delivered(spark, sf001, monkeypatch, few):
    monkeypatch.setattr(shards, "FEW_REPEATS", few)
    rows = read_table(spark, sf001, "sessions").distinct().orderBy("visitId", "fullVisitorId").limit(200).checkpoint()
    run = new_run_dir(spark, "dedup_order_test")
    args = (spark, f"{run}/landing", f"{run}/checkpoint", f"{run}/out")
    deliver(rows, f"{run}/landing", "20170130")
    shards.run_dedup_sessions(*args)
    passed, delivered = ([tuple(r) for r in df.select("visitId", "fullVisitorId").collect()] for df in (shards.passed_sessions(spark, f"{run}/out"), rows))
    assert passed == delivered if few else sorted(passed) == sorted(delivered)
    deliver(rows.limit(50).union(rows.limit(50)), f"{run}/landing", "20170202")
    deliver(rows.limit(50), f"{run}/landing", "20170203")
    shards.run_dedup_sessions(*args)
    counts = {r["shard"]: r["count"] for r in shards.passed_sessions(spark, f"{run}/out").groupBy("shard").count().collect()}
    assert counts == {"20170130": 200, "20170202": 50}

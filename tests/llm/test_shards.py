"""Sharding keeps every row, balances bytes and keeps copies together where it can."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clientele.llm.shards import even_shards, text_order


def shard(spark, rows, n):
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return even_shards(docs, text_order(F.col("text"), F.col("doc_id")), size, n).collect()


def test_hot_text_is_split_and_sizes_are_even(spark):
    rows = [(i, "copied " * 20 if i % 3 == 0 else f"text {i} " * (i % 40), None) for i in range(6000)]
    found = shard(spark, rows, 16)
    assert Counter(r.doc_id for r in found) == Counter(i for i, _, _ in rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    mean = sum(sizes.values()) / 16
    assert sorted(sizes) == list(range(16))
    assert max(abs(s - mean) for s in sizes.values()) < 0.03 * mean
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_share_a_shard_when_small(spark):
    found = shard(spark, [(i, f"text {i % 900} " * 5, None) for i in range(2700)], 4)
    shards = defaultdict(set)
    for r in found:
        shards[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 3


def test_odd_rows(spark):
    assert shard(spark, [], 4) == []
    found = shard(spark, [(None, None, None), (1, "", None), (1, "", None), (2, "é" * 50000, None)], 2)
    assert len(found) == 4 and len({(r.shard, r.slot) for r in found}) == 4

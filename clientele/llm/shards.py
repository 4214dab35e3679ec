"""Even shards by a histogram sort.

Rows are ordered by a 64-bit key. The bytes below candidate boundaries are
counted exactly over all partitions; where a shard's boundary is not yet met
within the tolerance, the next round counts at finer candidates inside that
range only. Once all boundaries stand, each row moves once, to its final place.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.runtime import shared_dir

TOLERANCE = 0.005
DIGIT_BITS = 12
KEY_BITS = 64


def text_order(text: Column, doc_id: Column) -> Column:
    """A sort key that puts equal texts side by side, and copies of one text in the order of a hash of their ids."""
    low = F.xxhash64(doc_id).bitwiseAND(0xFFFFFFFF)
    return F.shiftleft(F.xxhash64(F.coalesce(text, F.lit(""))), 32).bitwiseOR(low)


def _digits(key: Column, level: int) -> Column:
    """The first ``level`` digits of the key, the rest 0."""
    unused = KEY_BITS - DIGIT_BITS * level
    return F.shiftleft(F.shiftrightunsigned(key, unused), unused)


def even_shards(rows: DataFrame, key: Column, size: Column, n_shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (place in the shard, gapless from 0).

    Shards are ranges of the 64-bit ``key``, compared without sign. Each
    shard boundary lies within ``tolerance`` of a shard's mean size from its
    ideal place, unless rows of one single key span it: these stay together,
    as do repeated rows. ``size`` must not be null. Existing columns
    ``shard`` and ``slot`` are replaced. An empty table stays empty.
    """
    shared_dir(rows.sparkSession)
    rows = rows.drop("shard", "slot").withColumn("_key", key)
    sizes = rows.select("_key", size.cast("long").alias("size")).checkpoint()

    # ranges of keys by their first key: (bytes, rows)
    ranges: dict[int, tuple[int, int]] = {}
    split: list[list[int]] = []
    inside = sizes
    for level in range(1, KEY_BITS // DIGIT_BITS + 1):
        start = _digits(F.col("_key"), level)
        ranges |= {r.start: (r.bytes, r.rows) for r in inside.groupBy(start.alias("start")).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
        widen = _unsettled(ranges, n_shards, tolerance)
        if not widen:
            break
        if level < KEY_BITS // DIGIT_BITS:
            split.append(widen)
            inside = inside.where(start.isin(widen))
            for s in widen:
                del ranges[s]
    first = _digits(F.col("_key"), 1)
    for level, widen in enumerate(split, 1):
        first = F.when(_digits(F.col("_key"), level).isin(widen), _digits(F.col("_key"), level + 1)).otherwise(first)

    places, total, below, filled = [], sum(b for b, _ in ranges.values()), 0, Counter()
    for s in sorted(ranges, key=lambda s: s % (1 << KEY_BITS)):
        size_here, rows_here = ranges[s]
        # the shard whose ideal stretch holds the middle of this range
        shard = min(n_shards - 1, (2 * below + size_here) * n_shards // (2 * total)) if total else 0
        places.append((s, shard, filled[shard]))
        filled[shard] += rows_here
        below += size_here
    table = rows.sparkSession.createDataFrame(places, "_range long, shard int, _before long")
    order = "row_number() OVER (PARTITION BY _range ORDER BY _key)"
    # at most a few thousand ranges a level, whatever the number of rows
    return (rows.withColumn("_range", first).join(F.broadcast(table), "_range")
            .withColumn("slot", F.col("_before") + F.expr(order) - 1)
            .drop("_range", "_before", "_key"))


def _unsettled(ranges: dict[int, tuple[int, int]], n_shards: int, tolerance: float) -> list[int]:
    """Ranges to count more finely: they hold a boundary that neither of their ends meets, or too many rows for a task."""
    total, rows = sum(b for b, _ in ranges.values()), sum(n for _, n in ranges.values())
    most, mean = max(1000, 8 * rows >> DIGIT_BITS), total / n_shards
    below, found = 0, []
    for s in sorted(ranges, key=lambda s: s % (1 << KEY_BITS)):
        size, n = ranges[s]
        boundary = mean * ((below + tolerance * mean) // mean + 1) if total else 0
        if n > most or (n > 1 and boundary < below + size - tolerance * mean):
            found.append(s)
        below += size
    return found

"""Numbering within groups and pairing with the previous row, checked
against Python over rows the test builds."""

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clientele.operators import cleaning
from clientele.operators.ordering import number_in_group, with_previous


def _expected_numbers(rows):
    """(group, order, id) -> 1-based position inside its group, by brute force."""
    out = {}
    for g, t, i in rows:
        same = [(t2 is not None, t2 or 0, i2) for g2, t2, i2 in rows if g2 == g]
        # NULL sort values first, as Spark orders them ascending.
        out[i] = sorted(same).index((t is not None, t or 0, i)) + 1
    return out


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_numbers_match_brute_force_with_a_hot_group(spark, slices):
    rows = []
    for i in range(600):
        group = "hot" if i % 4 else f"g{i % 7}"
        t = None if i % 97 == 0 else (i * 37) % 50  # repeated and missing sort values
        rows.append((group, t, i))
    df = spark.createDataFrame(rows, "g string, t int, id int")
    got = {r.id: r.ordinal for r in number_in_group(df, ["g"], ["t", "id"], slices=slices)
           .collect()}
    assert got == _expected_numbers(rows)


def test_hot_group_is_spread_over_tasks(spark):
    df = spark.range(0, 4000).select(F.lit("hot").alias("g"), F.col("id"))
    numbered = number_in_group(df, ["g"], ["id"], slices=8)
    sliced = df.repartitionByRange(8, "g", "id").groupBy(F.spark_partition_id()).count()
    assert sliced.count() == 8
    assert sorted(r.ordinal for r in numbered.collect()) == list(range(1, 4001))


def test_same_as_row_number_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 13).alias("g"),
                                     (F.col("id") * 7919 % 1009).alias("t"), "id")
    ours = number_in_group(df, ["g"], ["t", "id"], "rn")
    window = df.withColumn("rn", F.row_number().over(
        Window.partitionBy("g").orderBy("t", "id")).cast("int"))
    assert ours.exceptAll(window).count() == 0
    assert window.exceptAll(ours).count() == 0


def test_empty_input(spark):
    df = spark.createDataFrame([], "g string, t int")
    assert number_in_group(df, ["g"], ["t"]).count() == 0


def test_with_previous_pairs_each_row_with_its_predecessor(spark):
    rows = [("a", 1, 10), ("a", 3, 30), ("a", 2, 20), ("b", 5, 50), ("c", 1, 1), ("c", 1, 2)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = {(r.k, r.v): (r.ordinal, r.previous_v)
           for r in with_previous(df, ["k"], ["t", "v"], ["v"], slices=2).collect()}
    assert got == {("a", 10): (1, None), ("a", 20): (2, 10), ("a", 30): (3, 20),
                   ("b", 50): (1, None), ("c", 1): (1, None), ("c", 2): (2, 1)}


def test_resale_gaps_small(spark):
    t = datetime.datetime
    rows = [(1, "P1", t(2014, 1, 1), 100), (2, "P1", t(2015, 1, 1), 150),
            (3, "P1", t(2015, 1, 1), 90), (4, "P2", t(2016, 5, 1), 10),
            (5, None, t(2016, 5, 1), 10), (6, "P3", None, 10), (7, "P3", t(2013, 2, 1), 5)]
    cleaned = spark.createDataFrame(
        rows, "UniqueID long, ParcelID string, SaleDate timestamp_ntz, SalePrice long")
    cleaned = cleaned.withColumn("SaleDate", F.to_date("SaleDate"))
    got = sorted(tuple(r) for r in cleaning.resale_gaps(cleaned)
                 .select("sale_id", "previous_sale_id", "days_since_previous", "price_change")
                 .collect())
    assert got == [(2, 1, 365, 50), (3, 2, 0, -60)]

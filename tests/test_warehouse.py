"""The session warehouse: linked keys, unchanged values, and earlier versions that survive a failed run."""

import pytest
from pyspark.sql import functions as F

from clientele.operators import warehouse
from clientele.plans import web
from clientele.runtime import new_run_dir
from clientele.sources import read_table
from clientele.sources.publishing import check_keys, publish_tables, published_tables, read_published


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_tables_fit_together(spark, request, data):
    data_dir = request.getfixturevalue(data)
    target = f"{new_run_dir(spark, 'warehouse_test')}/shop"
    found = {r.table_name: r for r in web.build_session_warehouse(spark, data_dir, target).collect()}
    sessions = read_table(spark, data_dir, "sessions").distinct()
    hits = sessions.select(F.explode("hits").alias("h"))
    products = hits.select(F.explode("h.product").alias("p"))
    assert {n: r.rows for n, r in found.items()} == {
        "visits": sessions.count(), "hits": hits.count(), "hit_products": products.count(),
        "visitors": sessions.select("fullVisitorId").distinct().count(),
        "products": products.where("p.productSKU IS NOT NULL").select("p.productSKU").distinct().count()}
    table = {n: spark.read.parquet(r.location) for n, r in found.items()}
    rejoined = table["hits"].join(table["visits"], "visit_key").groupBy("date").agg(F.sum("time").alias("t")).collect()
    assert {tuple(r) for r in rejoined} == {tuple(r) for r in sessions.select("date", F.explode("hits.time").alias("t")).groupBy("date").sum("t").collect()}
    names = products.groupBy("p.productSKU", "p.v2ProductName").count().where("productSKU IS NOT NULL AND v2ProductName IS NOT NULL").collect()
    usual = {}
    for sku, name, n in sorted(names, key=lambda r: (-r[2], r[1].encode())):
        usual.setdefault(sku, name)
    assert {r.productSKU: r.v2ProductName for r in table["products"].collect() if r.v2ProductName} == usual
    keys = {r[0] for r in table["visits"].select("visit_key").collect()}
    again = web.build_session_warehouse(spark, data_dir, target)
    assert {r.table_name: r.rows for r in again.collect()} == {n: r.rows for n, r in found.items()}
    assert {r[0] for r in read_published(spark, target, "visits").select("visit_key").collect()} == keys


def test_failed_run_leaves_the_tables_before(spark):
    target = new_run_dir(spark, "publishing_test")
    assert published_tables(spark, target).isEmpty()
    publish_tables(spark, target, {"a": spark.range(3)})
    broken = {"a": spark.range(2).union(spark.range(2)), "b": lambda written: written["a"].select((F.col("id") + 1).alias("id"))}
    for keys, references in (({"a": ["id"]}, {}), ({}, {("b", "a"): ["id"]})):
        with pytest.raises(ValueError):
            publish_tables(spark, target, broken, lambda written: check_keys(written, keys, references))
    assert read_published(spark, target, "a").count() == 3
    with pytest.raises(ValueError):
        read_published(spark, target, "b")


def test_visits_without_copies_are_not_shuffled(spark, sf0001):
    visits = warehouse.keyed_visits(read_table(spark, sf0001, "sessions"))
    plan = visits._jdf.queryExecution().executedPlan().toString()
    first, scan, _ = plan.partition("FileScan")
    assert scan and "Exchange" not in first, plan

"""Recommendations on made-up visits, and how many later purchases they foresee."""

from pyspark.sql import functions as F

from clientele.operators.recommendations import browsed_products, recommend_products
from clientele.plans import web
from clientele.sources import read_table
from clientele.sources.schemas import SESSION_PRODUCTS
from tests.conftest import scale_dir

DAY = "20170701"


def _session(visitor, date, *hits):
    return visitor, 1, date, date, [(i, (action,), [(sku, sku, 1, 1, None) for sku in skus]) for i, (action, skus) in enumerate(hits)]


def test_unbought_products_by_evidence_then_popularity(spark):
    visits = [_session(f"b{i}", "20170601", ("2", ["tent"]), ("6", ["stove"])) for i in range(3)]
    visits += [_session(f"c{i}", "20170601", ("2", ["pen"]), ("6", ["ink", "paper"][:1 + i % 2])) for i in range(4)]
    visits += [_session("v", "20170630", ("2", ["tent"])), _session("w", "20170630", ("2", ["pen"]), ("6", ["ink"])),
               _session("all", "20170630", ("6", ["tent", "stove", "pen", "ink"])), _session("late", DAY, ("2", ["tent"])),
               _session("v", DAY, ("6", ["lamp"])), _session("none", "20170630", ("2", []))]
    sessions = spark.createDataFrame(visits + visits[:3], SESSION_PRODUCTS)
    found = {}
    for r in recommend_products(sessions, DAY, n=3, prior=1).orderBy("fullVisitorId", "rank").collect():
        found.setdefault(r.fullVisitorId, []).append(r.productSKU)
    assert found["v"][0] == "stove" and len(found["v"]) == 3
    assert "ink" not in found["w"] and found["w"][0] == "paper" and len(found["w"]) == 3
    assert found["all"] == ["paper"]
    assert not {"late", "none"} & set(found) and "lamp" not in sum(found.values(), [])
    assert recommend_products(sessions.limit(0)).collect() == []


def test_foresees_later_purchases(spark):
    data_dir = scale_dir("sf0.1")
    result = web.recommend_products(spark, data_dir, DAY).cache()
    sessions = read_table(spark, data_dir, "sessions", SESSION_PRODUCTS)
    before, after = (browsed_products(sessions.where(when)).cache() for when in (F.col("date") < DAY, F.col("date") >= DAY))
    visitors, products = (before.select(c).distinct() for c in ("fullVisitorId", "productSKU"))
    assert result.count() == 10 * visitors.count() == result.select("fullVisitorId", "productSKU").distinct().count()
    pair = ["fullVisitorId", "productSKU"]
    assert result.join(before.where("bought"), pair, "left_semi").isEmpty()
    bought = (after.where("bought").join(before.where("bought"), pair, "left_anti")
              .join(visitors, "fullVisitorId", "left_semi").join(products, "productSKU", "left_semi"))
    total, hit = bought.count(), bought.join(result, pair, "left_semi").count()
    assert total >= 200 and hit >= 0.15 * total, (hit, total)


def test_candidates_stay_in_the_task_that_ranks_them(spark):
    sessions = spark.createDataFrame([_session("v", "20170601", ("2", ["tent"]), ("6", ["stove"]))], SESSION_PRODUCTS)
    plan = recommend_products(sessions, DAY)._jdf.queryExecution().executedPlan().toString()
    ranking, candidates, _ = plan.partition("Generate explode")
    assert candidates and "Exchange" not in ranking, plan

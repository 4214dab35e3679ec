"""Products to show a visitor next, learnt from what visitors browsed and bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.operators.funnel import PURCHASE
from clientele.operators.products import product_rows
from clientele.runtime import new_run_dir

VISITOR_PRODUCT = ["fullVisitorId", "productSKU"]
# Each pair of a visitor and a product seen brings up to some twenty candidates into the memory of its task.
PAIRS_PER_TASK = 100_000


def browsed_products(sessions: DataFrame) -> DataFrame:
    """One row per visitor and product in a hit: whether it was ``bought``, and whether a hit other than a purchase held it."""
    bought = F.coalesce(F.col("action_type") == PURCHASE, F.lit(False))
    return (product_rows(sessions, "fullVisitorId").where("productSKU IS NOT NULL AND fullVisitorId IS NOT NULL")
            .groupBy(*VISITOR_PRODUCT).agg(F.bool_or(bought).alias("bought"), F.bool_or(~bought).alias("browsed")))


def related_products(seen: DataFrame, products: DataFrame, neighbours: int, prior: float) -> DataFrame:
    """For each product ``seen``, those its visitors buy most, with the ``weight`` of that evidence."""
    others = seen.where("bought").select("fullVisitorId", F.col("productSKU").alias("related"))
    pairs = (seen.join(others, "fullVisitorId").where("browsed OR productSKU != related")
             .groupBy("productSKU", "related").agg(F.count("*").alias("buyers_too")))
    strongest = Window.partitionBy("productSKU").orderBy(F.desc("buyers_too"), "related")
    return (pairs.withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= neighbours)
            .join(products, "productSKU").select("productSKU", "related", (F.col("buyers_too") / (F.col("visitors") + prior)).alias("weight")))


def recommend_products(sessions: DataFrame, before: str = "20170701", n: int = 10, neighbours: int = 20, prior: float = 1000) -> DataFrame:
    """For every visitor with a product in a hit, the ``n`` products not bought yet that the visitor is likeliest to buy.

    Only sessions dated before ``before`` count. A product's score adds up, over
    all products the visitor saw, the share of their visitors who bought it.
    A share is drawn towards the product's share among all visitors, as if
    ``prior`` more of them had seen the pair, so rare pairs say little; each
    product has evidence for its ``neighbours`` strongest companions. Ties go to
    the smaller SKU. A visitor who has bought all but a few products gets those.

    The tables of products are sent to every task. So a visitor's candidates,
    many times more rows than the products seen, never leave the task that ranks them.
    """
    spark, path = sessions.sparkSession, f"{new_run_dir(sessions.sparkSession, 'recommend_products')}/seen"
    seen = browsed_products(sessions.where(F.col("date") < before))
    seen.write.parquet(path)
    seen = spark.read.schema(seen.schema).parquet(path)
    products = seen.groupBy("productSKU").agg(F.count("*").alias("visitors"), F.count_if("bought").alias("buyers")).checkpoint()
    everyone, most, pairs = (seen.groupBy("fullVisitorId").agg(F.count_if("bought").alias("owned"), F.count("*").alias("seen"))
                             .agg(F.count("*"), F.coalesce(F.max("owned"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0))).first())
    # Products without evidence rank by popularity, so the first n not bought are among the n + owned most popular.
    # The list is as long as one visitor's purchases need, and never longer than the catalogue.
    popular = F.array(*(F.lit(r.productSKU) for r in products.orderBy(F.desc("buyers"), "productSKU").limit(n + most).collect())).cast("array<string>")
    evidence = (related_products(seen, products, neighbours, prior).groupBy("productSKU")
                .agg(F.collect_list(F.struct(F.col("related").alias("productSKU"), "weight", F.lit(False).alias("bought"))).alias("evidence")))

    visitor = Window.partitionBy("fullVisitorId")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), pairs // PAIRS_PER_TASK)
    known = (seen.repartition(tasks, "fullVisitorId").join(F.broadcast(products), "productSKU")
             .select(*VISITOR_PRODUCT, "bought", F.row_number().over(visitor.orderBy("productSKU")).alias("place"),
                     F.sum(prior / (F.col("visitors") + prior)).over(visitor).alias("trust"), F.count_if("bought").over(visitor).alias("owned")))
    without_evidence = lambda skus, bought: F.transform(skus, lambda sku: F.struct(sku.alias("productSKU"), F.lit(0.0).alias("weight"), F.lit(bought).alias("bought")))
    offered = F.when(F.col("place") == 1, F.slice(popular, 1, (F.col("owned") + n).cast("int"))).otherwise(F.array().cast("array<string>"))
    itself = F.when(F.col("bought"), F.array("productSKU")).otherwise(F.array().cast("array<string>"))
    candidates = F.concat(without_evidence(offered, False), without_evidence(itself, True), F.coalesce("evidence", without_evidence(F.array().cast("array<string>"), False)))
    score = F.round(F.col("weight") + F.col("trust") * F.col("buyers") / max(everyone, 1), 12)
    best = visitor.orderBy(F.desc("score"), "productSKU")
    return (known.join(F.broadcast(evidence), "productSKU", "left").select("fullVisitorId", "trust", F.explode(candidates).alias("c"))
            .groupBy("fullVisitorId", F.col("c.productSKU").alias("productSKU"))
            .agg(F.sum("c.weight").alias("weight"), F.bool_or("c.bought").alias("bought"), F.max("trust").alias("trust")).where("NOT bought")
            .join(F.broadcast(products), "productSKU")
            .select(*VISITOR_PRODUCT, score.alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("fullVisitorId", "rank", "productSKU"))

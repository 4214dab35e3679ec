"""Graph analyses over sessions, run as iterative Spark jobs.

Both algorithms keep their state in DataFrames partitioned across the
cluster, cut the lineage with ``checkpoint()`` after every round (the
checkpoint folder is the cluster's shared ``spark.checkpoint.dir``), and
bring only single numbers back to the driver to decide when to stop.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.funnel import PURCHASE
from clientele.operators.products import product_rows
from clientele.runtime import new_run_dir, shared_dir

DAMPING = 0.85


def _purchase_edges(sessions: DataFrame) -> DataFrame:
    """Distinct (visitor, product) pairs over purchase hits with a product name."""
    return (product_rows(sessions, "fullVisitorId")
            .where((F.col("action_type") == PURCHASE) & F.col("v2ProductName").isNotNull())
            .select(F.col("fullVisitorId").alias("visitor"), F.col("v2ProductName").alias("node"))
            .distinct())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b`` of one type. Returns (node, label).
    Each round both ends of a link learn the smaller of their labels, and so
    does the node that the larger label names; then every node takes its
    label's label. Long chains therefore shrink by a factor each round,
    whatever the order of their names, and rounds go on until no label
    changes: labels only fall, so that always comes.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    # Written tables, not checkpoints: Spark multiplies the estimated sizes of
    # checkpointed tables at every join, and ten rounds of that stall the planner.
    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = write(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "links")
    labels = write(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .withColumn("label", F.col("node")), "labels-0")
    for turn in itertools.count(1):
        ends = (links.join(labels.toDF("a", "la"), "a").join(labels.toDF("b", "lb"), "b")
                .where("la != lb").withColumn("least", F.least("la", "lb")))
        told = write(ends.select(F.explode(F.array("a", "b", "la", "lb")).alias("node"), "least")
                     .groupBy("node").agg(F.min("least").alias("least")), f"told-{turn}")
        if told.isEmpty():
            return labels
        hooked = (labels.join(told, "node", "left")
                  .select("node", F.least("label", "least").alias("label")))
        hop = hooked.toDF("label", "hop")
        labels = write(hooked.join(hop, "label").select("node", F.col("hop").alias("label")), f"labels-{turn}")


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of a bipartite (visitor, node) graph, labelled by their smallest node.

    Two nodes are connected when some visitor links them. Every visitor's
    nodes are linked to the smallest of them, so a visitor with many nodes
    costs one link per node. Returns (node, component, component_size).
    """
    first = edges.groupBy("visitor").agg(F.min("node").alias("a"))
    links = edges.join(first, "visitor").select("a", F.col("node").alias("b"))
    nodes = edges.select("node").distinct()
    labels = (nodes.join(smallest_reachable(links), "node", "left")
              .select("node", F.coalesce("label", "node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def product_copurchase_components(sessions: DataFrame) -> DataFrame:
    """Products grouped into communities linked by being bought by the same visitor."""
    return (connected_components(_purchase_edges(sessions))
            .withColumnRenamed("node", "product"))


def page_transitions(sessions: DataFrame) -> DataFrame:
    """Weighted page-to-page transitions: (src, dst, weight).

    Within each session row the hits are ordered by hit number and each
    hit is paired with the next one, using array functions inside the row;
    pairs with a NULL path on either side are skipped.
    """
    steps = F.array_sort(F.transform(
        "hits", lambda h: F.struct(h["hitNumber"].alias("n"), h["page"]["pagePath"].alias("path"))))
    pairs = F.arrays_zip(F.slice(steps, 1, F.greatest(F.size(steps) - 1, F.lit(0))),
                         F.slice(steps, 2, F.greatest(F.size(steps) - 1, F.lit(0))))
    return (sessions.select(F.explode(pairs).alias("pair"))
            .select(F.col("pair.0.path").alias("src"), F.col("pair.1.path").alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
              tolerance: float = 1e-10, max_rounds: int = 500) -> DataFrame:
    """Random-surfer score of every node; scores sum to 1.

    ``nodes`` has column ``node``; ``edges`` has ``src``, ``dst``, ``weight``.
    A surfer follows an out-link with probability proportional to its
    weight, jumps to a uniformly random node otherwise, and always jumps
    from a node without out-links. Power iteration runs until the L1
    change of a round is below ``tolerance``; the dangling mass and the
    change come back to the driver as two numbers per round.
    """
    shared_dir(nodes.sparkSession)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = (edges.join(out, "src")
             .select("src", "dst", (F.col("weight") / F.col("out")).alias("p"))
             .checkpoint())
    dangling = nodes.join(out.withColumnRenamed("src", "node"), "node", "left_anti") \
        .withColumn("is_dangling", F.lit(True))
    ranks = (nodes.join(dangling, "node", "left")
             .select("node", F.col("is_dangling").isNotNull().alias("dangling"),
                     F.lit(1.0 / n).alias("rank"))
             .checkpoint())
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    for _ in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        incoming = (links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                    .groupBy(F.col("dst").alias("node"))
                    .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new_ranks = (ranks.join(incoming, "node", "left")
                     .select("node", "dangling",
                             (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0)))
                             .alias("rank"),
                             F.col("rank").alias("previous"))
                     .checkpoint())
        change, dangling_mass = new_ranks.agg(
            F.sum(F.abs(F.col("rank") - F.col("previous"))),
            F.sum(F.when(F.col("dangling"), F.col("rank")))).first()
        dangling_mass = dangling_mass or 0.0
        ranks = new_ranks.drop("previous")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"page rank did not converge within {max_rounds} rounds")
    return ranks.select("node", "rank")


def page_transition_rank(sessions: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Pages ranked by a random-surfer score over observed transitions."""
    nodes = (sessions.select(F.explode("hits.page.pagePath").alias("node"))
             .where(F.col("node").isNotNull()).distinct())
    ranks = page_rank(nodes, page_transitions(sessions), DAMPING, tolerance)
    return ranks.select(F.col("node").alias("page_path"), "rank")

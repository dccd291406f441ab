"""Iterative graph operators on DataFrames: connected components, PageRank.

Both iterate joins and aggregations until a fixed point. The driver only
holds loop control (one number per iteration). Each iteration's result is
stored in the session's checkpoint folder
(:func:`~starmart.session.materialize`, :func:`~starmart.session.fix_small`), which cuts the lineage so plans stay
small and a lost executor recomputes one iteration, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ids import with_dense_ids
from starmart.session import fix_small, materialize


def connected_components(links: DataFrame, node: str, via: str) -> DataFrame:
    """Group nodes linked through shared ``via`` values, transitively.

    ``links`` holds (node, via) pairs: two nodes are linked when they share a
    ``via`` value. Output: (node, group_id) with group_id the smallest node of
    the component (byte order for strings). Works on the bipartite node-via graph,
    so a ``via`` shared by many nodes costs one row per node, never one per pair.

    Every node points to a parent, at first itself. In each round a node and its
    parent take over the smallest grandparent seen among the node's neighbours,
    and pointers jump to the grandparent, so the number of rounds grows with
    the logarithm of the longest chain. It ends when no pointer changes.
    """
    edges = materialize(links.select(F.col(node).alias("n"), F.col(via).alias("v"))
                             .where("n is not null and v is not null").distinct())
    labels = (links.select(F.col(node).alias("n")).where("n is not null").distinct()
              .select("n", F.col("n").alias("p")))
    while True:
        parents = labels.select(F.col("n").alias("p"), F.col("p").alias("g"))
        jumped = labels.join(parents, "p").select("n", "p", "g")
        via_least = (edges.join(jumped, "n").groupBy("v").agg(F.min("g").alias("least")))
        offered = (edges.join(via_least, "v").groupBy("n").agg(F.min("least").alias("least")))
        moves = (jumped.join(offered, "n", "left").select(F.explode(F.array(
            F.struct("n", F.col("p").alias("old"), F.least("g", F.coalesce("least", "g")).alias("new")),
            F.struct(F.col("p").alias("n"), F.lit(None).alias("old"), F.coalesce("least", "g").alias("new"))
        )).alias("m")).select("m.*"))
        updated = materialize(moves.groupBy("n").agg(F.max("old").alias("old"), F.min("new").alias("p")))
        labels = updated.select("n", "p")
        if not updated.where("p < old").limit(1).count():
            return labels.select(F.col("n").alias(node), F.col("p").alias("group_id"))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-10, max_iterations: int = 1000) -> DataFrame:
    """PageRank over weighted directed edges (src, dst, weight).

    ``nodes`` holds one ``node`` column covering every node. Out-weights are
    normalized per node; the rank of nodes without out-edges is spread evenly
    over all nodes; ranks sum to 1. Iterates until the L1 change of the rank
    vector is below ``tolerance``. Output: (node, rank).
    """
    spark = nodes.sparkSession
    # Numbers stand for the nodes while ranks are passed on: they are short, whatever a node is.
    names = materialize(with_dense_ids(nodes.select("node").distinct(), "id", order=["node"]))
    n = names.count()
    if n == 0:
        return names.select("node", F.lit(None).cast("double").alias("rank"))
    numbered = edges
    for end in ("src", "dst"):
        ids = names.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id"))
        numbered = numbered.join(ids, end).drop(end)
    # The edges stay where their source is, so that only ranks move from then on.
    numbered = materialize(numbered).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "src_id")
    out_w = numbered.groupBy("src_id").agg(F.sum("weight").alias("_out"))
    norm = numbered.join(out_w, "src_id").select(
        "src_id", "dst_id", (F.col("weight") / F.col("_out")).alias("p")).persist()
    has_out = norm.select(F.col("src_id").alias("id"), F.lit(True).alias("has_out")).distinct()
    ranks = fix_small(names.join(has_out, "id", "left")
                        .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                                F.lit(1.0 / n).alias("rank")))
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    try:
        for _ in range(max_iterations):
            contrib = (norm.join(ranks.select(F.col("id").alias("src_id"), "rank"), "src_id")
                       .groupBy(F.col("dst_id").alias("id"))
                       .agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
            base = (1.0 - damping) / n + damping * dangling / n
            new = fix_small(ranks.join(contrib, "id", "left")
                              .select("id", "has_out",
                                      (F.lit(base) + damping * F.coalesce("c", F.lit(0.0)))
                                      .alias("rank"),
                                      F.col("rank").alias("_old")))
            stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))),
                            F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()
            ranks = new.select("id", "has_out", "rank")
            dangling = stats[1] or 0.0
            if stats[0] < tolerance:
                return names.join(ranks, "id").select("node", "rank")
    finally:
        norm.unpersist()
    raise RuntimeError(f"PageRank has not converged to {tolerance} in {max_iterations} iterations")

"""Graph algorithms over zone flow graphs, as iterated DataFrame joins and aggregates.

Graphs here are built by aggregating trips into weighted edges, so their size is
bounded by zones squared, not by trips. Iterations cut their lineage with
``checkpoint()`` into the session's shared checkpoint folder, so a lost executor
costs at most a few iterations and plans do not grow with the iteration count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.operators.common import attach_totals
from tripkit.sources.storage import shared_root


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    spark = df.sparkSession
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:
        # Spark Connect: checkpoints go where the server's session configures them.
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/graph-checkpoints")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    check_every: int = 5,
    by: Sequence[str] = (),
) -> DataFrame:
    """PageRank of a weighted directed graph ``edges(src, dst, weight)``, or of one graph
    per value of the columns ``by`` (which are not NULL).

    Power iteration of r(v) = (1-d)/N + d * (sum_a r(a) w(a,v)/W(a) + D/N), where D is
    the rank held by dangling nodes (no outgoing weight), which spread it evenly. Each
    step is one join of the transition edges with the ranks, one aggregate per
    destination and a total of the dangling rank per graph; all graphs take a step
    together, and it is checkpointed, so lineage stays one step deep. Every
    ``check_every`` steps the L1 change is tested against ``tol``; a damping below 1
    shrinks it by that factor per step, so the loop always ends, and it ends only when
    the ranks have converged.
    Returns ``(*by, node, rank)``; a graph's ranks are positive and sum to 1.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    _ensure_checkpoint_dir(edges)
    graph = list(by)

    def with_total(df: DataFrame, total: Column) -> DataFrame:
        if not graph:
            return attach_totals(df, df.agg(total))
        return df.join(df.groupBy(*graph).agg(total), graph)

    nodes = (
        edges.select(*graph, F.col("src").alias("node")).union(edges.select(*graph, F.col("dst").alias("node"))).distinct()
    )
    out_w = edges.groupBy(*graph, "src").agg(F.sum("weight").alias("W"))
    trans = (
        edges.join(out_w, [*graph, "src"])
        .where(F.col("W") > 0)
        .select(*graph, "src", "dst", (F.col("weight") / F.col("W")).alias("p"))
        .checkpoint()
    )
    nodes = nodes.join(out_w.withColumnRenamed("src", "node"), [*graph, "node"], "left").select(
        *graph, "node", F.coalesce(F.col("W") <= 0, F.lit(True)).alias("dangling")
    )
    start = 1.0 / F.col("n")
    ranks = with_total(nodes, F.count("*").alias("n")).withColumns({"rank": start, "old": start}).checkpoint()
    step, delta, d = 0, float("inf"), F.lit(float(damping))
    while delta > tol:
        step += 1
        inflow = (
            trans.join(ranks.select(*graph, F.col("node").alias("src"), "rank"), [*graph, "src"])
            .groupBy(*graph, F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        lost = F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("lost")
        gained = F.coalesce("inflow", F.lit(0.0)) + F.col("lost") / F.col("n")
        ranks = (
            with_total(ranks, lost)
            .join(inflow, [*graph, "node"], "left")
            .select(
                *graph,
                "node",
                "dangling",
                "n",
                ((1 - d) / F.col("n") + d * gained).alias("rank"),
                F.col("rank").alias("old"),
            )
            .checkpoint()
        )
        if step % check_every == 0:
            delta = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0] or 0.0
    return with_total(ranks, F.sum("rank").alias("total")).select(
        *graph, "node", (F.col("rank") / F.col("total")).alias("rank")
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Components of an undirected graph, by alternating large and small stars.

    ``nodes(node)``; ``links(a, b)`` (either direction; ends that ``nodes`` lacks count
    as nodes of the graph too, but get no row). Each round hangs every node's larger
    neighbours, then its smaller ones, below the smallest node it can see, which keeps
    components whole and makes their depth shrink geometrically: a chain of n nodes takes
    about log n rounds. The loop ends only when every link runs from a node straight to
    its component's smallest node. Returns ``(node, component)``, the component being its
    smallest node id.
    """
    _ensure_checkpoint_dir(nodes)
    down = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    while True:
        # Large star: a node's larger neighbours move to the smallest of its neighbourhood.
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct().checkpoint()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = moved.union(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        parents = down.groupBy("u").agg(F.count("*").alias("n"))
        open_ends = down.select(F.col("v").alias("u")).join(parents, "u", "left_semi").limit(1)
        if not parents.where("n > 1").limit(1).union(open_ends.selectExpr("u", "1L AS n")).take(1):
            break
    stars = down.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return (
        nodes.select("node")
        .distinct()
        .join(stars, "node", "left")
        .select("node", F.coalesce("root", "node").alias("component"))
    )

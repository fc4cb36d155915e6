"""Zone flow graph jobs: PageRank of zones and clusters of busy links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.timing import week_start
from tripkit.operators.graph import connected_components, pagerank
from tripkit.plans.session import use_utc
from tripkit.sources.feeds import read_trips


def flow_edges(trips: DataFrame, *by: Column) -> DataFrame:
    """Directed zone pairs weighted by trips (rows with both zones known; same-zone
    trips are self-loops), for each value of ``by``."""
    known = trips.where(F.col("pickup_zip").isNotNull() & F.col("dropoff_zip").isNotNull())
    return known.groupBy(*by, F.col("pickup_zip").alias("src"), F.col("dropoff_zip").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def zone_flow_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of zones in the trip flow graph, edges weighted by trip counts."""
    use_utc(spark)
    ranks = pagerank(flow_edges(read_trips(spark, data_dir)), damping=damping)
    return ranks.select(F.col("node").alias("zip_code"), "rank")


def zone_flow_pagerank_weekly(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of zones in each week's trip flow graph; weeks start on Monday (UTC)."""
    use_utc(spark)
    week = week_start("tpep_pickup_datetime").alias("week_start")
    edges = flow_edges(read_trips(spark, data_dir), week).where(F.col("week_start").isNotNull())
    ranks = pagerank(edges, damping=damping, by=["week_start"])
    return ranks.select("week_start", F.col("node").alias("zip_code"), "rank")


def zone_flow_components(spark: SparkSession, data_dir: str, min_trips: int = 10) -> DataFrame:
    """Zones grouped by busy links: two zones are linked when trips between them, both
    directions together, number at least ``min_trips``."""
    use_utc(spark)
    trips = read_trips(spark, data_dir)
    nodes = (
        trips.select(F.col("pickup_zip").alias("node"))
        .union(trips.select(F.col("dropoff_zip").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    directed = flow_edges(trips).where(F.col("src") != F.col("dst"))
    undirected = directed.groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).agg(F.sum("weight").alias("w"))
    links = undirected.where(F.col("w") >= min_trips).select("a", "b")
    comp = connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("zip_code"), F.col("component").alias("component_id"), "component_size"
    )

"""Sharding by rendezvous hashing: every key ranks all shards, and its first choice wins.

A record's shard depends on nothing but its key, the shards and their weights. A new
shard takes records only for itself, and the others keep their order of preference.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 100_000  # rows numbered in one group


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of ``key`` among ``weights`` (shard number: positive weight).

    Each shard bids -weight / ln(u), where u is a uniform hash of key and shard, so it
    wins in proportion to its weight. All NULL keys share one shard.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("shards need positive weights")

    def bid(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("bid"), F.lit(shard).alias("shard"))

    bids = [bid(s, w) for s, w in weights.items()]
    return F.array_max(F.array(*bids))["shard"]


def number_slots(df: DataFrame, shard: str = "shard", into: str = "slot") -> DataFrame:
    """Add ``into``, a number from 0 without gaps within each shard.

    Rows are numbered in chunks of bounded size, cut by their place and not by any key,
    and each chunk starts after the rows of the chunks before it. ``df`` is stored first,
    so keep its columns narrow.
    """
    row, chunk, n, before = "__row", "__chunk", "__n", "__before"
    placed = df.withColumn(row, F.monotonically_increasing_id())
    placed = placed.withColumn(chunk, F.floor(F.col(row) / CHUNK_ROWS)).checkpoint()
    sizes = placed.groupBy(shard, chunk).agg(F.count("*").alias(n))
    earlier = Window.partitionBy(shard).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, chunk, F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(before))
    within = F.row_number().over(Window.partitionBy(shard, chunk).orderBy(row))
    return (
        placed.withColumn(n, within)
        .join(starts, [shard, chunk])
        .withColumn(into, F.col(before) + F.col(n) - 1)
        .drop(row, chunk, n, before)
    )


def write_shards(df: DataFrame, path: str, key: str, weights: Mapping[int, float], into: str = "shard") -> None:
    """Write ``df`` as Parquet with one folder per shard, without a shuffle."""
    df.withColumn(into, shard_of(F.col(key), weights)).write.partitionBy(into).parquet(path)

"""Exact nearest-rank percentiles per group, without gathering a group in one task.

The q-th percentile of n values sorted ascending is the value at position ceil(q * n).
Spark's exact ``percentile`` buffers every value of a group in one task, which fails
when one key holds a large share of the rows. Here the rank is located in two
aggregate passes instead:

1. Count rows per (group, coarse bucket). Buckets are order-preserving: sign class plus
   ``floor(log2(|v|) * 256)``, so each spans a relative width of about 0.3%. A running
   sum over a group's buckets (a window over at most a few thousand bucket rows per
   group) finds the bucket holding each target rank and the rank inside it.
2. Count rows per (group, exact value) inside only those buckets, and take the first
   value whose running count reaches the rank.

Both passes are partial-then-final aggregates, so a hot group is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCALE = 256.0
_OFFSET = 1 << 20  # larger than any |floor(log2(|v|) * 256)| of a finite double


def order_bucket(v: Column) -> Column:
    """An order-preserving coarse bucket id (bigint) of a double; NaN sorts last."""
    mag = F.floor(F.log2(F.abs(v)) * F.lit(_SCALE))
    return (
        F.when(F.isnan(v), F.lit(4 * _OFFSET))
        .when(v > 0, F.lit(_OFFSET) + mag)
        .when(v < 0, -F.lit(_OFFSET) - mag)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def nearest_rank_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_name: str = "n",
) -> DataFrame:
    """Per group: ``count_name`` (number of non-NULL values) and one column per entry of
    ``quantiles`` (name -> q) holding the nearest-rank percentile."""
    groups = list(group_cols)
    data = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("v"))
    data = data.withColumn("b", order_bucket(F.col("v")))

    per_bucket = data.groupBy(*groups, "b").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy(*groups).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.withColumns(
        {"cum": F.sum("cnt").over(w), "n": F.sum("cnt").over(Window.partitionBy(*groups))}
    )
    targets = cum.select(
        *groups,
        "b",
        "n",
        (F.col("cum") - F.col("cnt")).alias("before"),
        "cum",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("q_name"), F.lit(float(q)).alias("q")) for name, q in quantiles.items()])
        ).alias("t"),
    ).select(
        *groups, "b", "n", "before", "cum", F.col("t.q_name").alias("q_name"),
        F.greatest(F.ceil(F.col("t.q") * F.col("n")), F.lit(1)).alias("k"),
    )
    chosen = targets.where((F.col("before") < F.col("k")) & (F.col("k") <= F.col("cum"))).select(
        *groups, "b", "n", "q_name", (F.col("k") - F.col("before")).alias("r")
    )

    # Pass 2: exact values of the chosen buckets only. ``chosen`` has one row per
    # (group, quantile); Spark broadcasts it when its measured size is small, so that a hot
    # group's rows are matched where they are read, and otherwise splits skewed partitions.
    # Groups may be NULL. Only rows of the chosen buckets go on, once per quantile whose
    # rank falls in their bucket.
    keys = [*groups, "b"]
    sought = chosen.withColumnsRenamed({c: f"__{c}" for c in keys})
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys]
    hits = data.join(sought, same).drop(*(f"__{c}" for c in keys))
    values = hits.groupBy(*groups, "q_name", "n", "r", "v").agg(F.count(F.lit(1)).alias("vc"))
    wv = (
        Window.partitionBy(*groups, "q_name")
        .orderBy("v")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = (
        values.withColumn("vcum", F.sum("vc").over(wv))
        .where((F.col("vcum") >= F.col("r")) & (F.col("vcum") - F.col("vc") < F.col("r")))
        .select(*groups, "n", "q_name", "v")
    )
    picks = [F.max(F.when(F.col("q_name") == name, F.col("v"))).alias(name) for name in quantiles]
    return found.groupBy(*groups, F.col("n").alias(count_name)).agg(*picks).select(*groups, count_name, *quantiles)

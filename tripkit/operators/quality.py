"""Data-quality operators: rule quarantines, null profiles, duplicate audits, feed
audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripkit.functions.geo import bad_point, grid_cell


def first_failing_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose failure condition is true, else NULL.

    Each rule is ``(name, fails)``; a NULL condition counts as passing.
    """
    out = None
    for name, fails in rules:
        cond = F.coalesce(fails, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: row_count, null_count and nan_count (0 for non-floating columns).

    One global aggregate computes every count in a single pass (a global aggregate
    yields one row even for empty input), then a stack turns it into one row per column.
    """
    cols = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if isinstance(types[c], (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"x{i}").alias("nan_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select("row_count", F.inline(rows)).select(
        "column_name", "row_count", "null_count", "nan_count"
    )


def row_duplicate_audit(df: DataFrame) -> DataFrame:
    """rows, distinct_rows, repeated_rows and groups_repeated of a table, where rows are
    copies when every column is equal (NULL equals NULL, NaN equals NaN).

    A grouping by all columns (partial aggregation collapses copies map-side), then a
    global aggregate; a global aggregate yields a row of zeros for an empty table.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    return per_row.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("c") > 1).alias("groups_repeated"),
    ).select(
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "groups_repeated",
    )


def share_within(df: DataFrame, count_col: str, partition: Sequence[str], name: str = "share") -> DataFrame:
    """Add ``count_col`` divided by its total within ``partition`` (a window over
    already aggregated rows)."""
    total = F.sum(count_col).over(Window.partitionBy(*partition))
    return df.withColumn(name, F.col(count_col) / total)


def coordinate_audit(feeds: DataFrame, keys: Sequence[str] = ("feed", "vendor")) -> DataFrame:
    """Per key: trips and trips with a bad pickup point, drop-off point, or either."""
    bad_pu = bad_point("pickup_longitude", "pickup_latitude")
    bad_do = bad_point("dropoff_longitude", "dropoff_latitude")
    return feeds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(bad_pu).alias("bad_pickup"),
        F.count_if(bad_do).alias("bad_dropoff"),
        F.count_if(bad_pu | bad_do).alias("bad_any"),
    )


def hot_cells(feeds: DataFrame, k: int = 10, cells_per_degree: int = 1000) -> DataFrame:
    """The ``k`` busiest pickup grid cells, ranked 1..k (ties by cell_x, cell_y)."""
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    valid = (
        lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat) & ~((lon == 0) & (lat == 0))
    )
    counts = (
        feeds.where(valid)
        .groupBy(
            grid_cell(lon, cells_per_degree).alias("cell_x"), grid_cell(lat, cells_per_degree).alias("cell_y")
        )
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    order = [F.desc("trips"), F.asc("cell_x"), F.asc("cell_y")]
    rank = F.row_number().over(Window.orderBy(*order))
    return counts.orderBy(*order).limit(k).select(rank.alias("rank"), "cell_x", "cell_y", "trips")

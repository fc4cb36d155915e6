"""Fare audits: exact medians, and trips charged far more than is usual."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def medians(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group: ``n`` rows, their exact ``median`` (the mean of the two middle values
    when ``n`` is even) and the ``greatest`` value. ``value`` is not NULL.

    Rows are counted per distinct value first, so the window sorts a group's distinct
    amounts (whole cents, for fares) and not its rows.
    """
    counts = df.groupBy(*groups, value).agg(F.count("*").alias("c"))
    ordered = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumns({"upto": F.sum("c").over(ordered), "n": F.sum("c").over(Window.partitionBy(*groups))})
    holds = lambda rank: F.max(F.when((F.col("upto") - F.col("c") < rank) & (rank <= F.col("upto")), F.col(value)))
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    return placed.groupBy(*groups, "n").agg(((holds(low) + holds(high)) / 2).alias("median"), F.max(value).alias("greatest"))


def fare_outliers(trips: DataFrame, times: float = 3.0, min_trips: int = 10) -> DataFrame:
    """Trips whose fare is more than ``times`` the median of their directed zone pair.

    Rows with both zones and a positive fare count; pairs with fewer than ``min_trips``
    are not judged. Only pairs that have such a trip take part in the join back.
    """
    pair = ["pickup_zip", "dropoff_zip"]
    paid = trips.where((F.col("fare_amount") > 0) & ~F.isnan("fare_amount")).dropna(subset=pair)
    usual = (
        medians(paid, pair, "fare_amount")
        .where((F.col("n") >= min_trips) & (F.col("greatest") > times * F.col("median")))
        .select(*pair, F.col("median").alias("usual_fare"))
    )
    columns = ["trip_id", "received_at", *pair, "fare_amount", "usual_fare"]
    return paid.join(usual, pair).where(F.col("fare_amount") > times * F.col("usual_fare")).select(*columns)

"""Hot spots in space and time: where and when pickups concentrate more than by chance."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.geo import grid_cell
from tripkit.functions.timing import calendar_date
from tripkit.operators.common import attach_totals

# Cells of a hundredth of a degree that cover the city, first and last, and the month.
CITY_CELLS = {"cell_x": (-7430, -7361), "cell_y": (4040, 4099)}
MONTH = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))


def spacetime_hotspots(
    points: DataFrame,
    longitude: str = "pickup_longitude",
    latitude: str = "pickup_latitude",
    time: str = "pickup_datetime",
    cells: Mapping[str, tuple[int, int]] = CITY_CELLS,
    days: tuple[dt.date, dt.date] = MONTH,
    per_degree: int = 100,
) -> DataFrame:
    """Every cell of the grid over place and day that holds points, with ``trips`` and its
    Getis-Ord ``z_score``: how far the points in its neighbourhood (itself and all cells that
    differ by at most one step in each direction) exceed what an even spread of all cells'
    counts would give, in standard deviations.

    Points outside the grid or without a place or day are left out. They are counted per
    cell first; each cell then adds its count to its neighbours, so the grid's size and not
    the number of points sets the work.
    """
    sides = {**cells, "pickup_date": days}
    known = ~F.isnan(longitude) & ~F.isnan(latitude)
    counts = (
        points.where(known)
        .groupBy(grid_cell(longitude, per_degree).alias("cell_x"), grid_cell(latitude, per_degree).alias("cell_y"), calendar_date(time).alias("pickup_date"))
        .agg(F.count("*").alias("trips"))
    )
    for side, (first, last) in sides.items():
        counts = counts.where(F.col(side).between(F.lit(first), F.lit(last)))
    size = 1
    for first, last in sides.values():
        size *= (last - first).days + 1 if isinstance(first, dt.date) else last - first + 1

    step = F.array(*map(F.lit, (-1, 0, 1)))
    near = counts
    for side in sides:
        moved = F.date_add(side, F.col("step")) if side == "pickup_date" else F.col(side) + F.col("step")
        near = near.withColumn("step", F.explode(step)).withColumn(side, moved).drop("step")
    key = list(sides)
    around = near.groupBy(*key).agg(F.sum("trips").alias("around"))
    # Cells at the grid's border have fewer neighbours.
    inner = lambda side, first, last: 3 - (F.col(side) == F.lit(first)).cast("int") - (F.col(side) == F.lit(last)).cast("int")
    neighbours = F.lit(1)
    for side, (first, last) in sides.items():
        neighbours = neighbours * inner(side, first, last)

    square = F.col("trips").cast("double") * F.col("trips")
    totals = counts.agg((F.sum("trips") / size).alias("mean"), (F.sum(square) / size).alias("mean_square"))
    found = attach_totals(counts.join(around, key).withColumn("n", neighbours), totals)
    spread = F.sqrt(F.col("mean_square") - F.col("mean") * F.col("mean"))
    expected = spread * F.sqrt((size * F.col("n") - F.col("n") * F.col("n")) / (size - 1))
    return found.select(*key, "trips", F.try_divide(F.col("around") - F.col("mean") * F.col("n"), expected).alias("z_score"))

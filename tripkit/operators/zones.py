"""Which zone contains a point: a grid over the zone polygons, joined on cells.

Every polygon is cut up by the cells that its bounding box touches, and each cell keeps
just the edges that can matter to the points in it. A cell's polygons are gathered into
one row, so a point finds its zone with one equi-join on its cell, and no trip row is
ever multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 128  # grid cells along each axis of the area that the zones cover
POLYGONS = "array<array<array<array<double>>>>"


def zone_polygons(features: DataFrame, key: str = "postalCode") -> DataFrame:
    """``(zone, edges)``: the edges of every polygon, over all its rings.

    A zone is the feature's code as a whole number, spaces around it ignored. Features
    without such a code or without a geometry have no rows. Horizontal edges are left
    out, since no horizontal ray crosses them.
    """
    shape = F.from_json("geometry", "type string, coordinates string")
    several = F.when(shape["type"] == "Polygon", F.concat(F.lit("["), shape["coordinates"], F.lit("]"))).otherwise(
        shape["coordinates"]
    )

    def ring_edges(ring: Column) -> Column:
        starts = F.slice(ring, F.lit(1), F.greatest(F.size(ring) - 1, F.lit(0)))
        number = lambda point, i: F.get(point, F.lit(i))
        return F.transform(
            starts,
            lambda p, i: F.struct(
                number(p, 0).alias("x1"),
                number(p, 1).alias("y1"),
                number(F.get(ring, i + 1), 0).alias("x2"),
                number(F.get(ring, i + 1), 1).alias("y2"),
            ),
        )

    edges = F.filter(F.flatten(F.transform("rings", ring_edges)), lambda e: e["y1"] != e["y2"])
    return (
        features.select(
            F.trim(F.col("properties").getField(key)).try_cast("int").alias("zone"),
            F.explode(F.from_json(several, POLYGONS)).alias("rings"),
        )
        .where(F.col("zone").isNotNull())
        .select("zone", edges.alias("edges"))
        .where(F.size("edges") > 0)
    )


class ZoneGrid:
    """Zone polygons laid out on a grid, ready to locate points."""

    def __init__(self, features: DataFrame, cells: int = CELLS):
        ends = lambda axis: F.flatten(F.transform("edges", lambda e: F.array(e[f"{axis}1"], e[f"{axis}2"])))
        boxes = zone_polygons(features).select(
            "zone", "edges", *[f(ends(a)).alias(f"{n}_{a}") for a in "xy" for n, f in (("min", F.array_min), ("max", F.array_max))]
        )
        area = boxes.agg(*[f(f"{n}_{a}").alias(f"{n}_{a}") for a in "xy" for n, f in (("min", F.min), ("max", F.max))]).first()
        self.low = {a: area[f"min_{a}"] or 0.0 for a in "xy"}
        self.width = {a: ((area[f"max_{a}"] or 0.0) - self.low[a]) / cells or 1.0 for a in "xy"}

        # Cells are taken a little wider than they are, against rounding at their borders.
        slack = {a: self.width[a] * 1e-6 for a in "xy"}
        spanned = lambda a: F.sequence(
            self._cell(F.col(f"min_{a}") - slack[a], a), self._cell(F.col(f"max_{a}") + slack[a], a)
        )
        start = lambda a: F.lit(self.low[a]) + F.col(f"cell_{a}") * self.width[a]
        below, above, left = start("y") - slack["y"], start("y") + self.width["y"] + slack["y"], start("x") - slack["x"]
        # A ray to the right of a point in the cell can cross only these.
        near = F.filter(
            "edges",
            lambda e: (F.greatest(e["y1"], e["y2"]) >= below)
            & (F.least(e["y1"], e["y2"]) <= above)
            & (F.greatest(e["x1"], e["x2"]) >= left),
        )
        self.cells = (
            boxes.withColumn("cell_x", F.explode(spanned("x")))
            .withColumn("cell_y", F.explode(spanned("y")))
            .select("cell_x", "cell_y", F.struct("zone", near.alias("edges")).alias("polygon"))
            .where(F.size("polygon.edges") > 0)
            .groupBy("cell_x", "cell_y")
            .agg(F.collect_list("polygon").alias("polygons"))
        )

    def _cell(self, at: Column, axis: str) -> Column:
        return F.when(~F.isnan(at), F.floor((at - self.low[axis]) / self.width[axis]))

    def locate(self, points: DataFrame, x: str, y: str, into: str) -> DataFrame:
        """Add ``into``, the zone that contains the point (``x``, ``y``), for every row.

        A polygon contains a point when a ray from it crosses an odd number of edges. Of
        several zones the smallest counts; outside all zones, or with a coordinate NULL or
        NaN, the zone is NULL.
        """
        at_x, at_y = F.col(x), F.col(y)
        crossed = lambda e: ((e["y1"] > at_y) != (e["y2"] > at_y)) & (
            at_x < e["x1"] + (at_y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        )
        around = F.filter("__polygons", lambda p: F.size(F.filter(p["edges"], crossed)) % 2 == 1)
        cells = self.cells.toDF("__x", "__y", "__polygons")
        same = (self._cell(at_x, "x") == F.col("__x")) & (self._cell(at_y, "y") == F.col("__y"))
        zone = F.array_min(F.transform(around, lambda p: p["zone"]))
        return points.join(cells, same, "left").withColumn(into, zone).drop("__x", "__y", "__polygons")

"""Points in zones, trip versions over time, weekly ranks and the nightly run."""

import datetime as dt
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripkit.operators.fares import medians
from tripkit.operators.graph import pagerank
from tripkit.operators.zones import ZoneGrid
from tripkit.plans import boundaries, nightly

UTC = dt.timezone.utc
FEATURES = "properties struct<postalCode: string, name: string>, geometry string"


def _polygons(geometry):
    shape = json.loads(geometry)
    return shape["coordinates"] if shape["type"] == "MultiPolygon" else [shape["coordinates"]]


def _zone(shapes, x, y):
    """The smallest zone with a polygon that a ray from the point leaves an odd number of times."""
    if x is None or y is None or math.isnan(x) or math.isnan(y):
        return None
    found = []
    for zone, edges in shapes:
        x1, y1, x2, y2 = edges
        cut = (y1 > y) != (y2 > y)
        x1, y1, x2, y2 = x1[cut], y1[cut], x2[cut], y2[cut]
        if np.count_nonzero(x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2:
            found.append(zone)
    return min(found, default=None)


def _shapes(features):
    out = []
    for f in features:
        code = f.properties and f.properties.postalCode
        if code and f.geometry:
            for rings in _polygons(f.geometry):
                edges = [(*a, *b) for ring in rings for a, b in zip(ring, ring[1:])]
                out.append((int(code.strip()), np.array(edges, float).T))
    return out


def test_points_on_borders_holes_and_overlaps(spark):
    square = lambda a, b: [[a, a], [b, a], [b, b], [a, b], [a, a]]
    rows = [
        (("7 ", None), json.dumps({"type": "Polygon", "coordinates": [square(0, 8), square(2, 4)]})),
        (("5", None), json.dumps({"type": "MultiPolygon", "coordinates": [[square(6, 9)], [square(20, 21)]]})),
        (("x", None), json.dumps({"type": "Polygon", "coordinates": [square(0, 30)]})),
        ((None, None), json.dumps({"type": "Polygon", "coordinates": [square(0, 30)]})),
        (None, None),
        (("9", None), None),
    ]
    features = spark.createDataFrame(rows, FEATURES)
    spots = [0, 1.0, 2, 3.0, 4, 5.5, 6, 7.0, 8, 8.5, 9, 20, 20.5, 21, -1, 1e300, math.inf, math.nan, None]
    points = [(None if a is None else float(a), None if b is None else float(b)) for a in spots for b in spots]
    shapes = _shapes([r for r in features.collect() if not r.properties or r.properties.postalCode != "x"])
    for cells in (1, 3, 128):
        got = ZoneGrid(features, cells).locate(spark.createDataFrame(points, "x double, y double"), "x", "y", "zone")
        key = lambda r: str(tuple(r))
        want = [(x, y, _zone(shapes, x, y)) for x, y in points]
        assert sorted(map(key, got.collect())) == sorted(map(key, want))


def test_no_zones_at_all(spark):
    grid = ZoneGrid(spark.createDataFrame([], FEATURES))
    got = grid.locate(spark.createDataFrame([(1.0, 2.0)], "x double, y double"), "x", "y", "zone")
    assert [r.zone for r in got.collect()] == [None]


def test_feed_trips_get_the_zones_of_their_points(spark, sf0001):
    shapes = _shapes(spark.read.parquet(f"{sf0001}/zone_boundaries.parquet").collect())
    feeds = spark.read.parquet(f"{sf0001}/yellow_feed.parquet", f"{sf0001}/green_feed.parquet").collect()
    want = [
        (r.vendor, r.pickup_datetime, _zone(shapes, r.pickup_longitude, r.pickup_latitude), _zone(shapes, r.dropoff_longitude, r.dropoff_latitude))
        for r in feeds
    ]
    got = boundaries.feed_report_trips(spark, sf0001).select("vendor", "pickup_datetime", "pickup_zip", "dropoff_zip")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert any(w[2] for w in want) and any(w[3] for w in want)


def test_medians_against_numpy(spark):
    rng = random.Random(4)
    rows = [(g, rng.choice([1.0, 2.5, 2.75, 40.0])) for g in range(12) for _ in range(g + 1)]
    got = {r.g: (r.n, r.median, r.greatest) for r in medians(spark.createDataFrame(rows, "g int, v double"), ["g"], "v").collect()}
    for g in range(12):
        values = [v for k, v in rows if k == g]
        assert got[g] == (len(values), float(np.median(values)), max(values))


def test_ranks_of_several_graphs_equal_those_of_each(spark):
    edges = [("a", 1, 2, 3.0), ("a", 2, 1, 1.0), ("a", 2, 3, 1.0), ("b", 1, 1, 2.0), ("c", 4, 5, 1.0)]
    frame = spark.createDataFrame(edges, "g string, src int, dst int, weight double")
    got = {(r.g, r.node): r["rank"] for r in pagerank(frame, by=["g"]).collect()}
    alone = {
        (g, r.node): r["rank"] for g in "abc" for r in pagerank(frame.where(F.col("g") == g).drop("g")).collect()
    }
    assert got.keys() == alone.keys() and all(abs(got[k] - alone[k]) < 1e-9 for k in got)
    assert pagerank(frame.limit(0), by=["g"]).count() == 0

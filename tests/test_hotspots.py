"""Hot spot scores over a small grid, against the plain formula."""

import datetime as dt
import math
import random
from itertools import product

from tripkit.operators.hotspots import spacetime_hotspots


def test_scores(spark):
    random.seed(13)
    days = [dt.date(2024, 3, d) for d in range(1, 5)]
    points = [(random.randrange(-1, 6) + 0.5, random.randrange(0, 4) + 0.5, random.choice(days)) for _ in range(300)]
    points += [(2.5, 1.5, days[1])] * 60 + [(math.nan, 1.5, days[0]), (None, 1.5, days[0]), (2.5, 1.5, None)]
    df = spark.createDataFrame(points, "x double, y double, t date")
    rows = spacetime_hotspots(df, "x", "y", "t", {"cell_x": (0, 4), "cell_y": (0, 3)}, (days[0], days[-1]), per_degree=1).collect()
    grid = dict.fromkeys(product(range(5), range(4), range(4)), 0)
    for x, y, d in points:
        if None not in (x, y, d) and (cell := (math.floor(x), math.floor(y), d.day - 1) if x == x else None) in grid:
            grid[cell] += 1
    size, mean = len(grid), sum(grid.values()) / len(grid)
    spread = math.sqrt(sum((v - mean) ** 2 for v in grid.values()) / size)
    want = {}
    for cell, trips in grid.items():
        near = [v for other, v in grid.items() if all(abs(a - b) <= 1 for a, b in zip(cell, other))]
        n = len(near)
        if trips:
            want[cell] = trips, (sum(near) - mean * n) / (spread * math.sqrt((size * n - n * n) / (size - 1)))
    assert {(r.cell_x, r.cell_y, r.pickup_date.day - 1) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        trips, score = want[r.cell_x, r.cell_y, r.pickup_date.day - 1]
        assert r.trips == trips and math.isclose(r.z_score, score, abs_tol=1e-9)
    top = max(rows, key=lambda r: r.z_score)  # the 60 points in one place raise all cells around them
    assert abs(top.cell_x - 2) <= 1 and abs(top.cell_y - 1) <= 1 and abs(top.pickup_date.day - 2) <= 1

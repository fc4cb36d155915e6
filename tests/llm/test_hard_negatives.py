import math
import random

from tripkit.llm import hard_negatives

KINDS = "vec_id bigint, embedding array<float>, label int"


def usable(row):
    _, v, label = row
    return label is not None and v and all(x is not None and math.isfinite(x) for x in v)


def plain(rows, is_anchor):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in filter(usable, rows) if i is not None]
    out = []
    for i, v, label in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows)
        for s, p, _ in [x for x in scored if x[2] == label and x[1] != i][:5]:
            fits = [x for x in scored if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s]
            out += [(i, p, k, j, -s, -t) for k, (t, j, _) in enumerate(fits[:3], 1)]
    return sorted(out)


def mined(spark, rows, every=5, **settings):
    df = spark.createDataFrame(rows, KINDS).repartition(3).selectExpr("*", "1 AS block", "2 AS anchor", "3 AS score")
    return sorted(map(tuple, hard_negatives.mine_negatives(df, df["vec_id"] % every == 0, **settings).collect()))


def test_equals_scoring_all_pairs(spark):
    random.seed(6)
    near = [random.gauss(0, 0.2) for _ in range(12)]
    rows = []
    for i in range(600):
        base = near if i % 3 == 0 else [0.0] * 12
        rows.append((i, [b + random.gauss(0, 0.05 if i % 3 == 0 else 0.3) for b in base], random.randrange(4)))
    for block_rows in (64, 8192):
        assert mined(spark, rows, block_rows=block_rows) == plain(rows, lambda i: i % 5 == 0)


def test_ties_copies_and_odd_rows(spark):
    random.seed(7)
    rows = [(i, random.choices([0.0, 0.5, 1.0, -1.0], k=4), random.randrange(3)) for i in range(200)]
    rows += [(i, [1.0, 1.0, 1.0, 0.5], i % 2) for i in range(200, 400)]
    rows += [(400, None, 1), (405, [], 1), (410, [1.0, None, 0.0, 0.0], 1), (415, [math.nan] * 4, 1), (420, [math.inf] * 4, 1)]
    rows += [(425, [0.0] * 4, 1), (430, [1.0] * 4, None), (435, [3e6, 1.0, 0.0, 0.0], 1)]
    assert mined(spark, rows, block_rows=50) == plain(rows, lambda i: i % 5 == 0)
    short = [(None, [1.0], 1), (0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.75], 2)]
    assert mined(spark, short) == [(0, 1, 1, 2, 65536, 49152)]
    assert mined(spark, rows[:0]) == []

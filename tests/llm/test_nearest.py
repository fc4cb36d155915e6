import math
import random

import numpy as np

from tripkit.llm import nearest

KINDS = "vec_id bigint, embedding array<float>"


def plain(rows, is_query, k):
    fit = [(i, np.array(v, "f4").astype(float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, v in fit:
        if is_query(i):
            out[i] = sorted((-float(v @ w), j) for j, w in fit if j != i)[:k]
    return out


def found(spark, rows, every=4, **settings):
    df = spark.createDataFrame(rows, KINDS).repartition(3).selectExpr("*", "1 AS block", "2 AS score")
    out = {}
    for r in nearest.nearest_neighbours(df, df["vec_id"] % every == 0, **settings).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def check(got, want, least):
    hits = 0
    for i, best in want.items():
        assert len(got[i]) == len(best)
        hits += len({j for _, j in got[i]} & {j for _, j in best})
        assert got[i] == sorted(got[i])
    assert set(got) == set(want)
    assert hits >= least * sum(map(len, want.values()))


def test_recall_on_even_and_clustered_vectors_of_any_length(spark):
    random.seed(8)
    centres = [[random.gauss(0, 1) for _ in range(32)] for _ in range(6)]
    rows = []
    for i in range(3000):
        base = centres[i % 6] if i % 2 else [0.0] * 32
        rows.append((i, [random.uniform(0.2, 3) * (b + random.gauss(0, 0.3)) for b in base]))
    want = plain(rows, lambda i: i % 4 == 0, 10)
    for block_rows in (400, 8192):
        check(found(spark, rows, k=10, block_rows=block_rows), want, 0.93)


def test_scores_are_exact_and_copies_rank_by_id(spark):
    random.seed(9)
    rows = [(i, [1.0, 0.5, 0.25]) for i in range(300)]
    rows += [(300 + i, random.choices([0.0, 1.0, -1.0, 0.5], k=3)) for i in range(100)]
    rows += [(400, None), (404, []), (408, [None, 1.0, 1.0]), (412, [math.nan] * 3), (416, [0.0] * 3), (420, [math.inf] * 3)]
    got = found(spark, rows, k=5, certainty=0.999999, block_rows=20)
    want = plain(rows, lambda i: i % 4 == 0, 5)
    assert got == want


def test_few_rows(spark):
    assert found(spark, []) == {}
    assert found(spark, [(4, [1.0])]) == {}
    assert found(spark, [(4, [1.0]), (4, [1.0]), (5, [2.0, 7.0]), (None, [1.0])]) == {4: [(-2.0, 5)]}


def test_chi_square_bound():
    assert abs(nearest.chi_square_bound(8, 0.95) - 15.507) < 1e-3
    assert abs(nearest.chi_square_bound(1, 0.5) - 0.4549) < 1e-4

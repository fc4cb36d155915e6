"""Laws of the jobs over the sf0.01 and odd tables, and brute-force checks of the
operators whose result SQL cannot state (sketches, iterative graph algorithms)."""

import csv
import datetime as dt
import math
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tripkit.operators import percentiles, sessions
from tripkit.operators.versions import latest_versions
from tripkit.plans import boundaries, cleaning, graphs, quality_jobs, reports

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _con(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con


def test_counts_sum_to_rows(spark, data_dir):
    n = spark.read.parquet(f"{data_dir}/taxi_trips.parquet").count()
    for job in (reports.trips_per_day, reports.rides_per_hour, reports.locality_counts, reports.weekday_hour_matrix):
        assert job(spark, data_dir).agg(F.sum("trip_count")).first()[0] == n
    shares = reports.locality_share(spark, data_dir).agg(F.sum("share"), F.sum("trip_count")).first()
    assert abs(shares[0] - 1) < 1e-12 and shares[1] == n
    rollup = reports.zone_hour_rollup(spark, data_dir).groupBy("level").agg(F.sum("trip_count")).collect()
    assert {r[1] for r in rollup} == {n}


def test_zone_reports_agree(spark, data_dir):
    by_zone = {r.zip_code: r.trip_count for r in reports.zone_metrics_dropoff(spark, data_dir).collect()}
    by_day = Counter()
    for r in reports.zone_day_metrics(spark, data_dir).collect():
        by_day[r.zip_code] += r.trip_count
    assert dict(by_day) == by_zone
    mapped = boundaries.zone_map_metrics(spark, data_dir)
    assert {r.zip_code: r.trip_count for r in mapped.collect()} == by_zone


def test_approx_quantiles_within_rank_error(spark, data_dir):
    con = _con(data_dir)
    vals = defaultdict(list)
    q = (
        "SELECT dropoff_zip, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) AS d "
        f"FROM '{data_dir}/taxi_trips.parquet' WHERE dropoff_zip IS NOT NULL"
    )
    for z, d in con.sql(q).fetchall():
        if d is not None and d < 200:
            vals[z].append(d)
    out = reports.approx_zone_duration_quantiles(spark, data_dir).collect()
    assert {r.zip_code for r in out} == set(vals)
    for r in out:
        v = sorted(vals[r.zip_code])
        n = len(v)
        assert r.trip_count == n
        for q, got in ((0.5, r.p50_duration), (0.9, r.p90_duration)):
            positions = [k + 1 for k, x in enumerate(v) if x == got]
            assert positions and min(abs(k - q * n) for k in positions) <= 0.01 * n + 1


def test_approx_distinct_pairs_within_five_percent(spark, data_dir):
    con = _con(data_dir)
    exact = dict(
        con.sql(
            f"SELECT CAST(tpep_pickup_datetime AS DATE), count(DISTINCT (pickup_zip, dropoff_zip)) FROM '{data_dir}/taxi_trips.parquet' "
            "WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    out = reports.approx_daily_distinct_pairs(spark, data_dir).collect()
    assert len(out) == len(exact)
    for r in out:
        assert abs(r.distinct_pairs - exact[r.pickup_date]) <= 0.05 * exact[r.pickup_date]


def test_heavy_pairs_bounds(spark, data_dir):
    con = _con(data_dir)
    counts = dict(
        ((a, b), c)
        for a, b, c in con.sql(
            f"SELECT pickup_zip, dropoff_zip, count(*) FROM '{data_dir}/taxi_trips.parquet' "
            "WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    n = sum(counts.values())
    out = {(r.pickup_zip, r.dropoff_zip): r.est_count for r in reports.approx_heavy_od_pairs(spark, data_dir).collect()}
    assert {p for p, c in counts.items() if c >= 0.002 * n} <= set(out)
    assert all(counts[p] >= 0.001 * n and abs(c - counts[p]) <= 0.0002 * n for p, c in out.items())


def test_pagerank_matches_dense_solution(spark, data_dir):
    con = _con(data_dir)
    edges = con.sql(
        f"SELECT pickup_zip, dropoff_zip, count(*) FROM '{data_dir}/taxi_trips.parquet' "
        "WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for a, b, c in edges:
        m[idx[a], idx[b]] += c
    w = m.sum(1)
    p = np.divide(m, w[:, None], out=np.zeros_like(m), where=w[:, None] > 0)
    k = len(nodes)
    a = np.eye(k) - 0.85 * (p.T + np.outer(np.ones(k), (w == 0).astype(float)) / k)
    expected = np.linalg.solve(a, np.full(k, 0.15 / k))
    got = {r.zip_code: r.rank for r in graphs.zone_flow_pagerank(spark, data_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[z] - expected[idx[z]]) for z in nodes) < 1e-8


def test_components_match_union_find(spark, data_dir):
    con = _con(data_dir)
    rows = con.sql(f"SELECT pickup_zip, dropoff_zip FROM '{data_dir}/taxi_trips.parquet'").fetchall()
    zones = {z for r in rows for z in r if z is not None}
    w = Counter()
    for a, b in rows:
        if a is not None and b is not None and a != b:
            w[(min(a, b), max(a, b))] += 1
    parent = {z: z for z in zones}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), c in w.items():
        if c >= 10:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {z: find(z) for z in zones}
    members = defaultdict(list)
    for z, c in comp.items():
        members[c].append(z)
    expected = {z: (min(members[c]), len(members[c])) for z, c in comp.items()}
    got = {r.zip_code: (r.component_id, r.component_size) for r in graphs.zone_flow_components(spark, data_dir).collect()}
    assert got == expected


def test_dedup_and_versions(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    dedup = reports.trip_dedup(spark, data_dir)
    assert dedup.count() == trips.distinct().count()
    assert dedup.exceptAll(trips).count() == 0
    audit = reports.duplicate_trip_audit(spark, data_dir)
    repeated = trips.groupBy("trip_id").count().where("count > 1").count()
    assert audit.count() == repeated
    latest = latest_versions(trips)
    assert latest.count() == trips.select("trip_id").distinct().count()


def test_funnel_never_grows(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/yellow_feed.parquet").union(spark.read.parquet(f"{data_dir}/green_feed.parquet"))
    from tripkit.operators.cleaning import classify_trips, funnel_counts

    f = {r.stage: r.row_count for r in funnel_counts(classify_trips(raw)).collect()}
    assert f["input"] >= f["positive"] >= f["plausible"] >= f["vendor_1"] + f["vendor_2"]
    assert f["input"] == raw.count()
    assert f["plausible"] == cleaning.clean_trips(spark, data_dir).count()


def test_feed_line_validation_brute_force(spark, data_dir):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{data_dir}/trip_feed_lines.parquet'").fetchall()
    expected = []
    for f, n, line in rows:
        if n == 1 or line == "":
            continue
        fields = next(csv.reader([line]))
        if len(fields) != 18:
            expected.append((f, n, "field_count"))
            continue
        bad = False
        for i, v in enumerate(fields):
            if v == "":
                continue
            if i == 3 and not (re.fullmatch(r"[+-]?\d+", v) and -(2**31) <= int(v) < 2**31):
                bad = True
            if i in {4, 5, 6, 9, 10, 12, 13, 14, 15, 16, 17} and not (
                re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v) or v == "NaN"
            ):
                bad = True
            if i in (1, 2):
                try:
                    dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
                    ok = bool(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", v))
                except ValueError:
                    ok = False
                bad = bad or not ok
        if bad:
            expected.append((f, n, "bad_value"))
    got = sorted((r.file_name, r.line_no, r.reason) for r in quality_jobs.feed_line_validation(spark, data_dir).collect())
    assert got == sorted(expected)


def test_percentiles_hot_group_and_signs(spark):
    rng = random.Random(7)
    # Made-up values: one hot group with many repeats, negatives, zeros and a NaN.
    values = [("hot", rng.choice([-3.5, 0.0, 0.0, 1.25, 2.5, 1e6])) for _ in range(5000)]
    values += [("small", v) for v in [5.0, -1.0, 3.0]] + [("one", 7.0)] + [("nan", float("nan")), ("nan", 1.0)]
    df = spark.createDataFrame(values, "g string, v double")
    out = {
        r.g: (r.n, r.p50, r.p90)
        for r in percentiles.nearest_rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()
    }
    groups = defaultdict(list)
    for g, v in values:
        groups[g].append(v)
    for g, vs in groups.items():
        s = sorted(vs, key=lambda x: (math.isnan(x), x))
        n = len(s)
        exp50, exp90 = s[math.ceil(0.5 * n) - 1], s[math.ceil(0.9 * n) - 1]
        got = out[g]
        assert got[0] == n
        for e, v in ((exp50, got[1]), (exp90, got[2])):
            assert (math.isnan(e) and math.isnan(v)) or e == v


def test_gap_sessions_boundaries(spark):
    base = dt.datetime(2024, 3, 4, 23, 50, tzinfo=UTC)
    times = [
        base,
        base + dt.timedelta(minutes=29, seconds=59, microseconds=999_999),  # same session
        base + dt.timedelta(minutes=59, seconds=59, microseconds=999_999),  # exactly 30 min later: new
        base + dt.timedelta(hours=2),  # new
        base + dt.timedelta(hours=2),  # repeat, same session
    ]
    df = spark.createDataFrame([(1, t) for t in times] + [(2, base)], "z int, ts timestamp")
    out = sorted((r.z, r.session_start, r.session_end, r.trip_count) for r in sessions.gap_sessions(df, ["z"], "ts").collect())
    naive = [(a.replace(tzinfo=None), b.replace(tzinfo=None)) for a, b in [(times[0], times[1]), (times[2], times[2]), (times[3], times[3])]]
    assert [(o[1], o[2], o[3]) for o in out if o[0] == 1] == [
        (naive[0][0], naive[0][1], 2),
        (naive[1][0], naive[1][1], 1),
        (naive[2][0], naive[2][1], 2),
    ]
    assert [o[3] for o in out if o[0] == 2] == [1]


def test_version_tie_breaks(spark):
    from tripkit.operators.versions import first_arrivals

    t1 = dt.datetime(2024, 3, 5, 10, tzinfo=UTC)
    t2 = dt.datetime(2024, 3, 5, 11, tzinfo=UTC)
    schema = "trip_id long, fare_amount double, pickup_zip int, received_at timestamp"
    cols = ["trip_id", "fare_amount", "pickup_zip", "received_at"]
    # Made-up versions of two trips: a later arrival wins; at equal arrival the greater
    # fare wins, and a NULL fare counts as the lowest.
    rows = spark.createDataFrame(
        [
            (1, 9.0, 5, t1),
            (1, 7.0, 5, t2),
            (1, None, 9, t2),
            (1, 8.0, 1, t2),
            (2, None, 3, t1),
            (2, 4.0, None, t1),
        ],
        schema,
    )
    latest = {r.trip_id: (r.fare_amount, r.pickup_zip) for r in latest_versions(rows, columns=cols).collect()}
    assert latest == {1: (8.0, 1), 2: (4.0, None)}
    first = {r.trip_id: (r.fare_amount, r.received_at.hour) for r in first_arrivals(rows).collect()}
    assert first[1][0] == 9.0
    assert first[2][0] is None

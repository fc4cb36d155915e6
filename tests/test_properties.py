"""Randomized checks of the session and percentile operators against brute force, on
made-up rows with repeated times, NULL values and one key holding a third of the rows."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripkit.operators import percentiles, sessions

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 4, tzinfo=UTC)


def _with_hot_key(rows):
    """Add copies so that key 0 holds about a third of all rows."""
    hot = [(0,) + r[1:] for r in rows]
    return rows + hot[: max(1, len(rows) // 2)]


events = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 6 * 3600).map(lambda s: s * 250_000))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events)
def test_gap_sessions_match_brute_force(spark, rows):
    rows = _with_hot_key(rows)
    data = [(k, None if us is None else BASE + dt.timedelta(microseconds=us)) for k, us in rows]
    df = spark.createDataFrame(data, "k int, ts timestamp")
    got = sorted(
        (r.k, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None), r.trip_count)
        for r in sessions.gap_sessions(df, ["k"], "ts", gap_minutes=30).collect()
    )
    expected = []
    by_key = defaultdict(list)
    for k, ts in data:
        if ts is not None:
            by_key[k].append(ts.replace(tzinfo=None))
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        count = 0
        for t in times:
            if t - prev >= dt.timedelta(minutes=30):
                expected.append((k, start, prev, count))
                start, count = t, 0
            prev = t
            count += 1
        expected.append((k, start, prev, count))
    assert got == sorted(expected)


values = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.one_of(st.none(), st.sampled_from([-5.5, -0.0, 0.0, 0.01, 1.0, 1.0, 2.5, 199.99, 1e9]), st.floats(-1e6, 1e6)),
    ),
    min_size=1,
    max_size=80,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values)
def test_nearest_rank_percentiles_match_brute_force(spark, rows):
    rows = _with_hot_key(rows)
    df = spark.createDataFrame(rows, "g int, v double")
    got = {
        r.g: (r.n, r.p10, r.p50, r.p95)
        for r in percentiles.nearest_rank_percentiles(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p95": 0.95}).collect()
    }
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        s = sorted(vs)
        n = len(s)
        expected = tuple(s[max(1, math.ceil(q * n)) - 1] for q in (0.1, 0.5, 0.95))
        assert got[g][0] == n
        assert got[g][1:] == expected


def _python_clean(passengers, distance, fare, tolls):
    """The cleaning rules stated in plain Python (Spark orders NaN above every number)."""

    def gt(a, b):
        return a is not None and (math.isnan(a) or a > b)

    def lt(a, b):
        return a is not None and not math.isnan(a) and a < b

    ptype = "multi" if passengers is not None and passengers > 1 else "single"
    amount = None if fare is None else 0 if math.isnan(fare) else math.ceil(fare)
    positive = gt(distance, 0) and amount is not None and amount > 0
    short_expensive = lt(distance, 5) and amount is not None and amount > 100
    return (ptype, gt(tolls, 0), amount), positive and not short_expensive


money = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([-1.0, 0.0, 0.01, 4.99, 5.0, 99.99, 100.0, 100.01, 6.25]),
    st.floats(-50, 500, allow_nan=False),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-1, 9)), money, money, money), min_size=1, max_size=60))
def test_cleaning_matches_plain_rules(spark, rows):
    from tripkit.operators import cleaning
    from tripkit.sources.schemas import RAW_FEED_SCHEMA

    full = []
    for i, (p, d, f, t) in enumerate(rows):
        r = {c.name: None for c in RAW_FEED_SCHEMA.fields}
        r.update(vendor=str(i), passenger_count=p, trip_distance=d, fare_amount=f, tolls_amount=t)
        full.append(tuple(r[c.name] for c in RAW_FEED_SCHEMA.fields))
    raw = spark.createDataFrame(full, RAW_FEED_SCHEMA)
    classified = {r.vendor: (r.passenger_type, r.has_tolls, r.amount) for r in cleaning.classify_trips(raw).collect()}
    kept = {r.vendor for r in cleaning.clean_trips(raw).collect()}
    for i, (p, d, f, t) in enumerate(rows):
        expected, keep = _python_clean(p, d, f, t)
        assert classified[str(i)] == expected, (p, d, f, t)
        assert (str(i) in kept) == keep, (p, d, f, t)

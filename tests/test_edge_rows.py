"""Hand-written edge cases of the cleaning rules, trip timing, feed reading, view
publishing and report semantics."""

import datetime as dt
import gzip
import math
import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tripkit.operators import cleaning, trips as ops
from tripkit.sources.feeds import read_feed, union_feeds
from tripkit.sources.schemas import RAW_FEED_SCHEMA

NAN = float("nan")
UTC = dt.timezone.utc


def raw_rows(spark, rows):
    """Raw feed rows from (vendor, passengers, distance, fare, tolls) tuples."""
    full = []
    for vendor, passengers, distance, fare, tolls in rows:
        r = {f.name: None for f in RAW_FEED_SCHEMA.fields}
        r.update(vendor=vendor, passenger_count=passengers, trip_distance=distance, fare_amount=fare, tolls_amount=tolls)
        full.append(tuple(r[f.name] for f in RAW_FEED_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_FEED_SCHEMA)


# passengers, distance, fare, tolls -> passenger_type, has_tolls, amount, kept
CLEANING_CASES = [
    ((1, 2.0, 9.2, 0.0), ("single", False, 10, True)),
    ((2, 2.0, 0.01, 6.25), ("multi", True, 1, True)),
    ((None, 2.0, 9.0, None), ("single", False, 9, True)),
    ((0, 4.99, 100.0, -1.0), ("single", False, 100, True)),
    ((1, 4.99, 100.01, 0.0), ("single", False, 101, False)),
    ((1, 5.0, 100.01, 0.0), ("single", False, 101, True)),
    ((1, 0.0, 9.0, 0.0), ("single", False, 9, False)),
    ((1, 2.0, -0.5, 0.0), ("single", False, 0, False)),
    ((1, None, 9.0, 0.0), ("single", False, 9, False)),
    ((1, 2.0, None, 0.0), ("single", False, None, False)),
    ((1, 2.0, NAN, 0.0), ("single", False, 0, False)),
    ((1, NAN, 200.0, 0.0), ("single", False, 200, True)),
]


def test_classify_and_clean_edge_rows(spark):
    raw = raw_rows(spark, [("1",) + case for case, _ in CLEANING_CASES])
    raw = raw.withColumn("case", F.monotonically_increasing_id())
    classified = cleaning.classify_trips(raw).collect()
    assert len(classified) == len(CLEANING_CASES)
    for row, (_, (ptype, tolls, amount, _kept)) in zip(classified, CLEANING_CASES):
        assert (row.passenger_type, row.has_tolls, row.amount) == (ptype, tolls, amount)
    kept = cleaning.clean_trips(raw).collect()
    expected = [c for c, (_, _, _, k) in CLEANING_CASES if k]
    assert len(kept) == len(expected)
    assert cleaning.clean_trips(raw).columns == ["vendor", "passenger_type", "has_tolls", "distance", "amount"]


def test_quarantine_reasons(spark):
    raw = raw_rows(spark, [("1",) + case for case, _ in CLEANING_CASES])
    clean, rejected = cleaning.split_rejected(raw)
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == ["not_positive"] * 5 + ["short_expensive"]
    assert clean.count() + rejected.count() == raw.count()


def test_duration_edge_rows(spark):
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    cases = [
        (day, day + dt.timedelta(hours=3, minutes=19, seconds=59), 199.98, True),
        (day, day + dt.timedelta(hours=3, minutes=20), 200.0, False),
        (day, day, 0.0, True),
        (day + dt.timedelta(minutes=10), day, -10.0, True),
        (day + dt.timedelta(microseconds=900_000), day + dt.timedelta(seconds=1, microseconds=100_000), 0.02, True),
        (day, None, None, False),
    ]
    df = spark.createDataFrame(
        [(i, a, b) for i, (a, b, _, _) in enumerate(cases)],
        "trip_id long, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp",
    )
    timed = ops.with_trip_timing(df).orderBy("trip_id").collect()
    assert [r.duration_min for r in timed] == [c[2] for c in cases]
    assert all(r.day_of_week == "Mon" for r in timed if r.trip_id != 3)
    kept = {r.trip_id for r in ops.cap_duration(ops.with_trip_timing(df)).collect()}
    assert kept == {i for i, c in enumerate(cases) if c[3]}


def test_read_feed_binds_by_position(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    with gzip.open(os.path.join(folder, "part.csv.gz"), "wt") as f:
        f.write("x,y,z\nk,N,3.5\nk,2,4.5,extra\nk,3\n")
    df = read_feed(spark, folder, schema="a string, b int, c double")
    got = sorted(df.collect(), key=repr)
    assert got == sorted([Row(a="k", b=None, c=3.5), Row(a="k", b=2, c=4.5), Row(a="k", b=3, c=None)], key=repr)


def test_union_keeps_repeats(spark):
    one = raw_rows(spark, [("1", 1, 2.0, 9.0, 0.0)])
    assert union_feeds(one, one).count() == 2


def _trips(spark, rows):
    return spark.createDataFrame(
        rows,
        "trip_id long, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
        "fare_amount double, pickup_zip int, dropoff_zip int, received_at timestamp",
    )


def test_od_counts_threshold_and_direction(spark):
    t = dt.datetime(2024, 3, 4, tzinfo=UTC)
    rows = [(i, t, t, 1.0, 5.0, 1, 2, t) for i in range(10)] + [(100 + i, t, t, 1.0, 5.0, 2, 1, t) for i in range(9)]
    out = ops.od_counts(_trips(spark, rows)).collect()
    assert out == [Row(pickup_zip="1", dropoff_zip="2", trip_count=10)]


def test_locality_groups(spark):
    t = dt.datetime(2024, 3, 4, tzinfo=UTC)
    rows = [(1, t, t, 1.0, 5.0, 1, 1, t), (2, t, t, 1.0, 5.0, 2, 2, t), (3, t, t, 1.0, 5.0, 1, 2, t), (4, t, t, 1.0, 5.0, None, 2, t)]
    df = _trips(spark, rows)
    counts = {r.is_local: r.trip_count for r in ops.locality_counts(df).collect()}
    assert counts == {True: 2, False: 1, None: 1}
    share = {r.locality: (r.trip_count, r.share) for r in ops.locality_share(df).collect()}
    assert share == {"local": (2, 0.5), "non-local": (2, 0.5)}


def test_refine(spark):
    t = dt.datetime(2024, 3, 4, tzinfo=UTC)
    df = ops.with_trip_timing(_trips(spark, [(1, t, t, 1.0, 5.0, 1, 1, t)]))
    assert ops.refine(df, where="   ").collect() == df.collect()
    assert ops.refine(df, sql="SELECT * FROM {trips} WHERE trip_distance > 0").count() == 1
    with pytest.raises(ValueError, match="trip_distance"):
        ops.refine(df, fn=lambda d: d.drop("trip_distance"), keep=("dropoff_zip", "duration_min", "trip_distance"))
    with pytest.raises(ValueError, match="trip_distance"):
        ops.zone_metrics(_trips(spark, [(1, t, t, 1.0, 5.0, 1, 1, t)]), fn=lambda d: d.drop("trip_distance"))


def test_empty_inputs(spark):
    empty = _trips(spark, [])
    assert ops.zone_metrics(empty).count() == 0
    assert ops.locality_share(empty).count() == 0
    assert ops.daily_counts(empty).count() == 0
    funnel = {r.stage: r.row_count for r in cleaning.funnel_counts(cleaning.classify_trips(raw_rows(spark, []))).collect()}
    assert funnel == {"input": 0, "positive": 0, "plausible": 0, "vendor_1": 0, "vendor_2": 0}


def test_funnel_counts_exact_vendor_text(spark):
    rows = [(v, 1, 2.0, 9.0, 0.0) for v in ["1", "01", " 2", "2.0", None, "2", "1"]]
    funnel = {r.stage: r.row_count for r in cleaning.funnel_counts(cleaning.classify_trips(raw_rows(spark, rows))).collect()}
    assert funnel == {"input": 7, "positive": 7, "plausible": 7, "vendor_1": 2, "vendor_2": 1}


def test_read_feed_dirty_cells(spark):
    folder = tempfile.mkdtemp(prefix="dirty-")
    # Made-up dirty lines: bad integers and numbers, an impossible date, a quoted comma,
    # too few and too many fields, and a blank line.
    lines = [
        "h1,h2,h3,h4,h5,h6,h7,h8,h9,h10,h11,h12,h13,h14,h15,h16,h17,h18",
        ' 2,2024-03-05 08:15:00,2024-02-30 08:00:00,N/A,"3,5",1e,NaN,01,N,,,"cash, old",abc,--,0.5,1,2,3',
        "1,2024-03-05 08:15:00",
        "",
        "2,2024-03-05 08:15:00,2024-03-05 08:20:00,1.0,1.5,-73.9,40.7,1,Y,-73.9,40.7,CSH,5,0,0.5,0,0,5.5,extra",
    ]
    with gzip.open(os.path.join(folder, "f.csv.gz"), "wt") as f:
        f.write("\n".join(lines) + "\n")
    rows = {r.vendor: r for r in read_feed(spark, folder).collect()}
    assert sorted(rows) == [" 2", "1", "2"]
    short, full, dirty = rows["1"], rows["2"], rows[" 2"]
    assert dirty.vendor == " 2" and dirty.passenger_count is None and dirty.trip_distance is None
    assert dirty.dropoff_datetime is None and math.isnan(dirty.pickup_latitude) and dirty.rate_code == "01"
    assert dirty.payment_type == "cash, old" and dirty.fare_amount is None and dirty.pickup_longitude is None
    assert dirty.pickup_datetime is not None
    assert dirty.dropoff_longitude is None
    assert short.vendor == "1" and short.dropoff_datetime is None and short.total_amount is None
    assert full.passenger_count is None and full.total_amount == 5.5


def test_read_boundaries_from_geojson(spark):
    import json

    from tripkit.sources.boundaries import boundaries_by_code, read_boundaries

    folder = tempfile.mkdtemp(prefix="geo-")
    square = {"type": "Polygon", "coordinates": [[[0, 0], [0, 1], [1, 1], [1, 0], [0, 0]]]}
    multi = {"type": "MultiPolygon", "coordinates": [[[[2, 2], [2, 3], [3, 3], [2, 2]]]]}
    # Made-up features: a code with two features (polygon and multi-polygon), a code
    # with a trailing space, and a feature without properties.
    features = [
        {"type": "Feature", "id": 1, "properties": {"postalCode": "10001", "name": "a"}, "geometry": square},
        {"type": "Feature", "id": 2, "properties": {"postalCode": "10001", "name": "b"}, "geometry": multi},
        {"type": "Feature", "id": 3, "properties": {"postalCode": "10002 ", "name": "c"}, "geometry": square},
        {"type": "Feature", "id": 4, "properties": None, "geometry": None},
    ]
    with open(os.path.join(folder, "zones.geojson"), "w") as f:
        json.dump({"type": "FeatureCollection", "features": features}, f, indent=2)
    rows = read_boundaries(spark, folder)
    assert rows.count() == 4
    by_code = {r.postal_code: r for r in boundaries_by_code(rows).collect()}
    assert sorted(by_code) == ["10001", "10002 "]
    assert by_code["10001"].feature_count == 2
    geometries = by_code["10001"].geometries
    assert geometries == sorted(geometries)
    assert sorted(json.loads(g)["type"] for g in geometries) == ["MultiPolygon", "Polygon"]

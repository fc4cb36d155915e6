"""As-of joins against a search of all pairs, and unusual hours planted in even demand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tripkit.operators.asof import asof_join
from tripkit.operators.demand import trips_under_way, unusual_hours

START = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize("slice_hours", [0.5, 24])
def test_nearest_row_in_time(spark, later, slice_hours):
    random.seed(12)
    when = lambda: random.choice([None, *[START + dt.timedelta(minutes=random.randrange(4000)) for _ in range(15)]])
    left = [(i, random.choice([1, 1, 1, 2, 3, None]), when()) for i in range(300)] + [(0, 1, START)] * 2
    right = [(random.choice([1, 1, 2, None]), when(), random.choice([None, 1, 2])) for _ in range(200)]
    one = spark.createDataFrame(left, "id int, zone int, found timestamp")
    other = spark.createDataFrame(right, "zone int, at timestamp, value int")
    rows = asof_join(one, other, "zone", "found", "at", into="near", later=later, slice_hours=slice_hours).collect()
    order = lambda r: (r[1], r[2] is not None, r[2] or 0)
    want = []
    for i, zone, t in left:
        fits = [r for r in right if None not in (zone, t, r[1]) and r[0] == zone and (r[1] >= t if later else r[1] <= t)]
        if later and fits:
            fits = [r for r in fits if r[1] == min(r[1] for r in fits)]
        want.append((i, zone, t, max(fits, key=order) if fits else None))
    assert sorted(map(str, want)) == sorted(str((r.id, r.zone, r.found, r.near and tuple(r.near))) for r in rows)


def test_planted_hours_are_found_and_weekends_are_not(spark):
    """Made-up demand: 40 pickups an hour, 90 at weekends, one rush and one outage."""
    end = START + dt.timedelta(days=28)
    hours = spark.range(28 * 24).select(F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit(START)).alias("h"))
    rush, outage = START + dt.timedelta(days=9, hours=8), START + dt.timedelta(days=16, hours=20)
    n = F.when(F.col("h") == F.lit(rush), 140).when(F.col("h") == F.lit(outage), 0).when(F.weekday("h") > 4, 90).otherwise(40)
    trips = hours.withColumn("k", F.explode(F.when(n > 0, F.sequence(F.lit(1), n)))).selectExpr("5 AS pickup_zip", "h + INTERVAL 7 MINUTES AS tpep_pickup_datetime")
    found = [(r.hour_start, r.trip_count) for r in unusual_hours(trips, START, end).orderBy("hour_start").collect()]
    assert found == [(rush, 140), (outage, 0)]
    assert unusual_hours(trips.limit(0), START, end).count() == 0


def test_trips_under_way(spark):
    at = lambda h, m, s=0: START + dt.timedelta(hours=h, minutes=m, seconds=s)
    trips = [
        (1, at(0, 0), at(0, 30), at(1, 0)), (1, at(0, 0), at(0, 20), at(2, 0)),  # corrected later
        (2, at(0, 20), at(0, 40), at(1, 0)),  # starts as trip 1 ends
        (3, at(0, 50), at(2, 10), at(3, 0)), (4, at(1, 0), at(1, 0, 30), at(3, 0)),
        (5, at(5, 0), at(5, 0), at(6, 0)), (6, at(5, 0), None, at(6, 0)), (7, at(5, 0), at(9, 0), at(9, 0)),
    ]
    df = spark.createDataFrame(trips, "trip_id int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, received_at timestamp")
    found = [(r.hour_start, r.peak_trips, round(r.mean_trips * 3600)) for r in trips_under_way(df).orderBy("hour_start").collect()]
    assert found == [(at(0, 0), 1, 3000), (at(1, 0), 2, 3630), (at(2, 0), 1, 600)]

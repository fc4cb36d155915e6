"""Learning jobs against simple baselines on the sf0.01 tables (held-out last week)."""

import datetime as dt
import math
import warnings
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tripkit.operators.trips import with_trip_timing
from tripkit.plans import learning

SPLIT = dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc)
END = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def valid(spark, sf001):
    t = with_trip_timing(spark.read.parquet(f"{sf001}/taxi_trips.parquet")).dropna()
    return t.where("trip_distance > 0 AND trip_distance < 100 AND duration_min > 0 AND duration_min < 200")


def _lstsq_rmse(train, test, xs, y):
    a = np.array([[1.0] + [getattr(r, x) for x in xs] for r in train])
    coef, *_ = np.linalg.lstsq(a, np.array([getattr(r, y) for r in train]), rcond=None)
    err = [getattr(r, y) - (coef[0] + sum(c * getattr(r, x) for c, x in zip(coef[1:], xs))) for r in test]
    return math.sqrt(sum(e * e for e in err) / len(err))


def _split(df, ts="tpep_pickup_datetime"):
    train = df.where(F.col(ts) < F.lit(SPLIT)).collect()
    test = df.where((F.col(ts) >= F.lit(SPLIT)) & (F.col(ts) < F.lit(END))).collect()
    return train, test


def test_fare_model_beats_line(spark, sf001, valid):
    train, test = _split(valid.where("fare_amount > 0"))
    baseline = _lstsq_rmse(train, test, ["trip_distance", "duration_min"], "fare_amount")
    pred = {(r.trip_id, r.received_at): r.predicted_fare for r in learning.fare_prediction(spark, sf001).collect()}
    assert len(pred) == len({(r.trip_id, r.received_at) for r in test})
    err = [r.fare_amount - pred[(r.trip_id, r.received_at)] for r in test]
    assert math.sqrt(sum(e * e for e in err) / len(err)) <= 1.05 * baseline


def test_duration_model_beats_line(spark, sf001, valid):
    train, test = _split(valid)
    baseline = _lstsq_rmse(train, test, ["trip_distance"], "duration_min")
    out = learning.duration_prediction(spark, sf001).collect()
    assert len(out) == len(test)
    pred = defaultdict(list)
    for r in out:
        pred[(r.trip_id, r.received_at)].append(r.predicted_minutes)
    err = [r.duration_min - pred[(r.trip_id, r.received_at)][0] for r in test]
    assert math.sqrt(sum(e * e for e in err) / len(err)) <= 1.05 * baseline


def test_tip_classifier_beats_majority(spark, sf001):
    feeds = spark.read.parquet(f"{sf001}/yellow_feed.parquet").union(spark.read.parquet(f"{sf001}/green_feed.parquet"))
    rows = feeds.where(
        F.col("pickup_datetime").isNotNull() & F.col("tip_amount").isNotNull() & (F.col("fare_amount") > 0) & ~F.isnan("fare_amount")
    )
    train, test = _split(rows, "pickup_datetime")
    votes = defaultdict(Counter)
    for r in train:
        votes[r.payment_type][r.tip_amount > 0] += 1
    overall = sum(r.tip_amount > 0 for r in train) >= len(train) / 2

    def majority(code):
        c = votes.get(code)
        return overall if not c else c[True] >= c[False]

    baseline = sum(majority(r.payment_type) == (r.tip_amount > 0) for r in test) / len(test)
    out = learning.tip_classifier(spark, sf001).collect()
    assert len(out) == len(test)
    accuracy = sum(r.predicted == r.tipped for r in out) / len(out)
    assert accuracy >= baseline - 0.005
    assert all(0.0 <= r.probability <= 1.0 for r in out)


def test_forecast_beats_seasonal_naive(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/taxi_trips.parquet").where(F.col("pickup_zip").isNotNull())
    actual = Counter(
        {
            (r.z, r.h.replace(tzinfo=None)): r.n
            for r in trips.groupBy(F.col("pickup_zip").alias("z"), F.date_trunc("hour", "tpep_pickup_datetime").alias("h"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        }
    )
    out = learning.zone_demand_forecast(spark, sf001).collect()
    zones = {r.pickup_zip for r in out}
    assert len(out) == 168 * len(zones)
    mae = sum(abs(r.forecast - actual[(r.pickup_zip, r.hour_start.replace(tzinfo=None))]) for r in out) / len(out)
    week = dt.timedelta(days=7)
    naive = sum(
        abs(actual[(r.pickup_zip, r.hour_start.replace(tzinfo=None) - week)] - actual[(r.pickup_zip, r.hour_start.replace(tzinfo=None))])
        for r in out
    ) / len(out)
    assert mae <= naive
    assert min(r.forecast for r in out) >= 0


def test_hotspots_assign_nearest_centre(spark, sf001):
    out = learning.pickup_hotspot_clusters(spark, sf001, k=8).collect()
    centres = {r.hotspot: (r.center_longitude, r.center_latitude) for r in out}
    assert len(centres) <= 8
    for r in out[:500]:
        d = {h: (r.pickup_longitude - c[0]) ** 2 + (r.pickup_latitude - c[1]) ** 2 for h, c in centres.items()}
        assert d[r.hotspot] <= min(d.values()) + 1e-12


def test_unfinished_fits_are_reported(spark, sf0001):
    for job in (learning.tip_classifier, learning.pickup_hotspot_clusters):
        with pytest.warns(UserWarning, match="without converging"):
            job(spark, sf0001, max_iter=1)
        with warnings.catch_warnings():
            warnings.filterwarnings("error", message=".*without converging")
            job(spark, sf0001)


def test_tip_classifier_works_in_a_session_that_observes_metrics(spark, sf0001):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get["n"] == 3
    assert learning.tip_classifier(spark, sf0001).count() > 0

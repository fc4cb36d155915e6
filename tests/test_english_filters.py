"""Trip filters in English: what they stand for, and reports for many of them at once."""

import datetime as dt

import pytest

from tripkit.functions.english import english_filter, english_predicate
from tripkit.operators import trips as ops


@pytest.mark.parametrize(
    "text, predicate",
    [
        (None, ""),
        ("  \n ", ""),
        ("Longer  than 4 MILES", "trip_distance > 4D"),
        ("at most 7.5 minutes and to 10177", "duration_min <= 7.5D AND dropoff_zip = 10177"),
        ("on Wednesdays and after 5 pm and before 12 am", "day_of_week = 'Wed' AND hour(tpep_pickup_datetime) >= 17 AND hour(tpep_pickup_datetime) < 0"),
        ("on weekends and on weekends", "day_of_week IN ('Sat', 'Sun')"),
        ("cheaper than 20 dollars", "fare_amount < 20D"),
    ],
)
def test_descriptions(text, predicate):
    assert english_filter(text) == (predicate, [])


def test_unknown_phrases_are_named():
    assert english_filter("on holidays and longer than 2 miles and with a dog")[1] == ["on holidays", "with a dog"]
    with pytest.raises(ValueError, match="on holidays, with a dog"):
        english_predicate("on holidays and with a dog")
    # Text that would be SQL is only a phrase without a meaning.
    assert english_filter("from 1 or true; drop table trips")[0] == ""


def trips(spark):
    start = dt.datetime(2024, 3, 2, 10)  # a Saturday
    rows = [
        (start + dt.timedelta(days=d), start + dt.timedelta(days=d, minutes=m), miles, 9.0, 1, zone)
        for d, m, miles, zone in [(0, 5, 1.0, 7), (0, 50, 9.0, 7), (2, 20, 3.0, 8), (2, 20, None, None), (2, 250, 3.0, 8)]
    ]
    kinds = "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int"
    return spark.createDataFrame(rows, kinds)


@pytest.mark.parametrize("at_once", [1, 200])
def test_many_requests(spark, at_once):
    asked = [(1, None), (2, "on weekends"), (3, "on weekends"), (4, "longer than 99 miles"), (5, "at night"), (None, "to 8")]
    requests = spark.createDataFrame(asked, "request_id int, description string")
    rows = ops.zone_metrics_by_request(trips(spark), requests, at_once=at_once).collect()
    found = {(r.request_id, r.not_understood, r.zip_code, r.avg_trip_duration, r.trip_count, r.avg_trip_distance) for r in rows}
    assert len(rows) == len(found) and found == {
        (1, None, 7, 27.5, 2, 5.0),
        (1, None, 8, 20.0, 1, 3.0),
        (1, None, None, 20.0, 1, None),
        (2, None, 7, 27.5, 2, 5.0),
        (3, None, 7, 27.5, 2, 5.0),
        (4, None, None, None, 0, None),
        (5, "at night", None, None, None, None),
        (None, None, 8, 20.0, 1, 3.0),
    }
    assert ops.zone_metrics_by_request(trips(spark), requests.limit(0)).count() == 0
    unread = requests.where("request_id = 5")
    assert [r.trip_count for r in ops.zone_metrics_by_request(trips(spark), unread).collect()] == [None]


def test_one_scan_for_all_requests(spark, sf0001):
    taxi = spark.read.parquet(f"{sf0001}/taxi_trips.parquet")
    requests = spark.read.parquet(f"{sf0001}/filter_requests.parquet")
    plan = ops.zone_metrics_by_request(taxi, requests)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1


def test_a_description_is_a_predicate(spark):
    whole = ops.zone_metrics(trips(spark), where=english_predicate("on Monday and longer than 1 miles"))
    assert [(r.zip_code, r.trip_count) for r in whole.collect()] == [(8, 1)]

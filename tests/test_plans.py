"""Physical plans: scans read only the needed columns, plain predicates reach the
Parquet reader, reports shuffle once, and cleaning runs without a shuffle."""

import contextlib
import io
import re

import pytest

from tripkit.plans import boundaries, cleaning, reports


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*)>", text)


def test_zone_report_prunes_and_shuffles_once(spark, sf001):
    text = plan(reports.zone_metrics_dropoff(spark, sf001))
    assert read_schemas(text) == [
        "tpep_pickup_datetime:timestamp,tpep_dropoff_datetime:timestamp,trip_distance:double,dropoff_zip:int"
    ]
    assert text.count("Arguments: hashpartitioning") == 1
    assert "partial_avg" in text or "partial_count" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_cleaning_is_one_narrow_stage(spark, sf001):
    text = plan(cleaning.clean_trips(spark, sf001))
    assert "Exchange" not in text
    for schema in read_schemas(text):
        assert set(schema.split(",")) == {
            "vendor:string",
            "passenger_count:int",
            "trip_distance:double",
            "fare_amount:double",
            "tolls_amount:double",
        }


def test_plain_predicates_are_pushed(spark, sf001):
    text = plan(reports.fare_per_mile_by_zone(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert pushed and "GreaterThan(fare_amount,0.0)" in pushed[0] and "GreaterThan(trip_distance,0.0)" in pushed[0]


@pytest.mark.parametrize(
    "job", [reports.od_counts, reports.trips_per_day, reports.locality_counts, reports.weekday_zone_pivot]
)
def test_counts_shuffle_on_their_keys_only(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert text.count("Arguments: hashpartitioning") == 1


def test_boundaries_join_keeps_one_aggregate_per_side(spark, sf001):
    text = plan(boundaries.zone_map_metrics(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text

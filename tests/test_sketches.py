"""Estimates from stored daily sketches against exact counts."""

from pyspark.sql import functions as F

from tripkit.plans import sketches


def test_estimates_are_close_for_every_period(spark, sf001):
    pairs = spark.read.parquet(f"{sf001}/taxi_trips.parquet").dropna(subset=["pickup_zip", "dropoff_zip"])
    exact = {}
    for period, unit in (("week", "WEEK"), ("month", "MONTH")):
        start = F.date_trunc(unit, "tpep_pickup_datetime").cast("date")
        for r in pairs.groupBy(start.alias("s")).agg(F.countDistinct("pickup_zip", "dropoff_zip").alias("n")).collect():
            exact[period, r.s] = r.n
    found = {(r.period, r.period_start): r.distinct_pairs for r in sketches.approx_period_distinct_pairs(spark, sf001).collect()}
    assert set(found) == set(exact) and max(exact.values()) > 1000
    assert all(abs(found[k] - n) <= 0.04 * n for k, n in exact.items())

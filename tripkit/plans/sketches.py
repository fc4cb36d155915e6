"""Distinct zone pairs over any period, from small stored sketches of each day.

A day's sketch tells how many different pairs it has seen, and the union of several sketches
tells it for all their days, which daily counts cannot. Sketches only ever gain pairs: late
trips are merged into their day, and merging them again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.timing import calendar_date, week_start
from tripkit.operators.arrivals import waiting_batches
from tripkit.plans.session import use_utc
from tripkit.sources.feeds import read_trips
from tripkit.sources.schemas import DROPOFF_ZONE, PICKUP_TS, PICKUP_ZONE
from tripkit.sources.tables import fresh_database, replace_partitions, table_name

PRECISION = 14  # of 2 ** 14 registers: a standard error of 0.8 %, in 16 KB a day at most


def merge_pairs(trips: DataFrame, name: str) -> None:
    """Add the directed zone pairs of ``trips`` to the daily sketches in table ``name``."""
    spark = trips.sparkSession
    pair = F.col(PICKUP_ZONE).cast("bigint") * (1 << 32) + F.col(DROPOFF_ZONE)
    known = trips.where(F.col(PICKUP_ZONE).isNotNull() & F.col(DROPOFF_ZONE).isNotNull() & F.col(PICKUP_TS).isNotNull())
    daily = known.groupBy(calendar_date(PICKUP_TS).alias("pickup_date")).agg(F.hll_sketch_agg(pair, PRECISION).alias("pairs")).checkpoint()
    days = [r[0] for r in daily.select("pickup_date").collect()]
    if not days:
        return
    if spark.catalog.tableExists(name):
        stored = spark.table(name).where(F.col("pickup_date").isin(days))
        daily = daily.unionByName(stored).groupBy("pickup_date").agg(F.hll_union_agg("pairs").alias("pairs"))
    replace_partitions(daily.hint("rebalance", "pickup_date"), name, "pickup_date", days)


def distinct_pairs(sketches: DataFrame, period: Column) -> DataFrame:
    """About how many different pairs each ``period`` of days has seen."""
    return sketches.groupBy(period.alias("period_start")).agg(F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("distinct_pairs"))


def approx_period_distinct_pairs(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Merge all arrivals into the stored sketches, and estimate the distinct directed zone
    pairs of every week and month. Without ``database`` the sketches start anew."""
    use_utc(spark)
    name = table_name(database or fresh_database(spark, "pairs"), "daily_pairs")
    for batch in waiting_batches(read_trips(spark, data_dir), at_once=16):
        merge_pairs(batch, name)
    sketches = spark.table(name)
    weeks = distinct_pairs(sketches, week_start("pickup_date")).select(F.lit("week").alias("period"), "*")
    months = distinct_pairs(sketches, F.trunc("pickup_date", "month")).select(F.lit("month").alias("period"), "*")
    return weeks.unionByName(months)

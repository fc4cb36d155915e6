"""Demand by zone and hour: waits for the next fare, trips under way, and unusual hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.timing import duration_minutes, hour_label, seconds_between
from tripkit.operators.asof import asof_join
from tripkit.operators.fares import medians
from tripkit.operators.trips import MAX_MINUTES
from tripkit.sources.schemas import DROPOFF_TS, DROPOFF_ZONE, PICKUP_TS, PICKUP_ZONE


def next_fare_waits(trips: DataFrame) -> DataFrame:
    """Per drop-off zone and hour: drop-offs, those with a later pickup in the same zone, and
    the exact median of the minutes until it.

    Trips that end after they start count. Their next pickup is found by an as-of join."""
    ended = trips.where(F.col(DROPOFF_ZONE).isNotNull() & (F.col(DROPOFF_TS) > F.col(PICKUP_TS)))
    ended = ended.select(F.col(DROPOFF_ZONE).alias("zip_code"), F.col(DROPOFF_TS).alias("free"))
    # Pickups at one instant are as good as one.
    pickups = trips.select(F.col(PICKUP_ZONE).alias("zip_code"), F.col(PICKUP_TS).alias("start")).distinct()
    group = ["zip_code", "dropoff_hour"]
    waits = asof_join(ended, pickups, "zip_code", "free", "start", into="next", later=True).select(
        "zip_code", hour_label("free").alias("dropoff_hour"), (seconds_between("free", "next.start") / 60).alias("wait")
    )
    counts = waits.groupBy(*group).agg(F.count("*").alias("dropoffs"), F.count("wait").alias("with_next"))
    middle = medians(waits.where("wait IS NOT NULL"), group, "wait")
    return counts.join(middle, group, "left").select(*group, "dropoffs", "with_next", F.col("median").alias("median_wait"))


def trips_under_way(trips: DataFrame, max_minutes: float = MAX_MINUTES) -> DataFrame:
    """Per hour with a trip under way: the most trips at one instant (``peak_trips``) and the
    mean over the hour (``mean_trips``).

    The current version of each trip counts if it takes some time, but less than
    ``max_minutes``. A trip is under way from its pickup until just before its drop-off, and
    is cut at the hours it spans. Starts and ends are summed per instant and minute first,
    so a task orders the instants of one minute, however busy the hour.
    """
    hour = 3_600_000_000
    current = trips.groupBy("trip_id").agg(F.max(F.struct("received_at", PICKUP_TS, DROPOFF_TS)).alias("last")).select("last.*")
    minutes = duration_minutes(PICKUP_TS, DROPOFF_TS)
    spans = current.where((minutes > 0) & (minutes < max_minutes)).select(
        F.unix_micros(PICKUP_TS).alias("start"), F.unix_micros(DROPOFF_TS).alias("end")
    )
    hours = F.sequence(F.floor(F.col("start") / hour), F.floor((F.col("end") - 1) / hour))
    parts = spans.withColumn("hour", F.explode(hours)).select(
        "hour", F.greatest("start", F.col("hour") * hour).alias("start"), F.least("end", (F.col("hour") + 1) * hour).alias("end")
    )
    steps = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    minute = F.floor((F.col("at") - F.col("hour") * hour) / 60_000_000).alias("minute")
    changes = parts.select("hour", F.inline(steps)).groupBy("hour", minute, "at").agg(F.sum("step").alias("step"))
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = changes.groupBy("hour", "minute").agg(F.sum("step").alias("net")).select(
        "hour", "minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before")
    )
    so_far = F.sum("step").over(Window.partitionBy("hour", "minute").orderBy("at"))
    peaks = (
        changes.withColumn("so_far", so_far)
        .join(before, ["hour", "minute"])
        .groupBy("hour")
        .agg(F.max(F.col("so_far") + F.col("before")).alias("peak_trips"))
    )
    means = parts.groupBy("hour").agg((F.sum(F.col("end") - F.col("start")) / hour).alias("mean_trips"))
    return peaks.join(means, "hour").select(F.timestamp_micros(F.col("hour") * hour).alias("hour_start"), "peak_trips", "mean_trips")


def unusual_hours(trips: DataFrame, start: dt.datetime, end: dt.datetime, spread: float = 4.0) -> DataFrame:
    """Hours from ``start`` until ``end`` in which a zone had far more or far fewer pickups
    than is usual for that hour of the week.

    Usual is the exact median over the same hours of all weeks. An hour is unusual when it
    differs by more than ``spread`` times the square root of that, or of 1 if that is more:
    as far as counts of independent trips hardly ever stray. Hours without pickups count
    as well, for every zone with a pickup in the period. Trips are counted first; after
    that, work depends on zones and hours only.
    """
    inside = trips.where(F.col(PICKUP_ZONE).isNotNull() & (F.col(PICKUP_TS) >= F.lit(start)) & (F.col(PICKUP_TS) < F.lit(end)))
    counts = inside.groupBy(PICKUP_ZONE, F.date_trunc("hour", PICKUP_TS).alias("hour_start")).agg(F.count("*").alias("n"))
    hours = F.sequence(F.lit(start), F.lit(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = counts.select(PICKUP_ZONE).distinct().select(PICKUP_ZONE, F.explode(hours).alias("hour_start"))
    full = grid.join(counts, [PICKUP_ZONE, "hour_start"], "left").withColumn("trip_count", F.coalesce("n", F.lit(0)))
    # One row per week and group.
    weeks = Window.partitionBy(PICKUP_ZONE, F.weekday("hour_start"), F.hour("hour_start"))
    usual = F.median("trip_count").over(weeks).alias("usual_trips")
    judged = full.select(PICKUP_ZONE, "hour_start", "trip_count", usual)
    return judged.where(F.abs(F.col("trip_count") - F.col("usual_trips")) > spread * F.sqrt(F.greatest("usual_trips", F.lit(1.0))))

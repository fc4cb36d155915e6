"""Trip report jobs over the ``taxi_trips`` table of a data folder.

Each job reads only the columns it uses (Spark prunes the Parquet scan), derives the
report with the operators in ``tripkit.operators`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import demand, fares, percentiles, sessions, trips as ops
from tripkit.operators.settlement import zone_vendor_revenue as vendor_revenue
from tripkit.operators.versions import distinct_rows, duplicate_audit
from tripkit.plans.quality_jobs import MONTH_END, MONTH_START
from tripkit.plans.session import use_utc
from tripkit.sources.feeds import read_trips
from tripkit.functions.timing import calendar_date, seconds_between

# Predicate used by the refined zone report when the caller gives none: weekend trips
# longer than a mile.
WEEKEND_LONG_TRIPS = "day_of_week IN ('Sat', 'Sun') AND trip_distance > 1"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_trips(spark, data_dir)


def zone_metrics_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off zone: trips under 200 minutes, mean duration and mean distance."""
    return ops.zone_metrics(_trips(spark, data_dir), zone="dropoff_zip")


def zone_metrics_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: trips under 200 minutes, mean duration and mean distance."""
    return ops.zone_metrics(_trips(spark, data_dir), zone="pickup_zip")


def zone_metrics_refined(
    spark: SparkSession, data_dir: str, where: str | None = None, sql: str | None = None, fn=None
) -> DataFrame:
    """The drop-off zone report after a caller's predicate, query or function, applied
    to the timed trips between the duration cap and the aggregation. With none of the
    three, it covers long weekend trips."""
    if where is None and sql is None and fn is None:
        where = WEEKEND_LONG_TRIPS
    return ops.zone_metrics(_trips(spark, data_dir), zone="dropoff_zip", where=where, sql=sql, fn=fn)


def zone_metrics_english_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drop-off zone report for every request in ``filter_requests``, after the trip
    filter that its description states in English."""
    requests = spark.read.parquet(f"{data_dir}/filter_requests.parquet")
    return ops.zone_metrics_by_request(_trips(spark, data_dir), requests)


def trip_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's id, duration in minutes and pickup weekday."""
    return ops.with_trip_timing(_trips(spark, data_dir)).select("trip_id", "duration_min", "day_of_week")


def od_counts(spark: SparkSession, data_dir: str, min_trips: int = ops.MIN_PAIR_TRIPS) -> DataFrame:
    """Trips per directed zone pair (codes as text) with at least ``min_trips`` trips."""
    return ops.od_counts(_trips(spark, data_dir), min_trips=min_trips)


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date, in date order."""
    return ops.daily_counts(_trips(spark, data_dir))


def rides_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per hour of day across all dates, as SQL over the trips, in hour order."""
    return ops.hourly_counts_sql(_trips(spark, data_dir))


def locality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by same-zone flag: true, false, NULL for unknown zones."""
    return ops.locality_counts(_trips(spark, data_dir))


def locality_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local and non-local trips with their shares."""
    return ops.locality_share(_trips(spark, data_dir))


def zone_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drop-off zone report per pickup day."""
    return ops.zone_day_metrics(_trips(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup weekday and hour."""
    return ops.weekday_hour_matrix(_trips(spark, data_dir))


def od_pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy directed zone pairs with count, mean duration and distance under the cap."""
    return ops.od_pair_metrics(_trips(spark, data_dir))


def zone_locality_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, the share of trips ending in the same zone."""
    return ops.zone_locality_share(_trips(spark, data_dir))


def top_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten drop-off zones with the most trips."""
    return ops.top_zones(_trips(spark, data_dir), k=10)


def top_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest directed zone pairs."""
    return ops.top_pairs(_trips(spark, data_dir), k=20)


def daily_rolling_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup day with a trailing seven-day total."""
    return ops.daily_rolling(_trips(spark, data_dir), days=7)


def zone_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day, the five busiest drop-off zones, ties sharing a rank."""
    return ops.zone_daily_rank(_trips(spark, data_dir), k=5)


def zone_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and hour with zone subtotals and a grand total."""
    return ops.zone_hour_rollup(_trips(spark, data_dir))


def weekday_zone_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off zone, trips per pickup weekday and their total."""
    return ops.weekday_zone_pivot(_trips(spark, data_dir))


def fare_per_mile_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per mile per pickup zone."""
    return ops.fare_per_mile(_trips(spark, data_dir))


def hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed per pickup hour."""
    return ops.hourly_speed(_trips(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per five-minute duration bin."""
    return ops.duration_histogram(_trips(spark, data_dir), width_minutes=5)


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per one-mile distance bin, 50 miles and over in one bin."""
    return ops.distance_histogram(_trips(spark, data_dir), top=50)


def zone_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trips per drop-off zone and the change from the previous week."""
    return ops.zone_week_over_week(_trips(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day, trips that reached the platform over an hour after drop-off."""
    return ops.late_arrivals(_trips(spark, data_dir))


def zone_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of duration per drop-off zone."""
    timed = ops.cap_duration(ops.with_trip_timing(_trips(spark, data_dir))).where(
        F.col("dropoff_zip").isNotNull()
    )
    out = percentiles.nearest_rank_percentiles(
        timed.select(F.col("dropoff_zip").alias("zip_code"), "duration_min"),
        ["zip_code"],
        "duration_min",
        {"p50_duration": 0.5, "p90_duration": 0.9},
        count_name="trip_count",
    )
    return out


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day: exact nearest-rank percentiles of the drop-off to arrival delay."""
    trips = _trips(spark, data_dir).where(F.col("tpep_dropoff_datetime").isNotNull())
    lags = trips.select(
        calendar_date("tpep_pickup_datetime").alias("pickup_date"),
        seconds_between("tpep_dropoff_datetime", "received_at").alias("lag_s"),
    )
    pct = percentiles.nearest_rank_percentiles(
        lags, ["pickup_date"], "lag_s", {"p50_lag_s": 0.5, "p95_lag_s": 0.95}, count_name="trips"
    )
    peak = lags.groupBy("pickup_date").agg(F.max("lag_s").alias("max_lag_s"))
    return pct.join(peak, "pickup_date").select("pickup_date", "trips", "p50_lag_s", "p95_lag_s", "max_lag_s")


def zone_pickup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy periods per pickup zone, split by gaps of 30 minutes or more."""
    trips = _trips(spark, data_dir).where(F.col("pickup_zip").isNotNull())
    return sessions.gap_sessions(trips, ["pickup_zip"], "tpep_pickup_datetime", gap_minutes=30).select(
        "pickup_zip", "session_start", "session_end", "trip_count"
    )


def approx_zone_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration median and 90th percentile per drop-off zone (rank error
    at most 0.01% of the zone's trips)."""
    return ops.approx_zone_quantiles(_trips(spark, data_dir), accuracy=10_000)


def approx_daily_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day, trips and an estimate of the distinct directed zone pairs."""
    return ops.approx_daily_distinct_pairs(_trips(spark, data_dir), rsd=0.01)


def approx_heavy_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed zone pairs carrying at least 0.2% of trips with known zones."""
    return ops.heavy_pairs(_trips(spark, data_dir), min_share=0.002)


def trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips table without exact re-delivered copies."""
    return distinct_rows(_trips(spark, data_dir))


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered more than once, with copies, versions and arrival span."""
    return duplicate_audit(_trips(spark, data_dir))


def zone_metrics_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drop-off zone report per pickup hour of day, for hourly dashboards."""
    return ops.zone_hour_metrics(_trips(spark, data_dir))


def od_pair_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup weekday for every directed zone pair with at least 10 trips."""
    return ops.od_weekday_profile(_trips(spark, data_dir))


# Transform used by the SQL form of the refined zone report: trips of at least ten
# minutes, written as a query over the timed trips.
LONGER_TRIPS_SQL = "SELECT * FROM {trips} WHERE duration_min >= 10"


def duration_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed trips under the 200-minute cap: id, duration and pickup weekday."""
    timed = ops.cap_duration(ops.with_trip_timing(_trips(spark, data_dir)))
    return timed.select("trip_id", "duration_min", "day_of_week")


def zone_metrics_transformed(spark: SparkSession, data_dir: str, sql: str = LONGER_TRIPS_SQL) -> DataFrame:
    """The drop-off zone report after a caller's SQL query over the timed trips."""
    return ops.zone_metrics(_trips(spark, data_dir), zone="dropoff_zip", sql=sql)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips charged more than three times the median fare between their two zones."""
    return fares.fare_outliers(_trips(spark, data_dir))


def zone_vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid trips, fares, tips and tip rate per pickup zone and payment vendor."""
    payments = spark.read.parquet(f"{data_dir}/trip_payments.parquet").dropDuplicates(["payment_id"])
    return vendor_revenue(_trips(spark, data_dir), payments)


def next_fare_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after a drop-off the next pickup follows in the same zone, per zone and hour."""
    return demand.next_fare_waits(_trips(spark, data_dir))


def unusual_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of the month in which a zone had far more or fewer pickups than is usual."""
    return demand.unusual_hours(_trips(spark, data_dir), MONTH_START, MONTH_END)


def fleet_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour, how many trips are under way at once, at the peak and on average."""
    return demand.trips_under_way(_trips(spark, data_dir))

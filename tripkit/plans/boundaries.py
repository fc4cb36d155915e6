"""Zone boundary jobs: per-code geometries, the map report and a coverage audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import trips as ops
from tripkit.operators.zones import ZoneGrid
from tripkit.plans.session import use_utc
from tripkit.sources.boundaries import boundaries_by_code, read_boundaries
from tripkit.sources.feeds import read_feed_tables, read_trips


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_boundaries(spark, f"{data_dir}/zone_boundaries.parquet")


def zone_boundary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per postal code with its sorted geometries and feature count."""
    return boundaries_by_code(_features(spark, data_dir))


def attach_boundaries(report: DataFrame, by_code: DataFrame, zone: str = "zip_code") -> DataFrame:
    """Left-join per-code geometries onto a zone-keyed report by the zone's text.

    ``by_code`` has one row per code, so the join keeps the report's rows. It is a
    fixed-size dimension; Spark broadcasts it when its measured size is under the
    broadcast threshold and falls back to a sort-merge join otherwise.
    """
    b = by_code.select(F.col("postal_code").alias("__code"), "geometries")
    return report.join(b, F.col(zone).cast("string") == F.col("__code"), "left").drop("__code")


def zone_map_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drop-off zone report with each zone's boundary geometries attached."""
    report = ops.zone_metrics(read_trips(spark, data_dir), zone="dropoff_zip")
    return attach_boundaries(report, boundaries_by_code(_features(spark, data_dir)))


def zone_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used by trips without a boundary feature, and boundary codes without trips."""
    trips = read_trips(spark, data_dir)
    codes = F.array_distinct(
        F.array_compact(F.array(F.col("pickup_zip").cast("string"), F.col("dropoff_zip").cast("string")))
    )
    trip_codes = (
        trips.select(F.explode(codes).alias("postal_code"))
        .groupBy("postal_code")
        .agg(F.count(F.lit(1)).alias("trip_rows"))
    )
    feature_codes = boundaries_by_code(_features(spark, data_dir)).select("postal_code", "feature_count")
    both = trip_codes.join(feature_codes, "postal_code", "full_outer")
    return both.where(F.col("trip_rows").isNull() | F.col("feature_count").isNull()).select(
        "postal_code",
        F.when(F.col("feature_count").isNull(), F.lit("no_boundary")).otherwise(F.lit("no_trips")).alias("status"),
        F.coalesce("trip_rows", F.lit(0).cast("bigint")).alias("trip_rows"),
        F.coalesce("feature_count", F.lit(0).cast("bigint")).alias("feature_count"),
    )


def feed_report_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw feed trip as a report trip: its GPS points become the zones that contain
    them, so that the zone reports can run on the feeds."""
    grid = ZoneGrid(_features(spark, data_dir))
    trips = read_feed_tables(spark, data_dir)
    for end in ("pickup", "dropoff"):
        trips = grid.locate(trips, f"{end}_longitude", f"{end}_latitude", into=f"{end}_zip")
    return trips.select(
        "vendor", "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount", "pickup_zip", "dropoff_zip"
    )

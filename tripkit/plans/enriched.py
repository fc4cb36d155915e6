"""The wide trip table: each trip once, with its payments and the names of its zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.versions import latest_versions
from tripkit.plans.session import use_utc
from tripkit.sources.boundaries import read_boundaries
from tripkit.sources.feeds import read_trips
from tripkit.sources.schemas import TRIP_COLUMNS
from tripkit.sources.tables import job_database, table_name, write_bucketed, write_table

TRIP = [c for c in TRIP_COLUMNS if c != "received_at"]


def paid_trips(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """The current version of every trip with its payments: their number, the vendor and
    type of the first one by id, and the sums of fares and tips in cents.

    Rows of ``payments`` with one id are copies. Everything here goes by ``trip_id``: stored
    in buckets by it, both tables are read where they lie, without a shuffle.
    """
    once = payments.groupBy("trip_id", "payment_id").agg(
        *[F.first(c).alias(c) for c in ("vendor", "payment_type", "fare_amount", "tip_amount")]
    )
    first = lambda c: F.min_by(c, "payment_id").alias(c)
    paid = once.groupBy("trip_id").agg(
        F.count("*").alias("payments"),
        first("vendor"),
        first("payment_type"),
        F.sum("fare_amount").alias("paid_fare"),
        F.sum("tip_amount").alias("paid_tip"),
    )
    amount = lambda c: F.round(F.coalesce(F.col(c), F.lit(0.0)), 2).alias(c)
    return (
        latest_versions(trips)
        .join(paid, "trip_id", "left")
        .select(*TRIP, "vendor", "payment_type", F.coalesce("payments", F.lit(0)).alias("payments"), amount("paid_fare"), amount("paid_tip"))
    )


def name_zones(trips: DataFrame, features: DataFrame) -> DataFrame:
    """Add the names of the pickup and drop-off zones: of the features with exactly the
    zone's code, the smallest name."""
    code, name = F.col("properties.postalCode"), F.col("properties.name")
    names = features.where(code.isNotNull() & name.isNotNull()).groupBy(code.alias("code")).agg(F.min(name).alias("name"))
    for end in ("pickup", "dropoff"):
        named = names.select(F.col("code").alias(f"{end}_code"), F.col("name").alias(f"{end}_area"))
        trips = trips.join(named, F.col(f"{end}_zip").cast("string") == F.col(f"{end}_code"), "left").drop(f"{end}_code")
    return trips


def enriched_trips(spark: SparkSession, data_dir: str, database: str | None = None, buckets: int = 8) -> DataFrame:
    """Store the wide trip table, in place of an earlier one, and return it.

    Trips and payments are first stored in ``buckets`` by trip. That shuffles each once;
    every later join of the two, here and in other jobs, reads them as they lie. Aim at a
    bucket of a few hundred megabytes.
    """
    use_utc(spark)
    db = database or job_database(spark, "enriched")
    trips, payments = table_name(db, "trips_by_id"), table_name(db, "payments_by_trip")
    write_bucketed(read_trips(spark, data_dir), trips, "trip_id", buckets)
    known = spark.read.parquet(f"{data_dir}/trip_payments.parquet").where("trip_id IS NOT NULL")
    write_bucketed(known, payments, "trip_id", buckets)
    wide = name_zones(paid_trips(spark.table(trips), spark.table(payments)), read_boundaries(spark, f"{data_dir}/zone_boundaries.parquet"))
    columns = [*TRIP, "pickup_area", "dropoff_area", "vendor", "payment_type", "payments", "paid_fare", "paid_tip"]
    write_table(wide.select(*columns), table_name(db, "enriched_trips"))
    return spark.table(table_name(db, "enriched_trips"))

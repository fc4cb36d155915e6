"""Audits of the two typed raw feeds (``yellow_feed`` and ``green_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.timing import calendar_date
from tripkit.operators import hotspots, quality
from tripkit.plans.session import use_utc
from tripkit.sources.feeds import read_feed_tables
from tripkit.sources.schemas import RAW_FEED_COLUMNS

MONEY_PARTS = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount"]


def _feeds(spark: SparkSession, data_dir: str, with_feed: bool = True) -> DataFrame:
    use_utc(spark)
    return read_feed_tables(spark, data_dir, with_feed=with_feed)


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per feed and exact payment code, with the code's share of its feed."""
    counts = _feeds(spark, data_dir).groupBy("feed", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return quality.share_within(counts, "trips", ["feed"])


def tip_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment code, over trips with a positive fare: tipped share and mean tip rate."""
    fare = F.col("fare_amount")
    rows = _feeds(spark, data_dir).where((fare > 0) & ~F.isnan(fare) & F.col("tip_amount").isNotNull())
    return rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg((F.col("tip_amount") > 0).cast("double")).alias("tipped_share"),
        F.avg(F.col("tip_amount") / fare).alias("avg_tip_rate"),
    )


def total_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per feed and difference between the total and the sum of its charges."""
    cols = ["total_amount", *MONEY_PARTS]
    complete = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        complete = ok if complete is None else complete & ok
    parts = F.col(MONEY_PARTS[0])
    for c in MONEY_PARTS[1:]:
        parts = parts + F.col(c)
    diff = F.round(F.col("total_amount") - parts, 2)
    return (
        _feeds(spark, data_dir)
        .where(complete)
        .groupBy("feed", diff.cast("decimal(12,2)").alias("difference"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and vendor: trips with a missing or out-of-area pickup or drop-off."""
    return quality.coordinate_audit(_feeds(spark, data_dir), ["feed", "vendor"])


def hot_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest ~100 m pickup grid cells across both feeds."""
    return quality.hot_cells(_feeds(spark, data_dir, with_feed=False), k=10)


def feed_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct vendors per feed and pickup day."""
    return _feeds(spark, data_dir).groupBy("feed", calendar_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("vendor").alias("vendors")
    )


def store_and_forward_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: trips and the share whose meter stored and forwarded them ('Y')."""
    return (
        _feeds(spark, data_dir, with_feed=False)
        .groupBy("vendor")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("store_and_forward") == "Y").alias("stored"))
        .withColumn("stored_share", F.col("stored") / F.col("trips"))
    )


def _per_feed(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    use_utc(spark)
    parts = []
    for feed in ("yellow", "green"):
        table = spark.read.parquet(f"{data_dir}/{feed}_feed.parquet").select(*RAW_FEED_COLUMNS)
        parts.append(fn(table).select(F.lit(feed).alias("feed"), "*"))
    return parts[0].unionByName(parts[1])


def feed_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows, distinct rows, repeated rows and rows occurring more than once."""
    return _per_feed(spark, data_dir, quality.row_duplicate_audit)


def raw_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and column: rows, NULLs and NaNs."""
    return _per_feed(spark, data_dir, lambda t: quality.null_profile(t, RAW_FEED_COLUMNS))


def spacetime_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and on which days pickups concentrate more than by chance."""
    return hotspots.spacetime_hotspots(_feeds(spark, data_dir, with_feed=False))

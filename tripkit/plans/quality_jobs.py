"""Quarantine jobs: trips with impossible times and malformed raw feed lines.

Each job writes its quarantine (and, for trips, the passing rows) as tables in its
own database under the session's shared folder, and returns the stored quarantine rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.lines import line_problems
from tripkit.operators.quality import first_failing_rule
from tripkit.operators.settlement import settle_trips
from tripkit.plans.session import use_utc
from tripkit.sources.feeds import read_trips
from tripkit.sources.tables import job_database, table_name, write_table

# The reporting month, UTC: [start, end).
MONTH_START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
MONTH_END = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def time_rules(month_start=MONTH_START, month_end=MONTH_END, pickup="tpep_pickup_datetime", dropoff="tpep_dropoff_datetime"):
    """The trip time rules, in order, as (name, fails) pairs."""
    pu, do = F.col(pickup), F.col(dropoff)
    return [
        ("pickup_outside_month", (pu < F.lit(month_start)) | (pu >= F.lit(month_end))),
        ("no_dropoff", do.isNull()),
        ("dropoff_before_pickup", do < pu),
        ("over_24_hours", do > pu + F.expr("INTERVAL 24 HOURS")),
    ]


def trip_time_quarantine(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Split trips into a clean table and a quarantine of rows failing a time rule;
    return (trip_id, received_at, reason) of the quarantined rows."""
    use_utc(spark)
    db = database or job_database(spark, "trip_times")
    tagged = read_trips(spark, data_dir).withColumn("reason", first_failing_rule(time_rules()))
    write_table(tagged.where(F.col("reason").isNotNull()), table_name(db, "quarantined_trips"))
    write_table(tagged.where(F.col("reason").isNull()).drop("reason"), table_name(db, "clean_trips"))
    return spark.table(table_name(db, "quarantined_trips")).select("trip_id", "received_at", "reason")


def feed_line_validation(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """List malformed data lines of the raw feed files with their reason, writing them
    with their text to a quarantine table. Headers (line 1) and empty lines are skipped."""
    use_utc(spark)
    db = database or job_database(spark, "feed_lines")
    lines = spark.read.parquet(f"{data_dir}/trip_feed_lines.parquet")
    data_lines = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    bad = line_problems(data_lines).where(F.col("reason").isNotNull())
    write_table(bad.select("file_name", "line_no", "line", "reason"), table_name(db, "quarantined_lines"))
    return spark.table(table_name(db, "quarantined_lines")).select("file_name", "line_no", "reason")


def trip_settlement(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Which trips are paid, unpaid, underpaid or overpaid, and which payments belong to no
    known trip. Payments that name no trip are written once each to ``unassigned_payments``."""
    use_utc(spark)
    payments = spark.read.parquet(f"{data_dir}/trip_payments.parquet").dropDuplicates(["payment_id"])
    db = database or job_database(spark, "settlement")
    write_table(payments.where(F.col("trip_id").isNull()), table_name(db, "unassigned_payments"))
    return settle_trips(read_trips(spark, data_dir), payments)

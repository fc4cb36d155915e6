"""A stored daily zone report that follows late arrivals, and a log of what each changed.

Trips arrive in daily batches, some days or weeks after their pickup, so figures that were
published change afterwards. Two tables are kept: the report, partitioned by pickup day,
and the log, partitioned by batch, with every group that a batch added trips to. Both hold
sums, so a merge reads the new trips and the log's few rows, never the old trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.functions.timing import calendar_date
from tripkit.operators.arrivals import ARRIVAL, waiting_batches
from tripkit.operators.trips import MAX_MINUTES, cap_duration, with_trip_timing
from tripkit.plans.session import use_utc
from tripkit.sources.feeds import read_trips
from tripkit.sources.schemas import DISTANCE, DROPOFF_ZONE, PICKUP_TS
from tripkit.sources.tables import fresh_database, replace_partitions, table_name

GROUP = ["pickup_date", "zip_code"]
SUMS = ["trip_count", "total_minutes", "total_miles", "trips_with_miles"]


class ZoneReport:
    """The stored report and its log, in ``database``."""

    def __init__(self, spark: SparkSession, database: str, zone: str = DROPOFF_ZONE, max_minutes: float = MAX_MINUTES):
        self.spark, self.zone, self.max_minutes = spark, zone, max_minutes
        self.report = table_name(database, "zone_report")
        self.log = table_name(database, "zone_report_log")

    def merged_through(self) -> dt.date | None:
        """The last batch that has been merged."""
        return self.spark.table(self.log).agg(F.max("batch_date")).first()[0] if self.spark.catalog.tableExists(self.log) else None

    def merge(self, trips: DataFrame) -> None:
        """Merge one or more daily batches, given by all their trips.

        What the batches add is put on top of what the log says of earlier ones, so merging
        a batch again changes nothing. Only the pickup days of the new trips are rewritten.
        The report comes before the log: a merge that fails in between is not in the log,
        and its batches are merged again.
        """
        timed = cap_duration(with_trip_timing(trips), self.max_minutes)
        added = (
            timed.groupBy(calendar_date(ARRIVAL).alias("batch_date"), calendar_date(PICKUP_TS).alias("pickup_date"), F.col(self.zone).alias("zip_code"))
            .agg(
                F.count("duration_min").alias("trip_count"),
                F.sum("duration_min").alias("total_minutes"),
                F.coalesce(F.sum(DISTANCE), F.lit(0.0)).alias("total_miles"),
                F.count(DISTANCE).alias("trips_with_miles"),
            )
            .checkpoint()
        )
        batches, days = added.agg(F.sort_array(F.collect_set("batch_date")), F.sort_array(F.collect_set("pickup_date"))).first()
        if not batches:
            return
        latest = F.max_by(F.struct("batch_date", *SUMS), "batch_date").alias("last")
        before = added.limit(0)
        if self.spark.catalog.tableExists(self.log):
            earlier = self.spark.table(self.log).where((F.col("batch_date") < batches[0]) & F.col("pickup_date").isin(days))
            before = earlier.groupBy(*GROUP).agg(latest).select("last.batch_date", *GROUP, *[f"last.{c}" for c in SUMS])
        # Groups are days and zones, so a window over their batches stays small.
        so_far = Window.partitionBy(*GROUP).orderBy("batch_date")
        both = before.unionByName(added)
        own = F.col("trip_count")
        totals = both.withColumns({"trips_before": F.sum(own).over(so_far) - own} | {c: F.sum(c).over(so_far) for c in SUMS}).checkpoint()
        report = totals.groupBy(*GROUP).agg(latest).select(*GROUP, *[f"last.{c}" for c in SUMS])
        kept = report
        if self.spark.catalog.tableExists(self.report):
            # Zones of these days to which the new batches add nothing.
            stored = self.spark.table(self.report).where(F.col("pickup_date").isin(days))
            same = (stored["pickup_date"] == report["pickup_date"]) & stored["zip_code"].eqNullSafe(report["zip_code"])
            kept = report.unionByName(stored.join(report, same, "left_anti"))
        replace_partitions(kept.hint("rebalance", "pickup_date"), self.report, "pickup_date", days)
        changes = totals.where(F.col("batch_date") >= batches[0])
        replace_partitions(changes.hint("rebalance", "batch_date"), self.log, "batch_date", batches)

    def catch_up(self, trips: DataFrame, at_once: int = 7) -> None:
        """Merge all batches from the last merged one on, up to ``at_once`` in one go."""
        for batch in waiting_batches(trips, self.merged_through(), at_once):
            self.merge(batch)

    def current(self) -> DataFrame:
        """The report as it stands, per pickup day and zone."""
        return self.spark.table(self.report).select(*GROUP, *_means())

    def restatements(self) -> DataFrame:
        """What each batch changed: a group's trips before and after it, and its new means."""
        return self.spark.table(self.log).select("batch_date", *GROUP, "trips_before", *_means())


def _means() -> list:
    minutes = F.try_divide("total_minutes", "trip_count").alias("avg_trip_duration")
    return ["trip_count", minutes, F.try_divide("total_miles", "trips_with_miles").alias("avg_trip_distance")]


def zone_report_restatements(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Bring the stored daily zone report up to date with all arrivals, and list what every
    daily batch changed in it. Without ``database`` the report starts anew."""
    use_utc(spark)
    report = ZoneReport(spark, database or fresh_database(spark, "zone_report"))
    report.catch_up(read_trips(spark, data_dir))
    return report.restatements()

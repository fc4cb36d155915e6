"""Stored trip tables that are maintained by merging batches of arrivals.

A table keeps its trips in buckets by a hash of their id. A merge reads the buckets that
its trips fall into, puts both together, lets one aggregate decide what stays, and replaces
those buckets. Rows are shuffled once: the tasks that compare a trip's versions also write
them. What stays of a trip's versions is a maximum, so the result depends neither
on batch boundaries, nor on the order of batches, nor on merging one twice; a merge that
failed half-way is simply run again.

Trip ids are spread evenly, so a day's trips touch most buckets of a table that holds
little more than a day per bucket: use many buckets, or merge several days at once. A
backlog is merged in batches that grow with the table, so that it is not rewritten for
every few days.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.arrivals import ARRIVAL, waiting_batches
from tripkit.operators.versions import latest_versions, version_periods
from tripkit.plans.session import use_utc
from tripkit.sources.feeds import read_trips
from tripkit.sources.schemas import TRIP_COLUMNS
from tripkit.sources.tables import fresh_database, replace_partitions, table_name

# A merge cuts buckets into parts of about so many rows, each compared and written by one task.
PART_ROWS = 1_000_000


class CuratedTable:
    """The current row of every key: the version with the greatest ``received``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        key: str = "trip_id",
        columns: list[str] = TRIP_COLUMNS,
        received: str = ARRIVAL,
        buckets: int = 16,
    ):
        self.spark, self.name, self.key, self.columns = spark, name, key, list(columns)
        self.received, self.buckets = received, buckets

    def resolve(self, rows: DataFrame, *by: str) -> DataFrame:
        """What the table keeps of ``rows``. Columns ``by`` follow from the key, and are kept."""
        return latest_versions(rows, (*by, self.key), (self.received,), (*by, *self.columns))

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of rows, of any days and in any order."""
        hashed = F.xxhash64(self.key)
        batch = batch.select(*self.columns)
        touched = dict(batch.groupBy(F.pmod(hashed, F.lit(self.buckets)).cast("int")).count().collect())
        if not touched:
            return
        rows = sum(touched.values())
        if self.spark.catalog.tableExists(self.name):
            stored = self.spark.table(self.name).where(F.col("bucket").isin(list(touched)))
            rows += stored.count()
            batch = batch.unionByName(stored.select(*self.columns))
        # Hashes that are equal by the number of parts are also equal by the number of buckets.
        parts = self.buckets * math.ceil(rows / len(touched) / PART_ROWS)
        placed = batch.withColumn("__part", F.pmod(hashed, F.lit(parts)).cast("int")).repartitionById(parts, "__part")
        kept = self.resolve(placed, "__part").withColumn("bucket", F.col("__part") % self.buckets).drop("__part")
        replace_partitions(kept, self.name, "bucket", list(touched))

    def merged_through(self) -> dt.date | None:
        """A day up to which every bucket has all arrivals; None if some bucket has none.

        A merge that was stopped may have replaced some buckets only, so the bucket that is
        furthest behind counts."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        latest = self.spark.table(self.name).groupBy("bucket").agg(F.max(F.to_date(self.received)).alias("day"))
        known, day = latest.agg(F.count("*"), F.min("day")).first()
        return day if known == self.buckets else None

    def catch_up(self, rows: DataFrame, at_once: int = 7) -> None:
        """Merge all daily batches from the last merged one on: at least ``at_once`` days at a
        time, and more while they are few beside what the table holds."""
        held = self.read().count() if self.spark.catalog.tableExists(self.name) else 0
        for batch in waiting_batches(rows, self.merged_through(), at_once, self.received, held):
            self.merge(batch)

    def read(self) -> DataFrame:
        """What the table holds now."""
        return self.spark.table(self.name).select(*self.columns)


class TripHistory(CuratedTable):
    """Every version of each trip, one per arrival time.

    Of differing rows that arrived at the same time, the greatest is kept, compared column
    by column with NULL lowest. A batch merged late puts its versions in their place in time.
    """

    def resolve(self, rows: DataFrame, *by: str) -> DataFrame:
        return latest_versions(rows, (*by, self.key, self.received), (), (*by, *self.columns))

    def periods(self) -> DataFrame:
        """All versions with the period in which each was current."""
        return version_periods(self.read(), self.key, self.received, self.columns)

    def as_of(self, time: dt.datetime) -> DataFrame:
        """The trips as they were known at ``time``, one row each."""
        return super().resolve(self.read().where(F.col(self.received) <= F.lit(time)))


def curated_trips_merge(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Merge all arrivals into the table of current trips, and return it. Without
    ``database`` the table starts anew."""
    use_utc(spark)
    table = CuratedTable(spark, table_name(database or fresh_database(spark, "curated"), "trips"))
    table.catch_up(read_trips(spark, data_dir))
    return table.read()


def trip_history(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Merge all arrivals into the table of trip versions, and return their periods.
    Without ``database`` the table starts anew."""
    use_utc(spark)
    table = TripHistory(spark, table_name(database or fresh_database(spark, "history"), "trip_versions"))
    table.catch_up(read_trips(spark, data_dir))
    return table.periods()

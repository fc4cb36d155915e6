"""The nightly run: rebuild all published tables, views and reports in one go.

Every table is replaced on each run, so a rerun, also after a killed run, leaves the same
objects. Names are the caller's, each ``table``, ``database.table`` or
``catalog.database.table``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import cleaning
from tripkit.operators import trips as ops
from tripkit.plans.cleaning import VENDOR_VIEWS
from tripkit.plans.session import use_utc
from tripkit.sources.feeds import read_feed_tables
from tripkit.sources.tables import job_database, name_parts, publish_slice, quote_identifier, table_name, write_table

# Report name -> the report over the trips; each has a ``trip_count``.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "zones": ops.zone_metrics,
    "zone_pairs": ops.od_counts,
    "days": ops.daily_counts,
    "hours": ops.hourly_counts_sql,
    "locality": ops.locality_counts,
}
OBJECTS = ["raw", "clean", *VENDOR_VIEWS, *REPORTS]


def publish_all(
    spark: SparkSession, feeds: DataFrame, trips_table: str, names: Mapping[str, str], format: str | None = None
) -> DataFrame:
    """Rebuild all ``OBJECTS`` under ``names`` and return the manifest.

    ``feeds`` holds the raw feed rows, and the reports cover the catalog table
    ``trips_table``. The clean table is made from the stored raw table, and the vendor
    views lie over the clean one. The manifest has one row per object: ``object``,
    ``row_count`` and ``trips``, the trips that a report covers or else the rows.
    """
    use_utc(spark)
    if missing := [o for o in OBJECTS if o not in names]:
        raise ValueError(f"no name given for {missing}")
    names = {o: ".".join(map(quote_identifier, name_parts(names[o]))) for o in OBJECTS}
    write_table(feeds, names["raw"], format=format)
    write_table(cleaning.clean_trips(spark.table(names["raw"])), names["clean"], format=format)
    for view, vendor in VENDOR_VIEWS.items():
        publish_slice(spark, names["clean"], names[view], "vendor", vendor)
    for report, make in REPORTS.items():
        write_table(make(spark.table(trips_table)), names[report], format=format)

    def manifest_row(name: str) -> DataFrame:
        rows = F.count(F.lit(1))
        trips = F.coalesce(F.sum("trip_count"), F.lit(0)) if name in REPORTS else rows
        return spark.table(names[name]).agg(rows.alias("row_count"), trips.alias("trips")).select(
            F.lit(name).alias("object"), "row_count", "trips"
        )

    manifest = manifest_row(OBJECTS[0])
    for name in OBJECTS[1:]:
        manifest = manifest.union(manifest_row(name))
    return manifest


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    trips_table: str | None = None,
    names: Mapping[str, str] | None = None,
    format: str | None = None,
) -> DataFrame:
    """The nightly run over the feeds of a data folder.

    Without ``trips_table`` the folder's own trips are registered in the catalog, where
    they lie; without ``names`` the objects go to the job's own database.
    """
    database = f"spark_catalog.{job_database(spark, 'nightly')}"
    if trips_table is None:
        trips_table = table_name(database, "report_trips")
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": trips_table})
        spark.catalog.createTable(trips_table, path=f"{data_dir}/taxi_trips.parquet", source="parquet")
    names = names or {o: table_name(database, o) for o in OBJECTS}
    return publish_all(spark, read_feed_tables(spark, data_dir), trips_table, names, format)

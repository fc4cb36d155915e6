"""Cleaning jobs over the two typed raw feeds: classification, clean trips, quarantine
of rejected rows, per-vendor views and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import cleaning
from tripkit.plans.session import use_utc
from tripkit.sources.feeds import read_feed_tables
from tripkit.sources.tables import job_database, publish_slice, table_name, write_table

# View name -> vendor text it selects: vendor 1 is published as the yellow view and
# vendor 2 as the green view.
VENDOR_VIEWS = {"yellow": "1", "green": "2"}


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_feed_tables(spark, data_dir)


def classify_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row of both feeds with passenger type, toll flag and rounded fare."""
    return cleaning.classify_trips(_raw(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of both feeds."""
    return cleaning.clean_trips(_raw(spark, data_dir))


def vendor_clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor text: clean trips and their mean distance, mean fare, toll share and
    multi-passenger share."""
    return cleaning.vendor_summary(cleaning.clean_trips(_raw(spark, data_dir)))


def clean_with_quarantine(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Write the clean table and a quarantine table of rejected raw rows with the first
    rule each failed (both replace earlier contents); return the quarantine table."""
    db = database or job_database(spark, "quarantine")
    clean, rejected = cleaning.split_rejected(_raw(spark, data_dir))
    write_table(clean, table_name(db, "clean_trips"))
    write_table(rejected, table_name(db, "quarantined_trips"))
    return spark.table(table_name(db, "quarantined_trips"))


def publish_vendor_views(
    spark: SparkSession,
    database: str,
    source: str = "clean_trips",
    views: dict[str, str] | None = None,
    view_name: str = "{}_trips",
) -> dict[str, str]:
    """Create or replace one view per listed vendor over the stored clean table.

    ``views`` maps labels to vendors, and ``view_name`` makes a view's name from its label.
    Returns view label -> qualified view name.
    """
    views = views if views is not None else VENDOR_VIEWS
    names = {}
    for label, vendor in views.items():
        qualified = table_name(database, view_name.format(label))
        publish_slice(spark, table_name(database, source), qualified, "vendor", vendor)
        names[label] = qualified
    return names


def read_vendor_views(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Rows of the vendor views together, each labelled with its view."""
    parts = [spark.table(n).select(F.lit(label).alias("view"), "*") for label, n in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vendor_views(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Store the clean table, publish the yellow (vendor 1) and green (vendor 2) views
    and return both views' rows, labelled by view."""
    db = database or job_database(spark, "vendor_views")
    write_table(cleaning.clean_trips(_raw(spark, data_dir)), table_name(db, "clean_trips"))
    names = publish_vendor_views(spark, db)
    return read_vendor_views(spark, names)


def narrow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds narrowed to the six cleaning columns (money columns renamed)."""
    return cleaning.narrow_trips(_raw(spark, data_dir))


def positive_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified rows whose distance and rounded fare are both above zero."""
    return cleaning.keep_positive(cleaning.classify_trips(_raw(spark, data_dir)))


def plausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified rows that are not short trips with an expensive rounded fare (the
    second cleaning rule on its own)."""
    return cleaning.drop_implausible(cleaning.classify_trips(_raw(spark, data_dir)))

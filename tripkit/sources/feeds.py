"""Raw trip feeds: gzip CSV files with a header, read under one declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tripkit.sources.schemas import DECIMAL_TEXT, RAW_FEED_SCHEMA

# Reader options of the feeds. Fields bind by position (the header row is skipped, its
# names ignored), cells that do not fit their type become NULL, missing trailing fields
# are NULL and extra fields are dropped. Text keeps its spaces; a quote inside a quoted
# field is doubled, and a backslash is an ordinary character. Times are written
# 'yyyy-MM-dd HH:mm:ss' in UTC.
FEED_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "false",
}


# Marks a data folder argument that names a catalog table of trips instead.
TABLE_PREFIX = "table:"


def double_as_text(schema: StructType) -> StructType:
    """``schema`` with its double columns read as text, for ``parse_doubles``."""
    return StructType(
        [StructField(f.name, StringType() if isinstance(f.dataType, DoubleType) else f.dataType) for f in schema]
    )


def parse_doubles(cells: DataFrame, schema: StructType) -> DataFrame:
    """Turn the double columns of ``schema``, read as text, into numbers.

    Text that is neither a decimal number nor 'NaN' becomes NULL. The CSV reader itself
    would also take such texts as '1d', '0x1p3' and 'Infinity'.
    """

    def number(name: str):
        text = F.col(f"`{name}`")
        return F.when(text.rlike(DECIMAL_TEXT) | (text == "NaN"), text.try_cast("double"))

    doubles = {f.name: number(f.name) for f in schema if isinstance(f.dataType, DoubleType)}
    return cells.withColumns(doubles)


def read_feed(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: StructType | str = RAW_FEED_SCHEMA,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan CSV feed files (gzip by suffix) with a declared schema.

    One scan over all paths: Spark plans one task per gzip file, and projections applied
    later are pushed into the CSV scan.
    """
    opts = dict(FEED_READ_OPTIONS)
    opts.update(options or {})
    path_list = [paths] if isinstance(paths, str) else list(paths)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return parse_doubles(spark.read.schema(double_as_text(schema)).options(**opts).csv(path_list), schema)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Concatenate feeds by position, keeping every row and repeat (UNION ALL)."""
    if not feeds:
        raise ValueError("union_feeds needs at least one feed")
    out = feeds[0]
    for f in feeds[1:]:
        out = out.union(f)
    return out


def ingest(
    spark: SparkSession,
    paths: Iterable[str],
    schema: StructType = RAW_FEED_SCHEMA,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read several feeds under one schema as a single multi-path scan."""
    return read_feed(spark, list(paths), schema, options)


def read_trips(spark: SparkSession, data_dir: str, name: str = "taxi_trips") -> DataFrame:
    """The report trips: a data folder's Parquet table or, when ``data_dir`` is
    ``table:<name>``, that catalog table."""
    if data_dir.startswith(TABLE_PREFIX):
        return spark.table(data_dir.removeprefix(TABLE_PREFIX))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_feed_tables(spark: SparkSession, data_dir: str, with_feed: bool = False) -> DataFrame:
    """Both typed feed tables of a data folder, concatenated.

    With ``with_feed`` a ``feed`` column ('yellow' or 'green') records the origin, which
    the per-feed audits need; the ETL itself does not keep it.
    """
    yellow = spark.read.parquet(f"{data_dir}/yellow_feed.parquet")
    green = spark.read.parquet(f"{data_dir}/green_feed.parquet")
    if with_feed:
        yellow = yellow.withColumn("feed", F.lit("yellow"))
        green = green.withColumn("feed", F.lit("green"))
    return union_feeds(yellow, green)

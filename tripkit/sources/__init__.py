"""Schemas, readers and writers: CSV feeds, Parquet tables, catalog tables and views,
zone boundaries."""

from tripkit.sources.schemas import RAW_FEED_SCHEMA, RAW_FEED_COLUMNS, TRIP_COLUMNS, CLEAN_COLUMNS
from tripkit.sources.feeds import read_feed, union_feeds, ingest, read_trips, read_feed_tables
from tripkit.sources.storage import shared_root, new_run_dir
from tripkit.sources.boundaries import read_boundaries, boundaries_by_code

__all__ = [
    "RAW_FEED_SCHEMA",
    "RAW_FEED_COLUMNS",
    "TRIP_COLUMNS",
    "CLEAN_COLUMNS",
    "read_feed",
    "union_feeds",
    "ingest",
    "read_trips",
    "read_feed_tables",
    "shared_root",
    "new_run_dir",
    "read_boundaries",
    "boundaries_by_code",
]

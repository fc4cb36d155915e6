"""Duplicate and version handling for re-delivered trip rows.

All of these group by the row or by ``trip_id``; groups are small (a few copies of one
trip), and Spark's partial aggregation collapses exact copies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.sources.schemas import TRIP_COLUMNS


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equals NULL). Exact copies collapse; rows that
    differ in any column all stay."""
    return df.dropDuplicates()


def latest_versions(
    df: DataFrame,
    key: str | Sequence[str] = "trip_id",
    order: Sequence[str] = ("received_at",),
    columns: Sequence[str] = TRIP_COLUMNS,
) -> DataFrame:
    """One row per key (one column or several): the greatest by ``order``, ties broken by
    comparing the other columns in table order with NULL lowest.

    ``max`` of a struct is associative and idempotent, so the result does not depend on
    how rows are split into batches, on their order, or on merging a batch twice.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ranked = [*order, *(c for c in columns if c not in keys and c not in order)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*ranked)).alias("__v"))
    return best.select(*[c if c in keys else F.col(f"__v.{c}").alias(c) for c in columns])


def version_periods(
    versions: DataFrame, key: str = "trip_id", received: str = "received_at", columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """The period in which each version of a key was current: from its arrival
    (``valid_from``) to the next version's (``valid_to``, NULL for the latest).

    ``versions`` has one row per key and arrival. A key has few versions, so the window
    sorts small groups.
    """
    following = F.lead(received).over(Window.partitionBy(key).orderBy(received))
    return versions.select(
        *[c for c in columns if c != received], F.col(received).alias("valid_from"), following.alias("valid_to")
    )


def duplicate_audit(df: DataFrame, key: str = "trip_id", received: str = "received_at") -> DataFrame:
    """Keys delivered more than once: copies, distinct versions, first and last arrival."""
    cols = df.columns
    per_version = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    return (
        per_version.groupBy(key)
        .agg(
            F.sum("c").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min(received).alias("first_received"),
            F.max(received).alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def first_arrivals(df: DataFrame, key: str = "trip_id", received: str = "received_at") -> DataFrame:
    """One row per key: its earliest-received row (ties broken by the other columns)."""
    cols = df.columns
    others = [c for c in cols if c not in (key, received)]
    ranked = F.struct(F.col(received), *[F.col(c) for c in others])
    return df.groupBy(key).agg(F.min(ranked).alias("__v")).select(
        key, *[F.col(f"__v.{c}").alias(c) for c in cols if c != key]
    ).select(*cols)

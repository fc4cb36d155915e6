"""Gap-based sessions of event times per key, computed without a per-key sort of all rows.

A new session starts at a key's first event and at every event that comes ``gap`` or
more after the key's previous event. With time cut into slots of exactly ``gap``, two
events in the same slot are less than ``gap`` apart, so a slot never holds a session
boundary. The job therefore:

1. aggregates rows per (key, slot) into first time, last time and count – a
   partial-then-final aggregate, safe for a key holding a third of all rows;
2. orders each key's slots (at most span / gap rows per key, independent of row count)
   and starts a session where a slot's first time is ``gap`` or more after the previous
   slot's last time;
3. sums the slots of each session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_minutes: int = 30,
) -> DataFrame:
    """One row per session: keys, session_start, session_end, trip_count."""
    keys = list(keys)
    gap_us = int(gap_minutes) * 60 * 1_000_000
    micros = F.unix_micros(F.col(ts))
    slots = (
        df.where(F.col(ts).isNotNull())
        .groupBy(*keys, F.floor(micros / F.lit(gap_us)).alias("slot"))
        .agg(F.min(ts).alias("first"), F.max(ts).alias("last"), F.count(F.lit(1)).alias("cnt"))
    )
    w = Window.partitionBy(*keys).orderBy("slot")
    prev_last = F.lag("last").over(w)
    starts = slots.withColumn(
        "is_start",
        F.when(
            prev_last.isNull() | (F.unix_micros(F.col("first")) - F.unix_micros(prev_last) >= gap_us), 1
        ).otherwise(0),
    )
    numbered = starts.withColumn(
        "session_no", F.sum("is_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "session_no").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("cnt").alias("trip_count"),
    ).drop("session_no")

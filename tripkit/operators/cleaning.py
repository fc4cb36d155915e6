"""The trip cleaning pipeline: narrow raw feed rows, classify them, drop invalid ones.

raw (18 columns) -> narrow_trips -> classify_trips -> keep_positive -> drop_implausible

Every step is a projection or a filter, so the whole chain runs as one narrow stage with
whole-stage code generation and no shuffle; Spark pushes the NULL checks into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.cleaning import (
    EXPENSIVE_FARE,
    SHORT_TRIP_MILES,
    has_tolls,
    is_plausible_trip,
    is_positive_trip,
    passenger_type,
    rounded_fare,
)
from tripkit.operators.quality import first_failing_rule
from tripkit.sources.schemas import CLEAN_COLUMNS


def narrow_trips(raw: DataFrame) -> DataFrame:
    """Keep the six cleaning columns, renaming the money columns."""
    return raw.select(
        "vendor",
        "passenger_count",
        "trip_distance",
        F.col("fare_amount").alias("amount"),
        F.col("total_amount").alias("total"),
        F.col("tolls_amount").alias("tolls"),
    )


def classify_trips(raw: DataFrame) -> DataFrame:
    """Clean-trip columns of every raw row, before any row is dropped:
    vendor, passenger_type, has_tolls, distance and the rounded-up fare as amount."""
    narrowed = narrow_trips(raw)
    return narrowed.select(
        "vendor",
        passenger_type("passenger_count").alias("passenger_type"),
        has_tolls("tolls").alias("has_tolls"),
        F.col("trip_distance").alias("distance"),
        rounded_fare("amount").alias("amount"),
    )


def keep_positive(df: DataFrame, cols: Sequence[str] = ("distance", "amount")) -> DataFrame:
    """Rows whose distance and amount are both above zero."""
    return df.where(is_positive_trip(*cols))


def drop_implausible(df: DataFrame, short: float = SHORT_TRIP_MILES, expensive: float = EXPENSIVE_FARE) -> DataFrame:
    """Drop short trips with an expensive rounded fare."""
    return df.where(is_plausible_trip("distance", "amount", short, expensive))


def clean_trips(raw: DataFrame, short: float = SHORT_TRIP_MILES, expensive: float = EXPENSIVE_FARE) -> DataFrame:
    """Raw trips -> clean trips (vendor, passenger_type, has_tolls, distance, amount)."""
    return drop_implausible(keep_positive(classify_trips(raw)), short, expensive).select(*CLEAN_COLUMNS)


def rejection_reason(
    distance: str = "trip_distance", fare: str = "fare_amount", short: float = SHORT_TRIP_MILES, expensive: float = EXPENSIVE_FARE
):
    """The first cleaning rule a raw row fails: 'not_positive', 'short_expensive' or NULL."""
    amount = rounded_fare(fare)
    return first_failing_rule(
        [
            ("not_positive", ~is_positive_trip(F.col(distance), amount)),
            ("short_expensive", ~is_plausible_trip(F.col(distance), amount, short, expensive)),
        ]
    )


def split_rejected(raw: DataFrame, short: float = SHORT_TRIP_MILES, expensive: float = EXPENSIVE_FARE):
    """(clean rows, quarantined raw rows with ``reason``). Together they hold every input
    row exactly once."""
    reason = rejection_reason(short=short, expensive=expensive)
    tagged = raw.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull())
    clean = clean_trips(raw, short, expensive)
    return clean, quarantine


STAGES = ["input", "positive", "plausible"]


def stage_counts() -> list[Column]:
    """Aggregates over classified rows that count each of ``STAGES``, to be selected from
    them or observed while they are written."""
    positive = is_positive_trip("distance", "amount")
    plausible = positive & is_plausible_trip("distance", "amount")
    counts = [F.count(F.lit(1)), F.count_if(positive), F.count_if(plausible)]
    return [count.alias(stage) for count, stage in zip(counts, STAGES)]


def funnel_counts(classified: DataFrame, vendors: dict[str, str] | None = None) -> DataFrame:
    """Rows at each cleaning stage and per vendor slice of the clean rows, in one pass.

    ``vendors`` maps a stage name to the exact vendor text it selects. A global
    aggregate of conditional counts yields one row even for empty input (all zeros),
    which a stack turns into (stage, row_count) rows.
    """
    vendors = vendors if vendors is not None else {"vendor_1": "1", "vendor_2": "2"}
    plausible = is_positive_trip("distance", "amount") & is_plausible_trip("distance", "amount")
    slices = [F.count_if(plausible & (F.col("vendor") == F.lit(v))).alias(name) for name, v in vendors.items()]
    wide = classified.agg(*stage_counts(), *slices)
    names = STAGES + list(vendors)
    rows = F.array(*[F.struct(F.lit(n).alias("stage"), F.col(f"`{n}`").alias("row_count")) for n in names])
    return wide.select(F.inline(rows))


def vendor_summary(clean: DataFrame) -> DataFrame:
    """Per vendor text: clean trips, mean distance, mean amount, toll and multi shares."""
    return clean.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("distance").alias("avg_distance"),
        F.avg("amount").alias("avg_amount"),
        F.avg(F.col("has_tolls").cast("double")).alias("toll_share"),
        F.avg((F.col("passenger_type") == "multi").cast("double")).alias("multi_share"),
    )

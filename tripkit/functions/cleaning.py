"""Expressions of the trip cleaning rules.

Thresholds are parameters; the defaults are the rules of the layered ETL: a trip is kept
when distance and rounded fare are both above zero, and it is not a short (< 5 miles)
trip with a high (> 100) rounded fare.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripkit.functions.timing import ColumnOrName, _col

SHORT_TRIP_MILES = 5
EXPENSIVE_FARE = 100


def passenger_type(passengers: ColumnOrName = "passenger_count") -> Column:
    """'multi' above one passenger, otherwise 'single' (NULL, zero and negatives too)."""
    return F.when(_col(passengers) > 1, F.lit("multi")).otherwise(F.lit("single"))


def has_tolls(tolls: ColumnOrName = "tolls_amount") -> Column:
    """True when tolls exceed zero; never NULL."""
    return F.coalesce(_col(tolls) > 0, F.lit(False))


def rounded_fare(fare: ColumnOrName = "fare_amount") -> Column:
    """Fare rounded up to a whole number, as bigint. NULL stays NULL; NaN gives 0."""
    return F.ceil(_col(fare)).cast("bigint")


def is_positive_trip(distance: ColumnOrName = "distance", amount: ColumnOrName = "amount") -> Column:
    """Distance and amount both above zero. NULL compares as not positive."""
    return F.coalesce((_col(distance) > 0) & (_col(amount) > 0), F.lit(False))


def is_plausible_trip(
    distance: ColumnOrName = "distance",
    amount: ColumnOrName = "amount",
    short: float = SHORT_TRIP_MILES,
    expensive: float = EXPENSIVE_FARE,
) -> Column:
    """Not both a short trip and an expensive fare. Bounds are strict.

    Spark orders NaN above every number, so a NaN distance is never short.
    """
    short_expensive = (_col(distance) < short) & (_col(amount) > expensive)
    return ~F.coalesce(short_expensive, F.lit(False))

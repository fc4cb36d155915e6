"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation and push down where Spark allows."""

from tripkit.functions.timing import (
    duration_minutes,
    weekday_name,
    hour_label,
    calendar_date,
    week_start,
    seconds_between,
)
from tripkit.functions.cleaning import (
    passenger_type,
    has_tolls,
    rounded_fare,
    is_positive_trip,
    is_plausible_trip,
)
from tripkit.functions.geo import bad_point, grid_cell

__all__ = [
    "duration_minutes",
    "weekday_name",
    "hour_label",
    "calendar_date",
    "week_start",
    "seconds_between",
    "passenger_type",
    "has_tolls",
    "rounded_fare",
    "is_positive_trip",
    "is_plausible_trip",
    "bad_point",
    "grid_cell",
]

"""Time expressions for trip reports.

Day, hour and weekday follow the session time zone; the report jobs pin it to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Trip duration in minutes, to two decimals, rounded half up.

    Both instants are first cut to whole epoch seconds, so 00:00:00.9 to 00:00:01.1 is one
    second (0.02 minutes). NULL when either time is NULL; negative when the drop-off
    precedes the pickup.
    """
    seconds = F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))
    return F.round(seconds / F.lit(60.0), 2)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Exact elapsed seconds from ``start`` to ``end``, microseconds as the fraction."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return micros / F.lit(1_000_000.0)


def weekday_name(ts: ColumnOrName) -> Column:
    """English three-letter weekday, 'Mon' to 'Sun'."""
    return F.date_format(_col(ts), "E")


def hour_label(ts: ColumnOrName) -> Column:
    """Zero-padded hour of day, '00' to '23'."""
    return F.date_format(_col(ts), "HH")


def calendar_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant."""
    return F.to_date(_col(ts))


def week_start(ts: ColumnOrName) -> Column:
    """The Monday on or before the instant's calendar date."""
    return F.date_trunc("week", _col(ts)).cast("date")

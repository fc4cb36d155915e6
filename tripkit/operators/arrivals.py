"""Daily batches of rows by their arrival, for tables that are kept up to date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.timing import calendar_date

ARRIVAL = "received_at"


def waiting_batches(
    rows: DataFrame, last: dt.date | None = None, at_once: int = 7, received: str = ARRIVAL, held: int | None = None
) -> Iterator[DataFrame]:
    """The rows of all daily batches from ``last`` on, in order, up to ``at_once`` days at a
    time. ``last`` itself is included, for it may not have been complete.

    For a table that is rewritten by every merge, give the number of rows that it has as
    ``held``. Then ``at_once`` days are the least, and more follow until there are as many
    rows as were merged before. A rest with fewer rows than that is no batch of its own but
    goes with the one before it. The table doubles each time, so however long the backlog,
    all merges together write at most twice the rows that it has in the end."""
    day = calendar_date(received)
    waiting = rows if last is None else rows.where(day >= F.lit(last))
    days = waiting.groupBy(day.alias("day")).count().orderBy("day").collect()
    rest = sum(count for _, count in days)
    some, n = [], 0
    for date, count in days:
        some.append(date)
        n += count
        rest -= count
        if len(some) >= at_once and (held is None or held <= n and held + n <= rest):
            yield waiting.where(day.between(F.lit(some[0]), F.lit(some[-1])))
            held = None if held is None else held + n
            some, n = [], 0
    if some:
        yield waiting.where(day.between(F.lit(some[0]), F.lit(some[-1])))

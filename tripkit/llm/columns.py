"""Small expression helpers for text columns, all built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"[ \t\n\x0B\f\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space, in order."""
    return F.array_remove(F.split(text, WHITESPACE), "")


def lines(text: Column) -> Column:
    """The text's lines that hold at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))


def total(numbers: Column) -> Column:
    """Sum of an array of whole numbers; 0 for an empty one."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def running_totals(numbers: Column, chunk: int = 128) -> Column:
    """The sums of an array's whole numbers up to each one, itself included.

    Arrays can only be appended to by copying, so totals are built within chunks and then
    over the chunks.
    """
    zero = F.lit(0).cast("bigint")

    def totals(part: Column, start: Column) -> Column:
        first = F.struct(start.alias("sum"), F.array().cast("array<bigint>").alias("all"))

        def add(acc: Column, x: Column) -> Column:
            now = acc["sum"] + x
            return F.struct(now.alias("sum"), F.concat(acc["all"], F.array(now)).alias("all"))

        return F.aggregate(part, first, add, lambda acc: acc["all"])

    def joined(parts: Column) -> Column:
        before = totals(F.transform(parts, total), zero)
        return let(before, lambda b: F.flatten(F.transform(parts, lambda p, i: totals(p, F.coalesce(F.get(b, i - 1), zero)))))

    def chunked(x: Column) -> Column:
        last = F.floor((F.size(x) - 1) / chunk).cast("int")
        parts = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(x, k * chunk + 1, F.lit(chunk)))
        return F.when(F.size(x) > 0, let(parts, joined)).otherwise(F.array().cast("array<bigint>"))

    return let(numbers, chunked)


def broadcast_if_small(side: DataFrame, rows: int, limit: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only when the counted ``rows`` are within ``limit``; beyond it
    Spark's planner picks a shuffled join."""
    return F.broadcast(side) if rows <= limit else side

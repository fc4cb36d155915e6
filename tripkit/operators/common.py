"""Small helpers shared by operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``totals`` must be a global aggregate (exactly one row), so broadcasting it is
    bounded by construction; the join key is a constant.
    """
    key = "__one"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(totals.withColumn(key, F.lit(1))), key)
        .drop(key)
    )


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "input") -> None:
    """Raise a ValueError naming the first required column that ``df`` lacks."""
    have = set(df.columns)
    for c in columns:
        if c not in have:
            raise ValueError(f"{what} lacks required column '{c}'; it has {df.columns}")

"""As-of joins: each row gets the nearest earlier or later row of its group.

The rows of both sides are put into one order in time, where the nearest row of the other
side is the last one passed. A busy group is cut into time slices, so that no task sorts
all of it; what a slice passes on to the next is one row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    into: str = "matched",
    later: bool = False,
    slice_hours: float = 24,
) -> DataFrame:
    """``left`` with ``into``, a struct of the columns of the right row that is nearest in time.

    Of the right rows with the same ``by``, that is the latest one up to the left row's time
    or, with ``later``, the earliest one from it on. Equal times match. Of several rows at
    that time the greatest is taken, compared column by column. ``into`` is NULL where no
    row fits, and for left rows without a time or group; right rows without one match
    nothing. Every left row stays, repeats included.

    A task sorts ``slice_hours`` of a group at once: take less where groups are busier.
    """
    micros = lambda time: (-1 if later else 1) * F.unix_micros(F.col(time))
    side = lambda df, time, kept: df.select(F.col(by).alias("by"), micros(time).alias("at"), *kept).withColumn(
        "slice", F.floor(F.col("at") / (slice_hours * 3_600_000_000))
    )
    one = side(left, left_time, [F.struct("*").alias("row"), F.lit(None).cast(right.schema).alias("found")])
    other = side(right, right_time, [F.lit(None).cast(left.schema).alias("row"), F.struct("*").alias("found")])
    other = other.where(F.col("by").isNotNull() & F.col("at").isNotNull())

    # A slice hands on its last right row; there is one row per group and slice.
    last = other.groupBy("by", "slice").agg(F.max(F.struct("at", "found"))["found"].alias("last"))
    slices = one.select("by", "slice").distinct().join(last, ["by", "slice"], "full")
    before = Window.partitionBy("by").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = slices.select("by", "slice", F.last("last", ignorenulls=True).over(before).alias("handed"))

    order = [F.col("at"), F.col("row").isNotNull(), F.col("found")]
    passed = Window.partitionBy("by", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    known = F.col("by").isNotNull() & F.col("at").isNotNull()
    matched = (
        one.where(known)
        .unionByName(other)
        .withColumn("found", F.last("found", ignorenulls=True).over(passed))
        .where(F.col("row").isNotNull())
        .join(handed, ["by", "slice"], "left")
        .select("row", F.coalesce("found", "handed").alias("found"))
    )
    return matched.unionByName(one.where(~known).select("row", "found")).select("row.*", F.col("found").alias(into))

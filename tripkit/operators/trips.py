"""Report operators over trip rows.

Every aggregate here is a plain ``groupBy``/``agg``: Spark plans a partial aggregate
before the shuffle and a final one after it, so a hot zone (even one holding a third of
all rows) is combined map-side and never lands whole in one task. Windows run only on
already aggregated rows, whose size is bounded by zones x days, not by trip count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tripkit.functions.english import english_filter
from tripkit.functions.timing import (
    calendar_date,
    duration_minutes,
    hour_label,
    weekday_name,
    week_start,
)
from tripkit.operators.common import attach_totals, require_columns
from tripkit.sources.schemas import DISTANCE, DROPOFF_TS, DROPOFF_ZONE, PICKUP_TS, PICKUP_ZONE

MAX_MINUTES = 200
MIN_PAIR_TRIPS = 10
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


# ---------------------------------------------------------------- timing and filters


def with_trip_timing(trips: DataFrame, start: str = PICKUP_TS, end: str = DROPOFF_TS) -> DataFrame:
    """Append ``duration_min`` (minutes, two decimals) and ``day_of_week`` ('Mon'..'Sun')."""
    return trips.withColumns(
        {"duration_min": duration_minutes(start, end), "day_of_week": weekday_name(start)}
    )


def cap_duration(timed: DataFrame, minutes: float = MAX_MINUTES, column: str = "duration_min") -> DataFrame:
    """Keep trips shorter than the cap. Strict bound; no floor; NULL durations go."""
    return timed.where(F.col(column) < minutes)


def refine(
    df: DataFrame,
    *,
    where: str | None = None,
    sql: str | None = None,
    fn: Callable[[DataFrame], DataFrame] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply a caller's predicate, query or function; empty input changes nothing.

    * ``where`` – SQL predicate text; rows where it is false or NULL go.
    * ``sql``   – a query over ``{trips}``, e.g. ``SELECT * FROM {trips} WHERE ...``.
    * ``fn``    – a DataFrame -> DataFrame function.

    ``keep`` lists columns the result must still have; a transform that drops one fails
    with a ValueError naming it. The text runs as SQL with the session's rights: this is
    for trusted callers, not a sandbox.
    """
    out = df
    if where is not None and where.strip():
        out = out.where(F.expr(where))
    if sql is not None and sql.strip():
        out = out.sparkSession.sql(sql, trips=out)
    if fn is not None:
        out = out.transform(fn)
    require_columns(out, keep, "refined trips")
    return out


# ---------------------------------------------------------------- zone reports


def aggregate_zones(timed: DataFrame, zone: str = DROPOFF_ZONE, extra_keys: Sequence[Column] = ()) -> DataFrame:
    """Per zone: mean duration, trips with a duration and mean non-NULL distance."""
    return timed.groupBy(F.col(zone).alias("zip_code"), *extra_keys).agg(
        F.avg("duration_min").alias("avg_trip_duration"),
        F.count("duration_min").alias("trip_count"),
        F.avg(DISTANCE).alias("avg_trip_distance"),
    )


def zone_metrics(
    trips: DataFrame,
    zone: str = DROPOFF_ZONE,
    max_minutes: float = MAX_MINUTES,
    where: str | None = None,
    sql: str | None = None,
    fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Zone report: trips under the duration cap per zone, with mean duration and
    distance, after an optional caller transform of the timed trips.

    Columns: zip_code, avg_trip_duration, trip_count, avg_trip_distance.
    """
    timed = cap_duration(with_trip_timing(trips), max_minutes)
    refined = refine(timed, where=where, sql=sql, fn=fn, keep=(zone, "duration_min", DISTANCE))
    return aggregate_zones(refined, zone).select(
        "zip_code", "avg_trip_duration", "trip_count", "avg_trip_distance"
    )


def zone_metrics_by_request(
    trips: DataFrame,
    requests: DataFrame,
    zone: str = DROPOFF_ZONE,
    max_minutes: float = MAX_MINUTES,
    id: str = "request_id",
    description: str = "description",
    at_once: int = 200,
) -> DataFrame:
    """The zone report of every request, each after the trip filter it describes in English.

    Columns: ``id``, ``not_understood`` (the phrases without a meaning, else NULL) and those
    of ``zone_metrics``. A request with such phrases has one row and no report. So has one
    that no trip fits, with a ``trip_count`` of 0. Requests without a description cover all
    trips.

    The trips are read once for up to ``at_once`` different filters: a trip counts towards
    each filter that it passes. Requests are typed by people, so they are gathered first.
    """
    asked = [(r[0], *english_filter(r[1])) for r in requests.select(id, description).collect()]
    filters = sorted({predicate for _, predicate, unknown in asked if not unknown})
    timed = cap_duration(with_trip_timing(trips), max_minutes)
    reports = []
    for first in range(0, len(filters), at_once):
        some = enumerate(filters[first : first + at_once], first)
        passed = F.array(*[F.when(F.expr(p or "true"), F.lit(k)) for k, p in some])
        each = timed.withColumn("filter", F.explode(F.array_compact(passed)))
        reports.append(aggregate_zones(each, zone, [F.col("filter")]))
    schema = StructType(
        [requests.schema[id], StructField("filter", IntegerType()), StructField("not_understood", StringType())]
    )
    rows = [(i, None if unknown else filters.index(predicate), ", ".join(unknown) or None) for i, predicate, unknown in asked]
    listed = trips.sparkSession.createDataFrame(rows, schema)
    if not reports:
        reports = [aggregate_zones(timed.limit(0), zone, [F.lit(0).alias("filter")])]
    return listed.join(reduce(DataFrame.union, reports), "filter", "left").select(
        id,
        "not_understood",
        "zip_code",
        "avg_trip_duration",
        F.when(F.col("not_understood").isNull(), F.coalesce("trip_count", F.lit(0))).alias("trip_count"),
        "avg_trip_distance",
    )


def zone_day_metrics(trips: DataFrame, zone: str = DROPOFF_ZONE, max_minutes: float = MAX_MINUTES) -> DataFrame:
    """The zone report split by pickup calendar date."""
    timed = cap_duration(with_trip_timing(trips), max_minutes)
    return aggregate_zones(timed, zone, [calendar_date(PICKUP_TS).alias("pickup_date")]).select(
        "zip_code", "pickup_date", "avg_trip_duration", "trip_count", "avg_trip_distance"
    )


def od_pair_metrics(trips: DataFrame, max_minutes: float = MAX_MINUTES, min_trips: int = MIN_PAIR_TRIPS) -> DataFrame:
    """Busy directed zone pairs (at least ``min_trips`` kept trips) with count, mean
    duration and mean distance of trips under the duration cap."""
    timed = cap_duration(with_trip_timing(trips), max_minutes).where(
        F.col(PICKUP_ZONE).isNotNull() & F.col(DROPOFF_ZONE).isNotNull()
    )
    return (
        timed.groupBy(PICKUP_ZONE, DROPOFF_ZONE)
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("duration_min").alias("avg_trip_duration"),
            F.avg(DISTANCE).alias("avg_trip_distance"),
        )
        .where(F.col("trip_count") >= min_trips)
    )


# ---------------------------------------------------------------- counts


def od_counts(
    trips: DataFrame, origin: str = PICKUP_ZONE, destination: str = DROPOFF_ZONE, min_trips: int = MIN_PAIR_TRIPS
) -> DataFrame:
    """Trips per directed zone pair, codes as unpadded text, pairs with at least
    ``min_trips`` trips (inclusive). NULL codes form their own value."""
    return (
        trips.groupBy(
            F.col(origin).cast("string").alias("pickup_zip"),
            F.col(destination).cast("string").alias("dropoff_zip"),
        )
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .where(F.col("trip_count") >= min_trips)
    )


def daily_counts(trips: DataFrame, ts: str = PICKUP_TS) -> DataFrame:
    """Trips per pickup calendar date, in date order."""
    return (
        trips.groupBy(calendar_date(ts).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("pickup_date")
    )


RIDES_PER_HOUR_SQL = """
SELECT date_format({ts}, 'HH') AS pickup_hour, count(*) AS trip_count
FROM {trips}
GROUP BY 1
ORDER BY 1
"""


def hourly_counts_sql(trips: DataFrame, ts: str = PICKUP_TS) -> DataFrame:
    """Rides per hour of day over all dates, as SQL text over the trips, in hour order."""
    return trips.sparkSession.sql(RIDES_PER_HOUR_SQL.replace("{ts}", f"`{ts}`"), trips=trips)


def locality_counts(trips: DataFrame, origin: str = PICKUP_ZONE, destination: str = DROPOFF_ZONE) -> DataFrame:
    """Trips by whether both ends share a zone: true, false, or NULL for an unknown zone."""
    return trips.groupBy((F.col(origin) == F.col(destination)).alias("is_local")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def locality_share(trips: DataFrame, origin: str = PICKUP_ZONE, destination: str = DROPOFF_ZONE) -> DataFrame:
    """'local' and 'non-local' trips and their shares; unknown zones count as non-local."""
    label = F.when(F.col(origin) == F.col(destination), F.lit("local")).otherwise(F.lit("non-local"))
    counts = trips.groupBy(label.alias("locality")).agg(F.count(F.lit(1)).alias("trip_count"))
    # At most two rows: the total over them is a window over a bounded result.
    total = F.sum("trip_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("trip_count") / total)


def zone_locality_share(trips: DataFrame, origin: str = PICKUP_ZONE, destination: str = DROPOFF_ZONE) -> DataFrame:
    """Per pickup zone: trips, trips ending in the same zone, and their share."""
    return (
        trips.where(F.col(origin).isNotNull())
        .groupBy(F.col(origin).alias("pickup_zip"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col(origin) == F.col(destination)).alias("local_trips"),
        )
        .withColumn("local_share", F.col("local_trips") / F.col("trips"))
    )


def weekday_hour_matrix(trips: DataFrame, ts: str = PICKUP_TS) -> DataFrame:
    """Trips per pickup weekday and hour of day."""
    return trips.groupBy(weekday_name(ts).alias("day_of_week"), hour_label(ts).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def weekday_zone_pivot(trips: DataFrame, zone: str = DROPOFF_ZONE, ts: str = PICKUP_TS) -> DataFrame:
    """One row per zone with a trip count per pickup weekday and their total.

    Conditional counts in one aggregate, instead of a pivot: one pass, no distinct-value
    discovery job, and zero counts come out as 0.
    """
    day = weekday_name(ts)
    counts = [F.count_if(day == d).alias(d.lower()) for d in WEEKDAYS]
    return (
        trips.where(F.col(zone).isNotNull())
        .groupBy(F.col(zone).alias("zip_code"))
        .agg(*counts, F.count(F.lit(1)).alias("total"))
    )


def zone_hour_rollup(trips: DataFrame, zone: str = PICKUP_ZONE, ts: str = PICKUP_TS) -> DataFrame:
    """Trips per zone and hour, per zone, and overall, told apart by ``level``."""
    rolled = trips.rollup(F.col(zone).alias("zip_code"), hour_label(ts).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("zone_hour"))
        .when(F.col("gid") == 1, F.lit("zone"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "zip_code", "pickup_hour", "trip_count")


def fare_per_mile(trips: DataFrame, zone: str = PICKUP_ZONE) -> DataFrame:
    """Fare per mile per pickup zone over trips with positive fare and distance."""
    return (
        trips.where(F.col(zone).isNotNull() & (F.col("fare_amount") > 0) & (F.col(DISTANCE) > 0))
        .groupBy(F.col(zone).alias("pickup_zip"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("total_fare"),
            F.sum(DISTANCE).alias("total_miles"),
        )
        .withColumn("fare_per_mile", F.col("total_fare") / F.col("total_miles"))
    )


def hourly_speed(trips: DataFrame, max_minutes: float = MAX_MINUTES) -> DataFrame:
    """Mean speed (mph) per pickup hour over trips with positive distance and a
    duration strictly between zero and the cap."""
    timed = with_trip_timing(trips).where(
        (F.col(DISTANCE) > 0) & (F.col("duration_min") > 0) & (F.col("duration_min") < max_minutes)
    )
    speed = F.col(DISTANCE) / (F.col("duration_min") / F.lit(60.0))
    return timed.groupBy(hour_label(PICKUP_TS).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(speed).alias("avg_mph")
    )


def duration_histogram(trips: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Trips per duration bin of ``width_minutes``; negative and long trips included."""
    timed = with_trip_timing(trips).where(F.col("duration_min").isNotNull())
    bin_start = (F.floor(F.col("duration_min") / F.lit(float(width_minutes))) * width_minutes).cast("bigint")
    return timed.groupBy(bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("trip_count"))


def distance_histogram(trips: DataFrame, top: int = 50) -> DataFrame:
    """Trips per one-mile distance bin, with an open top bin at ``top`` miles."""
    d = F.col(DISTANCE)
    bin_start = F.when(d >= top, F.lit(top).cast("bigint")).otherwise(F.floor(d).cast("bigint"))
    return trips.where(d >= 0).groupBy(bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("trip_count"))


def late_arrivals(trips: DataFrame, lateness_hours: int = 1) -> DataFrame:
    """Per pickup day: trips, trips with a drop-off time, and those that reached the
    platform more than ``lateness_hours`` after drop-off."""
    late = F.col(DROPOFF_TS).isNotNull() & (
        F.col("received_at") > F.col(DROPOFF_TS) + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
    )
    return (
        trips.groupBy(calendar_date(PICKUP_TS).alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(DROPOFF_TS).alias("with_dropoff"),
            F.count_if(late).alias("late"),
        )
        .withColumn(
            "late_share",
            F.when(F.col("with_dropoff") > 0, F.col("late") / F.col("with_dropoff")),
        )
    )


# ---------------------------------------------------------------- ranked and rolling


def top_zones(trips: DataFrame, k: int = 10, zone: str = DROPOFF_ZONE) -> DataFrame:
    """The ``k`` zones with most trips; ties go to the smaller code. ``rank`` is 1..k.

    ``orderBy().limit()`` plans a per-partition top-k and a merge of k rows per
    partition, so no task sees more than its own share plus k rows per partition.
    """
    counts = trips.where(F.col(zone).isNotNull()).groupBy(F.col(zone).alias("zip_code")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    top = counts.orderBy(F.desc("trip_count"), F.asc("zip_code")).limit(k)
    # The window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("trip_count"), F.asc("zip_code")))
    return top.select(rank.alias("rank"), "zip_code", "trip_count")


def top_pairs(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest directed zone pairs, ties by pickup then drop-off code."""
    counts = (
        trips.where(F.col(PICKUP_ZONE).isNotNull() & F.col(DROPOFF_ZONE).isNotNull())
        .groupBy(PICKUP_ZONE, DROPOFF_ZONE)
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    order = [F.desc("trip_count"), F.asc(PICKUP_ZONE), F.asc(DROPOFF_ZONE)]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.alias("rank"), PICKUP_ZONE, DROPOFF_ZONE, "trip_count")


def zone_daily_rank(trips: DataFrame, k: int = 5, zone: str = DROPOFF_ZONE) -> DataFrame:
    """Per pickup day, zones ranked by trips with ties sharing a rank; ranks <= k."""
    daily = (
        trips.where(F.col(zone).isNotNull())
        .groupBy(calendar_date(PICKUP_TS).alias("pickup_date"), F.col(zone).alias("zip_code"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    # Partitioned by date over aggregated rows: at most (zones) rows per window.
    rank = F.rank().over(Window.partitionBy("pickup_date").orderBy(F.desc("trip_count")))
    return daily.withColumn("day_rank", rank).where(F.col("day_rank") <= k)


def daily_rolling(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trips per pickup day with a trailing ``days``-day total.

    Each day's count is spread to the ``days`` dates whose trailing span includes it and
    summed there: a distributed aggregate over (days x distinct dates) rows, with no
    single-partition window over the whole series.
    """
    daily = trips.groupBy(calendar_date(PICKUP_TS).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("pickup_date"), F.date_add("pickup_date", days - 1))).alias("pickup_date"),
        F.col("trip_count").alias("n"),
    )
    trailing = spread.groupBy("pickup_date").agg(F.sum("n").alias("trailing_7d"))
    return daily.join(trailing, "pickup_date", "left").select("pickup_date", "trip_count", "trailing_7d")


def zone_week_over_week(trips: DataFrame, zone: str = DROPOFF_ZONE) -> DataFrame:
    """Weekly trips per zone (weeks start on Monday) and the change from the previous week."""
    weekly = (
        trips.where(F.col(zone).isNotNull())
        .groupBy(F.col(zone).alias("zip_code"), week_start(PICKUP_TS).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    prev = weekly.select(
        "zip_code",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("trip_count").alias("prev_week_count"),
    )
    return (
        weekly.join(prev, ["zip_code", "week_start"], "left")
        .withColumn("prev_week_count", F.coalesce("prev_week_count", F.lit(0).cast("bigint")))
        .withColumn("change", F.col("trip_count") - F.col("prev_week_count"))
        .select("zip_code", "week_start", "trip_count", "prev_week_count", "change")
    )


# ---------------------------------------------------------------- sketches


def approx_zone_quantiles(
    trips: DataFrame,
    zone: str = DROPOFF_ZONE,
    max_minutes: float = MAX_MINUTES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median and 90th percentile of duration per zone.

    ``percentile_approx`` keeps a mergeable quantile summary per group: the partial
    aggregate runs map-side, memory per group is O(accuracy), and the returned values are
    input values whose rank error is at most n / accuracy.
    """
    timed = cap_duration(with_trip_timing(trips), max_minutes).where(F.col(zone).isNotNull())
    q = F.percentile_approx("duration_min", [0.5, 0.9], accuracy)
    return (
        timed.groupBy(F.col(zone).alias("zip_code"))
        .agg(F.count(F.lit(1)).alias("trip_count"), q.alias("q"))
        .select("zip_code", "trip_count", F.col("q")[0].alias("p50_duration"), F.col("q")[1].alias("p90_duration"))
    )


def approx_daily_distinct_pairs(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup day: exact trips and a HyperLogLog++ estimate of distinct directed
    zone pairs (relative standard deviation ``rsd``)."""
    known = trips.where(F.col(PICKUP_ZONE).isNotNull() & F.col(DROPOFF_ZONE).isNotNull())
    pair = F.xxhash64(PICKUP_ZONE, DROPOFF_ZONE)
    return known.groupBy(calendar_date(PICKUP_TS).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(pair, rsd).alias("distinct_pairs"),
    )


def heavy_pairs(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Directed zone pairs carrying at least ``min_share`` of trips with known zones.

    Counts come from a partial-then-final aggregate whose state is bounded by the number
    of distinct pairs (zones squared), not by trips, and are exact; the total is a
    one-row aggregate attached by a broadcast of that single row.
    """
    known = trips.where(F.col(PICKUP_ZONE).isNotNull() & F.col(DROPOFF_ZONE).isNotNull())
    pairs = known.groupBy(PICKUP_ZONE, DROPOFF_ZONE).agg(F.count(F.lit(1)).alias("est_count"))
    total = known.agg(F.count(F.lit(1)).alias("n"))
    return (
        attach_totals(pairs, total)
        .where(F.col("est_count") >= F.col("n") * F.lit(min_share))
        .select(PICKUP_ZONE, DROPOFF_ZONE, "est_count")
    )


def zone_hour_metrics(trips: DataFrame, zone: str = DROPOFF_ZONE, max_minutes: float = MAX_MINUTES) -> DataFrame:
    """The zone report split by pickup hour of day ('00'..'23')."""
    timed = cap_duration(with_trip_timing(trips), max_minutes)
    return aggregate_zones(timed, zone, [hour_label(PICKUP_TS).alias("pickup_hour")]).select(
        "zip_code", "pickup_hour", "avg_trip_duration", "trip_count", "avg_trip_distance"
    )


def od_weekday_profile(trips: DataFrame, min_trips: int = MIN_PAIR_TRIPS, ts: str = PICKUP_TS) -> DataFrame:
    """Busy directed zone pairs (at least ``min_trips`` trips) with their trips per
    pickup weekday, in one conditional-count aggregate."""
    day = weekday_name(ts)
    counts = [F.count_if(day == d).alias(d.lower()) for d in WEEKDAYS]
    return (
        trips.where(F.col(PICKUP_ZONE).isNotNull() & F.col(DROPOFF_ZONE).isNotNull())
        .groupBy(PICKUP_ZONE, DROPOFF_ZONE)
        .agg(*counts, F.count(F.lit(1)).alias("total"))
        .where(F.col("total") >= min_trips)
    )

"""Streaming jobs over trips and raw feed files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tripkit.operators import trips as ops
from tripkit.operators.versions import first_arrivals
from tripkit.sources.feeds import FEED_READ_OPTIONS, double_as_text, parse_doubles
from tripkit.sources.schemas import RAW_FEED_SCHEMA

BATCH_COLUMN = "batch_id"


def trip_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet trip files arriving in ``landing``: all that wait as one batch or, given
    ``files_per_batch``, the oldest few.

    Files of one delivery cover the same time, in no order among each other. Jobs that go
    by arrival, such as dedup and late rows, need them in one batch; limit a batch only
    where each file holds all trips of its time."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/batch_id=<id>``, replacing any earlier
    attempt of the same batch, so a retried batch is written exactly once."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


# ---------------------------------------------------------------- feed ingest


def run_feed_ingest(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int = 4,
    schema: StructType = RAW_FEED_SCHEMA,
    options: Mapping[str, str] | None = None,
) -> None:
    """Append the rows of new CSV feed files in ``landing`` to the raw table at
    ``table_path`` (Parquet). The file sink's commit log makes each file's rows land
    exactly once across stops and restarts."""
    opts = dict(FEED_READ_OPTIONS)
    opts.update(options or {})
    reader = spark.readStream.schema(double_as_text(schema)).options(**opts)
    stream = parse_doubles(reader.option("maxFilesPerTrigger", files_per_batch).csv(landing), schema)
    _run(stream.writeStream.format("parquet").option("path", table_path).outputMode("append"), checkpoint)


def read_raw_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Committed rows of a stream-written raw table."""
    return spark.read.parquet(table_path)


# ---------------------------------------------------------------- live zone report


def run_zone_metrics(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    result_path: str,
    checkpoint: str,
    zone: str = "dropoff_zip",
    files_per_batch: int | None = None,
) -> None:
    """Keep the zone report current: a streaming aggregate whose state holds one row per
    zone. After every batch the whole report goes to a folder of its own under
    ``result_path``, as one file (it is bounded by the number of zones), so a reader finds
    either that report or the one before. Only finished rows are gathered for that file: each
    part of the state is updated by a task of its own."""
    timed = ops.cap_duration(ops.with_trip_timing(trip_stream(spark, landing, schema, files_per_batch)))
    agg = timed.groupBy(F.col(zone).alias("zip_code")).agg(
        F.sum("duration_min").alias("sum_duration"),
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_distance").alias("sum_distance"),
        F.count("trip_distance").alias("distance_count"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.repartition(1), result_path, batch_id)

    _run(agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def read_zone_metrics(spark: SparkSession, result_path: str) -> DataFrame:
    """The current zone report: zip_code, avg_trip_duration, trip_count, avg_trip_distance."""
    reports = spark.read.parquet(result_path)
    latest = reports.agg(F.max(BATCH_COLUMN)).first()[0]
    r = reports.where(F.col(BATCH_COLUMN) == F.lit(latest))
    return r.select(
        "zip_code",
        (F.col("sum_duration") / F.col("trip_count")).alias("avg_trip_duration"),
        "trip_count",
        F.when(F.col("distance_count") > 0, F.col("sum_distance") / F.col("distance_count")).alias(
            "avg_trip_distance"
        ),
    )


# ---------------------------------------------------------------- event-time counts


def run_hourly_counts(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    changes_path: str,
    checkpoint: str,
    ts: str = "tpep_pickup_datetime",
    lateness: str = "2 hours",
    files_per_batch: int | None = None,
) -> None:
    """Pickups per hourly event-time window with a lateness limit.

    The watermark trails the greatest pickup seen by ``lateness``; rows older than it
    may be dropped and the state of windows behind it is released. Each batch appends
    the windows it updated, with their running counts, to a change log keyed by batch.
    """
    counts = (
        trip_stream(spark, landing, schema, files_per_batch)
        .withWatermark(ts, lateness)
        .groupBy(F.window(ts, "1 hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select(F.col("window.start").alias("window_start"), "trip_count")
    )

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, changes_path, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(append_changes), checkpoint)


def read_hourly_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    """Latest count of every window in the change log."""
    log = spark.read.parquet(changes_path)
    latest = F.max_by("trip_count", BATCH_COLUMN)
    return log.groupBy("window_start").agg(latest.alias("trip_count"))


# ---------------------------------------------------------------- first arrivals


def run_trip_dedup(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    out_path: str,
    checkpoint: str,
    key: str = "trip_id",
    received: str = "received_at",
    files_per_batch: int | None = None,
) -> None:
    """Pass each trip on once: per batch, the earliest-received row of each new trip.

    Trips already passed on in earlier batches are looked up in the output itself
    (only its key column is read), so the answer survives restarts; a retried batch
    replaces its own earlier attempt and never sees it as 'already passed on'.
    """
    columns = [f.name for f in schema.fields]

    def emit(batch: DataFrame, batch_id: int) -> None:
        first = first_arrivals(batch.select(*columns), key, received)
        try:
            seen = spark.read.parquet(out_path).where(F.col(BATCH_COLUMN) < batch_id).select(key)
        except AnalysisException as err:
            # Nothing has been passed on yet: the output folder does not exist.
            if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            seen = None
        if seen is not None:
            first = first.join(seen, key, "left_anti")
        _write_batch(first, out_path, batch_id)

    _run(trip_stream(spark, landing, schema, files_per_batch).writeStream.foreachBatch(emit), checkpoint)


def read_first_arrivals(spark: SparkSession, out_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(out_path).select(*columns)


# ---------------------------------------------------------------- late rows


def lag_hours(received: str = "received_at", ts: str = "tpep_pickup_datetime"):
    """Hours from pickup to arrival, microseconds as the fraction."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(ts))) / F.lit(3_600_000_000.0)


def run_late_split(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    on_time_path: str,
    late_path: str,
    checkpoint: str,
    max_lag_hours: float = 24.0,
    files_per_batch: int | None = None,
) -> None:
    """Route each row to the on-time table, or to the late side table when it arrived
    more than ``max_lag_hours`` after pickup (with ``lag_hours``)."""
    lagged = trip_stream(spark, landing, schema, files_per_batch).withColumn("lag_hours", lag_hours())

    def route(batch: DataFrame, batch_id: int) -> None:
        late = F.col("lag_hours") > max_lag_hours
        _write_batch(batch.where(late), late_path, batch_id)
        _write_batch(batch.where(~late | F.col("lag_hours").isNull()).drop("lag_hours"), on_time_path, batch_id)

    _run(lagged.writeStream.foreachBatch(route), checkpoint)


def read_split(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)

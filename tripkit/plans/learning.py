"""Learning jobs: hotspot clustering, fare and duration regression, tip classification
and an hourly demand forecast.

Models are Spark ML estimators (distributed: K-means and the linear models aggregate
their statistics across partitions), fitted on trips picked up before the last week of
the month and scored on that week.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.geo import bad_point
from tripkit.operators.trips import with_trip_timing
from tripkit.plans.session import use_utc
from tripkit.sources.feeds import read_feed_tables, read_trips
from tripkit.sources.storage import new_run_dir

UTC = dt.timezone.utc
# Training covers pickups before the last week of March 2024; that week is scored.
TEST_START = dt.datetime(2024, 3, 25, tzinfo=UTC)
TEST_END = dt.datetime(2024, 4, 1, tzinfo=UTC)


def _split(df: DataFrame, ts: str, start=TEST_START, end=TEST_END) -> tuple[DataFrame, DataFrame]:
    train = df.where(F.col(ts) < F.lit(start))
    test = df.where((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))
    return train, test


def _valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    timed = with_trip_timing(read_trips(spark, data_dir))
    return (
        timed.dropna(subset=[c for c in timed.columns if c != "day_of_week"])
        .where(
            (F.col("trip_distance") > 0)
            & (F.col("trip_distance") < 100)
            & (F.col("duration_min") > 0)
            & (F.col("duration_min") < 200)
        )
        .withColumn("pickup_hour", F.hour("tpep_pickup_datetime"))
    )


# ---------------------------------------------------------------- regression


def fare_model() -> Pipeline:
    """Least-squares fare on distance and duration (fares follow a per-mile and
    per-minute meter, so the linear form fits them)."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=["trip_distance", "duration_min"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="fare_amount", predictionCol="predicted_fare"),
        ]
    )


def fare_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fare model on trips before the last week; predict that week's fares."""
    valid = _valid_trips(spark, data_dir).where(F.col("fare_amount") > 0)
    train, test = _split(valid, "tpep_pickup_datetime")
    model = fare_model().fit(train)
    return model.transform(test).select("trip_id", "received_at", "predicted_fare")


def duration_model() -> Pipeline:
    """Least-squares duration on distance plus an additive pickup-hour effect
    (features known at pickup)."""
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=["pickup_hour"], outputCols=["hour_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["trip_distance", "hour_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="duration_min", predictionCol="predicted_minutes"),
        ]
    )


def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the duration model on trips before the last week; predict that week."""
    train, test = _split(_valid_trips(spark, data_dir), "tpep_pickup_datetime")
    model = duration_model().fit(train)
    return model.transform(test).select("trip_id", "received_at", "predicted_minutes")


# ---------------------------------------------------------------- classification


def _category(c: str, prefix: str):
    """Categorical text as a never-empty label (NULL is its own category)."""
    return F.concat(F.lit(prefix), F.coalesce(F.col(c), F.lit("\u0000null")))


def tip_model(max_iter: int = 200) -> Pipeline:
    """Logistic regression on the exact payment code, hashed into 4,096 slots, so however
    many codes there are, none are gathered on the driver."""
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=["payment_cat"], outputCol="features", numFeatures=4096),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter),
        ]
    )


def _warn_unless_converged(job: str, steps: int, max_iter: int) -> None:
    if steps >= max_iter:
        warnings.warn(f"{job}: the fit stopped after {steps} steps without converging; raise max_iter", stacklevel=3)


def tip_classifier(spark: SparkSession, data_dir: str, max_iter: int = 200) -> DataFrame:
    """Fit the tip model on raw trips before the last week; classify that week. Warns when
    the fit has not converged within ``max_iter`` steps."""
    use_utc(spark)
    fare = F.col("fare_amount")
    rows = (
        read_feed_tables(spark, data_dir, with_feed=True)
        .where(F.col("pickup_datetime").isNotNull() & F.col("tip_amount").isNotNull() & (fare > 0) & ~F.isnan(fare))
        .withColumn("tipped", F.col("tip_amount") > 0)
        .withColumn("label", F.col("tipped").cast("double"))
        .withColumn("payment_cat", _category("payment_type", "p:"))
    )
    train, test = _split(rows, "pickup_datetime")
    model = tip_model(max_iter).fit(train)
    _warn_unless_converged("tip_classifier", model.stages[-1].summary.totalIterations, max_iter)
    # A freshly fitted classifier holds its session, which cannot be sent to executors once
    # the session has observed metrics. A stored one holds its coefficients only.
    path = new_run_dir(spark, "tip-model")
    model.write().save(path)
    scored = PipelineModel.load(path).transform(test)
    return scored.select(
        "feed",
        "pickup_datetime",
        "vendor",
        "payment_type",
        "fare_amount",
        "tipped",
        (F.col("prediction") == 1.0).alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )


# ---------------------------------------------------------------- clustering


def pickup_hotspot_clusters(
    spark: SparkSession, data_dir: str, k: int = 8, seed: int = 42, max_iter: int = 200
) -> DataFrame:
    """Cluster pickup points of both raw feeds into ``k`` hotspots (K-means) and assign
    every trip with a usable pickup point (present and inside the service area) to its
    nearest hotspot, with the hotspot's centre. Warns when the centres still move after
    ``max_iter`` steps."""
    use_utc(spark)
    rows = read_feed_tables(spark, data_dir, with_feed=True).where(~bad_point("pickup_longitude", "pickup_latitude"))
    assembled = VectorAssembler(inputCols=["pickup_longitude", "pickup_latitude"], outputCol="features").transform(rows)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="hotspot", maxIter=max_iter).fit(assembled)
    _warn_unless_converged("pickup_hotspot_clusters", model.summary.numIter, max_iter)
    centers = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "hotspot int, center_longitude double, center_latitude double",
    )
    return (
        model.transform(assembled)
        .join(F.broadcast(centers), "hotspot")
        .select(
            "feed",
            "vendor",
            "pickup_datetime",
            "pickup_longitude",
            "pickup_latitude",
            "hotspot",
            "center_longitude",
            "center_latitude",
        )
    )


# ---------------------------------------------------------------- forecasting


def seasonal_average_forecast(
    hourly: DataFrame,
    zones: DataFrame,
    start: dt.datetime,
    hours: int = 168,
    weeks: int = 3,
) -> DataFrame:
    """Forecast each zone's count for ``hours`` hours from ``start`` as the mean count of
    the same hour of the week over the ``weeks`` weeks before ``start`` (missing hours
    count as 0).

    ``hourly(zone, hour_start, n)`` holds observed counts. Past counts are shifted
    forward by 1..weeks weeks and summed per target hour; the zone-by-hour grid is
    generated per zone with ``sequence``, not by joining two tables without a key.
    """
    week = dt.timedelta(days=7)
    end = start + dt.timedelta(hours=hours)
    history = hourly.where(
        (F.col("hour_start") >= F.lit(start - weeks * week)) & (F.col("hour_start") < F.lit(start))
    )
    shifted = history.select(
        "zone",
        F.explode(
            F.array(*[F.col("hour_start") + F.expr(f"INTERVAL {7 * w} DAYS") for w in range(1, weeks + 1)])
        ).alias("hour_start"),
        "n",
    ).where((F.col("hour_start") >= F.lit(start)) & (F.col("hour_start") < F.lit(end)))
    avg = shifted.groupBy("zone", "hour_start").agg((F.sum("n") / F.lit(float(weeks))).alias("forecast"))
    grid = zones.select(
        "zone",
        F.explode(
            F.sequence(F.lit(start), F.lit(end - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour_start"),
    )
    return grid.join(avg, ["zone", "hour_start"], "left").select(
        "zone", "hour_start", F.coalesce("forecast", F.lit(0.0)).alias("forecast")
    )


def hourly_zone_counts(trips: DataFrame, zone: str = "pickup_zip", ts: str = "tpep_pickup_datetime") -> DataFrame:
    return (
        trips.where(F.col(zone).isNotNull())
        .groupBy(F.col(zone).alias("zone"), F.date_trunc("hour", ts).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str, weeks: int = 3) -> DataFrame:
    """Hourly pickups per zone for the last week of March 2024, forecast from the
    same hours of the weeks before it."""
    use_utc(spark)
    trips = read_trips(spark, data_dir)
    hourly = hourly_zone_counts(trips)
    zones = hourly.where(F.col("hour_start") < F.lit(TEST_START)).select("zone").distinct()
    fc = seasonal_average_forecast(hourly, zones, TEST_START, hours=168, weeks=weeks)
    return fc.select(F.col("zone").alias("pickup_zip"), "hour_start", "forecast")

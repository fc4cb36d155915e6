"""Session settings the jobs rely on."""

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Reports are defined on UTC calendar days and hours: pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark

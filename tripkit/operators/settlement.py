"""Trips joined with the payments delivered for them: settlement and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle_trips(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per trip that was driven or paid for: fare, payments and ``status``.

    ``payments`` has one row per payment. A trip's fare is that of its latest delivery (the
    highest fare among equal ones). ``status`` is 'no_trip', 'unpaid', 'unknown' (a fare
    is missing or not a number), 'settled' (within half a cent), 'underpaid' or
    'overpaid'. Both sides are aggregated per trip before they are joined.
    """
    fares = trips.groupBy("trip_id").agg(
        F.max(F.struct("received_at", "fare_amount"))["fare_amount"].alias("trip_fare"), F.lit(True).alias("driven")
    )
    unclear = F.col("fare_amount").isNull() | F.isnan("fare_amount")
    paid = (
        payments.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            F.sum("fare_amount").alias("paid_fare"),
            F.sum("tip_amount").alias("paid_tip"),
            F.count("*").alias("payments"),
            F.bool_or(unclear).alias("unclear"),
        )
    )
    amount = lambda c: F.round(F.coalesce(F.col(c), F.lit(0.0)), 2).alias(c)
    both = fares.join(paid, "trip_id", "full").select(
        "trip_id", "trip_fare", amount("paid_fare"), amount("paid_tip"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"), "driven", "unclear",
    )
    status = (
        F.when(F.col("driven").isNull(), "no_trip")
        .when(F.col("payments") == 0, "unpaid")
        .when(F.col("trip_fare").isNull() | F.isnan("trip_fare") | F.col("unclear"), "unknown")
        .when(F.abs(F.col("paid_fare") - F.col("trip_fare")) < 0.005, "settled")
        .when(F.col("paid_fare") < F.col("trip_fare"), "underpaid")
        .otherwise("overpaid")
    )
    return both.withColumn("status", status).drop("driven", "unclear")


def zone_vendor_revenue(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Per pickup zone and payment vendor: paid trips, fares, tips and the tip rate.

    ``payments`` has one row per payment. A trip counts in the zone of its latest delivery
    (the highest zone among equal ones). Payments are summed per trip and vendor before
    the join, so repeated and corrected trip rows never multiply a payment, and payments
    without a known trip are left out.
    """
    zones = trips.groupBy("trip_id").agg(F.max(F.struct("received_at", "pickup_zip"))["pickup_zip"].alias("pickup_zip"))
    paid = payments.groupBy("trip_id", "vendor").agg(F.sum("fare_amount").alias("fare"), F.sum("tip_amount").alias("tip"))
    amount = lambda c: F.round(F.coalesce(F.sum(c), F.lit(0.0)), 2)
    report = (
        paid.join(zones, "trip_id")
        .groupBy("pickup_zip", "vendor")
        .agg(F.count("*").alias("trips"), amount("fare").alias("fare_total"), amount("tip").alias("tip_total"))
    )
    rate = F.when(F.col("fare_total") > 0, F.col("tip_total") / F.col("fare_total"))
    return report.withColumn("tip_rate", rate)

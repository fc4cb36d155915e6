"""Declared schemas.

The raw feed schema is fixed and never inferred: 18 nullable columns bound to CSV
fields by position, in this order.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_FEED_SCHEMA = StructType(
    [
        StructField("vendor", StringType(), True),
        StructField("pickup_datetime", TimestampType(), True),
        StructField("dropoff_datetime", TimestampType(), True),
        StructField("passenger_count", IntegerType(), True),
        StructField("trip_distance", DoubleType(), True),
        StructField("pickup_longitude", DoubleType(), True),
        StructField("pickup_latitude", DoubleType(), True),
        StructField("rate_code", StringType(), True),
        StructField("store_and_forward", StringType(), True),
        StructField("dropoff_longitude", DoubleType(), True),
        StructField("dropoff_latitude", DoubleType(), True),
        StructField("payment_type", StringType(), True),
        StructField("fare_amount", DoubleType(), True),
        StructField("surcharge", DoubleType(), True),
        StructField("mta_tax", DoubleType(), True),
        StructField("tip_amount", DoubleType(), True),
        StructField("tolls_amount", DoubleType(), True),
        StructField("total_amount", DoubleType(), True),
    ]
)

# Texts that a double cell may hold, besides 'NaN': a decimal number, with an exponent or not.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

RAW_FEED_COLUMNS = [f.name for f in RAW_FEED_SCHEMA.fields]

# Columns of the report trips table, in table order.
TRIP_COLUMNS = [
    "trip_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "pickup_zip",
    "dropoff_zip",
    "received_at",
]

# Columns of the clean trips table, in table order.
CLEAN_COLUMNS = ["vendor", "passenger_type", "has_tolls", "distance", "amount"]

# Default names of the report trip columns.
PICKUP_TS = "tpep_pickup_datetime"
DROPOFF_TS = "tpep_dropoff_datetime"
PICKUP_ZONE = "pickup_zip"
DROPOFF_ZONE = "dropoff_zip"
DISTANCE = "trip_distance"

"""Declared schemas and key columns of the trip tables.

Raw deliveries are read under these declared types instead of whatever a
single file happens to contain, so that files whose writers drifted (a count
stored as ``double``, a column renamed in another case, an added surcharge)
still land in one table with one schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Trip key: there is no trip id, a trip is identified by these three columns.
TRIP_KEY = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime")

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Declared raw trip schema, in delivery column order.
RAW_TRIP_FIELDS = (
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
)

# Optional columns that newer deliveries add after the declared ones.
OPTIONAL_TRIP_FIELDS = (("cbd_congestion_fee", T.DoubleType()),)

# Partition columns derived from the pickup time.
PARTITION_FIELDS = (("year", T.IntegerType()), ("month", T.IntegerType()))
PARTITION_COLUMNS = tuple(name for name, _ in PARTITION_FIELDS)


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_TRIP_SCHEMA = struct(RAW_TRIP_FIELDS)
RAW_TRIP_SCHEMA_WITH_OPTIONAL = struct(RAW_TRIP_FIELDS + OPTIONAL_TRIP_FIELDS)
BRONZE_SCHEMA = struct(RAW_TRIP_FIELDS + PARTITION_FIELDS)
BRONZE_SCHEMA_WITH_OPTIONAL = struct(RAW_TRIP_FIELDS + OPTIONAL_TRIP_FIELDS + PARTITION_FIELDS)

REVENUE_BY_DAY_SCHEMA = struct((("date", T.DateType()), ("total_revenue", T.DoubleType())))
REVENUE_BY_VENDOR_SCHEMA = struct((("VendorID", T.IntegerType()), ("total", T.DoubleType())))
HOURLY_TRIPS_SCHEMA = struct((("hour", T.IntegerType()), ("trip_count", T.LongType())))

# Long form shared by all marts: one row per mart and group.
MART_LONG_SCHEMA = struct((("mart", T.StringType()), ("key", T.StringType()), ("value", T.DoubleType())))

# Columns the survivor rule of deduplication ranks first, largest wins.
SURVIVOR_PRIORITY = ("total_amount", "fare_amount", "trip_distance", "passenger_count")

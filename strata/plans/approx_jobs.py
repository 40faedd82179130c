"""Approximate and sampled reports over the trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import date_of
from strata.operators.approx import approx_distinct_keys, approx_quantiles, bernoulli_sample, heavy_hitters
from strata.operators.cleaning import clean
from strata.schema import PICKUP
from strata.sources.tables import TripTables

SAMPLE_FRACTION = 0.1


def approx_distinct_keys_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows and estimated distinct trip keys per pickup date of the raw delivery."""
    raw = TripTables(spark, data_dir).trip_records()
    return approx_distinct_keys(raw, date_of(PICKUP).alias("pickup_date"))


def approx_fare_quantiles_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile fares per vendor over valid trips."""
    silver = clean(TripTables(spark, data_dir).bronze_trips())
    return approx_quantiles(silver, "VendorID", "fare_amount")


def approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones holding about one percent or more of all raw rows."""
    raw = TripTables(spark, data_dir).trip_records()
    return heavy_hitters(raw, "PULocationID").select("PULocationID", "approx_count", "share")


def sampled_revenue_by_day(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Daily revenue estimated from a 10% Bernoulli sample of valid trips."""
    silver = clean(TripTables(spark, data_dir).bronze_trips())
    sample = bernoulli_sample(silver, SAMPLE_FRACTION, seed)
    return sample.groupBy(date_of(PICKUP).alias("date")).agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum("total_amount"), F.lit(0.0)) / SAMPLE_FRACTION).alias("est_revenue"))

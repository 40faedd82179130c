"""Gold marts and the reports derived from them.

All three marts (revenue by day, revenue by vendor, trips by hour of day)
and their crosses roll up from one pre-aggregate at the grain
(pickup date, vendor, hour of day). That grain is bounded by the calendar,
the vendor list and 24 hours, not by the number of trips, so a single scan
with map-side partial aggregation feeds every mart and only a few thousand
rows cross the shuffle however large silver grows.

Sums follow SQL: NULLs are skipped, an all-NULL group sums to NULL and NaN
propagates. Summing partial sums changes only floating-point rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import date_of, hour_of
from strata.schema import PICKUP

MART_NAMES = ("revenue_by_day", "revenue_by_vendor", "hourly_trips")


def mart_grain(silver: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Trips and revenue per (date, VendorID, hour): the grain every mart rolls up from."""
    return (silver.groupBy(date_of(ts).alias("date"), F.col("VendorID"), hour_of(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue")))


def revenue_by_day(grain: DataFrame) -> DataFrame:
    return grain.groupBy("date").agg(F.sum("total_revenue").alias("total_revenue"))


def revenue_by_vendor(grain: DataFrame) -> DataFrame:
    return grain.groupBy("VendorID").agg(F.sum("total_revenue").alias("total"))


def hourly_trips(grain: DataFrame) -> DataFrame:
    return grain.groupBy("hour").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))


def daily_vendor_revenue(grain: DataFrame) -> DataFrame:
    return grain.groupBy("date", "VendorID").agg(F.sum("trip_count").cast("bigint").alias("trip_count"),
                                                 F.sum("total_revenue").alias("total_revenue"))


def hourly_trips_by_date(grain: DataFrame) -> DataFrame:
    return grain.groupBy("date", "hour").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))


def gold_marts(grain: DataFrame) -> dict[str, DataFrame]:
    """The three marts with their stored schemas."""
    return {
        "revenue_by_day": revenue_by_day(grain),
        "revenue_by_vendor": revenue_by_vendor(grain),
        "hourly_trips": hourly_trips(grain),
    }


def to_long(marts: dict[str, DataFrame]) -> DataFrame:
    """Stack the marts as (mart, key, value); keys as text, values as double."""
    parts = [
        marts["revenue_by_day"].select(F.lit("revenue_by_day").alias("mart"), F.col("date").cast("string").alias("key"),
                                       F.col("total_revenue").cast("double").alias("value")),
        marts["revenue_by_vendor"].select(F.lit("revenue_by_vendor").alias("mart"),
                                          F.col("VendorID").cast("string").alias("key"),
                                          F.col("total").cast("double").alias("value")),
        marts["hourly_trips"].select(F.lit("hourly_trips").alias("mart"), F.col("hour").cast("string").alias("key"),
                                     F.col("trip_count").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sorted_long(long: DataFrame) -> DataFrame:
    """Number each mart's rows in key order (NULL key first), for display.

    The window is partitioned by mart; each mart holds one row per date,
    vendor or hour, so a partition stays small at any trip volume.
    """
    is_day = F.col("mart") == "revenue_by_day"
    date_key = F.when(is_day, F.col("key").try_cast("date"))
    number_key = F.when(~is_day, F.col("key").try_cast("double"))
    w = Window.partitionBy("mart").orderBy(date_key.asc_nulls_first(), number_key.asc_nulls_first(),
                                           F.col("key").asc_nulls_first())
    return long.select("mart", F.row_number().over(w).cast("int").alias("position"), "key", "value")


def revenue_calendar(daily: DataFrame, start: str, end: str) -> DataFrame:
    """One row per date from ``start`` to ``end``; days without trips show 0 trips.

    ``daily`` holds (date, trip_count, total_revenue). The calendar spine is
    generated from the period bounds, so its size is the period length.
    """
    spine = daily.sparkSession.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("date"))
    joined = spine.join(daily, "date", "left")
    return joined.select("date", F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"),
                         F.col("total_revenue"))


def month_to_date(daily: DataFrame) -> DataFrame:
    """Daily revenue with a running total within each calendar month.

    ``daily`` has one row per date, so a month partition holds at most 31 rows.
    """
    w = (Window.partitionBy(F.year("date"), F.month("date")).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("date", "total_revenue", F.sum("total_revenue").over(w).alias("month_to_date"))

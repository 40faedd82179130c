"""Reports over the valid trips of the stored bronze layer.

"Silver rows" below are the stored bronze rows passing the silver rules,
repeats kept. Every report rolls up from built-in aggregates; the mart
reports share the (date, vendor, hour) grain, so each needs one scan of
bronze with the rule predicates pushed to the Parquet reader.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. ``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import checkpoint_root, work_dir
from strata.functions.dates import date_of, hour_of, minutes_between
from strata.operators import marts as M
from strata.operators.cleaning import clean, rejects_by_rule
from strata.operators.difference import differing_keys
from strata.operators.flows import flow_rank
from strata.plans.layers import bronze_step
from strata.plans.sql_fragments import SILVER_OF_BRONZE_SQL, TRIP_KEY_SQL, bronze_of_sql
from strata.plans.store import TripStore
from strata.schema import BRONZE_SCHEMA, TRIP_KEY
from strata.sources.tables import TripTables

REPORTING_START = "2024-01-01"
REPORTING_END = "2024-03-31"


def silver_of_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(TripTables(spark, data_dir).bronze_trips())


def grain_of_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mart_grain(silver_of_bronze(spark, data_dir))


# -- the three marts ---------------------------------------------------------

def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed charged amount of valid trips per pickup date."""
    return M.revenue_by_day(grain_of_bronze(spark, data_dir))


REVENUE_BY_DAY_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, sum(total_amount) AS total_revenue
FROM ({SILVER_OF_BRONZE_SQL}) GROUP BY 1
"""


def revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed charged amount of valid trips per meter vendor (NULL vendor its own group)."""
    return M.revenue_by_vendor(grain_of_bronze(spark, data_dir))


REVENUE_BY_VENDOR_SQL = f"""
SELECT VendorID, sum(total_amount) AS total FROM ({SILVER_OF_BRONZE_SQL}) GROUP BY 1
"""


def hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per hour of day of the pickup, across all dates."""
    return M.hourly_trips(grain_of_bronze(spark, data_dir))


HOURLY_TRIPS_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trip_count
FROM ({SILVER_OF_BRONZE_SQL}) GROUP BY 1
"""

MARTS_LONG_SQL = f"""
SELECT 'revenue_by_day' AS mart, CAST(date AS VARCHAR) AS key, total_revenue AS value FROM ({REVENUE_BY_DAY_SQL})
UNION ALL
SELECT 'revenue_by_vendor', CAST(VendorID AS VARCHAR), total FROM ({REVENUE_BY_VENDOR_SQL})
UNION ALL
SELECT 'hourly_trips', CAST(hour AS VARCHAR), CAST(trip_count AS DOUBLE) FROM ({HOURLY_TRIPS_SQL})
"""


def marts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three marts stacked as (mart, key, value), without storing them."""
    return M.to_long(M.gold_marts(grain_of_bronze(spark, data_dir)))


def sorted_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mart numbered in key order (dates, vendors with NULL first, hours)."""
    return M.sorted_long(marts_long(spark, data_dir))


SORTED_MARTS_SQL = f"""
SELECT mart, CAST(row_number() OVER (PARTITION BY mart ORDER BY
         CASE WHEN mart = 'revenue_by_day' THEN key END ASC NULLS FIRST,
         CASE WHEN mart <> 'revenue_by_day' THEN CAST(key AS DOUBLE) END ASC NULLS FIRST) AS INTEGER) AS position,
       key, value
FROM ({MARTS_LONG_SQL})
"""


# -- crosses of the marts ----------------------------------------------------

def daily_vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup date and vendor."""
    return M.daily_vendor_revenue(grain_of_bronze(spark, data_dir))


DAILY_VENDOR_REVENUE_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, VendorID, count(*) AS trip_count,
       sum(total_amount) AS total_revenue
FROM ({SILVER_OF_BRONZE_SQL}) GROUP BY 1, 2
"""


def hourly_trips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per pickup date and hour of day."""
    return M.hourly_trips_by_date(grain_of_bronze(spark, data_dir))


HOURLY_TRIPS_BY_DATE_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trip_count
FROM ({SILVER_OF_BRONZE_SQL}) GROUP BY 1, 2
"""


def revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date of the reporting period, 0 trips where none were valid."""
    grain = grain_of_bronze(spark, data_dir)
    daily = grain.groupBy("date").agg(F.sum("trip_count").alias("trip_count"),
                                      F.sum("total_revenue").alias("total_revenue"))
    return M.revenue_calendar(daily, REPORTING_START, REPORTING_END)


REVENUE_CALENDAR_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
agg AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS n, sum(total_amount) AS rev
        FROM ({SILVER_OF_BRONZE_SQL}) GROUP BY 1)
SELECT days.date, CAST(coalesce(agg.n, 0) AS BIGINT) AS trip_count, agg.rev AS total_revenue
FROM days LEFT JOIN agg ON days.date = agg.date
"""


def month_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with its running total within the month."""
    return M.month_to_date(revenue_by_day(spark, data_dir))


MONTH_TO_DATE_REVENUE_SQL = f"""
SELECT date, total_revenue,
       sum(total_revenue) OVER (PARTITION BY year(date), month(date) ORDER BY date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date
FROM ({REVENUE_BY_DAY_SQL})
"""


def payment_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid trips by payment type per pickup date.

    Counts per (date, payment type) are tiny; the per-date total is a window
    over those aggregated rows, not over trips.
    """
    counts = (silver_of_bronze(spark, data_dir)
              .groupBy(date_of("tpep_pickup_datetime").alias("date"), "payment_type")
              .agg(F.count(F.lit(1)).alias("trip_count")))
    w = Window.partitionBy("date")
    return counts.select("date", "payment_type", "trip_count",
                         (F.col("trip_count") / F.sum("trip_count").over(w)).alias("share"))


PAYMENT_MIX_BY_DAY_SQL = f"""
SELECT date, payment_type, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY date) AS share
FROM (SELECT CAST(tpep_pickup_datetime AS DATE) AS date, payment_type, count(*) AS trip_count
      FROM ({SILVER_OF_BRONZE_SQL}) GROUP BY 1, 2)
"""


def tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip rate of card-paid valid trips per pickup hour."""
    card = silver_of_bronze(spark, data_dir).where(F.col("payment_type") == 1)
    agg = card.groupBy(hour_of("tpep_pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("card_trips"), F.sum("tip_amount").alias("tip_total"),
        F.sum("fare_amount").alias("fare_total"))
    return agg.withColumn("tip_rate", F.col("tip_total") / F.col("fare_total"))


TIP_RATE_BY_HOUR_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS card_trips,
       sum(tip_amount) AS tip_total, sum(fare_amount) AS fare_total,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM ({SILVER_OF_BRONZE_SQL}) WHERE payment_type = 1 GROUP BY 1
"""


def trip_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average duration, distance and speed of valid trips per pickup hour."""
    silver = silver_of_bronze(spark, data_dir)
    dur = minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    agg = silver.groupBy(hour_of("tpep_pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg(dur).alias("avg_duration_min"),
        F.avg("trip_distance").alias("avg_distance"), F.sum("trip_distance").alias("__dist"),
        F.sum(dur).alias("__minutes"))
    return agg.select("hour", "trip_count", "avg_duration_min", "avg_distance",
                      (F.col("__dist") / (F.col("__minutes") / 60.0)).alias("avg_speed_mph"))


TRIP_DURATION_BY_HOUR_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trip_count,
       avg(epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60.0) AS avg_duration_min,
       avg(trip_distance) AS avg_distance,
       sum(trip_distance) / (sum(epoch(tpep_dropoff_datetime - tpep_pickup_datetime)) / 3600.0) AS avg_speed_mph
FROM ({SILVER_OF_BRONZE_SQL}) GROUP BY 1
"""


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check of the marts against silver and each other (one row)."""
    silver = silver_of_bronze(spark, data_dir)
    grain = M.mart_grain(silver)
    marts = M.gold_marts(grain)
    day = marts["revenue_by_day"].agg(F.sum("total_revenue").alias("day_total"))
    vendor = marts["revenue_by_vendor"].agg(F.sum("total").alias("vendor_total"))
    hourly = marts["hourly_trips"].agg(F.sum("trip_count").cast("bigint").alias("hourly_total"))
    base = silver.agg(F.count(F.lit(1)).alias("silver_rows"), F.sum("total_amount").alias("total_amount_sum"))
    stacked = (base.unionByName(day, allowMissingColumns=True).unionByName(vendor, allowMissingColumns=True)
               .unionByName(hourly, allowMissingColumns=True))
    one = stacked.agg(*[F.max(c).alias(c) for c in ("silver_rows", "hourly_total", "day_total", "vendor_total",
                                                      "total_amount_sum")])

    def close(a, b):
        return F.coalesce(F.abs(F.col(a) - F.col(b)) <= 0.01, F.col(a).isNull() & F.col(b).isNull())

    consistent = ((F.col("hourly_total") == F.col("silver_rows"))
                  & close("day_total", "vendor_total") & close("day_total", "total_amount_sum")
                  & close("vendor_total", "total_amount_sum"))
    return one.select("silver_rows", "hourly_total", "day_total", "vendor_total", "total_amount_sum",
                      F.coalesce(consistent, F.lit(False)).alias("consistent"))


MART_RECONCILIATION_SQL = f"""
WITH totals AS (
  SELECT (SELECT count(*) FROM ({SILVER_OF_BRONZE_SQL})) AS silver_rows,
         (SELECT CAST(sum(trip_count) AS BIGINT) FROM ({HOURLY_TRIPS_SQL})) AS hourly_total,
         (SELECT sum(total_revenue) FROM ({REVENUE_BY_DAY_SQL})) AS day_total,
         (SELECT sum(total) FROM ({REVENUE_BY_VENDOR_SQL})) AS vendor_total,
         (SELECT sum(total_amount) FROM ({SILVER_OF_BRONZE_SQL})) AS total_amount_sum)
SELECT *, hourly_total = silver_rows AND greatest(day_total, vendor_total, total_amount_sum)
          - least(day_total, vendor_total, total_amount_sum) <= 0.01 AS consistent
FROM totals
"""


# -- cleaning diagnostics ----------------------------------------------------

def silver_rejects_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows each cleaning rule rejects on its own."""
    return rejects_by_rule(TripTables(spark, data_dir).bronze_trips())


SILVER_REJECTS_BY_RULE_SQL = """
SELECT rule, rejected_rows FROM (
  SELECT
    count(*) FILTER (WHERE NOT coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND fare_amount IS NOT NULL
        AND NOT isnan(fare_amount) AND passenger_count IS NOT NULL, false)) AS required,
    count(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false)) AS distance,
    count(*) FILTER (WHERE NOT coalesce(fare_amount > 0, false)) AS fare,
    count(*) FILTER (WHERE NOT coalesce(passenger_count >= 1, false)) AS passengers,
    count(*) FILTER (WHERE NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false)) AS time_order,
    count(*) FILTER (WHERE NOT coalesce(year = 2024, false)) AS year,
    count(*) FILTER (WHERE NOT coalesce(month IN (1, 2, 3), false)) AS month
  FROM bronze_trips
) UNPIVOT (rejected_rows FOR rule IN (required, distance, fare, passengers, time_order, year, month))
"""


def mart_drift_vs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh daily revenue against the stored mart, date by date, before replacing it.

    Both sides hold one row per date, so the full outer join on date is
    between two calendar-sized tables.
    """
    tables = TripTables(spark, data_dir)
    fresh = M.revenue_by_day(M.mart_grain(clean(tables.bronze_trips()))) \
        .select("date", F.col("total_revenue").alias("fresh_revenue"), F.lit(True).alias("__fresh"))
    stored = tables.gold_revenue_by_day().select("date", F.col("total_revenue").alias("stored_revenue"),
                                                 F.lit(True).alias("__stored"))
    joined = stored.join(fresh, "date", "full_outer")
    s, f = F.col("stored_revenue"), F.col("fresh_revenue")
    equal = (s.isNull() & f.isNull()) | F.coalesce(
        F.abs(f - s) <= F.lit(1e-9) * F.greatest(F.abs(f), F.abs(s)), F.lit(False))
    status = (F.when(F.col("__stored").isNull(), "new").when(F.col("__fresh").isNull(), "gone")
              .when(equal, "same").otherwise("changed"))
    return joined.select("date", "stored_revenue", "fresh_revenue", (f - s).alias("delta"), status.alias("status"))


MART_DRIFT_VS_STORED_SQL = f"""
WITH fresh AS ({REVENUE_BY_DAY_SQL}),
j AS (SELECT coalesce(g.date, f.date) AS date, g.total_revenue AS stored_revenue, f.total_revenue AS fresh_revenue,
             g.date IS NOT NULL AS has_stored, f.date IS NOT NULL AS has_fresh
      FROM gold_revenue_by_day g FULL OUTER JOIN fresh f ON g.date = f.date)
SELECT date, stored_revenue, fresh_revenue, fresh_revenue - stored_revenue AS delta,
       CASE WHEN NOT has_stored THEN 'new' WHEN NOT has_fresh THEN 'gone'
            WHEN (stored_revenue IS NULL AND fresh_revenue IS NULL)
                 OR coalesce(abs(fresh_revenue - stored_revenue)
                             <= 1e-9 * greatest(abs(fresh_revenue), abs(stored_revenue)), false) THEN 'same'
            ELSE 'changed' END AS status
FROM j
"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by day, vendor and payment type with every subtotal, for a dashboard's filters.

    The subtotals are taken from one row per combination, not from the trips.
    The three flags tell a subtotal from the group of a NULL vendor.
    """
    by = {"date": "all_dates", "VendorID": "all_vendors", "payment_type": "all_payment_types"}
    combinations = (silver_of_bronze(spark, data_dir).groupBy(date_of("tpep_pickup_datetime").alias("date"), "VendorID", "payment_type")
                    .agg(F.count("*").alias("_trips"), F.sum("total_amount").alias("_revenue")))
    return (combinations.cube(*by)
            .agg(*((F.grouping(column) == 1).alias(flag) for column, flag in by.items()),
                 F.sum("_trips").alias("trip_count"), F.sum("_revenue").alias("total_revenue")))


REVENUE_CUBE_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, VendorID, payment_type, grouping(date) = 1, grouping(VendorID) = 1,
       grouping(payment_type) = 1, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM ({SILVER_OF_BRONZE_SQL}) GROUP BY CUBE (date, VendorID, payment_type)
"""


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of zones in the flow of valid trips: a zone fed by important zones scores above one fed by minor ones."""
    checkpoint_root(spark)
    return flow_rank(silver_of_bronze(spark, data_dir), "PULocationID", "DOLocationID")


def layer_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which trips differ between stored bronze and its rebuild from the raw delivery, before one replaces the other."""
    tables = TripTables(spark, data_dir)
    # The rebuild is stored, as it is read twice and may then replace the layer.
    rebuilt = bronze_step(TripStore(spark, work_dir(spark, "rebuilt")), tables.trip_records(), mode="overwrite")
    return differing_keys(tables.bronze_trips(), rebuilt, TRIP_KEY)


_COMPARED = [c for c in BRONZE_SCHEMA.fieldNames() if c not in TRIP_KEY]
_DIFFERS = ", ".join(
    f"CASE WHEN list_sort(list(DISTINCT coalesce(CAST({c} AS VARCHAR), '-')) FILTER (side = 1)) IS DISTINCT FROM "
    f"list_sort(list(DISTINCT coalesce(CAST({c} AS VARCHAR), '-')) FILTER (side = 2)) THEN '{c}' END" for c in _COMPARED)
_ROW = ", ".join(_COMPARED)
# Adding zero turns -0 into 0.
_SAME_ZEROS = ", ".join(f"{c} + 0.0::DOUBLE AS {c}" if BRONZE_SCHEMA[c].dataType.typeName() == "double" else c for c in _COMPARED)

LAYER_DIFFERENCE_SQL = f"""
WITH both_copies AS (
  SELECT 1 AS side, {TRIP_KEY_SQL}, {_SAME_ZEROS} FROM bronze_trips
  UNION ALL SELECT 2, {TRIP_KEY_SQL}, {_SAME_ZEROS} FROM ({bronze_of_sql("trip_records")})),
keys AS (SELECT {TRIP_KEY_SQL}, count(*) FILTER (side = 1) AS stored_rows, count(*) FILTER (side = 2) AS rebuilt_rows,
                list_sort(list(CAST(({_ROW}) AS VARCHAR)) FILTER (side = 1)) AS stored, list_sort(list(CAST(({_ROW}) AS VARCHAR)) FILTER (side = 2)) AS rebuilt,
                list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) AS changed
         FROM both_copies GROUP BY {TRIP_KEY_SQL})
SELECT {TRIP_KEY_SQL}, stored_rows, rebuilt_rows, CASE WHEN stored_rows > 0 AND rebuilt_rows > 0 THEN changed END
FROM keys WHERE stored IS DISTINCT FROM rebuilt
"""

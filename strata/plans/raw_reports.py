"""Jobs over the raw deliveries: deduplication, profiles and zone reports.

"Silver of the raw delivery" is the delivery deduplicated per trip key, with
pickup year and month derived, then filtered by the silver rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import date_of, date_parts
from strata.operators.cleaning import clean
from strata.operators.dedup import bronze_batch, dedup_by_key, derive_year_month
from strata.operators.merge import ORIGIN, upsert_tagged
from strata.operators.profiling import column_profile as profile_columns
from strata.operators.profiling import duplicate_key_report as key_report
from strata.operators.profiling import duplicate_key_stats
from strata.plans.sql_fragments import TRIP_KEY_SQL, bronze_of_sql, dedup_sql, silver_of_raw_sql
from strata.schema import BRONZE_SCHEMA, PICKUP, TRIP_KEY
from strata.sources.raw import schema_report
from strata.sources.tables import TripTables


def silver_of_raw(raw: DataFrame) -> DataFrame:
    return clean(bronze_batch(raw))


def dedup_trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per trip key, the survivor chosen deterministically."""
    return dedup_by_key(TripTables(spark, data_dir).trip_records(), TRIP_KEY)


DEDUP_TRIP_KEY_SQL = dedup_sql("trip_records")


def derive_year_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the pickup's calendar year and month."""
    return derive_year_month(TripTables(spark, data_dir).trip_records())


DERIVE_YEAR_MONTH_SQL = """
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
FROM trip_records
"""


def scalar_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, hour and date of every raw pickup time."""
    raw = TripTables(spark, data_dir).trip_records()
    return raw.select(PICKUP, *[c.alias(n) for n, c in date_parts(PICKUP).items()])


SCALAR_DATE_PARTS_SQL = """
SELECT tpep_pickup_datetime, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date
FROM trip_records
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, NaNs, smallest and largest value of every raw column."""
    return profile_columns(TripTables(spark, data_dir).trip_records())


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key duplication of each raw delivery."""
    tables = TripTables(spark, data_dir)
    parts = [duplicate_key_stats(tables.trip_records()).select(F.lit("trip_records").alias("table_name"), "*"),
             duplicate_key_stats(tables.redelivery()).select(F.lit("trip_redelivery").alias("table_name"), "*")]
    return parts[0].unionByName(parts[1])


def _dup_count_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1 AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
                        AND tpep_dropoff_datetime IS NOT NULL) AS repeated_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows,
       CAST(coalesce(sum(n) FILTER (WHERE VendorID IS NULL OR tpep_pickup_datetime IS NULL
                                    OR tpep_dropoff_datetime IS NULL), 0) AS BIGINT) AS null_key_rows
FROM (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, count(*) AS n FROM {table} GROUP BY ALL)
"""


DUPLICATE_KEY_COUNT_SQL = _dup_count_sql("trip_records") + " UNION ALL " + _dup_count_sql("trip_redelivery")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete trip key sent more than once, with how its copies differ."""
    return key_report(TripTables(spark, data_dir).trip_records())


DUPLICATE_KEY_REPORT_SQL = """
WITH k AS (SELECT * FROM trip_records
           WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL),
agg AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, count(*) AS row_count,
               min(total_amount) AS min_total, max(total_amount) AS max_total
        FROM k GROUP BY 1, 2, 3 HAVING count(*) > 1),
d AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM k) GROUP BY 1, 2, 3),
v AS (SELECT DISTINCT a.VendorID, a.tpep_pickup_datetime, a.tpep_dropoff_datetime
      FROM k a JOIN k b USING (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime)
      WHERE a.total_amount = -b.total_amount AND b.total_amount <> 0 AND NOT isnan(b.total_amount))
SELECT agg.VendorID, agg.tpep_pickup_datetime, agg.tpep_dropoff_datetime, agg.row_count, d.distinct_rows,
       agg.min_total, agg.max_total, v.VendorID IS NOT NULL AS has_void
FROM agg JOIN d USING (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime)
LEFT JOIN v USING (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime)
"""


def net_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue net of voids, exact resends counted once, no cleaning."""
    raw = TripTables(spark, data_dir).trip_records()
    distinct = raw.distinct()
    amt = F.col("total_amount")
    return distinct.groupBy(date_of(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(amt < 0).alias("void_rows"),
        F.sum(F.when(amt > 0, amt)).alias("gross"), F.sum(amt).alias("net"))


NET_REVENUE_BY_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS rows,
       count(*) FILTER (WHERE total_amount < 0) AS void_rows,
       sum(total_amount) FILTER (WHERE total_amount > 0) AS gross, sum(total_amount) AS net
FROM (SELECT DISTINCT * FROM trip_records) GROUP BY 1
"""

# Review flags for implausible raw values, in reporting order, with their tests.
EXTREME_FLAGS = ("distance_over_500", "fare_over_5000", "duration_over_24h", "pickup_before_2023", "total_negative")


def extreme_value_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with implausible values; NULL or NaN never raises a flag."""
    raw = TripTables(spark, data_dir).trip_records()

    def num(c):
        return F.col(c).isNotNull() & ~F.isnan(c)

    tests = [
        num("trip_distance") & (F.col("trip_distance") > 500),
        num("fare_amount") & (F.col("fare_amount") > 5000),
        F.col("tpep_dropoff_datetime") > F.col(PICKUP) + F.expr("INTERVAL 24 HOURS"),
        F.year(PICKUP) < 2023,
        num("total_amount") & (F.col("total_amount") < 0),
    ]
    flags = F.array_compact(F.array(*[F.when(F.coalesce(t, F.lit(False)), F.lit(n))
                                      for n, t in zip(EXTREME_FLAGS, tests)]))
    return raw.withColumn("flags", flags).where(F.size("flags") > 0)


EXTREME_VALUE_TRIPS_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN trip_distance > 500 AND NOT isnan(trip_distance) THEN 'distance_over_500' END,
      CASE WHEN fare_amount > 5000 AND NOT isnan(fare_amount) THEN 'fare_over_5000' END,
      CASE WHEN tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOURS THEN 'duration_over_24h' END,
      CASE WHEN year(tpep_pickup_datetime) < 2023 THEN 'pickup_before_2023' END,
      CASE WHEN total_amount < 0 AND NOT isnan(total_amount) THEN 'total_negative' END], lambda x: x IS NOT NULL) AS flags
  FROM trip_records
) WHERE len(flags) > 0
"""


def revenue_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup zone of the cleaned delivery.

    One zone holds about a tenth of the trips; the aggregate is combined
    map-side before its shuffle, so that zone sends one partial row per task.
    """
    silver = silver_of_raw(TripTables(spark, data_dir).trip_records())
    return silver.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count"),
                                              F.sum("total_amount").alias("total_revenue"),
                                              F.avg("trip_distance").alias("avg_distance"))


REVENUE_BY_PICKUP_ZONE_SQL = f"""
SELECT PULocationID, count(*) AS trip_count, sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_distance
FROM ({silver_of_raw_sql('trip_records')}) GROUP BY 1
"""


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each reporting month.

    Ranking runs over the (month, zone) aggregate, at most one row per zone
    and month, so each month's window partition stays small.
    """
    silver = silver_of_raw(TripTables(spark, data_dir).trip_records())
    per_zone = silver.groupBy("month", "PULocationID").agg(F.count(F.lit(1)).alias("trip_count"),
                                                          F.sum("total_amount").alias("total_revenue"))
    w = Window.partitionBy("month").orderBy(F.col("trip_count").desc(), F.col("PULocationID").asc())
    ranked = per_zone.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= 10).select("month", "rank", "PULocationID", "trip_count", "total_revenue")


TOP_PICKUP_ZONES_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, PULocationID, trip_count, total_revenue FROM (
  SELECT month, PULocationID, count(*) AS trip_count, sum(total_amount) AS total_revenue,
         row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, PULocationID ASC) AS rank
  FROM ({silver_of_raw_sql('trip_records')}) GROUP BY 1, 2
) WHERE rank <= 10
"""


def zone_pair_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips and revenue per pickup and drop-off zone pair."""
    silver = silver_of_raw(TripTables(spark, data_dir).trip_records())
    return silver.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trip_count"),
                                                              F.sum("total_amount").alias("total_revenue"))


ZONE_PAIR_TRIP_COUNTS_SQL = f"""
SELECT PULocationID, DOLocationID, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM ({silver_of_raw_sql('trip_records')}) GROUP BY 1, 2
"""


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per pickup (year, month) in raw, bronze and silver of a batch run.

    The three layers are stacked with one indicator column each and counted
    in a single grouping, with no join between them.
    """
    raw = derive_year_month(TripTables(spark, data_dir).trip_records())
    bronze = dedup_by_key(raw, TRIP_KEY)
    silver = clean(bronze)

    def tagged(df, layer):
        return df.select("year", "month", *[F.lit(1 if n == layer else 0).alias(n)
                                             for n in ("raw_rows", "bronze_rows", "silver_rows")])

    stacked = tagged(raw, "raw_rows").unionByName(tagged(bronze, "bronze_rows")).unionByName(
        tagged(silver, "silver_rows"))
    return stacked.groupBy("year", "month").agg(*[F.sum(n).cast("bigint").alias(n)
                                                  for n in ("raw_rows", "bronze_rows", "silver_rows")])


LAYER_ROW_COUNTS_SQL = f"""
WITH raw AS (SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
                    CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, count(*) AS n
             FROM trip_records GROUP BY ALL),
b AS (SELECT year, month, count(*) AS n FROM ({bronze_of_sql('trip_records')}) GROUP BY ALL),
s AS (SELECT year, month, count(*) AS n FROM ({silver_of_raw_sql('trip_records')}) GROUP BY ALL)
SELECT raw.year, raw.month, raw.n AS raw_rows, coalesce(b.n, 0) AS bronze_rows, coalesce(s.n, 0) AS silver_rows
FROM raw LEFT JOIN b ON raw.year IS NOT DISTINCT FROM b.year AND raw.month IS NOT DISTINCT FROM b.month
LEFT JOIN s ON raw.year IS NOT DISTINCT FROM s.year AND raw.month IS NOT DISTINCT FROM s.month
"""


def batch_partition_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored bronze partitions a late delivery touches, resends versus new."""
    tables = TripTables(spark, data_dir)
    batch = bronze_batch(tables.raw("trip_redelivery", optional=True))
    bronze = tables.bronze_trips()
    matched = batch.join(bronze.select(*TRIP_KEY), list(TRIP_KEY), "left_semi")

    def tagged(df, name):
        return df.select("year", "month", *[F.lit(1 if n == name else 0).alias(n)
                                             for n in ("batch_rows", "matched_rows", "stored_rows")])

    stacked = tagged(batch, "batch_rows").unionByName(tagged(matched, "matched_rows")).unionByName(
        tagged(bronze, "stored_rows"))
    counts = stacked.groupBy("year", "month").agg(*[F.sum(n).cast("bigint").alias(n)
                                                    for n in ("batch_rows", "matched_rows", "stored_rows")])
    return counts.select("year", "month", "batch_rows", "matched_rows",
                         (F.col("batch_rows") - F.col("matched_rows")).alias("new_rows"), "stored_rows")


BATCH_PARTITION_FOOTPRINT_SQL = f"""
WITH batch AS (SELECT DISTINCT {TRIP_KEY_SQL} FROM trip_redelivery),
counted AS (
  SELECT CAST(year(b.tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(b.tpep_pickup_datetime) AS INTEGER) AS month,
         1 AS batch_rows, CAST(EXISTS (
           SELECT 1 FROM bronze_trips t WHERE t.VendorID = b.VendorID AND t.tpep_pickup_datetime = b.tpep_pickup_datetime
             AND t.tpep_dropoff_datetime = b.tpep_dropoff_datetime) AS INTEGER) AS matched_rows, 0 AS stored_rows
  FROM batch b
  UNION ALL SELECT year, month, 0, 0, 1 FROM bronze_trips)
SELECT year, month, sum(batch_rows), sum(matched_rows), sum(batch_rows) - sum(matched_rows), sum(stored_rows)
FROM counted GROUP BY year, month
"""


def merge_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition of the merged bronze table: inserted, updated, unchanged, untouched rows."""
    tables = TripTables(spark, data_dir)
    tagged = upsert_tagged(tables.bronze_trips(), bronze_batch(tables.trip_records()), TRIP_KEY)
    return tagged.groupBy("year", "month").agg(
        *[F.count_if(F.col(ORIGIN) == o).alias(o) for o in ("inserted", "updated", "unchanged", "untouched")])


_SAME_ROW = " AND ".join(f"b.{c} IS NOT DISTINCT FROM t.{c}" for c in BRONZE_SCHEMA.fieldNames())
_SAME_KEY = " AND ".join(f"b.{k} = t.{k}" for k in TRIP_KEY)

MERGE_CHANGE_SUMMARY_SQL = f"""
WITH batch AS ({bronze_of_sql("trip_records")}),
merged AS (
  SELECT b.year, b.month, CASE WHEN t.tpep_pickup_datetime IS NULL THEN 'inserted'
                               WHEN {_SAME_ROW} THEN 'unchanged' ELSE 'updated' END AS origin
  FROM batch b LEFT JOIN bronze_trips t ON {_SAME_KEY}
  UNION ALL
  SELECT year, month, 'untouched' FROM bronze_trips t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE {_SAME_KEY}))
SELECT year, month, count_if(origin = 'inserted'), count_if(origin = 'updated'), count_if(origin = 'unchanged'),
       count_if(origin = 'untouched')
FROM merged GROUP BY year, month
"""


def raw_read_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw deliveries as one table under the declared schema."""
    return TripTables(spark, data_dir).all_deliveries()


RAW_READ_DECLARED_SCHEMA_SQL = """
SELECT *, CAST(NULL AS DOUBLE) AS cbd_congestion_fee FROM trip_records
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(trunc(passenger_count) AS BIGINT),
       trip_distance, CAST(trunc(RatecodeID) AS BIGINT), store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, cbd_congestion_fee
FROM trip_redelivery
"""


def raw_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery and column: present, typed as declared, castable, missing or extra."""
    tables = TripTables(spark, data_dir)
    return schema_report(spark, {"trip_records": tables.path("trip_records"),
                                 "trip_redelivery": tables.path("trip_redelivery")})


def most_at_once(stays: DataFrame, place: str, start: str, end: str) -> DataFrame:
    """How many stays each place had, the most at one moment and when that was first reached.

    A stay lasts from its start up to, but not including, its end. Changes are
    summed day by day, each day on its own; the level that a day starts with
    follows from the days' totals. So a busy place is spread over its days.
    """
    changes = (stays.select(place, F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
                                                     F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))).alias("_e"))
               .groupBy(place, "_e.at").agg(F.sum("_e.change").alias("_change"), F.count_if(F.col("_e.change") > 0).alias("_started")))
    in_day = Window.partitionBy(place, "_day").orderBy("at")
    # The least of these is the highest level, and of equals the earliest.
    days = (changes.withColumn("_day", date_of("at")).withColumn("_level", F.sum("_change").over(in_day))
            .groupBy(place, "_day").agg(F.sum("_started").alias("_started"), F.sum("_change").alias("_change"),
                                        F.min(F.struct((-F.col("_level")).alias("below"), "at")).alias("_peak")))
    before = F.coalesce(F.sum("_change").over(Window.partitionBy(place).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (days.withColumn("_before", before)
            .groupBy(place).agg(F.sum("_started").alias("trip_count"),
                                F.min(F.struct((F.col("_peak.below") - F.col("_before")).alias("below"), F.col("_peak.at").alias("at"))).alias("_peak"))
            .select(place, "trip_count", (-F.col("_peak.below")).alias("most_under_way"), F.col("_peak.at").alias("first_reached")))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once per pickup zone, to see how many taxis each zone keeps busy."""
    return most_at_once(silver_of_raw(TripTables(spark, data_dir).trip_records()), "PULocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime")


TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS ({silver_of_raw_sql("trip_records")}),
moments AS (SELECT PULocationID, moment, sum(change) AS change FROM (
              SELECT PULocationID, tpep_pickup_datetime AS moment, 1 AS change FROM trips
              UNION ALL SELECT PULocationID, tpep_dropoff_datetime, -1 FROM trips) GROUP BY ALL),
levels AS (SELECT PULocationID, moment, sum(change) OVER (PARTITION BY PULocationID ORDER BY moment) AS level FROM moments),
peaks AS (SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY PULocationID ORDER BY level DESC, moment) = 1)
SELECT PULocationID, (SELECT count(*) FROM trips t WHERE t.PULocationID = p.PULocationID), CAST(level AS BIGINT), moment FROM peaks p
"""

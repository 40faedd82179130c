"""Jobs that write layers: ingest, merges, cleaning, marts and serving.

Each job works in a fresh folder below the session's checkpoint directory,
adopts the given stored tables there when it merges into them, performs its
writes and returns what storage holds afterwards, read back with the
declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.operators import marts as M
from strata.operators.cleaning import clean, split_quarantine
from strata.operators.dedup import bronze_batch
from strata.plans.layers import _align, bronze_step, gold_step, publish_marts, silver_step
from strata.plans.reports import REVENUE_BY_DAY_SQL, MARTS_LONG_SQL
from strata.plans.sql_fragments import SILVER_OF_BRONZE_SQL, SILVER_WHERE, SURVIVOR_ORDER, TRIP_KEY_SQL, bronze_of_sql
from strata.plans.store import TripStore
from strata.schema import BRONZE_SCHEMA, REVENUE_BY_DAY_SCHEMA, TRIP_KEY
from strata.sources.layers import PartitionedLayer, VersionedTable, partition_match, upsert_or_create
from strata.sources.tables import TripTables

__all__ = [
    "bronze_ingest", "bronze_merge", "bronze_merge_null_safe", "silver_clean", "silver_quarantine", "gold_marts",
    "gold_publish_serving", "gold_upsert_revenue_by_day", "silver_merge", "upsert_or_create_job",
    "write_partitioned_layer", "overwrite_table", "scan_layer_table", "incremental_revenue_by_day",
]


def new_store(spark: SparkSession, label: str, with_optional: bool = False) -> TripStore:
    return TripStore(spark, work_dir(spark, label), with_optional=with_optional)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create bronze from the raw delivery: year and month, one row per trip key."""
    store = new_store(spark, "bronze-ingest")
    return bronze_step(store, TripTables(spark, data_dir).trip_records(), mode="overwrite")


BRONZE_INGEST_SQL = bronze_of_sql("trip_records")


def _merge_into_stored_bronze(spark: SparkSession, data_dir: str, null_safe: bool, label: str) -> DataFrame:
    tables = TripTables(spark, data_dir)
    store = new_store(spark, label)
    store.bronze.overwrite(tables.bronze_trips())
    bronze_step(store, tables.trip_records(), mode="merge", null_safe=null_safe)
    return store.bronze.read()


def bronze_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deduplicated raw batch into stored bronze; NULL key parts never match."""
    return _merge_into_stored_bronze(spark, data_dir, False, "bronze-merge")


def bronze_merge_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into stored bronze with NULL-safe keys: repeating it changes nothing."""
    return _merge_into_stored_bronze(spark, data_dir, True, "bronze-merge-null-safe")


_BATCH = f"batch AS ({bronze_of_sql('trip_records')})"
_KEY_EQ = "b.VendorID = t.VendorID AND b.tpep_pickup_datetime = t.tpep_pickup_datetime " \
          "AND b.tpep_dropoff_datetime = t.tpep_dropoff_datetime"
_KEY_NS = "b.VendorID IS NOT DISTINCT FROM t.VendorID " \
          "AND b.tpep_pickup_datetime IS NOT DISTINCT FROM t.tpep_pickup_datetime " \
          "AND b.tpep_dropoff_datetime IS NOT DISTINCT FROM t.tpep_dropoff_datetime"

BRONZE_MERGE_SQL = f"""
WITH {_BATCH}
SELECT t.* FROM bronze_trips t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE {_KEY_EQ})
UNION ALL SELECT * FROM batch
"""

BRONZE_MERGE_NULL_SAFE_SQL = f"""
WITH {_BATCH}
SELECT b.* FROM bronze_trips t JOIN batch b ON {_KEY_NS}
UNION ALL SELECT t.* FROM bronze_trips t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE {_KEY_NS})
UNION ALL SELECT b.* FROM batch b WHERE NOT EXISTS (SELECT 1 FROM bronze_trips t WHERE {_KEY_NS})
"""


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create silver from the whole stored bronze layer."""
    tables = TripTables(spark, data_dir)
    store = new_store(spark, "silver-clean")
    store.bronze.overwrite(tables.bronze_trips())
    return silver_step(store, mode="overwrite")


SILVER_CLEAN_SQL = SILVER_OF_BRONZE_SQL


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and a quarantine of rejected rows with their reasons; return the quarantine."""
    tables = TripTables(spark, data_dir)
    store = new_store(spark, "silver-quarantine")
    silver, rejected = split_quarantine(tables.bronze_trips())
    store.silver.overwrite(silver)
    schema = rejected.schema
    quarantine = PartitionedLayer(spark, f"{store.root}/quarantine/trips", schema, TRIP_KEY)
    quarantine.overwrite(rejected)
    return quarantine.read()


SILVER_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR trip_distance IS NULL
              OR isnan(trip_distance) OR fare_amount IS NULL OR isnan(fare_amount) OR passenger_count IS NULL
         THEN 'missing_required' END,
    CASE WHEN trip_distance <= 0 THEN 'distance_not_positive' END,
    CASE WHEN fare_amount <= 0 THEN 'fare_not_positive' END,
    CASE WHEN passenger_count < 1 THEN 'passengers_below_one' END,
    CASE WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'dropoff_not_after_pickup' END,
    CASE WHEN NOT coalesce(year = 2024 AND month IN (1, 2, 3), false) THEN 'outside_period' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM bronze_trips
) WHERE len(reasons) > 0
"""


def gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three marts from the silver rows of stored bronze and publish them."""
    store = new_store(spark, "gold-marts")
    silver = clean(TripTables(spark, data_dir).bronze_trips())
    return gold_step(store, mode="overwrite", publish=True, silver=silver)


GOLD_MARTS_SQL = MARTS_LONG_SQL


def gold_publish_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts to serving tables (truncate and reload) and read them back."""
    store = new_store(spark, "gold-publish")
    silver = clean(TripTables(spark, data_dir).bronze_trips())
    gold_step(store, mode="overwrite", publish=False, silver=silver)
    stored = {name: t.read() for name, t in store.marts.items()}
    publish_marts(store, stored)
    return M.to_long({name: store.serving.read(name) for name in stored})


GOLD_PUBLISH_SERVING_SQL = MARTS_LONG_SQL


def gold_upsert_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh daily revenue into the stored mart: batch days replace, others stay."""
    tables = TripTables(spark, data_dir)
    table = VersionedTable(spark, f"{work_dir(spark, 'gold-upsert')}/revenue_by_day", REVENUE_BY_DAY_SCHEMA, ("date",))
    table.overwrite(tables.gold_revenue_by_day())
    fresh = M.revenue_by_day(M.mart_grain(clean(tables.bronze_trips())))
    table.upsert(fresh, check_keys=False)
    return table.read()


GOLD_UPSERT_REVENUE_BY_DAY_SQL = f"""
WITH b AS ({REVENUE_BY_DAY_SQL})
SELECT * FROM b UNION ALL SELECT * FROM gold_revenue_by_day g WHERE g.date NOT IN (SELECT date FROM b)
"""


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a late delivery and upsert its valid trips into stored silver."""
    tables = TripTables(spark, data_dir)
    store = new_store(spark, "silver-merge", with_optional=True)
    store.silver.overwrite(_align(clean(tables.bronze_trips()), store.trip_schema))
    batch = clean(bronze_batch(tables.raw("trip_redelivery", optional=True)))
    store.silver.upsert(batch, TRIP_KEY, null_safe=False, check_keys=False)
    return store.silver.read()


_REDELIVERY_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
       trip_distance, CAST(trunc(RatecodeID) AS BIGINT) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee AS Airport_fee, cbd_congestion_fee
FROM trip_redelivery
"""

_REDELIVERY_SILVER_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
  FROM (SELECT * EXCLUDE (__rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY {TRIP_KEY_SQL}
                                       ORDER BY {SURVIVOR_ORDER}, cbd_congestion_fee ASC NULLS LAST) AS __rn
          FROM ({_REDELIVERY_SQL})) WHERE __rn = 1)
) WHERE {SILVER_WHERE}
"""

SILVER_MERGE_SQL = f"""
WITH t AS (SELECT * EXCLUDE (year, month), CAST(NULL AS DOUBLE) AS cbd_congestion_fee, year, month
           FROM bronze_trips WHERE {SILVER_WHERE}),
b AS ({_REDELIVERY_SILVER_SQL})
SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_KEY_EQ})
UNION ALL SELECT * FROM b
"""


def upsert_or_create_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from stored bronze, then merge the raw batch into it, with one call each."""
    tables = TripTables(spark, data_dir)
    layer = PartitionedLayer(spark, f"{work_dir(spark, 'upsert-or-create')}/bronze", BRONZE_SCHEMA, TRIP_KEY)
    upsert_or_create(layer, tables.bronze_trips())
    upsert_or_create(layer, bronze_batch(tables.trip_records()))
    return layer.read()


UPSERT_OR_CREATE_SQL = BRONZE_MERGE_SQL


def write_partitioned_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze by (year, month), replace only the batch's partitions, report per partition."""
    tables = TripTables(spark, data_dir)
    layer = PartitionedLayer(spark, f"{work_dir(spark, 'partitioned-layer')}/bronze", BRONZE_SCHEMA, TRIP_KEY)
    layer.overwrite(tables.bronze_trips())
    batch = bronze_batch(tables.trip_records()).checkpoint(eager=True)
    touched = layer.touched_partitions(batch)
    layer.replace_partitions(batch)
    counts = layer.read().groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))
    origin = F.when(partition_match(touched, ("year", "month")), "batch").otherwise("kept")
    return counts.select("year", "month", "row_count", origin.alias("origin"))


WRITE_PARTITIONED_LAYER_SQL = f"""
WITH b AS ({bronze_of_sql('trip_records')}),
bp AS (SELECT DISTINCT year, month FROM b),
kept AS (SELECT * FROM bronze_trips t WHERE NOT EXISTS (
           SELECT 1 FROM bp WHERE bp.year IS NOT DISTINCT FROM t.year AND bp.month IS NOT DISTINCT FROM t.month))
SELECT year, month, count(*) AS row_count, 'batch' AS origin FROM b GROUP BY ALL
UNION ALL SELECT year, month, count(*), 'kept' FROM kept GROUP BY ALL
"""


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored daily revenue mart wholly with a fresh batch."""
    tables = TripTables(spark, data_dir)
    table = VersionedTable(spark, f"{work_dir(spark, 'overwrite-table')}/revenue_by_day", REVENUE_BY_DAY_SCHEMA,
                           ("date",))
    table.overwrite(tables.gold_revenue_by_day())
    table.overwrite(M.revenue_by_day(M.mart_grain(clean(tables.bronze_trips()))))
    return table.read()


OVERWRITE_TABLE_SQL = REVENUE_BY_DAY_SQL


def scan_layer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze as a (year, month) partitioned layer and read it back as declared."""
    layer = PartitionedLayer(spark, f"{work_dir(spark, 'scan-layer')}/bronze", BRONZE_SCHEMA, TRIP_KEY)
    layer.overwrite(TripTables(spark, data_dir).bronze_trips())
    return layer.read()


SCAN_LAYER_TABLE_SQL = "SELECT * FROM bronze_trips"


def incremental_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a late delivery into silver, then recompute only the dates it touched.

    Touched dates are the batch's pickup dates (bounded by the calendar). Only
    the silver partitions holding them are read, and only those dates are
    merged into the stored mart.
    """
    tables = TripTables(spark, data_dir)
    store = new_store(spark, "incremental-revenue", with_optional=True)
    store.silver.overwrite(_align(clean(tables.bronze_trips()), store.trip_schema))
    mart = store.marts["revenue_by_day"]
    mart.overwrite(M.revenue_by_day(M.mart_grain(store.silver.read())))
    batch = clean(bronze_batch(tables.raw("trip_redelivery", optional=True))).checkpoint(eager=True)
    touched_dates = [r[0] for r in batch.select(F.to_date("tpep_pickup_datetime")).distinct().collect()]
    touched_parts = sorted({(d.year, d.month) for d in touched_dates})
    store.silver.upsert(batch, TRIP_KEY, null_safe=False, check_keys=False)
    affected = (store.silver.read().where(partition_match(touched_parts, ("year", "month")))
                .where(F.to_date("tpep_pickup_datetime").isin(touched_dates)))
    mart.upsert(M.revenue_by_day(M.mart_grain(affected)), check_keys=False)
    return mart.read()


INCREMENTAL_REVENUE_BY_DAY_SQL = f"""
WITH s AS ({SILVER_MERGE_SQL})
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, sum(total_amount) AS total_revenue FROM s GROUP BY 1
"""

"""Stored layers: round trips, empty layers, partition replacement, versions, upsert-or-create."""

import os

import pytest
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.operators import dedup
from strata.operators.dedup import bronze_batch
from strata.plans.layers import bronze_step, silver_step
from strata.plans.store import TripStore
from strata.schema import BRONZE_SCHEMA, REVENUE_BY_DAY_SCHEMA, TRIP_KEY
from strata.sources.layers import PartitionedLayer, VersionedTable, upsert_or_create
from strata.sources.raw import SchemaMismatchError, compare_schema, read_delivery
from strata.sources.tables import TripTables


def files_of(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_layer_round_trip_keeps_order_types_and_null_partitions(spark, small_dir):
    bronze = TripTables(spark, small_dir).bronze_trips()
    layer = PartitionedLayer(spark, work_dir(spark, "t-roundtrip"), BRONZE_SCHEMA, TRIP_KEY)
    layer.overwrite(bronze)
    back = layer.read()
    assert back.schema == BRONZE_SCHEMA
    assert sorted(map(str, back.collect())) == sorted(map(str, bronze.collect()))


def test_empty_layer_reads_as_zero_rows(spark):
    layer = PartitionedLayer(spark, work_dir(spark, "t-empty"), BRONZE_SCHEMA, TRIP_KEY)
    layer.overwrite(spark.createDataFrame([], BRONZE_SCHEMA))
    assert layer.exists() and layer.read().count() == 0 and layer.read().schema == BRONZE_SCHEMA


def test_replace_partitions_leaves_other_files_untouched(spark, small_dir):
    tables = TripTables(spark, small_dir)
    layer = PartitionedLayer(spark, work_dir(spark, "t-partitions"), BRONZE_SCHEMA, TRIP_KEY)
    layer.overwrite(tables.bronze_trips())
    before = files_of(layer.path)
    batch = bronze_batch(tables.trip_records()).where((F.col("year") == 2024) & (F.col("month") == 2))
    layer.replace_partitions(batch)
    after = files_of(layer.path)
    kept = {p: t for p, t in before.items() if "month=2" not in p or "year=2024" not in p}
    assert all(after.get(p) == t for p, t in kept.items())
    assert layer.read().where("year = 2024 AND month = 2").count() == batch.count()


def test_versioned_table_keeps_previous_version_when_a_write_fails(spark):
    table = VersionedTable(spark, work_dir(spark, "t-versions"), REVENUE_BY_DAY_SCHEMA, ("date",))
    first = spark.createDataFrame([("2024-01-01", 1.0)], "d string, total_revenue double") \
        .select(F.to_date("d").alias("date"), "total_revenue")
    table.overwrite(first)
    broken = first.withColumn("total_revenue", F.when(F.lit(True), F.raise_error(F.lit("boom"))).cast("double"))
    with pytest.raises(Exception):
        table.overwrite(broken)
    assert [r.total_revenue for r in table.read().collect()] == [1.0]
    table.overwrite(first.withColumn("total_revenue", F.lit(2.0)))
    table.overwrite(first.withColumn("total_revenue", F.lit(2.0)))
    assert [r.total_revenue for r in table.read().collect()] == [2.0]


def test_upsert_or_create_rejects_a_different_schema_without_writing(spark, small_dir):
    tables = TripTables(spark, small_dir)
    layer = PartitionedLayer(spark, work_dir(spark, "t-upsert"), BRONZE_SCHEMA, TRIP_KEY)
    upsert_or_create(layer, tables.bronze_trips())
    n = layer.read().count()
    with pytest.raises(ValueError):
        upsert_or_create(layer, tables.bronze_trips().drop("Airport_fee"))
    assert layer.read().count() == n


def test_a_table_created_with_repeated_keys_takes_each_merged_row_once(spark, small_dir):
    layer = PartitionedLayer(spark, work_dir(spark, "t-repeated"), BRONZE_SCHEMA, TRIP_KEY)
    complete = " AND ".join(f"{k} IS NOT NULL" for k in TRIP_KEY)
    trips = TripTables(spark, small_dir).bronze_trips().where(complete).dropDuplicates(list(TRIP_KEY)).orderBy(*TRIP_KEY).limit(5)
    upsert_or_create(layer, trips.unionAll(trips))
    assert layer.read().count() == 10
    with pytest.raises(ValueError, match="not unique"):
        upsert_or_create(layer, trips.unionAll(trips))
    upsert_or_create(layer, trips.limit(2).withColumn("total_amount", F.lit(-1.0)))
    assert sorted(r.total_amount == -1.0 for r in layer.read().collect()) == [False] * 6 + [True] * 2


def test_schema_check_and_drifted_read(spark, small_dir):
    tables = TripTables(spark, small_dir)
    red = spark.read.parquet(tables.path("trip_redelivery")).schema
    status = {r[0]: r[3] for r in compare_schema(red)}
    assert status["passenger_count"] == "castable" and status["Airport_fee"] == "ok"
    assert status["cbd_congestion_fee"] == "extra"
    df = read_delivery(spark, tables.path("trip_redelivery"))
    assert dict(df.dtypes)["passenger_count"] == "bigint" and "Airport_fee" in df.columns
    bad = spark.read.parquet(tables.path("trip_records")).drop("fare_amount")
    path = work_dir(spark, "t-bad") + "/bad.parquet"
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_delivery(spark, path)


def last_plan(spark):
    return spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription().split("== Initial Plan ==")[0]


def test_layers_are_built_with_one_shuffle_of_whole_trips(spark, small_dir):
    store = TripStore(spark, work_dir(spark, "t-one-shuffle"))
    store.bronze.overwrite(bronze_batch(TripTables(spark, small_dir).trip_records(), in_order=True), in_order=True)
    assert last_plan(spark).count("- Exchange (") == 1
    silver_step(store, mode="overwrite")
    assert "WriteFiles" in last_plan(spark) and "Exchange" not in last_plan(spark)


def test_a_merge_of_all_deliveries_moves_no_whole_stored_trips(spark, small_dir):
    tables = TripTables(spark, small_dir)
    store = TripStore(spark, work_dir(spark, "t-merge-keys"), with_optional=True)
    bronze_step(store, tables.trip_records())
    bronze_step(store, tables.all_deliveries())
    assert "WriteFiles" in last_plan(spark) and "- Exchange (" not in last_plan(spark)


def test_trips_in_order_are_the_same_trips_also_with_frequent_keys(spark, small_dir, monkeypatch):
    raw = TripTables(spark, small_dir).trip_records()
    expected = sorted(map(str, bronze_batch(raw).collect()))
    assert sorted(map(str, bronze_batch(raw, in_order=True).collect())) == expected
    monkeypatch.setattr(dedup, "_LOOKED_AT", 1.0)
    monkeypatch.setattr(dedup, "_OFTEN", 2)
    assert dedup.frequent_keys(raw, TRIP_KEY).count() > 1
    assert sorted(map(str, bronze_batch(raw, in_order=True).collect())) == expected


def test_no_task_sorts_more_trips_because_the_session_has_few_shuffle_partitions(spark, small_dir, monkeypatch):
    raw = TripTables(spark, small_dir).trip_records()
    expected = sorted(map(str, bronze_batch(raw).collect()))
    monkeypatch.setattr(dedup, "_ROWS_A_TASK", 100)
    got = bronze_batch(raw, in_order=True)
    largest = got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest <= 300 and sorted(map(str, got.collect())) == expected

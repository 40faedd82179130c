"""Folders of raw files whose schemas differ, and merges into adopted layers."""

import pytest
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.operators.dedup import bronze_batch
from strata.operators.merge import upsert
from strata.schema import BRONZE_SCHEMA, TRIP_KEY
from strata.sources.layers import PartitionedLayer
from strata.sources.raw import SchemaMismatchError, read_drifted_files
from strata.sources.tables import TripTables


def all_rows(df):
    return sorted(map(str, df.collect()))


def test_one_folder_with_both_deliveries_reads_like_the_two_files(spark, odd_dir):
    root = work_dir(spark, "t-drift")
    for name in ("trip_records", "trip_redelivery"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(2).write.parquet(f"{root}/{name}")
    assert all_rows(read_drifted_files(spark, f"{root}/*")) == all_rows(TripTables(spark, odd_dir).all_deliveries())


def test_every_unreadable_file_is_named(spark, odd_dir):
    root = work_dir(spark, "t-mismatch")
    raw = spark.read.parquet(f"{odd_dir}/trip_records.parquet").limit(5).coalesce(1)
    raw.write.parquet(f"{root}/good")
    raw.drop("fare_amount").write.parquet(f"{root}/short")
    raw.withColumn("extra", F.array("extra")).write.parquet(f"{root}/odd")
    with pytest.raises(SchemaMismatchError) as error:
        read_drifted_files(spark, f"{root}/*")
    text = str(error.value)
    assert "/short/" in text and "fare_amount missing" in text and "/odd/" in text and "extra mismatch" in text
    assert "/good/" not in text


def test_merge_into_an_adopted_layer_finds_rows_in_the_wrong_partition(spark, odd_dir):
    tables = TripTables(spark, odd_dir)
    batch = bronze_batch(tables.trip_records())
    matched = batch.where("VendorID IS NOT NULL AND month = 1 AND tpep_dropoff_datetime IS NOT NULL").limit(1)
    stored = bronze_batch(tables.bronze_trips().drop("year", "month")).where("month IN (1, 2)")
    # A made-up row of an earlier writer, alone in the partition of another year.
    astray = matched.withColumns({"year": F.lit(1999), "total_amount": F.lit(-1.0)})
    adopted = stored.unionByName(astray).checkpoint()
    layer = PartitionedLayer(spark, f"{work_dir(spark, 't-astray')}/bronze", BRONZE_SCHEMA, TRIP_KEY)
    layer.overwrite(adopted)
    assert layer.strays() == [(1999, 1)]
    untouched = {f for f in layer.read().inputFiles() if "month=2" in f}
    january = batch.where("year = 2024 AND month = 1").unionByName(matched).distinct().checkpoint()
    layer.upsert(january, TRIP_KEY, check_keys=False)
    assert all_rows(layer.read()) == all_rows(upsert(adopted, january.select(*adopted.columns), TRIP_KEY))
    assert layer.read().where("year = 1999").count() == 0
    assert untouched and untouched <= set(layer.read().inputFiles())


def test_a_layer_gets_few_files_per_partition(spark, small_dir):
    layer = PartitionedLayer(spark, f"{work_dir(spark, 't-files')}/bronze", BRONZE_SCHEMA, TRIP_KEY)
    layer.overwrite(bronze_batch(TripTables(spark, small_dir).trip_records().repartition(64)))
    partitions = layer.read().select("year", "month").distinct().count()
    assert len(layer.read().inputFiles()) <= partitions + 1

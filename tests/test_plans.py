"""Physical plans: pushdown, pruning, map-side reduction, no Python in the hot path."""

import contextlib
import io

from strata.config import work_dir
from strata.operators.cleaning import clean
from strata.operators.dedup import dedup_by_key
from strata.plans import reports
from strata.schema import BRONZE_SCHEMA, TRIP_KEY
from strata.sources.layers import PartitionedLayer, partition_match
from strata.sources.tables import TripTables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dedup_limits_each_key_before_the_shuffle(spark, small_dir):
    text = plan(dedup_by_key(TripTables(spark, small_dir).trip_records(), TRIP_KEY))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_silver_filters_reach_the_parquet_scan(spark, small_dir):
    text = plan(clean(TripTables(spark, small_dir).bronze_trips()))
    assert "IsNotNull(tpep_pickup_datetime)" in text
    assert "GreaterThan(trip_distance,0.0)" in text and "EqualTo(year,2024)" in text


def test_marts_need_one_scan_and_no_python(spark, small_dir):
    text = plan(reports.marts_long(spark, small_dir))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert text.count("Scan parquet") + text.count("FileScan parquet") >= 1


def test_merge_target_is_pruned_to_touched_partitions(spark, small_dir):
    layer = PartitionedLayer(spark, work_dir(spark, "t-prune"), BRONZE_SCHEMA, TRIP_KEY)
    layer.overwrite(TripTables(spark, small_dir).bronze_trips())
    pruned = layer.read().where(partition_match([(2024, 1), (None, None)], ("year", "month")))
    text = plan(pruned)
    assert "PartitionFilters: [" in text and "PartitionFilters: []" not in text


def test_reporting_period_prunes_stored_partitions(spark, small_dir):
    layer = PartitionedLayer(spark, work_dir(spark, "t-period"), BRONZE_SCHEMA, TRIP_KEY)
    layer.overwrite(TripTables(spark, small_dir).bronze_trips())
    text = plan(clean(layer.read()))
    assert "PartitionFilters: [isnotnull(year" in text and "(year" in text

"""Gates that raise, whole replacement of layers, profiles in any zone, and sane anomaly scores."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.operators.cleaning import clean
from strata.operators.models import robust_scores
from strata.operators.profiling import column_profile
from strata.operators.quality import QualityGateError
from strata.plans import model_jobs, quality_jobs
from strata.sources.layers import PartitionedLayer
from strata.sources.tables import TripTables


def test_gate_raises_and_names_the_failed_checks(spark, small_dir):
    report = {(r["metric"], r["columns"]): r["passed"] for r in quality_jobs.bronze_report(spark, small_dir).collect()}
    failed = {k for k, passed in report.items() if not passed}
    assert failed
    with pytest.raises(QualityGateError) as stopped:
        quality_jobs.bronze_gate(spark, small_dir)
    assert {(f["metric"], f["columns"]) for f in stopped.value.failed} == failed
    assert all(metric in str(stopped.value) for metric, _ in failed)


def test_overwrite_replaces_the_layer_in_a_session_set_to_dynamic(spark, small_dir, tmp_path):
    bronze = TripTables(spark, small_dir).bronze_trips()
    layer = PartitionedLayer(spark, str(tmp_path / "layer"), bronze.schema, ("VendorID",))
    layer.overwrite(bronze)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        layer.overwrite(bronze.where("month = 2"))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert layer.read().count() == bronze.where("month = 2").count() < bronze.count()


def test_profile_keeps_times_that_the_session_zone_skips(spark):
    rows = spark.createDataFrame([(datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert column_profile(rows).first()["min_value"] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_anomaly_scores_put_absurd_fares_first(spark):
    usual = [(1, 2, 10.0 + i % 5, i) for i in range(200)]
    odd = [(1, 2, 900.0, 1000), (3, 4, 11.0, 1001), (3, 4, 13.0, 1002), (None, 4, 12.0, 1003), (1, 2, float("nan"), 1004)]
    scored = robust_scores(spark.createDataFrame(usual + odd, "a int, b int, fare double, id int"), ("a", "b"), ("fare",))
    by_id = {r["id"]: r["fare_score"] for r in scored.collect()}
    assert len(by_id) == 205
    assert by_id[1004] is None
    assert max((s, i) for i, s in by_id.items() if s is not None)[1] == 1000
    assert all(by_id[i] < 5 for i in (1001, 1002, 1003))


def test_every_valid_trip_gets_a_duration(spark, small_dir):
    predicted = model_jobs.trip_duration_model(spark, small_dir)
    assert predicted.count() == clean(TripTables(spark, small_dir).bronze_trips()).count()
    assert predicted.where(F.col("fitted_on")).count() > 0 and predicted.where(~F.col("fitted_on")).count() > 0

"""Contracts as aggregates: values, pass/fail, empty input, unknown metrics."""

import pytest

from strata.operators.cleaning import clean
from strata.operators.dedup import bronze_batch
from strata.operators.quality import CONTRACTS, Check, QualityGateError, evaluate, gate, verify_quality
from tests.edge_rows import edge_trips


def values(report):
    return {(r.metric, r.columns): (r.value, r.passed) for r in report.collect()}


def test_bronze_contract_on_edge_rows(spark):
    got = values(evaluate(bronze_batch(edge_trips(spark)), CONTRACTS["bronze_trips"], "bronze_trips"))
    assert got[("row_count", "")] == (16.0, True)
    assert got[("missing_count", "VendorID")] == (1.0, False)
    assert got[("missing_count", "year")] == (1.0, False)
    assert got[("duplicate_count", "tpep_pickup_datetime,VendorID,tpep_dropoff_datetime")] == (0.0, True)


def test_duplicate_count_on_raw_rows(spark):
    got = values(evaluate(edge_trips(spark), [Check("duplicate_count", ("VendorID", "tpep_pickup_datetime",
                                                                          "tpep_dropoff_datetime"))], "raw"))
    assert got[("duplicate_count", "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime")] == (2.0, False)


def test_silver_contract_minimums(spark):
    got = values(evaluate(clean(bronze_batch(edge_trips(spark))), CONTRACTS["silver_trips"], "silver_trips"))
    assert got[("min", "trip_distance")] == (1.0, True)
    assert got[("min", "fare_amount")] == (7.0, True)
    assert got[("missing_count", "VendorID")] == (1.0, False)


def test_empty_input_fails_row_count_and_min(spark):
    empty = clean(bronze_batch(edge_trips(spark))).limit(0)
    got = values(evaluate(empty, CONTRACTS["silver_trips"], "silver_trips"))
    assert got[("row_count", "")] == (0.0, False)
    assert got[("min", "trip_distance")] == (None, False)


def test_gate_raises_and_names_failures(spark):
    with pytest.raises(QualityGateError) as err:
        verify_quality(bronze_batch(edge_trips(spark)), "bronze_trips")
    assert "missing_count(VendorID)" in str(err.value)
    report = evaluate(clean(bronze_batch(edge_trips(spark))).where("VendorID IS NOT NULL"),
                      CONTRACTS["silver_trips"], "silver_trips")
    assert gate(report) is report


def test_unknown_metric_column_or_operator_is_an_error(spark):
    df = edge_trips(spark)
    for bad in (Check("median", ("fare_amount",)), Check("min", ("nope",)), Check("min", ("fare_amount",), "!=")):
        with pytest.raises(ValueError):
            evaluate(df, [bad], "raw")

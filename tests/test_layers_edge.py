"""Bronze, silver and the marts on hand-written boundary rows."""

from datetime import date

from pyspark.sql import functions as F

from strata.operators import marts as M
from strata.operators.cleaning import clean, rejects_by_rule, split_quarantine
from strata.operators.dedup import bronze_batch, dedup_by_key
from tests.edge_rows import edge_trips


def ns(df):
    return sorted(r.n for r in df.select("n").collect())


def test_bronze_keeps_one_row_per_key_and_the_charge_over_its_reversal(spark):
    bronze = bronze_batch(edge_trips(spark))
    assert bronze.count() == 16
    kept = ns(bronze)
    assert 3 in kept and 4 not in kept
    assert len({1, 2} & set(kept)) == 1
    row16 = bronze.where(F.col("n") == 16).first()
    assert row16.year is None and row16.month is None


def test_dedup_does_not_depend_on_input_order_or_split(spark):
    trips = edge_trips(spark)
    a = dedup_by_key(trips.repartition(1)).drop("n").collect()
    b = dedup_by_key(trips.repartition(7, "n").orderBy(F.desc("n"))).drop("n").collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_silver_keeps_exactly_the_valid_rows(spark):
    silver = clean(bronze_batch(edge_trips(spark)))
    kept = set(ns(silver))
    assert kept - {2} == {1, 3, 5, 6, 15, 17} - {2} or kept - {1} == {2, 3, 5, 6, 15, 17} - {1}
    assert len(kept) == 6


def test_marts_on_edge_rows(spark):
    silver = clean(bronze_batch(edge_trips(spark)))
    marts = M.gold_marts(M.mart_grain(silver))
    day = {r.date: r.total_revenue for r in marts["revenue_by_day"].collect()}
    assert day[date(2024, 1, 1)] == 37.5 and day[date(2024, 1, 3)] == 11.0 and day[date(2024, 1, 4)] == -3.0
    assert day[date(2024, 2, 29)] == 22.25 and day[date(2024, 3, 31)] is None
    vendor = {r.VendorID: r.total for r in marts["revenue_by_vendor"].collect()}
    assert vendor == {None: 11.0, 1: 34.75, 2: 22.0}
    hourly = {r.hour: r.trip_count for r in marts["hourly_trips"].collect()}
    assert hourly == {0: 1, 2: 1, 8: 2, 23: 2}


def test_quarantine_and_silver_partition_the_input(spark):
    bronze = bronze_batch(edge_trips(spark))
    silver, rejected = split_quarantine(bronze)
    assert silver.count() + rejected.count() == bronze.count()
    reasons = {r.n: r.reasons for r in rejected.collect()}
    assert reasons[9] == ["distance_not_positive"]
    assert reasons[14] == ["missing_required"]
    assert reasons[16] == ["missing_required", "outside_period"]
    assert reasons[13] == ["dropoff_not_after_pickup"]
    assert reasons[7] == ["outside_period"]


def test_rejects_by_rule_counts_nulls_as_rejected(spark):
    counts = {r.rule: r.rejected_rows for r in rejects_by_rule(bronze_batch(edge_trips(spark))).collect()}
    assert counts["required"] == 4
    assert counts["distance"] == 1
    assert counts["passengers"] == 2
    assert counts["year"] == 2

"""Jobs over the live feed: stops and repeats, gaps at exactly the limit, estimates, ranks and differences.

All trips and messages here are made up for the tests.
"""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.operators.cleaning import clean
from strata.operators.difference import differing_keys
from strata.operators.flows import flow_rank
from strata.plans import feed_jobs, feed_reports, raw_reports, reports
from strata.plans.store import TripStore
from strata.sources.layers import PartitionedLayer
from strata.sources.tables import TripTables
from tests.conftest import duck, rows_equal

START = datetime(2024, 1, 1)


@pytest.fixture
def silver_and_feed(spark, small_dir):
    tables, store = TripTables(spark, small_dir), TripStore(spark, work_dir(spark, "feed-test"))
    store.silver.overwrite(clean(tables.bronze_trips()))
    return store.silver, tables.trip_feed(), store.stage_path("step")


def stop_once(monkeypatch, path: str) -> None:
    """Let the next write into ``path`` fail before anything changes."""
    write, stops = PartitionedLayer._write, [path]

    def stopping(layer, df, replaced):
        if layer.path in stops:
            stops.remove(layer.path)
            raise RuntimeError("stopped")
        write(layer, df, replaced)

    monkeypatch.setattr(PartitionedLayer, "_write", stopping)


def test_stopped_corrections_finish_with_the_same_silver_and_report(spark, small_dir, silver_and_feed, monkeypatch):
    silver, feed, stage = silver_and_feed
    stop_once(monkeypatch, silver.path)
    with pytest.raises(RuntimeError, match="stopped"):
        feed_jobs.apply_corrections(silver, feed, stage)
    report = feed_jobs.apply_corrections(silver, feed, stage).collect()
    assert rows_equal(report, duck(small_dir).execute(feed_jobs.REVENUE_RESTATEMENT_SQL).fetchall())
    rows = sorted(map(str, silver.read().collect()))
    feed_jobs.apply_corrections(silver, feed, f"{stage}-again")
    assert sorted(map(str, silver.read().collect())) == rows


def test_corrections_leave_other_months_alone(silver_and_feed):
    silver, feed, stage = silver_and_feed

    def files(month: int) -> set:
        return {r[0] for r in silver.read().where(F.col("month") == month).select(F.input_file_name()).distinct().collect()}

    before = {m: files(m) for m in (1, 2, 3)}
    feed_jobs.apply_corrections(silver, feed.where("month(tpep_pickup_datetime) = 2"), stage)
    assert files(1) == before[1] and files(3) == before[3] and not files(2) & before[2]


def test_a_month_whose_trips_are_all_withdrawn_becomes_empty(silver_and_feed):
    silver, feed, stage = silver_and_feed
    voids = (silver.read().where("month = 3").withColumn("fare_amount", F.lit(-1.0)).drop("year", "month")
             .withColumns({"message_id": F.monotonically_increasing_id(), "received_at": F.lit(START).cast("timestamp_ntz")}))
    feed_jobs.apply_corrections(silver, voids, stage)
    assert {r[0] for r in silver.read().select("month").distinct().collect()} == {1, 2}


def test_withdrawing_twice_changes_nothing_more(spark, small_dir, silver_and_feed):
    silver, feed, stage = silver_and_feed
    base = clean(TripTables(spark, small_dir).bronze_trips())
    feed_jobs.apply_corrections(silver, feed, stage)
    bad = F.to_date("received_at") == F.lit("2024-02-01").cast("date")
    results = []
    for n in range(2):
        feed_jobs.withdraw_delivery(silver, base, feed, bad, f"{stage}-{n}")
        results.append(sorted(map(str, silver.read().collect())))
    assert results[0] == results[1]


def test_a_gap_of_exactly_the_limit_is_a_silence(spark):
    seconds = {1: [0, 3599, 7199, 7200], 2: [0], None: [20_000]}
    feed = spark.createDataFrame([(v, START + timedelta(seconds=s)) for v, times in seconds.items() for s in times],
                                 "VendorID int, received_at timestamp_ntz")
    got = {(r["VendorID"], (r["silent_from"] - START).seconds, r["silent_until"] is None, r["silent_seconds"])
           for r in feed_reports.silences(feed, "VendorID").collect()}
    assert got == {(1, 3599, False, 3600), (1, 7200, True, 12_800), (2, 0, True, 20_000)}


def test_distinct_trips_stay_within_five_percent(spark, small_dir):
    exact = duck(small_dir).execute("""
        WITH days AS (SELECT DISTINCT CAST(received_at AS DATE) AS day FROM trip_feed)
        SELECT a.day, b.day, count(*), count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime))
        FROM days a JOIN days b ON a.day <= b.day JOIN trip_feed ON CAST(received_at AS DATE) BETWEEN a.day AND b.day GROUP BY 1, 2""").fetchall()
    got = {r[:2]: r[2:] for r in map(tuple, feed_reports.distinct_trips_any_period(spark, small_dir).collect())}
    assert len(got) == len(exact)
    assert all(got[a, b][0] == n and abs(got[a, b][1] / trips - 1) < 0.05 for a, b, n, trips in exact)


def test_most_at_once_over_several_days(spark):
    hours = [(7, 0, 60), (7, 10, 11), (7, 11, 12), (7, 50, 70), (7, 55, 60), (7, 60, 61), (8, 1, 2)]
    stays = spark.createDataFrame([(z, START + timedelta(hours=a), START + timedelta(hours=b)) for z, a, b in hours],
                                  "zone int, a timestamp_ntz, b timestamp_ntz")
    got = {tuple(r) for r in raw_reports.most_at_once(stays, "zone", "a", "b").collect()}
    assert got == {(7, 6, 3, START + timedelta(hours=55)), (8, 1, 1, START + timedelta(hours=1))}


def test_flow_rank_solves_its_equations(spark):
    rng = np.random.default_rng(5)
    trips = [(int(a), int(b)) for a, b in rng.integers(0, 12, (200, 2)) if a != 3] + [(1, 20)]  # nothing leaves 3 and 20
    zones = sorted({z for t in trips for z in t})
    flow = np.zeros((len(zones), len(zones)))
    for a, b in trips:
        flow[zones.index(b), zones.index(a)] += 1
    out = flow.sum(axis=0)
    passed = np.where(out > 0, flow / np.maximum(out, 1), 1 / len(zones))
    want = np.linalg.solve(np.eye(len(zones)) - 0.85 * passed, np.full(len(zones), 0.15 / len(zones)))
    got = {r["zone"]: r["score"] for r in flow_rank(spark.createDataFrame(trips, "a int, b int"), "a", "b").collect()}
    assert got == pytest.approx(dict(zip(zones, want)), rel=1e-6)
    assert flow_rank(spark.createDataFrame([], "a int, b int"), "a", "b").collect() == []


def test_a_copy_equals_itself_and_changes_are_named(spark, odd_dir):
    bronze = TripTables(spark, odd_dir).bronze_trips()
    assert differing_keys(bronze, bronze.repartition(7), ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime"]).isEmpty()
    old = [(1, 0.0, None), (2, float("nan"), "a"), (3, 1.0, "a"), (3, 1.0, "a"), (4, 1.0, "a"), (None, 1.0, None)]
    new = [(1, -0.0, None), (2, float("nan"), "a"), (3, 1.0, "a"), (5, 1.0, "a"), (None, 2.0, "")]
    a, b = (spark.createDataFrame(rows, "id int, x double, y string") for rows in (old, new))
    assert {(r[0], r[1], r[2], r[3] if r[3] is None else tuple(r[3])) for r in differing_keys(a, b, ["id"]).collect()} == {
        (3, 2, 1, ()), (4, 1, 0, None), (5, 0, 1, None), (None, 1, 1, ("x", "y"))}


def test_subtotals_of_the_cube_add_up(spark, odd_dir):
    rows = reports.revenue_cube(spark, odd_dir).collect()
    totals = {}
    for r in rows:
        flags = (r["all_dates"], r["all_vendors"], r["all_payment_types"])
        totals[flags] = totals.get(flags, 0) + r["trip_count"]
    assert len(totals) == 8 and len(set(totals.values())) == 1


def test_trips_that_one_copy_lacks_are_not_compared_column_by_column(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = differing_keys(spark.range(0, 50).selectExpr("id", "1 AS v"), spark.range(49, 99).selectExpr("id", "2 AS v"), ["id"])
        assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
        assert found.count() == 99 and [r.id for r in found.where("changed_columns = array('v')").collect()] == [49]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

"""Jobs that follow the live feed, cut into micro-batches, stopped and repeated; and the audited daily run.

All messages and trips here are made up for the tests.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.operators.quality import QualityGateError
from strata.plans.audited_run import AUDITED_DAILY_RUN_SQL, AuditedRun, audited_daily_run
from strata.plans.layers import stored_marts_long
from strata.plans.store import TripStore
from strata.sources.tables import TripTables
from strata.streaming import jobs
from strata.streaming.live_marts import LiveMarts, start_live_marts
from strata.streaming.stuck_meters import read_alerts, start_stuck_meter_alerts
from tests.conftest import duck, rows_equal

NOON = datetime(2024, 1, 5, 12)


@pytest.mark.parametrize("job, sql", [
    (audited_daily_run, AUDITED_DAILY_RUN_SQL),
    (jobs.live_marts, jobs.LIVE_MARTS_SQL),
    (jobs.stream_stuck_meter_alerts, jobs.STREAM_STUCK_METER_ALERTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_jobs_match_reference_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert rows_equal(job(spark, folder).collect(), duck(folder).execute(sql).fetchall())


def feed_files(messages, cuts, order=("received_at", "message_id")):
    """Write the messages in order, one file for each micro-batch; yields after each file."""
    rows, path = messages.orderBy(*order).collect(), work_dir(messages.sparkSession, "feed")
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        messages.sparkSession.createDataFrame(rows[start:end], messages.schema).coalesce(1).write.mode("append").parquet(path)
        yield messages.sparkSession.readStream.schema(messages.schema).parquet(path)


def trip_messages(spark, small_dir, minutes, vendor=None):
    """A message of one trip at each of the given minutes after noon."""
    row = TripTables(spark, small_dir).trip_feed().where("passenger_count > 0 AND fare_amount > 0 AND trip_distance > 0").first().asDict()
    schema = TripTables(spark, small_dir).trip_feed().schema
    trip = {"VendorID": vendor, "tpep_pickup_datetime": NOON, "tpep_dropoff_datetime": NOON + timedelta(minutes=9)}
    return spark.createDataFrame([tuple({**row, **trip, "message_id": i, "received_at": NOON + timedelta(minutes=m),
                                         "total_amount": float(i)}[c] for c in schema.names)
                                  for i, m in enumerate(minutes)], schema)


@pytest.mark.parametrize("cuts", [[], [1, 2, 3, 4, 5, 6, 7], [3, 6]])
def test_alerts_do_not_depend_on_micro_batches(spark, small_dir, cuts):
    # A burst of four that ends with a gap of exactly one hour, one of two, then one still open.
    minutes = [0, 59, 59, 118, 178, 179, 300, 301, 302]
    root = work_dir(spark, "alerts")
    for feed in feed_files(trip_messages(spark, small_dir, minutes), cuts):
        start_stuck_meter_alerts(feed, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    at = {m: NOON + timedelta(minutes=m) for m in (59, 178, 302)}
    got = {(r.VendorID, r.raised_at, r.cleared_at, r.message_count) for r in read_alerts(spark, f"{root}/alerts").collect()}
    assert got == {(None, at[59], at[178], 4), (None, at[302], None, 3)}


def test_alert_is_readable_before_it_clears_and_repeats_change_nothing(spark, small_dir):
    root = work_dir(spark, "alerts")
    files = feed_files(trip_messages(spark, small_dir, [0, 1, 2, 3, 90], vendor=1), [3, 4])
    counts = []
    for feed in files:
        start_stuck_meter_alerts(feed, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
        counts += [(r.message_count, r.cleared_at is None) for r in read_alerts(spark, f"{root}/alerts").collect()]
    assert counts == [(3, True), (4, True), (4, False)]
    # All at once from a new checkpoint, over what is stored already.
    start_stuck_meter_alerts(feed, f"{root}/alerts", f"{root}/anew").awaitTermination()
    assert [r.message_count for r in read_alerts(spark, f"{root}/alerts").collect()] == [4]


def test_live_marts_take_messages_in_any_order(spark, small_dir):
    store = TripStore(spark, work_dir(spark, "live-marts"))
    feed = TripTables(spark, small_dir).trip_feed()
    for stream in feed_files(feed, [100, 350], order=(F.hash("message_id"),)):
        start_live_marts(stream, LiveMarts(store), f"{store.root}/checkpoint").awaitTermination()
    assert rows_equal(stored_marts_long(store).collect(), duck(small_dir).execute(jobs.LIVE_MARTS_SQL).fetchall())


def test_correction_that_voids_a_trip_empties_its_groups(spark, small_dir):
    marts = LiveMarts(TripStore(spark, work_dir(spark, "live-marts")))
    messages = trip_messages(spark, small_dir, [0, 1, 2])
    marts.update(messages.where("message_id = 1"), 0)
    assert {(r.mart, r.key, r.value) for r in stored_marts_long(marts.store).collect()} == {
        ("revenue_by_day", "2024-01-05", 1.0), ("revenue_by_vendor", None, 1.0), ("hourly_trips", "12", 1.0)}
    for _ in range(2):  # the second time as after a restart
        marts.update(messages.where("message_id = 2").withColumn("fare_amount", F.lit(-5.0)), 1)
        assert stored_marts_long(marts.store).collect() == []
    marts.update(messages.where("message_id = 0"), 2)  # an old message comes late
    assert stored_marts_long(marts.store).collect() == []


def test_audited_run_sets_rows_aside_and_publishes_only_after_all_checks(spark, small_dir):
    store = TripStore(spark, work_dir(spark, "audit"))
    mart = store.marts["revenue_by_day"]
    published = spark.createDataFrame([(datetime(2023, 5, 1).date(), 7.0)], mart.schema)
    mart.overwrite(published)
    good = TripTables(spark, small_dir).trip_records().dropna(subset=["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime"])
    nameless = good.limit(1).withColumn("VendorID", F.lit(None).cast("int"))

    run = AuditedRun(store, "bad")
    with pytest.raises(QualityGateError, match="silver_trips(.|\n)*row_count"):
        run.run(good.withColumn("fare_amount", F.lit(0.0)).union(nameless).union(nameless))
    assert mart.read().collect() == published.collect()
    assert spark.read.parquet(run.quarantine).count() == 2
    assert run.report().count() == 15

    run = AuditedRun(store, "good")
    run.run(good.union(nameless))
    assert run.report().where("passed").count() == 19
    assert mart.read().where("total_revenue = 7").count() == 1 and mart.read().count() > 1

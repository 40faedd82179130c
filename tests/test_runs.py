"""Runs: gates stop later layers, NULL-safe reruns are idempotent, ingest replays are safe."""

from strata.config import work_dir
from strata.plans.layers import stored_marts_long
from strata.plans.runs import FileIngestLog, GatedRunFailed, LayeredRun, backfill_by_month, ingest_new_files, quality_report_history
from strata.plans.store import TripStore
from strata.sources.layers import RunLog
from strata.sources.tables import TripTables
from tests.conftest import duck
from tests.edge_rows import edge_trips

import pytest


def long_rows(df):
    return sorted(((m, k, None if v is None else round(v, 6)) for m, k, v in df.collect()), key=str)


def test_gated_run_stops_at_the_bronze_gate(spark):
    store = TripStore(spark, work_dir(spark, "t-gated"))
    raw = edge_trips(spark).drop("n")
    with pytest.raises(GatedRunFailed) as err:
        LayeredRun(store, "r", gated=True).run(raw)
    assert err.value.dataset == "bronze_trips"
    assert err.value.reports.count() == 7
    assert store.bronze.exists() and not store.silver.exists()
    assert not any(t.exists() for t in store.marts.values())


def test_null_safe_rerun_changes_nothing_the_third_time(spark, small_dir):
    tables = TripTables(spark, small_dir)
    store = TripStore(spark, work_dir(spark, "t-rerun"), with_optional=True)
    LayeredRun(store, "1", null_safe=True, publish=False).run(tables.trip_records())
    second = long_rows(LayeredRun(store, "2", null_safe=True, publish=False).run(tables.all_deliveries()))
    bronze_rows = store.bronze.read().count()
    third = long_rows(LayeredRun(store, "3", null_safe=True, publish=False).run(tables.all_deliveries()))
    assert second == third and store.bronze.read().count() == bronze_rows


def test_completed_steps_are_not_redone(spark, small_dir):
    tables = TripTables(spark, small_dir)
    store = TripStore(spark, work_dir(spark, "t-resume"))
    first = long_rows(LayeredRun(store, "day", publish=False).run(tables.trip_records()))
    assert store.run_log("day").completed() == ["bronze", "gold", "silver"]
    again = long_rows(LayeredRun(store, "day", publish=False).run(tables.trip_records()))
    assert first == again


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


def all_rows(df):
    return sorted(map(str, df.collect()))


def test_ingest_stopped_before_the_record_is_finished_first(spark, odd_dir, monkeypatch):
    tables = TripTables(spark, odd_dir)
    files = [tables.path("trip_records"), tables.path("trip_redelivery")]
    stores = [TripStore(spark, work_dir(spark, "t-ingest"), with_optional=True) for _ in range(2)]
    whole, stopped = [(s, FileIngestLog(spark, f"{s.root}/_ingested")) for s in stores]
    ingest_new_files(*whole, files[:1])
    ingest_new_files(*whole, files)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(FileIngestLog, "record", stop)
        ingest_new_files(*stopped, files[:1])
    assert ingest_new_files(*stopped, files) == files
    assert all_rows(stores[0].bronze.read()) == all_rows(stores[1].bronze.read())
    assert ingest_new_files(*stopped, files) == []


@pytest.mark.parametrize("step", ["bronze", "silver", "gold"])
def test_daily_run_stopped_before_the_record_merges_once(spark, odd_dir, monkeypatch, step):
    tables = TripTables(spark, odd_dir)
    stores = [TripStore(spark, work_dir(spark, "t-daily"), with_optional=True) for _ in range(2)]
    mark = RunLog.mark
    for store in stores:
        for run, raw in (("1", tables.trip_records()), ("2", tables.all_deliveries())):
            if store is stores[1]:
                with monkeypatch.context() as patch, pytest.raises(Stopped):
                    patch.setattr(RunLog, "mark", lambda log, name: stop() if name == step else mark(log, name))
                    LayeredRun(store, run, publish=False).run(raw)
            LayeredRun(store, run, publish=False).run(raw)
    assert all_rows(stores[0].bronze.read()) == all_rows(stores[1].bronze.read())
    assert all_rows(stores[0].silver.read()) == all_rows(stores[1].silver.read())
    assert long_rows(stored_marts_long(stores[0])) == long_rows(stored_marts_long(stores[1]))


def test_backfill_stopped_in_its_first_and_last_slice_merges_once(spark, monkeypatch):
    raw = edge_trips(spark).drop("n")
    stores = [TripStore(spark, work_dir(spark, "t-backfill")) for _ in range(2)]
    mark = RunLog.mark
    backfill_by_month(stores[0], raw)
    for slice_name in ("slice-2023-1", "slice-None-None"):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(RunLog, "mark", lambda log, name: stop() if name == slice_name else mark(log, name))
            backfill_by_month(stores[1], raw)
    backfill_by_month(stores[1], raw)
    assert all_rows(stores[0].bronze.read()) == all_rows(stores[1].bronze.read())
    assert all_rows(stores[0].silver.read()) == all_rows(stores[1].silver.read())


def test_report_history_follows_the_row_count_from_run_to_run(spark, small_dir):
    """Trips with a NULL in their key match nothing, so the second run stores them again."""
    reports = quality_report_history(spark, small_dir).collect()
    key = "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime"
    first = f"SELECT DISTINCT {key} FROM trip_records"
    both = f"SELECT {key} FROM trip_records UNION SELECT {key} FROM trip_redelivery"
    again = f"SELECT * FROM ({first}) WHERE VendorID IS NULL OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL"
    n_first, n_both, n_again = (len(duck(small_dir).execute(q).fetchall()) for q in (first, both, again))
    assert len(reports) == 14
    assert {r.run_number: r.value for r in reports if r.metric == "row_count"} == {1: n_first, 2: n_both + n_again}

"""Whole runs: raw to gold through stored hand-offs, with gates and resume.

``LayeredRun`` runs bronze, silver and gold in order. Each step reads the
whole stored previous layer, writes its own, and records completion in the
run log, so a retried run skips finished steps and redoes an unfinished one
whole. A gated run evaluates each stored layer's contract after writing it
and stops at the first failing gate, before any later layer is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import bronze_batch
from strata.operators.cleaning import clean
from strata.operators.quality import CONTRACTS, QualityGateError, evaluate, failed_checks
from strata.plans.layers import _align, bronze_step, gold_step, silver_step, stored_marts_long
from strata.plans.reports import MARTS_LONG_SQL
from strata.plans.sql_fragments import SILVER_OF_BRONZE_SQL, silver_of_raw_sql
from strata.plans.store import TripStore
from strata.config import work_dir
from strata.schema import TRIP_KEY
from strata.sources.layers import committed, list_names, touch
from strata.sources.raw import read_deliveries
from strata.sources.tables import TripTables


class GatedRunFailed(QualityGateError):
    """A gate failed; ``reports`` holds every report evaluated so far."""

    def __init__(self, error: QualityGateError, reports: DataFrame):
        super().__init__(error.dataset, error.failed)
        self.reports = reports


class LayeredRun:
    """One run of the layers over a raw batch.

    ``mode`` is ``merge`` (upsert each layer, creating it when absent) or
    ``overwrite`` (rebuild every layer). ``null_safe`` makes every merge
    compare keys with ``<=>``.
    """

    STEPS = ("bronze", "silver", "gold")

    def __init__(self, store: TripStore, run_id: str, mode: str = "merge", null_safe: bool = False,
                 gated: bool = False, publish: bool = True):
        self.store = store
        self.run_id = run_id
        self.mode = mode
        self.null_safe = null_safe
        self.gated = gated
        self.publish = publish
        self.log = store.run_log(run_id)
        self.reports: list[DataFrame] = []

    def _gate(self, dataset: str, df: DataFrame) -> None:
        report = evaluate(df, CONTRACTS[dataset], dataset).cache()
        self.reports.append(report)
        failed = failed_checks(report)
        if failed:
            raise GatedRunFailed(QualityGateError(dataset, failed), self.report())

    def report(self) -> DataFrame:
        out = self.reports[0]
        for r in self.reports[1:]:
            out = out.unionByName(r)
        return out

    def run(self, raw: DataFrame) -> DataFrame:
        """Run every unfinished step; return the stored marts in long form."""
        s = self.store
        if not self.log.done("bronze"):
            bronze_step(s, _align(raw, s.trip_schema.__class__([f for f in s.trip_schema.fields
                                                                 if f.name not in ("year", "month")])),
                        mode=self.mode, null_safe=self.null_safe, stage_name=self.run_id)
            self.log.mark("bronze")
        if self.gated:
            self._gate("bronze_trips", s.bronze.read())
        if not self.log.done("silver"):
            silver_step(s, mode=self.mode, null_safe=self.null_safe, stage_name=self.run_id)
            self.log.mark("silver")
        if self.gated:
            self._gate("silver_trips", s.silver.read())
        if not self.log.done("gold"):
            gold_step(s, mode=self.mode, null_safe=self.null_safe, publish=self.publish and not self.gated,
                      stage_name=self.run_id)
            self.log.mark("gold")
        if self.gated:
            self._gate("revenue_by_day", s.marts["revenue_by_day"].read())
            if self.publish:
                from strata.plans.layers import publish_marts
                publish_marts(s, {name: t.read() for name, t in s.marts.items()})
        return stored_marts_long(s)


def layered_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw to gold over the raw delivery in one session, no gates, every layer written."""
    store = TripStore(spark, work_dir(spark, "batch-run"))
    return LayeredRun(store, "run-1").run(TripTables(spark, data_dir).trip_records())


def marts_long_over(silver_sql: str) -> str:
    """Reference SQL of the three marts in long form over a silver query."""
    return MARTS_LONG_SQL.replace(f"({SILVER_OF_BRONZE_SQL})", f"({silver_sql})")


LAYERED_BATCH_RUN_SQL = marts_long_over(silver_of_raw_sql("trip_records"))


def layered_gated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layers with a gate after each stored layer; the reports of every gate evaluated.

    The run raises at the first failing gate; this job catches that error
    and returns the reports gathered up to it, the failing one included.
    """
    store = TripStore(spark, work_dir(spark, "gated-run"))
    run = LayeredRun(store, "run-1", gated=True)
    try:
        run.run(TripTables(spark, data_dir).trip_records())
    except GatedRunFailed as failure:
        return failure.reports
    return run.report()


def _rerun(spark: SparkSession, data_dir: str, null_safe: bool, label: str) -> DataFrame:
    tables = TripTables(spark, data_dir)
    store = TripStore(spark, work_dir(spark, label), with_optional=True)
    LayeredRun(store, "run-1", null_safe=null_safe).run(tables.trip_records())
    return LayeredRun(store, "run-2", null_safe=null_safe).run(tables.all_deliveries())


def layered_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second daily run over all deliveries on top of the first run's tables (plain keys)."""
    return _rerun(spark, data_dir, False, "rerun")


def layered_rerun_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second run with NULL-safe keys, so further reruns change nothing."""
    return _rerun(spark, data_dir, True, "rerun-null-safe")


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from all deliveries, replacing stored tables."""
    tables = TripTables(spark, data_dir)
    store = TripStore(spark, work_dir(spark, "full-rebuild"), with_optional=True)
    return LayeredRun(store, "rebuild", mode="overwrite").run(tables.all_deliveries())


_ALL_DELIVERIES_SQL = """
(SELECT *, CAST(NULL AS DOUBLE) AS cbd_congestion_fee FROM trip_records
 UNION ALL
 SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(trunc(passenger_count) AS BIGINT),
        trip_distance, CAST(trunc(RatecodeID) AS BIGINT), store_and_fwd_flag, PULocationID, DOLocationID,
        payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        congestion_surcharge, airport_fee, cbd_congestion_fee
 FROM trip_redelivery)
"""

FULL_REBUILD_SQL = marts_long_over(
    silver_of_raw_sql(_ALL_DELIVERIES_SQL).replace("Airport_fee ASC NULLS LAST",
                                                   "Airport_fee ASC NULLS LAST, cbd_congestion_fee ASC NULLS LAST"))


def _month_slices(raw: DataFrame) -> list[tuple]:
    """Distinct pickup (year, month) of a delivery, ascending, NULL last (one row per month)."""
    rows = raw.select(F.year("tpep_pickup_datetime").alias("y"), F.month("tpep_pickup_datetime").alias("m")) \
              .distinct().collect()
    dated = sorted((r.y, r.m) for r in rows if r.y is not None)
    return dated + ([(None, None)] if any(r.y is None for r in rows) else [])


def _slice(raw: DataFrame, year, month) -> DataFrame:
    ts = F.col("tpep_pickup_datetime")
    if year is None:
        return raw.where(ts.isNull())
    start = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + (month // 12)), F.lit(month % 12 + 1), F.lit(1), F.lit(0), F.lit(0),
                               F.lit(0))
    # Range predicates on the raw column reach the Parquet reader as pushed filters.
    return raw.where((ts >= start) & (ts < end))


def backfill_by_month(store: TripStore, raw: DataFrame, run_id: str = "backfill") -> DataFrame:
    """Process pickup months in order, each merging into what earlier months stored.

    A month's bronze batch merges into bronze, its valid rows merge into
    silver, and the marts are rebuilt from all stored silver. Each finished
    month is logged, so a restarted backfill resumes at the first unfinished
    month. Its rows go to one partition, so they are written as they come.
    """
    log = store.run_log(run_id)
    for year, month in _month_slices(raw):
        step = f"slice-{year}-{month}"
        if log.done(step):
            continue
        batch = bronze_batch(_slice(raw, year, month), TRIP_KEY)
        batch = _align(batch, store.trip_schema).checkpoint(eager=True)
        store.bronze.upsert(batch, TRIP_KEY, check_keys=False, stage_path=store.stage_path(f"{run_id}-{step}-bronze"), in_order=True)
        store.silver.upsert(clean(batch), TRIP_KEY, check_keys=False, stage_path=store.stage_path(f"{run_id}-{step}-silver"), in_order=True)
        gold_step(store, mode="overwrite", publish=False)
        log.mark(step)
    return stored_marts_long(store)


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the layers month by month over the raw delivery."""
    store = TripStore(spark, work_dir(spark, "monthly-backfill"))
    return backfill_by_month(store, TripTables(spark, data_dir).trip_records())


class FileIngestLog:
    """Durable record of ingested raw files, in numbered batches.

    A batch's list of files is stored before the batch is merged, and the
    batch is marked once it is: a restart first finishes the batch begun.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _batches(self) -> list[str]:
        return sorted(n for n in list_names(self.spark, self.path)
                      if not n.endswith(".done") and committed(self.spark, f"{self.path}/{n}"))

    def _files(self, batches) -> list[str]:
        paths = [f"{self.path}/{name}" for name in batches]
        return [r.file for r in self.spark.read.schema("file string").parquet(*paths).collect()] if paths else []

    def unfinished(self) -> str | None:
        """The batch that was begun and not recorded, if any."""
        names = set(list_names(self.spark, self.path))
        return next((b for b in self._batches() if f"{b}.done" not in names), None)

    def begin(self, files) -> tuple[str, list[str]] | None:
        """The next batch and its files: the unfinished one, else the files in no batch yet; None without any."""
        batches, open_batch = self._batches(), self.unfinished()
        if open_batch:
            return open_batch, self._files([open_batch])
        new = sorted(set(files) - set(self._files(batches)))
        if not new:
            return None
        name = f"batch-{len(batches) + 1:08d}"
        self.spark.createDataFrame([(f,) for f in new], "file string").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/{name}")
        return name, new

    def record(self, batch: str) -> None:
        touch(self.spark, f"{self.path}/{batch}.done")


def ingest_new_files(store: TripStore, log: FileIngestLog, files) -> list[str]:
    """Merge raw files not yet ingested into bronze, then record them; the files merged.

    A run stopped at any point is finished by the next one, which leaves the
    table as if nothing had stopped, also when more files have arrived since.
    """
    merged = []
    while begun := log.begin(files):
        name, new = begun
        batch = _align(bronze_batch(read_deliveries(store.spark, new), TRIP_KEY), store.trip_schema)
        store.bronze.upsert(batch, TRIP_KEY, null_safe=False, check_keys=False, stage_path=store.stage_path(f"ingest-{name}"))
        log.record(name)
        merged += new
    return merged


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 1 ingests the first delivery; run 2 sees both and ingests only the new one."""
    tables = TripTables(spark, data_dir)
    store = TripStore(spark, work_dir(spark, "file-ingest"), with_optional=True)
    log = FileIngestLog(spark, f"{store.root}/_ingested")
    ingest_new_files(store, log, [tables.path("trip_records")])
    ingest_new_files(store, log, [tables.path("trip_records"), tables.path("trip_redelivery")])
    return store.bronze.read()


def quality_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the bronze contract report of each of two runs to a history table."""
    tables = TripTables(spark, data_dir)
    store = TripStore(spark, work_dir(spark, "report-history"), with_optional=True)
    history = f"{store.root}/quality/bronze_history"
    for run_number, raw in ((1, tables.trip_records()), (2, tables.all_deliveries())):
        bronze_step(store, _align(raw, store.trip_schema.__class__(
            [f for f in store.trip_schema.fields if f.name not in ("year", "month")])), mode="merge")
        report = evaluate(store.bronze.read(), CONTRACTS["bronze_trips"], "bronze_trips")
        (report.select(F.lit(run_number).cast("int").alias("run_number"), "*")
         .write.mode("append").parquet(history))
    return spark.read.parquet(history)


MONTHLY_BACKFILL_SQL = LAYERED_BATCH_RUN_SQL

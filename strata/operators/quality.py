"""Data-quality contracts evaluated as Spark aggregates.

A contract is data: a list of checks ``metric(columns) op threshold``.
Metrics of one dataset are computed together in one aggregate pass (plus one
grouping per distinct duplicate-key set), and only the metric values, one
row per check, return to the driver when a gate decides.

Metric definitions:

* ``row_count``: rows.
* ``missing_count(c)``: NULLs in ``c`` (NaN is a value, not missing).
* ``duplicate_count(c1, ...)``: distinct key tuples without NULL parts that
  occur in more than one row.
* ``min(c)``: smallest non-NULL value, as double.

A check passes when ``value op threshold`` holds; a NULL value fails. An
unknown metric, operator or column is an error, not a failed check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


METRICS = ("row_count", "missing_count", "duplicate_count", "min")
OPERATORS = (">", ">=", "=", "<", "<=")

REPORT_COLUMNS = ("dataset", "metric", "columns", "op", "threshold", "value", "passed")


@dataclass(frozen=True)
class Check:
    metric: str
    columns: tuple[str, ...] = ()
    op: str = "="
    threshold: float = 0.0
    check_id: int | None = None

    @property
    def columns_text(self) -> str:
        return ",".join(self.columns)


# The bronze layer's contract: not empty, key and partition columns present, key unique.
BRONZE_CHECKS = (
    Check("row_count", (), ">", 0),
    Check("missing_count", ("VendorID",), "=", 0),
    Check("missing_count", ("tpep_pickup_datetime",), "=", 0),
    Check("missing_count", ("tpep_dropoff_datetime",), "=", 0),
    Check("missing_count", ("year",), "=", 0),
    Check("missing_count", ("month",), "=", 0),
    Check("duplicate_count", ("tpep_pickup_datetime", "VendorID", "tpep_dropoff_datetime"), "=", 0),
)

# The silver layer's contract: not empty, required columns present, minimums hold.
SILVER_CHECKS = (
    Check("row_count", (), ">", 0),
    Check("missing_count", ("VendorID",), "=", 0),
    Check("missing_count", ("trip_distance",), "=", 0),
    Check("missing_count", ("fare_amount",), "=", 0),
    Check("missing_count", ("passenger_count",), "=", 0),
    Check("min", ("trip_distance",), ">", 0),
    Check("min", ("fare_amount",), ">", 0),
    Check("min", ("passenger_count",), ">=", 1),
)

# The daily revenue mart's contract: not empty, no missing values, no negative day.
REVENUE_BY_DAY_CHECKS = (
    Check("row_count", (), ">", 0),
    Check("missing_count", ("date",), "=", 0),
    Check("missing_count", ("total_revenue",), "=", 0),
    Check("min", ("total_revenue",), ">=", 0),
)

CONTRACTS = {
    "bronze_trips": BRONZE_CHECKS,
    "silver_trips": SILVER_CHECKS,
    "revenue_by_day": REVENUE_BY_DAY_CHECKS,
}


class QualityGateError(ValueError):
    """Raised by a gate when a dataset fails one or more checks."""

    def __init__(self, dataset: str, failed: list[dict], report: DataFrame | None = None):
        self.dataset = dataset
        self.failed = failed
        self.report = report
        lines = [f"  {f['metric']}({f['columns']}) {f['op']} {f['threshold']}: value {f['value']}" for f in failed]
        super().__init__(f"quality checks failed for {dataset}:\n" + "\n".join(lines))


def _validate(df: DataFrame, checks) -> None:
    cols = set(df.columns)
    for c in checks:
        if c.metric not in METRICS:
            raise ValueError(f"unknown metric {c.metric!r}")
        if c.op not in OPERATORS:
            raise ValueError(f"unknown operator {c.op!r}")
        if c.metric == "row_count" and c.columns:
            raise ValueError("row_count takes no columns")
        if c.metric in ("missing_count", "min") and len(c.columns) != 1:
            raise ValueError(f"{c.metric} takes one column, got {c.columns}")
        if c.metric == "duplicate_count" and not c.columns:
            raise ValueError("duplicate_count needs key columns")
        for name in c.columns:
            if name not in cols:
                raise ValueError(f"unknown column {name!r} in check {c}")


def _compare(value: Column, op: str, threshold: float) -> Column:
    t = F.lit(float(threshold))
    cmp = {">": value > t, ">=": value >= t, "=": value == t, "<": value < t, "<=": value <= t}[op]
    return F.coalesce(cmp, F.lit(False))


def _row_metric(c: Check) -> Column:
    if c.metric == "row_count":
        return F.count(F.lit(1))
    if c.metric == "missing_count":
        return F.count_if(F.col(c.columns[0]).isNull())
    return F.min(c.columns[0])


def metric_values(df: DataFrame, checks) -> DataFrame:
    """One row holding every check's metric value as ``m0, m1, ...`` (double).

    Row metrics come from one ``agg``. Each distinct duplicate-key set adds a
    grouping on that key (partially aggregated before its shuffle, so a hot
    key is merged map-side); when there is exactly one key set, the row
    metrics ride along on that grouping and the dataset is scanned once.
    """
    checks = list(checks)
    _validate(df, checks)
    key_sets = []
    for c in checks:
        if c.metric == "duplicate_count" and tuple(sorted(c.columns)) not in key_sets:
            key_sets.append(tuple(sorted(c.columns)))
    row_checks = [(i, c) for i, c in enumerate(checks) if c.metric != "duplicate_count"]

    if not key_sets:
        return df.agg(*[_row_metric(c).cast("double").alias(f"m{i}") for i, c in row_checks]) if row_checks \
            else df.agg(F.count(F.lit(1)).alias("__rows")).select()

    results = []
    for n, keys in enumerate(key_sets):
        partial = []
        if n == 0:
            for i, c in row_checks:
                if c.metric == "row_count":
                    partial.append(F.count(F.lit(1)).alias(f"p{i}"))
                elif c.metric == "missing_count":
                    partial.append(F.count_if(F.col(c.columns[0]).isNull()).alias(f"p{i}"))
                else:
                    partial.append(F.min(c.columns[0]).alias(f"p{i}"))
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), *partial)
        complete = F.lit(True)
        for k in keys:
            complete = complete & F.col(k).isNotNull()
        finals = [F.count_if(complete & (F.col("__n") > 1)).cast("double").alias(f"d{n}")]
        if n == 0:
            for i, c in row_checks:
                if c.metric == "min":
                    finals.append(F.min(f"p{i}").cast("double").alias(f"m{i}"))
                else:
                    finals.append(F.coalesce(F.sum(f"p{i}"), F.lit(0)).cast("double").alias(f"m{i}"))
        results.append(grouped.agg(*finals))
    # Each aggregate has exactly one row and its own columns; stack them and
    # take each column's single value.
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    if len(results) > 1:
        out = out.agg(*[F.max(c).alias(c) for c in out.columns])
    selected = []
    for i, c in enumerate(checks):
        if c.metric == "duplicate_count":
            selected.append(F.col(f"d{key_sets.index(tuple(sorted(c.columns)))}").alias(f"m{i}"))
        else:
            selected.append(F.col(f"m{i}"))
    return out.select(*selected)


def evaluate(df: DataFrame, checks, dataset: str) -> DataFrame:
    """Report with one row per check: dataset, metric, columns, op, threshold, value, passed.

    Checks carrying a ``check_id`` add that as the first column.
    """
    checks = list(checks)
    values = metric_values(df, checks)
    with_ids = any(c.check_id is not None for c in checks)
    rows = []
    for i, c in enumerate(checks):
        v = F.col(f"m{i}")
        fields = [F.lit(c.check_id).cast("bigint").alias("check_id")] if with_ids else []
        fields += [
            F.lit(dataset).alias("dataset"), F.lit(c.metric).alias("metric"), F.lit(c.columns_text).alias("columns"),
            F.lit(c.op).alias("op"), F.lit(float(c.threshold)).alias("threshold"), v.alias("value"),
            _compare(v, c.op, c.threshold).alias("passed"),
        ]
        rows.append(F.struct(*fields))
    return values.select(F.inline(F.array(*rows)))


def failed_checks(report: DataFrame) -> list[dict]:
    """The failing rows of a report (one row per check, so bounded)."""
    return [r.asDict() for r in report.where(~F.col("passed")).collect()]


def gate(report: DataFrame, dataset: str | None = None) -> DataFrame:
    """Raise ``QualityGateError`` naming the failed checks; otherwise return the report."""
    failed = failed_checks(report)
    if failed:
        raise QualityGateError(dataset or failed[0]["dataset"], failed, report)
    return report


def verify_quality(df: DataFrame, dataset: str, checks=None) -> DataFrame:
    """Evaluate a dataset's contract and fail on any failing check.

    The dataset itself is not changed: no rows are removed.
    """
    report = evaluate(df, checks if checks is not None else CONTRACTS[dataset], dataset).cache()
    return gate(report, dataset)


def checks_from_rows(rows) -> dict[str, list[Check]]:
    """Group check-table rows by dataset, keeping their ids."""
    out: dict[str, list[Check]] = {}
    for r in rows:
        d = r["dataset"]
        out.setdefault(d, []).append(Check(r["metric"], tuple(r["columns"] or ()), r["op"], float(r["threshold"]),
                                           int(r["check_id"])))
    return out

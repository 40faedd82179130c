"""The silver cleaning rules as column predicates.

A trip reaches silver when every rule holds. Each rule is a plain Spark
predicate, so the same definitions drive the silver filter, the quarantine
reasons and the per-rule reject counts, and Parquet receives the literal
comparisons as pushed-down filters.

Defaults state the reporting period the layers keep: January to March 2024.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schema import DROPOFF, PICKUP

# Columns that must be present (non-NULL, and not NaN when floating point).
REQUIRED_COLUMNS = (PICKUP, DROPOFF, "trip_distance", "fare_amount", "passenger_count")


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the silver rules; defaults are the trip layers' rules."""

    required: tuple[str, ...] = REQUIRED_COLUMNS
    positive: tuple[str, ...] = ("trip_distance", "fare_amount")
    at_least: tuple[tuple[str, int], ...] = (("passenger_count", 1),)
    start: str = PICKUP
    end: str = DROPOFF
    years: tuple[int, ...] = (2024,)
    months: tuple[int, ...] = field(default=(1, 2, 3))


DEFAULT_RULES = CleaningRules()


def _is_floating(schema: T.StructType, name: str) -> bool:
    return isinstance(schema[name].dataType, (T.DoubleType, T.FloatType))


def present(schema: T.StructType, name: str) -> Column:
    """True when the column holds a value: not NULL, and not NaN for doubles."""
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) if _is_floating(schema, name) else c.isNotNull()


def all_present(schema: T.StructType, names) -> Column:
    cond = F.lit(True)
    for name in names:
        cond = cond & present(schema, name)
    return cond


def rule_predicates(schema: T.StructType, rules: CleaningRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """Named predicates, one per rule, in the order the rules are reported.

    A predicate may evaluate to NULL (a NULL operand); callers decide whether
    that counts as a failure. ``NaN > 0`` is true in Spark, which is why
    ``required`` excludes NaN explicitly.
    """
    preds = [("required", all_present(schema, rules.required))]
    names = {"trip_distance": "distance", "fare_amount": "fare", "passenger_count": "passengers"}
    for name in rules.positive:
        preds.append((names.get(name, name), F.col(name) > 0))
    for name, bound in rules.at_least:
        preds.append((names.get(name, name), F.col(name) >= bound))
    preds.append(("time_order", F.col(rules.end) > F.col(rules.start)))
    preds.append(("year", F.col("year").isin(list(rules.years))))
    preds.append(("month", F.col("month").isin(list(rules.months))))
    return preds


def passes_all(schema: T.StructType, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """One predicate that is TRUE exactly for rows passing every rule.

    It may be NULL for a failing row, which a filter treats as false; the
    plain conjunction lets Spark push each comparison to the Parquet reader
    and turn ``year``/``month`` tests into partition filters. Wrap it in
    ``coalesce(..., false)`` where a boolean value is needed.
    """
    cond = None
    for _, pred in rule_predicates(schema, rules):
        cond = pred if cond is None else cond & pred
    return cond


def quarantine_reasons(schema: T.StructType, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Array of the reasons a row breaks the rules, in reporting order.

    A comparison with a NULL or NaN operand adds no reason of its own (the
    missing value is already reported); a row outside the period, NULL
    partition values included, is reported as such.
    """
    def strict(name: str, cond: Column) -> Column:
        guarded = cond & present(schema, name) if name in schema.fieldNames() else cond
        return F.coalesce(guarded, F.lit(False))

    reasons = [F.when(~all_present(schema, rules.required), F.lit("missing_required"))]
    labels = {"trip_distance": "distance_not_positive", "fare_amount": "fare_not_positive"}
    for name in rules.positive:
        reasons.append(F.when(strict(name, F.col(name) <= 0), F.lit(labels.get(name, f"{name}_not_positive"))))
    for name, bound in rules.at_least:
        label = "passengers_below_one" if name == "passenger_count" else f"{name}_below_{bound}"
        reasons.append(F.when(strict(name, F.col(name) < bound), F.lit(label)))
    reasons.append(F.when(F.coalesce(F.col(rules.end) <= F.col(rules.start), F.lit(False)),
                          F.lit("dropoff_not_after_pickup")))
    in_period = F.coalesce(F.col("year").isin(list(rules.years)) & F.col("month").isin(list(rules.months)),
                           F.lit(False))
    reasons.append(F.when(~in_period, F.lit("outside_period")))
    return F.array_compact(F.array(*reasons))


def keep_valid(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows passing every silver rule, unchanged."""
    return df.where(passes_all(df.schema, rules))

"""Silver cleaning: the valid trips, the rejected ones and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import DEFAULT_RULES, CleaningRules, keep_valid, quarantine_reasons, rule_predicates

__all__ = ["clean", "quarantine", "split_quarantine", "rejects_by_rule"]


def clean(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows passing every silver rule; repeats stay, no column changes."""
    return keep_valid(df, rules)


def with_reasons(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return df.withColumn("reasons", quarantine_reasons(df.schema, rules))


def split_quarantine(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """(silver, quarantine): quarantine rows carry the array of broken rules.

    Both come from one reason column, so every input row lands in exactly one
    of the two outputs.
    """
    tagged = with_reasons(df, rules)
    silver = tagged.where(F.size("reasons") == 0).drop("reasons")
    rejected = tagged.where(F.size("reasons") > 0)
    return silver, rejected


def quarantine(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return split_quarantine(df, rules)[1]


def rejects_by_rule(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """How many rows each rule rejects on its own (a NULL counts as rejected).

    One aggregate pass computes every count; the single result row is then
    unpivoted into one row per rule.
    """
    preds = rule_predicates(df.schema, rules)
    counts = df.agg(*[F.count_if(~F.coalesce(p, F.lit(False))).alias(name) for name, p in preds])
    return counts.unpivot([], [name for name, _ in preds], "rule", "rejected_rows")

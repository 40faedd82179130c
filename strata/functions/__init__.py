"""Column expressions: calendar parts, cleaning rules and sort orders."""

from strata.functions.dates import date_of, date_parts, hour_of, minutes_between, month_of, year_of
from strata.functions.ordering import survivor_order
from strata.functions.rules import (
    DEFAULT_RULES,
    CleaningRules,
    keep_valid,
    passes_all,
    quarantine_reasons,
    rule_predicates,
)

__all__ = [
    "CleaningRules",
    "DEFAULT_RULES",
    "date_of",
    "date_parts",
    "hour_of",
    "keep_valid",
    "minutes_between",
    "month_of",
    "passes_all",
    "quarantine_reasons",
    "rule_predicates",
    "survivor_order",
    "year_of",
]

"""Calendar parts of a trip timestamp.

Trip timestamps are wall-clock values (``timestamp_ntz``), so these parts do
not depend on the session time zone. All are built-in expressions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(ts) -> Column:
    """Calendar year, ``int``; NULL for a NULL timestamp."""
    return F.year(_col(ts))


def month_of(ts) -> Column:
    """Month 1-12, ``int``."""
    return F.month(_col(ts))


def hour_of(ts) -> Column:
    """Hour of day 0-23, ``int``."""
    return F.hour(_col(ts))


def date_of(ts) -> Column:
    """Calendar date with the time of day dropped."""
    return F.to_date(_col(ts))


def wall_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock time, read as if it were UTC.

    Built from the calendar date and the time of day, so no session time zone
    (and no daylight-saving gap) enters the arithmetic.
    """
    c = _col(ts)
    return (F.unix_date(F.to_date(c)).cast("double") * 86400.0 + F.hour(c) * 3600.0 + F.minute(c) * 60.0
            + F.date_part(F.lit("SECOND"), c).cast("double"))


def wall_event_time(ts) -> Column:
    """A ``timestamp`` instant for a wall-clock time, for watermarks and windows.

    One-day windows over it start at wall-clock midnight.
    """
    return F.timestamp_seconds(wall_seconds(ts))


def minutes_between(start, end) -> Column:
    """Duration in minutes (seconds / 60) from ``start`` to ``end`` on the wall clock."""
    return (wall_seconds(end) - wall_seconds(start)) / 60.0


def date_parts(ts) -> dict[str, Column]:
    """The four derived parts, keyed by their output column names."""
    return {"year": year_of(ts), "month": month_of(ts), "hour": hour_of(ts), "pickup_date": date_of(ts)}

"""Time-zone conversions between database wall clock and stored UTC.

Incoming times and load bounds are naive wall-clock values in the database zone ``db_tz``, or zoned
ones, which keep their instant. They are stored as naive UTC. ``convert_timezone`` on ``TIMESTAMP_NTZ`` values never consults
the session time zone, so results are the same whatever zone the session runs in. A wall time in
a skipped daylight-saving hour moves forward by the gap; one in a repeated hour takes the earlier
instant.

All conversions are column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DB_TZ = "Asia/Shanghai"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_utc(c: Column | str, db_tz: str) -> Column:
    """Wall clock in ``db_tz`` to naive UTC. Nulls stay null."""
    c = _as_column(c).cast("timestamp_ntz")
    if db_tz == "UTC":
        return c
    return F.convert_timezone(F.lit(db_tz), F.lit("UTC"), c)


def instant_to_utc(c: Column | str) -> Column:
    """A ``TIMESTAMP`` (an instant) to naive UTC, whatever zone the session runs in."""
    seconds = (F.unix_micros(_as_column(c)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def given_to_utc(rows: DataFrame, column: str, db_tz: str) -> Column:
    """A time column of ``rows`` to naive UTC: zoned times (``TIMESTAMP``) keep their instant, naive ones are
    wall clock in ``db_tz``."""
    zoned = isinstance(rows.schema[column].dataType, T.TimestampType)
    return instant_to_utc(column) if zoned else to_utc(column, db_tz)


def from_utc(c: Column | str, db_tz: str) -> Column:
    """Naive UTC to wall clock in ``db_tz``. Nulls stay null."""
    c = _as_column(c).cast("timestamp_ntz")
    if db_tz == "UTC":
        return c
    return F.convert_timezone(F.lit("UTC"), F.lit(db_tz), c)


def partition_of(c: Column | str, unit: str) -> Column:
    """Storage partition of a UTC time: first day of its month, or its date."""
    day = _as_column(c).cast("date")
    if unit == "month":
        return F.trunc(day, "month")
    if unit == "day":
        return day
    raise ValueError(f"unknown partition unit {unit!r}")


def start_of(unit: str, c: Column | str) -> Column:
    """Start of the ``minute``, ``hour``, ``day`` or ``week`` (from Monday) that holds a naive time, still naive.

    ``date_trunc`` would pass through the session zone, and move times in a skipped hour of it.
    """
    c = _as_column(c)
    day = c.cast("date")
    if unit in ("minute", "hour"):
        minutes = F.minute(c) if unit == "minute" else F.lit(0)
        return day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(c), mins=minutes)
    if unit in ("day", "week"):
        return (day if unit == "day" else F.trunc(day, "week")).cast("timestamp_ntz")
    raise ValueError(f"unknown unit {unit!r}")


def whole_seconds(c: Column | str) -> Column:
    """Seconds from 1970-01-01 to a naive time, without its fraction; free of the session zone."""
    c = _as_column(c)
    of_day = F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return F.unix_date(c.cast("date")).cast("long") * 86_400 + of_day


def utc_literal(value, db_tz: str) -> Column:
    """A range bound given as wall clock in ``db_tz``, as a UTC ``TIMESTAMP_NTZ`` literal.

    Accepts a naive ``datetime``, an aware one, which keeps its instant, or a naive ISO string. The value goes in as a string so that the
    session time zone cannot shift it; the conversion then folds to a constant and the
    comparison reaches the Parquet scan.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        value, db_tz = value.astimezone(timezone.utc).replace(tzinfo=None), "UTC"
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return to_utc(F.lit(text).cast("timestamp_ntz"), db_tz)

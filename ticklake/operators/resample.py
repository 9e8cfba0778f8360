"""Bars built from ticks: minutes first, and every longer period from shorter ones.

Ticks carry running totals of volume and turnover. A tick adds what its totals rose by since the tick
before it, in whatever period that lies, so the first tick of a day is measured against the last one of an
earlier day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.flags import live
from ticklake.functions.times import from_utc, start_of, to_utc
from ticklake.operators.neighbours import with_previous
from ticklake.tables import BAR, TICK


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def _combined(parts: DataFrame, period: str) -> DataFrame:
    """Shorter periods combined by series and the column ``period``."""
    return parts.groupBy(*TICK.series, F.col(period).alias("period")).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
    )


def bars_from_ticks(ticks: DataFrame, db_tz: str) -> DataFrame:
    """Minute, hourly, daily and weekly bars of all live ``ticks`` with a finite last price above zero.

    Minutes and hours are those of UTC; days and weeks, from Monday, those of ``db_tz``. ``datetime`` is the
    start of the period in UTC. Open interest is that of the last tick, null included. Only positive,
    finite rises of the running totals count, so a total that starts anew or is missing adds nothing.
    """
    counted = ticks.where(live() & _finite(F.col("last_price")) & (F.col("last_price") > 0)).select(
        *TICK.series, "datetime", "last_price", "open_interest", "volume", "turnover"
    )
    counted = with_previous(counted, TICK.series, "datetime", ["volume", "turnover"])

    def rise(total: str) -> Column:
        by = F.col(total) - F.col(f"previous.{total}")
        return F.when(_finite(by) & (by > 0), by).otherwise(0.0).alias(total)

    end = F.struct("datetime", "last_price", "open_interest")
    moves = counted.select(
        *TICK.series,
        start_of("minute", F.col("datetime")).alias("minute"),
        end.alias("first"),
        end.alias("last"),
        F.col("last_price").alias("high"),
        F.col("last_price").alias("low"),
        rise("volume"),
        rise("turnover"),
    )
    minutes = _combined(moves, "minute")
    hours = _combined(minutes.withColumn("hour", start_of("hour", F.col("period"))), "hour")
    # A zone's days start on a whole minute of UTC, not always on a whole hour.
    days = _combined(minutes.withColumn("day", start_of("day", from_utc("period", db_tz))), "day")
    weeks = _combined(days.withColumn("week", start_of("week", F.col("period"))), "week")

    def bars(periods: DataFrame, interval: str, start: Column) -> DataFrame:
        columns = {
            "interval": F.lit(interval),
            "datetime": start,
            "open_interest": F.col("last.open_interest"),
            "open_price": F.col("first.last_price"),
            "high_price": F.col("high"),
            "low_price": F.col("low"),
            "close_price": F.col("last.last_price"),
            "deleted": F.lit(False),
        }
        return periods.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in BAR.columns])

    local = to_utc("period", db_tz)
    out = bars(minutes, "1m", F.col("period")).unionByName(bars(hours, "1h", F.col("period")))
    return out.unionByName(bars(days, "d", local)).unionByName(bars(weeks, "w", local))

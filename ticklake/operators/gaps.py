"""Holes in stored bar history, measured against a calendar of due times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.functions.flags import live
from ticklake.functions.times import to_utc
from ticklake.operators.neighbours import as_of_join, with_previous
from ticklake.tables import BAR


def interval_gaps(bars: DataFrame, calendar: DataFrame, db_tz: str) -> DataFrame:
    """Consecutive live ``bars`` of a series with due times between them, and how many.

    ``calendar`` lists when a bar of an ``exchange`` and ``interval`` is due, as wall clock in ``db_tz``. Each due
    time gets its rank there, and each bar the number of due times before it and up to it. What is missing
    between two bars is then a difference, however far apart they are. Bars at times that the calendar
    lacks count as bars; without a calendar for their exchange and interval nothing is due.
    """
    feed = ["exchange", "interval"]
    due = calendar.select(*feed, to_utc("datetime", db_tz).alias("datetime")).where("datetime IS NOT NULL").distinct()
    # The calendar covers a fixed span of time, whatever the number of instruments.
    due = due.withColumn("rank", F.row_number().over(Window.partitionBy(*feed).orderBy("datetime")))
    placed = as_of_join(bars.where(live()).select(*BAR.key), due, feed, "datetime", "due")
    up_to = F.coalesce("due.rank", F.lit(0))
    before = up_to - F.when(F.col("due.datetime") == F.col("datetime"), 1).otherwise(0)
    placed = placed.select(*BAR.key, up_to.alias("up_to"), before.alias("before"))
    pairs = with_previous(placed, BAR.series, "datetime", ["datetime", "up_to"])
    missing = (F.col("before") - F.col("previous.up_to")).cast("long")
    return pairs.where(missing > 0).select(
        *BAR.series, F.col("previous.datetime").alias("gap_start"), F.col("datetime").alias("gap_end"), missing.alias("missing_bars")
    )

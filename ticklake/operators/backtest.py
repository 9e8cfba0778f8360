"""A channel-breakout rule run over every bar series, with several window lengths at once.

A series is cut into chunks of bars, each with the bars before it that its first windows need. Signals
depend on those bars alone. The position held when a chunk starts is the last signal of earlier
chunks; profit, its peak and its largest fall are computed per chunk and then combined over the
chunks of a series. So no series is one task, and chunks are few.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.functions.flags import live
from ticklake.functions.times import partition_of
from ticklake.operators.ordering import with_position
from ticklake.tables import BAR
from ticklake.workspace import materialize

CHUNK_BARS = 10_000

PRICES = ("high_price", "low_price", "close_price")


def _finite(column: str) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def breakout_signals(bars: DataFrame, windows: Sequence[int], chunk_bars: int = CHUNK_BARS) -> DataFrame:
    """Per counted bar: its ``position`` in the series, its ``chunk``, the ``change`` of the close since the bar
    before, and ``signal_<w>`` for each window: 1 above the earlier highs, -1 below the earlier lows, or null."""
    counted = bars.where(reduce(lambda a, b: a & b, map(_finite, PRICES), live())).select(*BAR.key, *PRICES)
    ranked = with_position(counted, BAR.series, ["datetime"], partition_of("datetime", BAR.unit))
    own = F.floor((F.col("position") - 1) / chunk_bars)
    # The last bars of a chunk also go before the next one.
    last = F.floor((F.col("position") - 1 + max(windows)) / chunk_bars)
    spread = ranked.withColumn("own", own).withColumn("chunk", F.explode(F.sequence(own, last)))
    order = Window.partitionBy(*BAR.series, "chunk").orderBy("position")

    def signal(width: int) -> Column:
        earlier = order.rowsBetween(-width, -1)
        above = F.col("close_price") > F.max("high_price").over(earlier)
        below = F.col("close_price") < F.min("low_price").over(earlier)
        return F.when(F.col("position") > width, F.when(above, 1).when(below, -1)).alias(f"signal_{width}")

    change = F.col("close_price") - F.lag("close_price").over(order)
    rows = spread.select(*BAR.series, "own", "chunk", "position", change.alias("change"), *map(signal, windows))
    return rows.where("own = chunk").drop("own")


def _held(signals: DataFrame, width: int) -> DataFrame:
    """Per bar: the position held after it and the one held before it, for one window."""
    signal = f"signal_{width}"
    chunks = signals.groupBy(*BAR.series, "chunk").agg(
        F.max_by(signal, F.when(F.col(signal).isNotNull(), F.col("position"))).alias("end")
    )
    earlier = Window.partitionBy(*BAR.series).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select(*BAR.series, "chunk", F.coalesce(F.last("end", ignorenulls=True).over(earlier), F.lit(0)).alias("start"))
    order = Window.partitionBy(*BAR.series, "chunk").orderBy("position")
    so_far = F.last(signal, ignorenulls=True)
    local = signals.select(
        *BAR.series,
        "chunk",
        "position",
        "change",
        so_far.over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
        so_far.over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    joined = local.join(starts, [*BAR.series, "chunk"])
    return joined.withColumn("after", F.coalesce("after", "start")).withColumn("before", F.coalesce("before", "start"))


def _result(signals: DataFrame, width: int) -> DataFrame:
    """One row per series for one window."""
    order = Window.partitionBy(*BAR.series, "chunk").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earned = F.coalesce(F.col("before") * F.col("change"), F.lit(0.0))
    rows = _held(signals, width).withColumn("profit", F.sum(earned).over(order))
    # Profit so far, and its highest value so far, both counted from the start of the chunk.
    rows = rows.withColumn("peak", F.greatest(F.max("profit").over(order), F.lit(0.0)))
    chunks = rows.groupBy(*BAR.series, "chunk").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("after") != F.col("before")).alias("trades"),
        F.max_by("after", "position").alias("end"),
        F.max_by("profit", "position").alias("profit"),
        F.max("peak").alias("peak"),
        F.min("profit").alias("low"),
        F.max(F.col("peak") - F.col("profit")).alias("fall"),
    )
    earlier = Window.partitionBy(*BAR.series).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("base", F.coalesce(F.sum("profit").over(earlier), F.lit(0.0)))
    highest = F.greatest(F.coalesce(F.max(F.col("base") + F.col("peak")).over(earlier), F.lit(0.0)), F.lit(0.0))
    fall = F.greatest("fall", highest - (F.col("base") + F.col("low")))
    chunks = chunks.withColumn("fall", fall)
    return chunks.groupBy(*BAR.series).agg(
        F.sum("bars").alias("bar_count"),
        F.sum("trades").alias("trades"),
        F.max_by("end", "chunk").cast("int").alias("final_position"),
        # Adding zero turns a negative zero into a plain one.
        (F.round(F.sum("profit"), 6) + 0.0).alias("profit"),
        (F.round(F.max("fall"), 6) + 0.0).alias("max_drawdown"),
    ).select(*BAR.series, F.lit(width).alias("window_bars"), "bar_count", "trades", "final_position", "profit", "max_drawdown")


def breakout_results(bars: DataFrame, windows: Sequence[int] = (10, 20, 55), chunk_bars: int = CHUNK_BARS) -> DataFrame:
    """Profit and risk of the breakout rule per series and window length.

    Only live ``bars`` with finite high, low and close prices count. The position starts at 0. With at least
    ``window_bars`` earlier bars, a close above their highest high makes it 1, one below their lowest low -1;
    otherwise it stays. It then earns the position times the change of the close to the next bar.
    ``trades`` counts changes of position; ``max_drawdown`` is the largest fall of profit below its
    highest earlier value, the starting 0 included.
    """
    signals = materialize(breakout_signals(bars, windows, chunk_bars), "breakout-signals")
    return reduce(DataFrame.unionByName, [_result(signals, width) for width in windows])

"""Audits of stored measures, which saves accept unchecked.

Each audit counts, per series, the live rows that break a market rule. Comparisons follow
Spark's rules for doubles: a null never matches, and NaN compares above every number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.flags import live
from ticklake.tables import BAR, TICK


def bar_quality(store: DataFrame) -> DataFrame:
    """Per bar series: live bars, and those with the high below the low, the close outside the
    high-low range, a price at or below zero, or a NaN volume or turnover."""
    high, low, close = F.col("high_price"), F.col("low_price"), F.col("close_price")
    prices = ("open_price", "high_price", "low_price", "close_price")
    non_positive = F.col(prices[0]) <= 0
    for c in prices[1:]:
        non_positive = non_positive | (F.col(c) <= 0)
    return store.where(live()).groupBy(*BAR.series).agg(
        F.count(F.lit(1)).alias("live_count"),
        F.count_if(high < low).alias("high_below_low"),
        F.count_if((high >= low) & ((close > high) | (close < low))).alias("close_outside_range"),
        F.count_if(non_positive).alias("non_positive_price"),
        F.count_if(F.isnan("volume") | F.isnan("turnover")).alias("nan_activity"),
    )


def tick_book(store: DataFrame) -> DataFrame:
    """Per tick instrument: live ticks, and those with a crossed or locked top of book, a last
    price outside positive limit prices, or an empty top level on either side."""
    bid, ask = F.col("bid_price_1"), F.col("ask_price_1")
    last, up, down = F.col("last_price"), F.col("limit_up"), F.col("limit_down")
    return store.where(live()).groupBy(*TICK.series).agg(
        F.count(F.lit(1)).alias("live_count"),
        F.count_if((bid > 0) & (ask > 0) & (bid >= ask)).alias("crossed_book"),
        F.count_if((last > 0) & (up > 0) & (down > 0) & ((last > up) | (last < down))).alias("outside_limits"),
        F.count_if((F.col("bid_volume_1") == 0) | (F.col("ask_volume_1") == 0)).alias("empty_top_level"),
    )

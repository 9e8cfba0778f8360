"""A monthly portfolio of the strongest instruments against the weakest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.functions.flags import live
from ticklake.functions.times import from_utc
from ticklake.operators.ordering import with_position
from ticklake.tables import TICK

INSTRUMENT = TICK.series


def momentum_results(bars: DataFrame, db_tz: str, look_back: int = 12, groups: int = 5) -> DataFrame:
    """Per month: instruments ranked by their rise over ``look_back`` months, the mean return until the next
    month of the first and of the last of ``groups`` equal groups, and the profit of buying the one and
    selling the other short.

    An instrument's price in a month is the close of its last live daily bar there, by the clock of
    ``db_tz``; bars without a close above zero do not count. Without a price in the next month it returns 0.
    """
    close = F.col("close_price")
    counted = bars.where(live() & (F.col("interval") == "d") & (close > 0) & (close < float("inf")))
    local = from_utc("datetime", db_tz)
    month = (F.year(local) * 12 + F.month(local) - 1).alias("number")
    closes = counted.groupBy(*INSTRUMENT, month).agg(F.max_by("close_price", "datetime").alias("close"))

    def months_away(n: int):
        window = Window.partitionBy(*INSTRUMENT).orderBy("number").rangeBetween(n, n)
        return F.max("close").over(window)

    moves = closes.select(
        *INSTRUMENT,
        "number",
        (F.col("close") / months_away(-look_back)).alias("rise"),
        F.coalesce(months_away(1) / F.col("close") - 1, F.lit(0.0)).alias("next_return"),
    ).where("rise IS NOT NULL")
    moves = moves.withColumn("fall", -F.col("rise"))
    # Ranked in steps of about one percent, so that no task sorts the whole market.
    ranked = with_position(moves, ["number"], ["fall", *INSTRUMENT], F.floor(-100 * F.log("rise")))
    sizes = moves.groupBy("number").agg(F.count(F.lit(1)).alias("ranked_count"))
    ranked = ranked.join(sizes.withColumn("held_count", F.floor(F.col("ranked_count") / groups)), "number")
    bought = F.col("position") <= F.col("held_count")
    sold = F.col("position") > F.col("ranked_count") - F.col("held_count")
    monthly = ranked.groupBy("number", "ranked_count", "held_count").agg(
        F.coalesce(F.avg(F.when(bought, F.col("next_return"))), F.lit(0.0)).alias("long_return"),
        F.coalesce(F.avg(F.when(sold, F.col("next_return"))), F.lit(0.0)).alias("short_return"),
    )
    profit = F.col("long_return") - F.col("short_return")
    # One row per month.
    so_far = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1)).alias("month"),
        "ranked_count",
        "held_count",
        "long_return",
        "short_return",
        profit.alias("profit"),
        F.sum(profit).over(so_far).alias("total_profit"),
    )

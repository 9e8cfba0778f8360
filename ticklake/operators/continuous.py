"""One price history out of successive futures contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.functions.flags import live
from ticklake.operators.neighbours import as_of_join

PRICES = ("open_price", "high_price", "low_price", "close_price")

# Letters for the product and four digits for the month in which the contract ends.
CONTRACT = r"\A[A-Za-z]+[0-9]{4}\z"


def continuous_bars(bars: DataFrame) -> DataFrame:
    """Per exchange and day, the daily bar of the contract with the largest open interest, with prices
    scaled so that the history has no jump where the leading contract changes.

    The contracts of an exchange count as one product. Where the leader changes, its close over the latest
    close of the old leader is the ratio of the two price levels; ``adjustment`` is the product of the ratios
    of all later changes. Bars that are deleted, lack a price above zero or a finite open interest do not
    count; of contracts with equal open interest the first by symbol leads.
    """
    finite = F.abs("open_interest") < float("inf")
    for price in PRICES:
        finite = finite & (F.col(price) > 0) & (F.col(price) < float("inf"))
    counted = bars.where(live() & (F.col("interval") == "d") & F.col("symbol").rlike(CONTRACT) & finite)
    first = F.struct(-F.col("open_interest"), "symbol")
    bar = F.struct("symbol", *PRICES, "volume", "open_interest")
    leaders = counted.groupBy("exchange", "datetime").agg(F.min_by(bar, first).alias("bar")).select("exchange", "datetime", "bar.*")
    # One row per exchange and day from here on, so a window over an exchange spans the calendar only.
    in_time = Window.partitionBy("exchange").orderBy("datetime")
    leaders = leaders.withColumn("old", F.lag("symbol").over(in_time))
    changes = leaders.where("old <> symbol").select("exchange", F.col("old").alias("symbol"), "datetime", "close_price")
    closes = counted.select("exchange", "symbol", "datetime", F.col("close_price").alias("close"))
    ratios = as_of_join(changes, closes, ["exchange", "symbol"], "datetime", "before").select(
        "exchange", "datetime", (F.col("close_price") / F.col("before.close")).alias("ratio")
    )
    later = Window.partitionBy("exchange").orderBy(F.desc("datetime")).rowsBetween(Window.unboundedPreceding, -1)
    adjusted = leaders.join(ratios, ["exchange", "datetime"], "left").withColumn(
        "adjustment", F.coalesce(F.product("ratio").over(later), F.lit(1.0))
    )
    prices = [(F.col(price) * F.col("adjustment")).alias(price) for price in PRICES]
    return adjusted.select("exchange", "datetime", "symbol", *prices, "volume", "open_interest", "adjustment")

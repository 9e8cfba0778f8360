"""What orders cost against the five-level books of ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.flags import live
from ticklake.tables import TICK

LEVELS = range(1, 6)


def _positive(name: str) -> Column:
    """True for a finite number above zero; NaN ranks above infinity."""
    return F.coalesce((F.col(name) > 0) & (F.col(name) < float("inf")), F.lit(False))


def _with_usable_levels(ticks: DataFrame) -> DataFrame:
    """Per book and level: ``price``, ``volume`` and the volume ``before`` it, with 0 for unusable levels."""
    levels = [(book, level) for book in ("bid", "ask") for level in LEVELS]
    usable = []
    for book, level in levels:
        price, volume = f"{book}_price_{level}", f"{book}_volume_{level}"
        both = _positive(price) & _positive(volume)
        usable += [F.when(both, F.col(c)).otherwise(0.0).alias(c) for c in (price, volume)]
    before = [sum((F.col(f"{book}_volume_{i}") for i in range(1, level)), F.lit(0.0)) for book, level in levels]
    named = [column.alias(f"{book}_before_{level}") for column, (book, level) in zip(before, levels)]
    return ticks.select(*TICK.series, "mid", *usable).select("*", *named)


def _slippage(side: str, size: int) -> Column:
    """Average price of an order against the mid price, null where the book does not fill it."""
    book = "ask" if side == "buy" else "bid"
    cost = F.lit(0.0)
    for level in LEVELS:
        left = F.greatest(size - F.col(f"{book}_before_{level}"), F.lit(0.0))
        cost = cost + F.least(F.col(f"{book}_volume_{level}"), left) * F.col(f"{book}_price_{level}")
    loss = cost / size - F.col("mid")
    last = LEVELS[-1]
    filled = F.col(f"{book}_before_{last}") + F.col(f"{book}_volume_{last}") >= size
    return F.when(filled, loss if side == "buy" else -loss)


def order_slippage(ticks: DataFrame, sizes: Sequence[int] = (10, 100, 1000)) -> DataFrame:
    """Per instrument, side and order size: live ticks tried, those that fill the order, and the mean loss
    against the mid price over these.

    A buy takes the ask levels in turn, a sell the bid levels. Levels without a finite price and volume above
    zero are skipped, and so are ticks without both best prices. All orders are measured in one aggregate,
    which combines the ticks of an instrument before the shuffle.
    """
    tried = ticks.where(live() & _positive("bid_price_1") & _positive("ask_price_1"))
    tried = tried.withColumn("mid", (F.col("bid_price_1") + F.col("ask_price_1")) / 2)
    orders = [(side, size) for side in ("buy", "sell") for size in sizes]
    measured = _with_usable_levels(tried).select(*TICK.series, *[_slippage(*order).alias("{}_{}".format(*order)) for order in orders])
    results = [
        F.struct(
            F.lit(side).alias("side"),
            F.lit(size).cast("long").alias("order_volume"),
            F.count(F.lit(1)).alias("tick_count"),
            F.count(f"{side}_{size}").alias("filled_count"),
            F.avg(f"{side}_{size}").alias("slippage"),
        )
        for side, size in orders
    ]
    return measured.groupBy(*TICK.series).agg(F.array(*results).alias("orders")).select(*TICK.series, F.inline("orders"))

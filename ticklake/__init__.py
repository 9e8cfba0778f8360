"""Market-data stores on Spark: candlestick bars and five-level quote ticks.

Bars and ticks live in time-partitioned Parquet, one row per key, with a soft-delete flag.
Saves are last-write-wins upserts that rewrite only the partitions they touch; loads read only
the partitions a time range can reach; overviews summarise what each series covers.
"""
from ticklake.tables import BAR, TICK, TableSpec

__all__ = ["BAR", "TICK", "TableSpec"]

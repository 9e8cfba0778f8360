"""Joins against a side that is usually small, broadcast only once its size is proven.

Spark's own broadcast decision rests on file-size estimates, which say nothing about a filtered
or aggregated side, and its runtime re-plan only kicks in after both sides have been shuffled.
Here the small side is written once as a table in the shared folder, counted from its file
metadata, and broadcast only when the count is under a row limit. Beyond the limit the join
stays a shuffle join, and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.workspace import materialize

# Largest side, in rows, that is broadcast to every executor. Rows on these sides are a handful
# of codes and numbers, so the limit keeps a broadcast well under 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(small: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` materialised once, with a broadcast hint when it has at most ``row_limit`` rows."""
    small = materialize(small, "small-side")
    if small.count() <= row_limit:
        return F.broadcast(small)
    return small


def join_small(
    large: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """``large.join(small, on, how)`` with ``small`` broadcast when its size allows."""
    return large.join(bounded_broadcast(small, row_limit), on, how)


def restrict_to_codes(large: DataFrame, wanted: DataFrame, column: str = "symbol") -> DataFrame:
    """``large`` limited to values of ``column`` between the smallest and the largest in ``wanted``.

    A join on codes cannot skip any Parquet data, but a range filter reaches the scan, at any number
    of codes. Store files are sorted by code within each partition, so row-group statistics then
    skip the instruments outside it. The join that follows still decides which rows match.
    """
    least, most = wanted.agg(F.min(column), F.max(column)).first()
    return large.where(F.lit(False) if least is None else F.col(column).between(least, most))

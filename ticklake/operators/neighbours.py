"""Rows that precede others in time: the row before, and the latest row of another table.

A window over a whole series sorts it in one task, which breaks down for a series with a tenth of all
rows. Here a series is cut into *chunks* of a few minutes. Windows run inside chunks, and what a chunk
needs from earlier ones is its series' last row before it: found among one row per chunk, in a
map-side-combined aggregate, and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.functions.times import whole_seconds

# Length of a chunk. A year of a series that never closes has some 50,000 of them.
CHUNK_SECONDS = 600


def chunk_of(time: Column, seconds: int = CHUNK_SECONDS) -> Column:
    """Number of the chunk that holds ``time``, a naive UTC time."""
    return F.floor(whole_seconds(time) / seconds)


def _last_of_earlier_chunks(rows: DataFrame, by: Sequence[str], value: str, time: str) -> DataFrame:
    """Per group and chunk of ``rows``, the latest non-null ``value`` in earlier chunks, as ``_carried``."""
    latest = F.max_by(value, F.when(F.col(value).isNotNull(), F.col(time)))
    ends = rows.groupBy(*by, "_chunk").agg(latest.alias("_end"))
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return ends.select(*by, "_chunk", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))


def with_previous(rows: DataFrame, by: Sequence[str], time: str, values: Sequence[str], name: str = "previous") -> DataFrame:
    """Add ``name``, a struct of ``values`` of the row before in ``time`` order within the group ``by``.

    It is null for the first row of a group. Times are unique within a group, and group columns not null.
    """
    chunked = rows.withColumn("_chunk", chunk_of(F.col(time))).withColumn("_row", F.struct(*values))
    carried = _last_of_earlier_chunks(chunked, by, "_row", time)
    within = Window.partitionBy(*by, "_chunk").orderBy(time)
    local = chunked.withColumn("_before", F.lag("_row").over(within))
    joined = local.join(carried, [*by, "_chunk"])
    return joined.select(*rows.columns, F.coalesce("_before", "_carried").alias(name))


def as_of_join(left: DataFrame, right: DataFrame, by: Sequence[str], time: str, name: str = "match") -> DataFrame:
    """Every row of ``left`` with ``name``: the latest row of ``right`` at or before its ``time``.

    Rows match within equal ``by`` columns, which must not be null. ``name`` is a struct of all columns of
    ``right`` but ``by``, taken from one row as it is, nulls included; it is null where no row precedes.
    Times are unique within a group of ``right``; ``left`` may repeat them.
    """
    values = [c for c in right.columns if c not in by]
    kept = [c for c in left.columns if c not in (*by, time)]
    none = F.lit(None)
    of_right = right.select(*by, time, F.lit(0).alias("_side"), F.struct(*values).alias("_right"))
    of_left = left.select(*by, time, F.lit(1).alias("_side"), F.struct(F.lit(1), *kept).alias("_left"))
    of_right = of_right.withColumn("_left", none.cast(of_left.schema["_left"].dataType))
    of_left = of_left.withColumn("_right", none.cast(of_right.schema["_right"].dataType))
    both = of_right.unionByName(of_left).withColumn("_chunk", chunk_of(F.col(time)))
    carried = _last_of_earlier_chunks(both, by, "_right", time)
    so_far = Window.partitionBy(*by, "_chunk").orderBy(time, "_side").rowsBetween(Window.unboundedPreceding, 0)
    local = both.withColumn("_found", F.last("_right", ignorenulls=True).over(so_far)).where("_side = 1")
    found = F.coalesce("_found", "_carried").alias(name)
    columns = [F.col(f"_left.{c}") if c in kept else F.col(c) for c in left.columns]
    return local.join(carried, [*by, "_chunk"]).select(*columns, found)

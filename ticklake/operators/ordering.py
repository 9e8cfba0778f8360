"""Row positions (1-based ranks) computed without sending a whole group to one task.

``row_number()`` over a window sorts each group inside a single task, and over no partition it
sends the whole frame to one task. Both break down when one group holds a third of the data.

:func:`with_position` instead ranks inside *buckets* and adds the number of rows of the same
group in earlier buckets. A bucket is a deterministic, order-preserving coarsening of the order
key, such as the storage partition of a time. Counting rows per (group, bucket) is a small
map-side-combined aggregate, and the running total per group runs over buckets, not rows.

:func:`with_global_position` ranks a whole frame. It range-partitions the frame, materialises
it once as a table in the shared folder so that partition numbers are fixed, and uses the
partition number as the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.operators.joins import join_small
from ticklake.workspace import materialize


def with_position(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    name: str = "position",
) -> DataFrame:
    """Add ``name``, the 1-based rank of each row within ``group`` by ``order``.

    ``bucket`` must not decrease as ``order`` increases within a group. Ties in ``order`` get
    distinct, arbitrary ranks, as with ``row_number()``.
    """
    group = list(group)
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    local = df.withColumn("_bucket", bucket).withColumn("_local", F.row_number().over(within))
    # Counted from the ranked rows, so both branches share one shuffle of ``df``.
    counts = local.groupBy(*group, "_bucket").agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # ``local`` is already hash-partitioned on (group, bucket): only the small side moves.
    joined = local.join(offsets, [*group, "_bucket"])
    return joined.withColumn(name, (F.col("_before") + F.col("_local")).cast("long")).drop(
        "_bucket", "_before", "_local"
    )


def with_global_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add ``name``, the 1-based rank of each row of the whole frame by ``order``."""
    order = list(order)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged, "ranked")
    spans = ranged.groupBy("_pid").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    joined = join_small(ranged, offsets, ["_pid"])
    position = F.col("_row") - F.col("_first") + F.col("_before") + F.lit(1)
    return joined.withColumn(name, position.cast("long")).drop("_pid", "_row", "_first", "_before")

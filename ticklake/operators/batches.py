"""Save batches: validation, conversion to UTC, and what each batch would do to the store.

A save batch is the set of incoming rows that share a ``batch_id``. A batch with any row whose
series code is missing is rejected whole, before anything is written. Batches are found by an
aggregation that combines map-side, so a batch holding a third of all rows costs no more than
any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.functions.times import given_to_utc, partition_of
from ticklake.operators.joins import bounded_broadcast, join_small
from ticklake.tables import PART, TableSpec
from ticklake.workspace import materialize


def missing_code(spec: TableSpec) -> Column:
    """True for a row that lacks one of its series codes."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.series])


def batch_validation(arrivals: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per batch a save must reject: its size, its bad rows and the first bad ``seq``.

    Rows delivered twice share a ``seq`` and count once.
    """
    bad_seq = F.when(missing_code(spec), F.col("seq"))
    return (
        arrivals.groupBy("batch_id")
        .agg(
            F.count_distinct("seq").alias("row_count"),
            F.count_distinct(bad_seq).alias("bad_rows"),
            F.min(bad_seq).alias("first_bad_seq"),
        )
        .where(F.col("bad_rows") > 0)
    )


def rejected_batches(arrivals: DataFrame, spec: TableSpec) -> DataFrame:
    return arrivals.where(missing_code(spec)).select("batch_id").distinct()


def valid_arrivals(arrivals: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of batches that pass validation, as delivered."""
    return join_small(arrivals, rejected_batches(arrivals, spec), "batch_id", "left_anti")


def in_utc(arrivals: DataFrame, spec: TableSpec, db_tz: str) -> DataFrame:
    """Arrival rows with every time converted to UTC and the partition added. Naive times are wall
    clock in ``db_tz``; zoned ones (``TIMESTAMP``) keep their instant."""
    times = {c: given_to_utc(arrivals, c, db_tz).alias(c) for c in spec.times}
    cols = [times.get(c, F.col(c)) for c in arrivals.columns if c != "gateway_name"]
    return arrivals.select(*cols).withColumn(PART, partition_of("datetime", spec.unit))


def prepared_arrivals(arrivals: DataFrame, spec: TableSpec, db_tz: str) -> DataFrame:
    """Valid rows in UTC with their partition: the input of every save."""
    return in_utc(valid_arrivals(arrivals, spec), spec, db_tz)


def counted_arrivals(arrivals: DataFrame, spec: TableSpec, db_tz: str) -> tuple[DataFrame, DataFrame]:
    """:func:`prepared_arrivals`, and how many of them fall into each partition per batch. One pass over the
    arrivals finds both the batches to reject and the counts."""
    sizes = materialize(
        in_utc(arrivals, spec, db_tz)
        .groupBy("batch_id", PART)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(missing_code(spec)).alias("bad_rows")),
        "batch-sizes",
    )
    rejected = bounded_broadcast(sizes.where(F.col("bad_rows") > 0).select("batch_id").distinct())
    valid = arrivals.join(rejected, "batch_id", "left_anti")
    return in_utc(valid, spec, db_tz), sizes.join(rejected, "batch_id", "left_anti")


def batch_partitions(prepared: DataFrame) -> DataFrame:
    """Per valid batch: distinct rows, and how many store partitions a save of it rewrites."""
    return prepared.groupBy("batch_id").agg(
        F.count_distinct("seq").alias("row_count"),
        F.count_distinct(PART).alias("partitions"),
        F.min(PART).alias("first_part"),
        F.max(PART).alias("last_part"),
    )


def lateness_profile(prepared: DataFrame, spec: TableSpec) -> DataFrame:
    """Per series: rows, rows that arrive after a later-dated row of an earlier batch, and by how much.

    The high mark of a batch is the latest time of the series in all earlier batches. It is
    computed on one row per (series, batch), so the window below sees batches, not rows.
    """
    per_batch = prepared.groupBy(*spec.series, "batch_id").agg(F.max("datetime").alias("batch_max"))
    earlier = Window.partitionBy(*spec.series).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(*spec.series, "batch_id", F.max("batch_max").over(earlier).alias("high_mark"))
    rows = join_small(
        prepared.select(*spec.series, "batch_id", "seq", "datetime"), marks, [*spec.series, "batch_id"]
    )
    lag = F.timestamp_diff("MICROSECOND", F.col("datetime"), F.col("high_mark"))
    late_seq = F.when(F.col("datetime") < F.col("high_mark"), F.col("seq"))
    return rows.groupBy(*spec.series).agg(
        F.count_distinct("seq").alias("row_count"),
        F.count_distinct(late_seq).alias("late_rows"),
        F.coalesce(F.max(F.when(late_seq.isNotNull(), lag)) / F.lit(1_000_000.0), F.lit(0.0)).alias(
            "max_late_seconds"
        ),
    )

"""Summaries of a store: what each series covers, and audits of its rows.

All are grouped aggregates over a handful of columns, so the Parquet scan reads only those
columns and each aggregate combines map-side before its shuffle. First and last times are taken
in UTC and only then shown in the database zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.flags import live
from ticklake.functions.times import from_utc
from ticklake.operators.ordering import with_global_position
from ticklake.tables import PART, TableSpec

def coverage(rows: DataFrame, by: list[str], db_tz: str, count_name: str = "count") -> DataFrame:
    """Per group of ``by``: rows, first and last time, the times shown in ``db_tz``."""
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.min("datetime").alias("_first"),
        F.max("datetime").alias("_last"),
    )
    return agg.select(
        *by,
        count_name,
        from_utc("_first", db_tz).alias("start_datetime"),
        from_utc("_last", db_tz).alias("end_datetime"),
    )


def overview(store: DataFrame, spec: TableSpec, db_tz: str) -> DataFrame:
    """Live rows per series with first and last time, and the series' rank by its codes.

    Codes compare as strings by character code, so interval ``1h`` sorts before ``1m`` and ``d``.
    """
    summary = coverage(store.where(live()), list(spec.series), db_tz)
    return with_global_position(summary, list(spec.series))


def approx_overview(store: DataFrame, spec: TableSpec, db_tz: str) -> DataFrame:
    """The overview without ranks, the count as a DOUBLE.

    The count is exact. Counting is the cheapest part of the aggregate: the scan must read every
    live time anyway for exact first and last times, and a sampled count would miss the error
    bound on small series.
    """
    summary = coverage(store.where(live()), list(spec.series), db_tz, count_name="approx_count")
    return summary.withColumn("approx_count", F.col("approx_count").cast("double"))


def exchange_overview(store: DataFrame, spec: TableSpec, db_tz: str) -> DataFrame:
    """Per exchange code: live series, live rows, first and last live time.

    Series are counted from a per-series pre-aggregate, so no distinct set is built per exchange.
    """
    per_series = store.where(live()).groupBy(*spec.series).agg(
        F.count(F.lit(1)).alias("_n"), F.min("datetime").alias("_first"), F.max("datetime").alias("_last")
    )
    agg = per_series.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("series_count"),
        F.sum("_n").alias("count"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return agg.select(
        "exchange",
        "series_count",
        F.col("count").cast("long").alias("count"),
        from_utc("_first", db_tz).alias("start_datetime"),
        from_utc("_last", db_tz).alias("end_datetime"),
    )


def series_status(store: DataFrame, spec: TableSpec) -> DataFrame:
    """Per stored series: live and deleted rows, and whether it is live, partly deleted or deleted."""
    agg = store.groupBy(*spec.series).agg(
        F.count_if(live()).alias("live_count"), F.count_if(F.col("deleted")).alias("deleted_count")
    )
    status = (
        F.when(F.col("deleted_count") == 0, F.lit("live"))
        .when(F.col("live_count") == 0, F.lit("deleted"))
        .otherwise(F.lit("partly deleted"))
    )
    return agg.withColumn("status", status)


def duplicate_keys(store: DataFrame, spec: TableSpec) -> DataFrame:
    """Row keys held by more than one stored row, deleted or not, with the number of rows."""
    interval = F.col("interval") if "interval" in spec.series else F.lit(None).cast("string")
    return (
        store.groupBy(*spec.key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.lit(spec.name).alias("table_name"),
            "symbol",
            "exchange",
            interval.alias("interval"),
            "datetime",
            "copies",
        )
    )


def partition_counts(store: DataFrame) -> DataFrame:
    """Per storage partition: all rows and live rows. Reads only the flag and the partition."""
    return store.groupBy(PART).agg(F.count(F.lit(1)).alias("row_count"), F.count_if(live()).alias("live_count"))


def live_counts(store: DataFrame, spec: TableSpec) -> DataFrame:
    """Live rows per series."""
    return store.where(live()).groupBy(*spec.series).agg(F.count(F.lit(1)).alias("live_count"))

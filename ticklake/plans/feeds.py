"""Reports on incoming records alone, before any store is involved.

Each function takes a session and the folder holding the input tables, plus the database zone,
and returns a lazy DataFrame. Nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.times import DEFAULT_DB_TZ, to_utc
from ticklake.operators import batches, upsert
from ticklake.plans import sqlparts as sql
from ticklake.operators.joins import join_small
from ticklake.operators.overview import coverage
from ticklake.operators.ordering import with_global_position
from ticklake.sources.inputs import read_arrivals, read_exchange_codes
from ticklake.tables import BAR, TICK, TableSpec

# Interval codes a bar may carry unless the caller gives another list.
KNOWN_INTERVALS = ("1m", "1h", "d", "w")


def feed_overview(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """What a save of all incoming records would leave in an empty store, per series."""
    prepared = batches.prepared_arrivals(read_arrivals(spark, folder, spec), spec, db_tz)
    winners = upsert.latest_per_key(prepared, spec)
    return with_global_position(coverage(winners, list(spec.series), db_tz), list(spec.series))


def bar_feed_overview(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Bar series in the incoming records after validation and last-write-wins: keys, first and
    last time in ``db_tz``, and rank by codes. Needs no store and writes nothing."""
    return feed_overview(spark, folder, BAR, db_tz)


def tick_feed_overview(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Tick instruments in the incoming records after validation and last-write-wins."""
    return feed_overview(spark, folder, TICK, db_tz)


def bar_batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming bar batches a save rejects because a row lacks symbol, exchange or interval."""
    return batches.batch_validation(read_arrivals(spark, folder, BAR), BAR)


def tick_batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming tick batches a save rejects because a row lacks symbol or exchange."""
    return batches.batch_validation(read_arrivals(spark, folder, TICK), TICK)


def bar_batch_partitions(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per valid bar batch: rows and the monthly partitions a save of it rewrites."""
    return batches.batch_partitions(batches.prepared_arrivals(read_arrivals(spark, folder, BAR), BAR, db_tz))


def tick_batch_partitions(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per valid tick batch: rows and the daily partitions a save of it rewrites."""
    return batches.batch_partitions(batches.prepared_arrivals(read_arrivals(spark, folder, TICK), TICK, db_tz))


def superseded_arrivals(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str) -> DataFrame:
    prepared = batches.prepared_arrivals(read_arrivals(spark, folder, spec), spec, db_tz)
    return upsert.superseded(prepared, upsert.latest_per_key(prepared, spec), spec)


def bar_superseded_arrivals(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Incoming bars overwritten by a later arrival of the same key, with the winning ``seq``."""
    return superseded_arrivals(spark, folder, BAR, db_tz)


def tick_superseded_arrivals(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Incoming ticks overwritten by a later arrival of the same key, with the winning ``seq``."""
    return superseded_arrivals(spark, folder, TICK, db_tz)


def bar_lateness_profile(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per bar series: valid rows, rows older than what earlier batches already delivered, and
    the largest such gap in seconds."""
    prepared = batches.prepared_arrivals(read_arrivals(spark, folder, BAR), BAR, db_tz)
    return batches.lateness_profile(prepared, BAR)


def tick_lateness_profile(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per tick instrument: valid rows, late rows and the largest lateness in seconds."""
    prepared = batches.prepared_arrivals(read_arrivals(spark, folder, TICK), TICK, db_tz)
    return batches.lateness_profile(prepared, TICK)


def bar_times_to_utc(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Each incoming bar's wall-clock time in ``db_tz`` and the UTC time it is stored at."""
    rows = read_arrivals(spark, folder, BAR).select("seq", "datetime").dropDuplicates(["seq"])
    return rows.select("seq", "datetime", to_utc("datetime", db_tz).alias("datetime_utc"))


def tick_times_to_utc(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Each incoming tick's event time and optional local time, as given and in UTC."""
    rows = read_arrivals(spark, folder, TICK).select("seq", "datetime", "localtime").dropDuplicates(["seq"])
    return rows.select(
        "seq",
        "datetime",
        to_utc("datetime", db_tz).alias("datetime_utc"),
        "localtime",
        to_utc("localtime", db_tz).alias("localtime_utc"),
    )


def unknown_codes(
    spark: SparkSession, folder: str, spec: TableSpec, intervals: tuple[str, ...] = KNOWN_INTERVALS
) -> DataFrame:
    """Incoming rows whose codes are not on the known lists, compared exactly."""
    known = read_exchange_codes(spark, folder).select("exchange", F.lit(True).alias("_known")).distinct()
    rows = read_arrivals(spark, folder, spec).select("seq", "batch_id", *spec.series).dropDuplicates(["seq"])
    flagged = join_small(rows, known, "exchange", "left").withColumn(
        "bad_exchange", F.col("_known").isNull()
    )
    if "interval" in spec.series:
        bad_interval = F.coalesce(~F.col("interval").isin(list(intervals)), F.lit(True))
        flagged = flagged.withColumn("bad_interval", bad_interval)
        return flagged.where(F.col("bad_exchange") | F.col("bad_interval")).select(
            "seq", "batch_id", *spec.series, "bad_exchange", "bad_interval"
        )
    return flagged.where(F.col("bad_exchange")).select("seq", "batch_id", *spec.series)


def unknown_bar_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming bars whose exchange or interval code is unknown; case and spaces count."""
    return unknown_codes(spark, folder, BAR)


def unknown_tick_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming ticks whose exchange code is unknown; case and spaces count."""
    return unknown_codes(spark, folder, TICK)


# DuckDB statements of what the reports above return, over the input tables.


def _feed_overview_sql(t: str) -> str:
    return f"""WITH {sql.winners_cte(t)},
{sql.overview_from(t, "(SELECT *, false AS deleted FROM winners)")}"""


def _batch_validation_sql(t: str) -> str:
    return f"""SELECT batch_id, count(DISTINCT seq) AS row_count,
  count(DISTINCT CASE WHEN {sql.missing(t)} THEN seq END) AS bad_rows,
  min(CASE WHEN {sql.missing(t)} THEN seq END) AS first_bad_seq
FROM {t}_arrivals GROUP BY batch_id HAVING bad_rows > 0"""


def _batch_partitions_sql(t: str) -> str:
    return f"""WITH {sql.winners_cte(t)}
SELECT batch_id, count(DISTINCT seq) AS row_count, count(DISTINCT {sql.part(t, 'datetime')}) AS partitions,
  min({sql.part(t, 'datetime')}) AS first_part, max({sql.part(t, 'datetime')}) AS last_part
FROM prepared GROUP BY batch_id"""


def _superseded_sql(t: str) -> str:
    return f"""WITH {sql.winners_cte(t)}
SELECT DISTINCT p.seq, p.batch_id, w.seq AS winner_seq
FROM prepared p JOIN winners w ON {sql.same_key(t, 'p', 'w')} WHERE p.seq <> w.seq"""


def _lateness_sql(t: str) -> str:
    s = sql.series(t)
    on = " AND ".join(f"p.{c} = m.{c}" for c in sql.SERIES[t])
    return f"""WITH {sql.winners_cte(t)},
per_batch AS (SELECT {s}, batch_id, max(datetime) AS bm FROM prepared GROUP BY ALL),
marks AS (SELECT *, max(bm) OVER (PARTITION BY {s} ORDER BY batch_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hm FROM per_batch),
r AS (SELECT {sql.series(t, 'p.')}, p.seq, p.datetime, m.hm FROM prepared p
      JOIN marks m ON {on} AND p.batch_id = m.batch_id)
SELECT {s}, count(DISTINCT seq) AS row_count,
  count(DISTINCT CASE WHEN datetime < hm THEN seq END) AS late_rows,
  coalesce(max(CASE WHEN datetime < hm THEN date_diff('microsecond', datetime, hm) END) / 1e6, 0)
    AS max_late_seconds
FROM r GROUP BY ALL"""


def _unknown_codes_sql(t: str) -> str:
    bad_exchange = "(exchange IS NULL OR exchange NOT IN (SELECT exchange FROM exchange_codes))"
    if t == "bar":
        allowed = ", ".join(f"'{i}'" for i in KNOWN_INTERVALS)
        bad_interval = f"(interval IS NULL OR interval NOT IN ({allowed}))"
        return f"""SELECT DISTINCT seq, batch_id, symbol, exchange, interval,
  {bad_exchange} AS bad_exchange, {bad_interval} AS bad_interval
FROM bar_arrivals WHERE {bad_exchange} OR {bad_interval}"""
    return f"SELECT DISTINCT seq, batch_id, symbol, exchange FROM tick_arrivals WHERE {bad_exchange}"


BAR_FEED_OVERVIEW_SQL = _feed_overview_sql("bar")
TICK_FEED_OVERVIEW_SQL = _feed_overview_sql("tick")
BAR_BATCH_VALIDATION_SQL = _batch_validation_sql("bar")
TICK_BATCH_VALIDATION_SQL = _batch_validation_sql("tick")
BAR_BATCH_PARTITIONS_SQL = _batch_partitions_sql("bar")
TICK_BATCH_PARTITIONS_SQL = _batch_partitions_sql("tick")
BAR_SUPERSEDED_ARRIVALS_SQL = _superseded_sql("bar")
TICK_SUPERSEDED_ARRIVALS_SQL = _superseded_sql("tick")
BAR_LATENESS_PROFILE_SQL = _lateness_sql("bar")
TICK_LATENESS_PROFILE_SQL = _lateness_sql("tick")
BAR_TIMES_TO_UTC_SQL = f"SELECT DISTINCT seq, datetime, {sql.to_utc('datetime')} AS datetime_utc FROM bar_arrivals"
TICK_TIMES_TO_UTC_SQL = f"""SELECT DISTINCT seq, datetime, {sql.to_utc('datetime')} AS datetime_utc,
  localtime, {sql.to_utc('localtime')} AS localtime_utc FROM tick_arrivals"""
UNKNOWN_BAR_CODES_SQL = _unknown_codes_sql("bar")
UNKNOWN_TICK_CODES_SQL = _unknown_codes_sql("tick")

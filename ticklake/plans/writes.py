"""Queries that build, change or export a store on disk, then read the result back.

Each call works in a fresh folder under the cluster's shared checkpoint folder: the handed-over
store is first written into the partitioned layout, then the job runs against it. The folder is
left in place because the returned DataFrame reads from it lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.times import DEFAULT_DB_TZ, partition_of
from ticklake.operators.load import export_records, load, request_sizes, window_coverage
from ticklake.operators.overview import partition_counts
from ticklake.plans.jobs import delete_from, replay_into, save_into, write_store_copy
from ticklake.plans import sqlparts as sql
from ticklake.plans.stores import given_store
from ticklake.sources.inputs import (
    read_arrivals,
    read_given_store,
    read_load_requests,
    read_series_deletes,
)
from ticklake.sources.store import create_store, read_store
from ticklake.tables import BAR, PART, TICK, TableSpec
from ticklake.workspace import run_folder


def stored_copy(spark: SparkSession, folder: str, spec: TableSpec, label: str, dedupe: bool = True) -> str:
    """Write the handed-over store into a new partitioned store; return its path."""
    path = f"{run_folder(spark, label)}/{spec.name}s"
    write_store_copy(read_given_store(spark, folder, spec), path, spec, dedupe=dedupe)
    return path


def create_market_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create both stores, fill them with the handed-over rows, create them again, and count what
    each holds. Creating makes a missing store and never changes an existing one."""
    counts = []
    for spec in (BAR, TICK):
        path = f"{run_folder(spark, f'create-{spec.name}')}/{spec.name}s"
        create_store(spark, path, spec)
        write_store_copy(read_given_store(spark, folder, spec), path, spec, dedupe=False, mode="append")
        create_store(spark, path, spec)
        counts.append(
            read_store(spark, path, spec)
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(~F.col("deleted")).alias("live_count"))
            .select(F.lit(spec.name).alias("table_name"), "row_count", "live_count")
        )
    return counts[0].unionByName(counts[1])


def save(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str) -> DataFrame:
    path = stored_copy(spark, folder, spec, f"save-{spec.name}")
    save_into(spark, path, spec, read_arrivals(spark, folder, spec), db_tz)
    return read_store(spark, path, spec).select(*spec.columns)


def save_bars(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Upsert every valid incoming bar batch into the month-partitioned bar store."""
    return save(spark, folder, BAR, db_tz)


def save_ticks(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Upsert every valid incoming tick batch into the day-partitioned tick store."""
    return save(spark, folder, TICK, db_tz)


def backfill(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str) -> DataFrame:
    path = f"{run_folder(spark, f'backfill-{spec.name}')}/{spec.name}s"
    create_store(spark, path, spec)
    save_into(spark, path, spec, read_arrivals(spark, folder, spec), db_tz)
    return read_store(spark, path, spec).select(*spec.columns)


def backfill_bars(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """First bulk load: an empty bar store filled from every valid incoming bar batch."""
    return backfill(spark, folder, BAR, db_tz)


def backfill_ticks(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """First bulk load: an empty tick store filled from every valid incoming tick batch."""
    return backfill(spark, folder, TICK, db_tz)


def delete_series(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    path = stored_copy(spark, folder, spec, f"delete-{spec.name}")
    counts = delete_from(spark, path, spec, read_series_deletes(spark, folder, spec), f"{path}_deleted_counts")
    return counts.select("request_id", *spec.series, "deleted_count")


def delete_bar_series(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the bar series delete requests as soft deletes; live bars each one flagged."""
    return delete_series(spark, folder, BAR)


def delete_tick_series(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the tick series delete requests as soft deletes; live ticks each one flagged."""
    return delete_series(spark, folder, TICK)


def saved_partition_counts(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str) -> DataFrame:
    path = stored_copy(spark, folder, spec, f"parts-{spec.name}")
    save_into(spark, path, spec, read_arrivals(spark, folder, spec), db_tz)
    return partition_counts(read_store(spark, path, spec))


def bar_partition_counts(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """After saving all incoming bars: rows and live rows per monthly partition, read back."""
    return saved_partition_counts(spark, folder, BAR, db_tz)


def tick_partition_counts(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """After saving all incoming ticks: rows and live rows per daily partition, read back."""
    return saved_partition_counts(spark, folder, TICK, db_tz)


def export_live(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str) -> DataFrame:
    path = f"{run_folder(spark, f'export-{spec.name}')}/{spec.name}s"
    records = export_records(given_store(spark, folder, spec), spec, db_tz)
    order = [PART, *spec.series, "datetime_utc"]
    records.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(PART).parquet(path)
    # With the schema given, an export without any live row reads back as an empty table.
    return spark.read.schema(records.schema).parquet(path).drop(PART)


def export_live_bars(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Every live bar as a load record, written to a folder partitioned by UTC month."""
    return export_live(spark, folder, BAR, db_tz)


def export_live_ticks(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Every live tick as a load record, written to a folder partitioned by UTC day."""
    return export_live(spark, folder, TICK, db_tz)


def replay_history(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str) -> DataFrame:
    path = stored_copy(spark, folder, spec, f"replay-{spec.name}")
    replay_into(
        spark, path, spec, read_arrivals(spark, folder, spec), read_series_deletes(spark, folder, spec), db_tz
    )
    return read_store(spark, path, spec).select(*spec.columns)


def replay_bar_history(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Replay every bar save and series delete in recorded order onto the bar store."""
    return replay_history(spark, folder, BAR, db_tz)


def replay_tick_history(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Replay every tick save and series delete in recorded order onto the tick store."""
    return replay_history(spark, folder, TICK, db_tz)


def load_requested(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str) -> DataFrame:
    path = stored_copy(spark, folder, spec, f"load-{spec.name}")
    return load(read_store(spark, path, spec), read_load_requests(spark, folder, spec), spec, db_tz)


def load_bars(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Answer every bar load request from the month-partitioned store, reading only the
    months the requested ranges can touch."""
    return load_requested(spark, folder, BAR, db_tz)


def load_ticks(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Answer every tick load request from the day-partitioned store, reading only the days
    the requested ranges can touch."""
    return load_requested(spark, folder, TICK, db_tz)


def load_request_sizes(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """How many records each bar or tick load request would return, without returning them."""
    sizes = []
    for spec in (BAR, TICK):
        store = read_given_store(spark, folder, spec).withColumn(PART, partition_of("datetime", spec.unit))
        sizes.append(request_sizes(store, read_load_requests(spark, folder, spec), spec, db_tz))
    return sizes[0].unionByName(sizes[1])


def load_window_coverage(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per bar or tick load request: records found, their first and last time, and the gaps in
    seconds between the requested bounds and the data, from the partitioned stores."""
    found = []
    for spec in (BAR, TICK):
        path = stored_copy(spark, folder, spec, f"coverage-{spec.name}")
        requests = read_load_requests(spark, folder, spec)
        found.append(window_coverage(read_store(spark, path, spec), requests, spec, db_tz))
    return found[0].unionByName(found[1])


# DuckDB statements of what the queries above return, over the input tables.


def _store_sql(t: str, cte: str, name: str) -> str:
    return f"WITH {cte}\nSELECT {', '.join(sql.store_columns(t))} FROM {name}"


def _backfill_sql(t: str) -> str:
    cols = ", ".join(sql.store_columns(t)[:-1])
    return f"WITH {sql.winners_cte(t)}\nSELECT {cols}, false AS deleted FROM winners"


def _partition_counts_sql(t: str) -> str:
    return f"""WITH {sql.saved_store_cte(t)}
SELECT {sql.part(t, 'datetime')} AS part, count(*) AS row_count, count(*) FILTER (WHERE NOT deleted) AS live_count
FROM saved GROUP BY 1"""


def _delete_series_sql(t: str) -> str:
    s = sql.series(t)
    on = " AND ".join(f"r.{c} = c.{c}" for c in sql.SERIES[t])
    return f"""WITH req AS (
  SELECT request_id, {s},
    row_number() OVER (PARTITION BY {s} ORDER BY batch_id, request_id) = 1 AS first
  FROM series_deletes WHERE table_name = '{t}'),
c AS (SELECT {s}, count(*) AS n FROM (SELECT DISTINCT * FROM {t}_store) WHERE NOT deleted GROUP BY ALL)
SELECT r.request_id, {sql.series(t, 'r.')},
  CAST(CASE WHEN r.first THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT) AS deleted_count
FROM req r LEFT JOIN c ON {on}"""


def _export_sql(t: str) -> str:
    values = ", ".join(
        sql.from_utc(c) + f" AS {c}" if c == "localtime" else c for c in sql.value_columns(t)
    )
    return f"""SELECT {sql.series(t)}, {sql.from_utc('datetime')} AS datetime, datetime AS datetime_utc, {values},
  'DB' AS gateway_name
FROM {t}_store WHERE NOT deleted"""


def _load_sql(t: str) -> str:
    values = ", ".join(
        sql.from_utc(f"b.{c}") + f" AS {c}" if c == "localtime" else f"b.{c}" for c in sql.value_columns(t)
    )
    return f"""WITH {sql.requests_cte(t)}
SELECT r.request_id, {sql.series(t, 'b.')}, {sql.from_utc('b.datetime')} AS datetime, b.datetime AS datetime_utc,
  {values}, 'DB' AS gateway_name,
  row_number() OVER (PARTITION BY r.request_id ORDER BY b.datetime) AS position
FROM {sql.matches(t, f'(SELECT DISTINCT * FROM {t}_store)')}"""


def _request_sizes_sql(t: str) -> str:
    return f"""SELECT q.request_id, q.table_name, coalesce(m.n, 0) AS row_count
FROM load_requests q LEFT JOIN (
  WITH {sql.requests_cte(t)}
  SELECT r.request_id, count(*) AS n FROM {sql.matches(t, f'{t}_store')} GROUP BY r.request_id) m
  ON q.request_id = m.request_id
WHERE q.table_name = '{t}'"""


CREATE_MARKET_TABLES_SQL = """SELECT 'bar' AS table_name, count(*) AS row_count,
  count(*) FILTER (WHERE NOT deleted) AS live_count FROM bar_store
UNION ALL
SELECT 'tick' AS table_name, count(*) AS row_count,
  count(*) FILTER (WHERE NOT deleted) AS live_count FROM tick_store"""
SAVE_BARS_SQL = _store_sql("bar", sql.saved_store_cte("bar"), "saved")
SAVE_TICKS_SQL = _store_sql("tick", sql.saved_store_cte("tick"), "saved")
BACKFILL_BARS_SQL = _backfill_sql("bar")
BACKFILL_TICKS_SQL = _backfill_sql("tick")
BAR_PARTITION_COUNTS_SQL = _partition_counts_sql("bar")
TICK_PARTITION_COUNTS_SQL = _partition_counts_sql("tick")
DELETE_BAR_SERIES_SQL = _delete_series_sql("bar")
DELETE_TICK_SERIES_SQL = _delete_series_sql("tick")
EXPORT_LIVE_BARS_SQL = _export_sql("bar")
EXPORT_LIVE_TICKS_SQL = _export_sql("tick")
REPLAY_BAR_HISTORY_SQL = _store_sql("bar", sql.replayed_store_cte("bar"), "final")
REPLAY_TICK_HISTORY_SQL = _store_sql("tick", sql.replayed_store_cte("tick"), "final")
LOAD_BARS_SQL = _load_sql("bar")
LOAD_TICKS_SQL = _load_sql("tick")
LOAD_REQUEST_SIZES_SQL = f"{_request_sizes_sql('bar')}\nUNION ALL\n{_request_sizes_sql('tick')}"


def _coverage_sql(t: str) -> str:
    return f"""SELECT q.request_id, coalesce(m.n, 0) AS row_count,
  {sql.from_utc('m.f')} AS first_datetime, {sql.from_utc('m.l')} AS last_datetime,
  date_diff('microsecond', {sql.to_utc('q.start_time')}, m.f) / 1e6 AS start_gap_seconds,
  date_diff('microsecond', m.l, {sql.to_utc('q.end_time')}) / 1e6 AS end_gap_seconds
FROM load_requests q LEFT JOIN (
  WITH {sql.requests_cte(t)}
  SELECT r.request_id, count(*) AS n, min(b.datetime) AS f, max(b.datetime) AS l
  FROM {sql.matches(t, f'(SELECT DISTINCT * FROM {t}_store)')} GROUP BY r.request_id) m
  ON q.request_id = m.request_id
WHERE q.table_name = '{t}'"""


LOAD_WINDOW_COVERAGE_SQL = f"{_coverage_sql('bar')}\nUNION ALL\n{_coverage_sql('tick')}"

"""Reports over a store handed over as one table (``bar_store``, ``tick_store``), read-only.

These answer questions about the store, or about what saves and deletes would do to it, without
writing anything: the effect of a save or of a replay is computed as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.times import DEFAULT_DB_TZ, from_utc, partition_of
from ticklake.operators import batches, overview, quality, upsert
from ticklake.operators.delete import replayed_delete_counts, replayed_store
from ticklake.operators.joins import join_small, restrict_to_codes
from ticklake.operators.load import range_bounds
from ticklake.plans import sqlparts as sql
from ticklake.sources.inputs import (
    read_arrivals,
    read_given_store,
    read_load_requests,
    read_series_deletes,
)
from ticklake.tables import BAR, PART, TICK, TableSpec
from ticklake.workspace import materialize


def given_store(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """The handed-over store with its partition column derived from the UTC time."""
    return read_given_store(spark, folder, spec).withColumn(PART, partition_of("datetime", spec.unit))


def bar_overview(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Live bars per series: count, first and last time in ``db_tz``, rank by stored codes."""
    return overview.overview(read_given_store(spark, folder, BAR), BAR, db_tz)


def tick_overview(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Live ticks per instrument: count, first and last time in ``db_tz``, rank by codes."""
    return overview.overview(read_given_store(spark, folder, TICK), TICK, db_tz)


def approx_bar_overview(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """The bar overview as one aggregate pass, without ranks."""
    return overview.approx_overview(read_given_store(spark, folder, BAR), BAR, db_tz)


def approx_tick_overview(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """The tick overview as one aggregate pass, without ranks."""
    return overview.approx_overview(read_given_store(spark, folder, TICK), TICK, db_tz)


def exchange_bar_overview(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Live bars rolled up per exchange code: series, bars, first and last time."""
    return overview.exchange_overview(read_given_store(spark, folder, BAR), BAR, db_tz)


def exchange_tick_overview(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Live ticks rolled up per exchange code: instruments, ticks, first and last time."""
    return overview.exchange_overview(read_given_store(spark, folder, TICK), TICK, db_tz)


def bar_series_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored bar series: live and deleted rows and a status word."""
    return overview.series_status(read_given_store(spark, folder, BAR), BAR)


def tick_series_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored tick instrument: live and deleted rows and a status word."""
    return overview.series_status(read_given_store(spark, folder, TICK), TICK)


def store_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys held more than once in either store; a correct store gives no rows."""
    bars = overview.duplicate_keys(read_given_store(spark, folder, BAR), BAR)
    ticks = overview.duplicate_keys(read_given_store(spark, folder, TICK), TICK)
    return bars.unionByName(ticks)


def live_count(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    counts = overview.live_counts(read_given_store(spark, folder, spec), spec)
    requests = read_series_deletes(spark, folder, spec).select("request_id", *spec.series)
    return requests.join(counts, list(spec.series), "left").select(
        "request_id", F.coalesce("live_count", F.lit(0)).alias("live_count")
    )


def bar_live_count(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of bar deletes: live rows of each named series, each request taken alone."""
    return live_count(spark, folder, BAR)


def tick_live_count(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of tick deletes: live rows of each named instrument, each request taken alone."""
    return live_count(spark, folder, TICK)


def unmatched_delete_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Delete requests naming a series no stored row has, deleted or not; codes match exactly."""
    parts = []
    for spec in (BAR, TICK):
        series = read_given_store(spark, folder, spec).select(*spec.series).distinct()
        requests = read_series_deletes(spark, folder, spec)
        parts.append(join_small(requests, series, list(spec.series), "left_anti"))
    return parts[0].unionByName(parts[1]).select("request_id", "table_name", "symbol", "exchange", "interval")


def bar_times_from_utc(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Every stored bar time, held in UTC, beside the same instant as wall clock in ``db_tz``."""
    rows = read_given_store(spark, folder, BAR)
    return rows.select(*BAR.key, from_utc("datetime", db_tz).alias("datetime_local"))


def tick_times_from_utc(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Every stored tick time and local time as wall clock in ``db_tz``."""
    rows = read_given_store(spark, folder, TICK)
    return rows.select(
        *TICK.key,
        from_utc("datetime", db_tz).alias("datetime_local"),
        from_utc("localtime", db_tz).alias("localtime_local"),
    )


def range_bounds_to_utc(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Each load request's bounds in UTC, and the first and last partition the range touches."""
    return range_bounds(read_load_requests(spark, folder), db_tz)


def _save_inputs(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str):
    prepared = batches.prepared_arrivals(read_arrivals(spark, folder, spec), spec, db_tz)
    return prepared, upsert.latest_per_key(prepared, spec)


def _stored_near(spark: SparkSession, folder: str, spec: TableSpec, winners: DataFrame) -> DataFrame:
    """Stored rows that can share a key with ``winners``: those in the winners' partitions and,
    when the list is short, with their symbols. The rest of the store is never shuffled."""
    parts = [r[0] for r in winners.select(PART).distinct().collect()]
    nearby = given_store(spark, folder, spec).where(F.col(PART).isin(parts))
    return restrict_to_codes(nearby, winners)


def save_changes(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str) -> DataFrame:
    prepared, winners = _save_inputs(spark, folder, spec, db_tz)
    winners = materialize(winners, f"winners-{spec.name}")
    return upsert.save_changes(winners, _stored_near(spark, folder, spec, winners), prepared, spec)


def bar_save_changes(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per bar series, what saving all incoming bars does: keys inserted, replaced, revived."""
    return save_changes(spark, folder, BAR, db_tz)


def tick_save_changes(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per tick instrument, what saving all incoming ticks does: keys inserted, replaced, revived."""
    return save_changes(spark, folder, TICK, db_tz)


def revivals(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str) -> DataFrame:
    _, winners = _save_inputs(spark, folder, spec, db_tz)
    winners = materialize(winners, f"winners-{spec.name}")
    return upsert.revivals(winners, _stored_near(spark, folder, spec, winners), spec)


def bar_revivals(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Deleted stored bars that an incoming bar makes live again."""
    return revivals(spark, folder, BAR, db_tz)


def tick_revivals(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Deleted stored ticks that an incoming tick makes live again."""
    return revivals(spark, folder, TICK, db_tz)


def replayed(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str) -> DataFrame:
    """The store after all saves and deletes in their recorded order, as a DataFrame."""
    _, winners = _save_inputs(spark, folder, spec, db_tz)
    deletes = read_series_deletes(spark, folder, spec)
    return upsert.keep_latest(replayed_store(given_store(spark, folder, spec), winners, deletes, spec), spec)


def bar_overview_after_history(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """The bar overview of the store that replaying every save and delete leaves."""
    return overview.overview(replayed(spark, folder, BAR, db_tz), BAR, db_tz)


def tick_overview_after_history(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """The tick overview of the store that replaying every save and delete leaves."""
    return overview.overview(replayed(spark, folder, TICK, db_tz), TICK, db_tz)


def replay_delete_counts(spark: SparkSession, folder: str, spec: TableSpec, db_tz: str) -> DataFrame:
    prepared = batches.prepared_arrivals(read_arrivals(spark, folder, spec), spec, db_tz)
    deletes = read_series_deletes(spark, folder, spec)
    return replayed_delete_counts(read_given_store(spark, folder, spec), prepared, deletes, spec)


def replay_bar_delete_counts(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Live bars each delete request flags at its moment in the ordered replay."""
    return replay_delete_counts(spark, folder, BAR, db_tz)


def replay_tick_delete_counts(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Live ticks each delete request flags at its moment in the ordered replay."""
    return replay_delete_counts(spark, folder, TICK, db_tz)


def bar_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per bar series, live bars whose measures break price rules: high below low, close
    outside the range, prices at or below zero, NaN volume or turnover."""
    return quality.bar_quality(read_given_store(spark, folder, BAR))


def tick_book_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per tick instrument, live ticks with a crossed book, a price outside the limits, or an
    empty top level."""
    return quality.tick_book(read_given_store(spark, folder, TICK))


# DuckDB statements of what the reports above return, over the input tables.


def _exchange_overview_sql(t: str) -> str:
    others = ", ".join(c for c in sql.SERIES[t] if c != "exchange")
    return f"""SELECT exchange, count(DISTINCT ({others})) AS series_count, count(*) AS count,
  {sql.from_utc('min(datetime)')} AS start_datetime, {sql.from_utc('max(datetime)')} AS end_datetime
FROM {t}_store WHERE NOT deleted GROUP BY exchange"""


def _series_status_sql(t: str) -> str:
    return f"""SELECT {sql.series(t)}, count(*) FILTER (WHERE NOT deleted) AS live_count,
  count(*) FILTER (WHERE deleted) AS deleted_count,
  CASE WHEN count(*) FILTER (WHERE deleted) = 0 THEN 'live'
       WHEN count(*) FILTER (WHERE NOT deleted) = 0 THEN 'deleted'
       ELSE 'partly deleted' END AS status
FROM {t}_store GROUP BY ALL"""


def _live_count_sql(t: str) -> str:
    on = " AND ".join(f"r.{c} = c.{c}" for c in sql.SERIES[t])
    return f"""SELECT r.request_id, coalesce(c.n, 0) AS live_count
FROM series_deletes r LEFT JOIN
  (SELECT {sql.series(t)}, count(*) AS n FROM {t}_store WHERE NOT deleted GROUP BY ALL) c ON {on}
WHERE r.table_name = '{t}'"""


def _unmatched_sql(t: str) -> str:
    on = " AND ".join(f"s.{c} = r.{c}" for c in sql.SERIES[t])
    return f"""SELECT request_id, table_name, symbol, exchange, interval FROM series_deletes r
WHERE table_name = '{t}' AND NOT EXISTS (SELECT 1 FROM {t}_store s WHERE {on})"""


def _save_changes_sql(t: str) -> str:
    had = ", max(CAST(localtime IS NOT NULL AS INT)) AS had_local" if t == "tick" else ""
    cleared = (
        ", count(*) FILTER (WHERE st.had_local = 1 AND w.localtime IS NULL) AS localtime_cleared"
        if t == "tick"
        else ""
    )
    on = " AND ".join(f"a.{c} = c.{c}" for c in sql.SERIES[t])
    return f"""WITH {sql.winners_cte(t)},
st AS (SELECT {sql.key(t)}, min(CAST(deleted AS INT)) AS was_deleted{had} FROM {t}_store GROUP BY ALL),
c AS (SELECT {sql.series(t, 'w.')},
        count(*) FILTER (WHERE st.was_deleted IS NULL) AS inserted,
        count(*) FILTER (WHERE st.was_deleted = 0) AS replaced,
        count(*) FILTER (WHERE st.was_deleted = 1) AS revived{cleared}
      FROM winners w LEFT JOIN st ON {sql.same_key(t, 'w', 'st')} GROUP BY ALL),
a AS (SELECT {sql.series(t)}, count(DISTINCT seq) AS arrivals FROM prepared GROUP BY ALL)
SELECT {sql.series(t, 'c.')}, a.arrivals, c.inserted, c.replaced, c.revived{', c.localtime_cleared' if t == 'tick' else ''}
FROM c JOIN a ON {on}"""


def _revivals_sql(t: str) -> str:
    return f"""WITH {sql.winners_cte(t)}
SELECT DISTINCT {sql.key(t, 's.')}, w.seq AS winner_seq
FROM {t}_store s JOIN winners w ON {sql.same_key(t, 's', 'w')} WHERE s.deleted"""


def _overview_after_history_sql(t: str) -> str:
    return f"""WITH {sql.replayed_store_cte(t)},
{sql.overview_from(t, 'final')}"""


def _replay_delete_counts_sql(t: str) -> str:
    s = sql.series(t)
    on_saves = " AND ".join(f"x.{c} = r.{c}" for c in sql.SERIES[t])
    return f"""WITH {sql.winners_cte(t)},
req AS (SELECT request_id, batch_id, {s},
          lag(batch_id) OVER (PARTITION BY {s} ORDER BY batch_id, request_id) AS prev,
          row_number() OVER (PARTITION BY {s} ORDER BY batch_id, request_id) = 1 AS first
        FROM series_deletes WHERE table_name = '{t}'),
saves AS (SELECT DISTINCT {sql.key(t)}, batch_id FROM prepared),
hits AS (
  SELECT r.request_id, {sql.key(t, 'x.')} FROM saves x JOIN req r ON {on_saves}
  WHERE x.batch_id <= r.batch_id AND (r.prev IS NULL OR x.batch_id > r.prev)
  UNION
  SELECT r.request_id, {sql.key(t, 'x.')} FROM {t}_store x JOIN req r ON {on_saves}
  WHERE r.first AND NOT x.deleted)
SELECT r.request_id, CAST(count(h.request_id) AS BIGINT) AS deleted_count
FROM req r LEFT JOIN hits h ON h.request_id = r.request_id GROUP BY r.request_id"""


BAR_OVERVIEW_SQL = f"WITH {sql.overview_from('bar', 'bar_store')}"
TICK_OVERVIEW_SQL = f"WITH {sql.overview_from('tick', 'tick_store')}"
APPROX_BAR_OVERVIEW_SQL = f"WITH {sql.overview_from('bar', 'bar_store', False, 'approx_count')}"
APPROX_TICK_OVERVIEW_SQL = f"WITH {sql.overview_from('tick', 'tick_store', False, 'approx_count')}"
EXCHANGE_BAR_OVERVIEW_SQL = _exchange_overview_sql("bar")
EXCHANGE_TICK_OVERVIEW_SQL = _exchange_overview_sql("tick")
BAR_SERIES_STATUS_SQL = _series_status_sql("bar")
TICK_SERIES_STATUS_SQL = _series_status_sql("tick")
STORE_DUPLICATE_KEYS_SQL = """SELECT 'bar' AS table_name, symbol, exchange, interval, datetime, count(*) AS copies
FROM bar_store GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'tick' AS table_name, symbol, exchange, NULL AS interval, datetime, count(*) AS copies
FROM tick_store GROUP BY symbol, exchange, datetime HAVING count(*) > 1"""
BAR_LIVE_COUNT_SQL = _live_count_sql("bar")
TICK_LIVE_COUNT_SQL = _live_count_sql("tick")
UNMATCHED_DELETE_REQUESTS_SQL = f"{_unmatched_sql('bar')}\nUNION ALL\n{_unmatched_sql('tick')}"
BAR_TIMES_FROM_UTC_SQL = (
    f"SELECT symbol, exchange, interval, datetime, {sql.from_utc('datetime')} AS datetime_local FROM bar_store"
)
TICK_TIMES_FROM_UTC_SQL = f"""SELECT symbol, exchange, datetime, {sql.from_utc('datetime')} AS datetime_local,
  {sql.from_utc('localtime')} AS localtime_local FROM tick_store"""
RANGE_BOUNDS_TO_UTC_SQL = f"""SELECT request_id, {sql.to_utc('start_time')} AS start_utc, {sql.to_utc('end_time')} AS end_utc,
  CASE table_name WHEN 'bar' THEN {sql.part('bar', sql.to_utc('start_time'))}
                  WHEN 'tick' THEN {sql.part('tick', sql.to_utc('start_time'))} END AS first_part,
  CASE table_name WHEN 'bar' THEN {sql.part('bar', sql.to_utc('end_time'))}
                  WHEN 'tick' THEN {sql.part('tick', sql.to_utc('end_time'))} END AS last_part
FROM load_requests"""
BAR_SAVE_CHANGES_SQL = _save_changes_sql("bar")
TICK_SAVE_CHANGES_SQL = _save_changes_sql("tick")
BAR_REVIVALS_SQL = _revivals_sql("bar")
TICK_REVIVALS_SQL = _revivals_sql("tick")
BAR_OVERVIEW_AFTER_HISTORY_SQL = _overview_after_history_sql("bar")
TICK_OVERVIEW_AFTER_HISTORY_SQL = _overview_after_history_sql("tick")
REPLAY_BAR_DELETE_COUNTS_SQL = _replay_delete_counts_sql("bar")
REPLAY_TICK_DELETE_COUNTS_SQL = _replay_delete_counts_sql("tick")
BAR_QUALITY_AUDIT_SQL = """SELECT symbol, exchange, interval, count(*) AS live_count,
  count(*) FILTER (WHERE high_price < low_price) AS high_below_low,
  count(*) FILTER (WHERE high_price >= low_price AND (close_price > high_price OR close_price < low_price))
    AS close_outside_range,
  count(*) FILTER (WHERE open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0)
    AS non_positive_price,
  count(*) FILTER (WHERE isnan(volume) OR isnan(turnover)) AS nan_activity
FROM bar_store WHERE NOT deleted GROUP BY ALL"""
TICK_BOOK_AUDIT_SQL = """SELECT symbol, exchange, count(*) AS live_count,
  count(*) FILTER (WHERE bid_price_1 > 0 AND ask_price_1 > 0 AND bid_price_1 >= ask_price_1) AS crossed_book,
  count(*) FILTER (WHERE last_price > 0 AND limit_up > 0 AND limit_down > 0
                   AND (last_price > limit_up OR last_price < limit_down)) AS outside_limits,
  count(*) FILTER (WHERE bid_volume_1 = 0 OR ask_volume_1 = 0) AS empty_top_level
FROM tick_store WHERE NOT deleted GROUP BY ALL"""

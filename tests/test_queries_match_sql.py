"""Every query against its DuckDB statement, on the smallest tables and on the odd ones."""

import pytest

from conftest import tables
from duckdb_compare import differences
from ticklake.plans import feeds, stores, writes

CASES = {
    "bar_feed_overview": (feeds.bar_feed_overview, feeds.BAR_FEED_OVERVIEW_SQL),
    "tick_feed_overview": (feeds.tick_feed_overview, feeds.TICK_FEED_OVERVIEW_SQL),
    "bar_batch_validation": (feeds.bar_batch_validation, feeds.BAR_BATCH_VALIDATION_SQL),
    "tick_batch_validation": (feeds.tick_batch_validation, feeds.TICK_BATCH_VALIDATION_SQL),
    "bar_batch_partitions": (feeds.bar_batch_partitions, feeds.BAR_BATCH_PARTITIONS_SQL),
    "tick_batch_partitions": (feeds.tick_batch_partitions, feeds.TICK_BATCH_PARTITIONS_SQL),
    "bar_superseded_arrivals": (feeds.bar_superseded_arrivals, feeds.BAR_SUPERSEDED_ARRIVALS_SQL),
    "tick_superseded_arrivals": (feeds.tick_superseded_arrivals, feeds.TICK_SUPERSEDED_ARRIVALS_SQL),
    "bar_lateness_profile": (feeds.bar_lateness_profile, feeds.BAR_LATENESS_PROFILE_SQL),
    "tick_lateness_profile": (feeds.tick_lateness_profile, feeds.TICK_LATENESS_PROFILE_SQL),
    "bar_times_to_utc": (feeds.bar_times_to_utc, feeds.BAR_TIMES_TO_UTC_SQL),
    "tick_times_to_utc": (feeds.tick_times_to_utc, feeds.TICK_TIMES_TO_UTC_SQL),
    "unknown_bar_codes": (feeds.unknown_bar_codes, feeds.UNKNOWN_BAR_CODES_SQL),
    "unknown_tick_codes": (feeds.unknown_tick_codes, feeds.UNKNOWN_TICK_CODES_SQL),
    "bar_overview": (stores.bar_overview, stores.BAR_OVERVIEW_SQL),
    "tick_overview": (stores.tick_overview, stores.TICK_OVERVIEW_SQL),
    "approx_bar_overview": (stores.approx_bar_overview, stores.APPROX_BAR_OVERVIEW_SQL),
    "approx_tick_overview": (stores.approx_tick_overview, stores.APPROX_TICK_OVERVIEW_SQL),
    "exchange_bar_overview": (stores.exchange_bar_overview, stores.EXCHANGE_BAR_OVERVIEW_SQL),
    "exchange_tick_overview": (stores.exchange_tick_overview, stores.EXCHANGE_TICK_OVERVIEW_SQL),
    "bar_series_status": (stores.bar_series_status, stores.BAR_SERIES_STATUS_SQL),
    "tick_series_status": (stores.tick_series_status, stores.TICK_SERIES_STATUS_SQL),
    "store_duplicate_keys": (stores.store_duplicate_keys, stores.STORE_DUPLICATE_KEYS_SQL),
    "bar_live_count": (stores.bar_live_count, stores.BAR_LIVE_COUNT_SQL),
    "tick_live_count": (stores.tick_live_count, stores.TICK_LIVE_COUNT_SQL),
    "unmatched_delete_requests": (stores.unmatched_delete_requests, stores.UNMATCHED_DELETE_REQUESTS_SQL),
    "bar_times_from_utc": (stores.bar_times_from_utc, stores.BAR_TIMES_FROM_UTC_SQL),
    "tick_times_from_utc": (stores.tick_times_from_utc, stores.TICK_TIMES_FROM_UTC_SQL),
    "range_bounds_to_utc": (stores.range_bounds_to_utc, stores.RANGE_BOUNDS_TO_UTC_SQL),
    "bar_save_changes": (stores.bar_save_changes, stores.BAR_SAVE_CHANGES_SQL),
    "tick_save_changes": (stores.tick_save_changes, stores.TICK_SAVE_CHANGES_SQL),
    "bar_revivals": (stores.bar_revivals, stores.BAR_REVIVALS_SQL),
    "tick_revivals": (stores.tick_revivals, stores.TICK_REVIVALS_SQL),
    "bar_overview_after_history": (stores.bar_overview_after_history, stores.BAR_OVERVIEW_AFTER_HISTORY_SQL),
    "tick_overview_after_history": (stores.tick_overview_after_history, stores.TICK_OVERVIEW_AFTER_HISTORY_SQL),
    "replay_bar_delete_counts": (stores.replay_bar_delete_counts, stores.REPLAY_BAR_DELETE_COUNTS_SQL),
    "replay_tick_delete_counts": (stores.replay_tick_delete_counts, stores.REPLAY_TICK_DELETE_COUNTS_SQL),
    "bar_quality_audit": (stores.bar_quality_audit, stores.BAR_QUALITY_AUDIT_SQL),
    "tick_book_audit": (stores.tick_book_audit, stores.TICK_BOOK_AUDIT_SQL),
    "create_market_tables": (writes.create_market_tables, writes.CREATE_MARKET_TABLES_SQL),
    "save_bars": (writes.save_bars, writes.SAVE_BARS_SQL),
    "save_ticks": (writes.save_ticks, writes.SAVE_TICKS_SQL),
    "backfill_bars": (writes.backfill_bars, writes.BACKFILL_BARS_SQL),
    "backfill_ticks": (writes.backfill_ticks, writes.BACKFILL_TICKS_SQL),
    "bar_partition_counts": (writes.bar_partition_counts, writes.BAR_PARTITION_COUNTS_SQL),
    "tick_partition_counts": (writes.tick_partition_counts, writes.TICK_PARTITION_COUNTS_SQL),
    "delete_bar_series": (writes.delete_bar_series, writes.DELETE_BAR_SERIES_SQL),
    "delete_tick_series": (writes.delete_tick_series, writes.DELETE_TICK_SERIES_SQL),
    "export_live_bars": (writes.export_live_bars, writes.EXPORT_LIVE_BARS_SQL),
    "export_live_ticks": (writes.export_live_ticks, writes.EXPORT_LIVE_TICKS_SQL),
    "replay_bar_history": (writes.replay_bar_history, writes.REPLAY_BAR_HISTORY_SQL),
    "replay_tick_history": (writes.replay_tick_history, writes.REPLAY_TICK_HISTORY_SQL),
    "load_bars": (writes.load_bars, writes.LOAD_BARS_SQL),
    "load_ticks": (writes.load_ticks, writes.LOAD_TICKS_SQL),
    "load_request_sizes": (writes.load_request_sizes, writes.LOAD_REQUEST_SIZES_SQL),
    "load_window_coverage": (writes.load_window_coverage, writes.LOAD_WINDOW_COVERAGE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    query, sql = CASES[name]
    folder = tables(scale)
    assert differences(query(spark, folder), folder, sql) == []

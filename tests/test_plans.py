"""Physical plans: scans are pruned and filtered, and no row-at-a-time Python runs."""

import contextlib
import io
import re

import pytest

from conftest import tables
from ticklake.plans import feeds, stores, writes


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_load_reads_only_requested_partitions(spark):
    text = plan(writes.load_ticks(spark, tables("sf0.001")))
    assert re.search(r"PartitionFilters: \[part#\d+ IN \(", text)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "deleted" in line]
    assert pushed
    for wanted in ("IsNotNull(deleted)", "Not(EqualTo(deleted,true))", "GreaterThanOrEqual(symbol,", "LessThanOrEqual(symbol,"):
        assert all(wanted in line for line in pushed)


def test_overview_scan_reads_four_columns(spark):
    text = plan(stores.approx_tick_overview(spark, tables("sf0.001")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert any("struct<symbol:string,exchange:string,datetime:timestamp_ntz,deleted:boolean>" in s for s in schemas)


QUERIES = [
    feeds.bar_feed_overview,
    feeds.tick_lateness_profile,
    stores.bar_overview,
    stores.tick_save_changes,
    stores.replay_bar_delete_counts,
    stores.bar_overview_after_history,
    writes.load_bars,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, query):
    text = plan(query(spark, tables("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_winner_aggregate_combines_before_the_shuffle(spark):
    text = plan(feeds.bar_superseded_arrivals(spark, tables("sf0.001")))
    # A bar's winner is found by an aggregate with a partial step before its exchange.
    assert "partial_max(struct(seq" in text

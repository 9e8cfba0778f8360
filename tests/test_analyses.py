"""Analyses of stored data on small rows made up for the tests, beside plain Python versions."""

import datetime as dt
import math
import random

import pytest

from conftest import tables
from duckdb_compare import differences
from ticklake.operators.backtest import breakout_results
from ticklake.operators.books import order_slippage
from ticklake.operators.continuous import continuous_bars
from ticklake.operators.gaps import interval_gaps
from ticklake.operators.neighbours import as_of_join, with_previous
from ticklake.operators.resample import bars_from_ticks
from ticklake.plans import analyses
from ticklake.tables import BAR, TICK

CASES = {
    "bar_start_quotes": (analyses.bar_start_quotes, analyses.BAR_START_QUOTES_SQL),
    "build_bars_from_ticks": (analyses.build_bars_from_ticks, analyses.BUILD_BARS_FROM_TICKS_SQL),
    "bar_interval_gaps": (analyses.bar_interval_gaps, analyses.BAR_INTERVAL_GAPS_SQL),
    "breakout_backtest": (analyses.breakout_backtest, analyses.BREAKOUT_BACKTEST_SQL),
    "market_order_slippage": (analyses.market_order_slippage, analyses.MARKET_ORDER_SLIPPAGE_SQL),
    "continuous_futures_bars": (analyses.continuous_futures_bars, analyses.CONTINUOUS_FUTURES_BARS_SQL),
    "momentum_portfolio_backtest": (analyses.momentum_portfolio_backtest, analyses.MOMENTUM_PORTFOLIO_BACKTEST_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    query, sql = CASES[name]
    assert differences(query(spark, tables(scale)), tables(scale), sql) == []


def at(text):
    return dt.datetime.fromisoformat(text)


def rows_of(spark, spec, rows):
    """Stored rows from dictionaries; columns left out are null, and rows are live."""
    full = [tuple({"deleted": False, **r}.get(c) for c in spec.columns) for r in rows]
    return spark.createDataFrame(full, spec.store_schema)


def test_as_of_join_takes_one_row_whole_across_chunks(spark):
    # The session's zone skips 02:00 to 03:00 on this day; stored times are UTC and have no gap.
    right = spark.createDataFrame(
        [("a", at("2024-03-10 01:59:59"), 1.0, 5.0), ("a", at("2024-03-10 02:30:00"), None, 6.0), ("b", at("2024-03-10 02:31:00"), 2.0, 7.0)],
        "s string, t timestamp_ntz, price double, size double",
    )
    times = ["2024-03-10 01:00:00", "2024-03-10 02:29:59.999999", "2024-03-10 02:30:00", "2024-03-10 03:00:00", "2024-05-01 00:00:00"]
    left = spark.createDataFrame([("a", at(t), i) for i, t in enumerate(times)] + [("c", at(times[0]), 9)], "s string, t timestamp_ntz, price int")
    got = {r["price"]: r["match"] and tuple(r["match"]) for r in as_of_join(left, right, ["s"], "t").collect()}
    first, second = (at("2024-03-10 01:59:59"), 1.0, 5.0), (at("2024-03-10 02:30:00"), None, 6.0)
    assert got == {0: None, 1: first, 2: second, 3: second, 4: second, 9: None}


def test_previous_row_across_chunks(spark):
    times = sorted(at("2024-03-10 00:00:00") + dt.timedelta(seconds=random.Random(1).randrange(10**6) * i % 10**6) for i in range(1, 80))
    df = spark.createDataFrame([("a", t, i) for i, t in enumerate(times)], "s string, t timestamp_ntz, n int")
    got = with_previous(df, ["s"], "t", ["n"]).orderBy("t").collect()
    assert [r["previous"] and r["previous"]["n"] for r in got] == [None, *range(78)]


def test_bars_measure_the_first_tick_of_a_day_against_an_earlier_day(spark):
    tick = {"symbol": "a", "exchange": "X"}
    ticks = [
        {"datetime": at("2024-03-08 15:59:30"), "last_price": 10.0, "volume": 100.0, "turnover": 5.0, "open_interest": 1.0},
        {"datetime": at("2024-03-08 15:59:40"), "last_price": 12.0, "volume": 130.0, "turnover": math.nan, "open_interest": 2.0},
        {"datetime": at("2024-03-08 15:59:50"), "last_price": 0.0, "volume": 500.0},  # no price: does not count
        {"datetime": at("2024-03-08 16:00:00"), "last_price": 9.0, "volume": 150.0, "turnover": 9.0, "open_interest": None},
        {"datetime": at("2024-03-11 01:00:00"), "last_price": 11.0, "volume": 20.0, "turnover": 19.0},  # totals start anew
        {"datetime": at("2024-03-11 01:00:01"), "last_price": 99.0, "volume": 21.0, "deleted": True},
    ]
    got = bars_from_ticks(rows_of(spark, TICK, [tick | t for t in ticks]), "Asia/Shanghai").collect()
    bars = {(r["interval"], str(r["datetime"])): r for r in got}
    assert len(got) == len(bars) == 3 + 3 + 3 + 2
    minute = bars["1m", "2024-03-08 15:59:00"]
    assert [minute[c] for c in BAR.measures] == [30.0, 0.0, 2.0, 10.0, 12.0, 10.0, 12.0]
    # Midnight in Shanghai is 16:00 UTC: a new day, and on Monday a new week.
    assert bars["d", "2024-03-07 16:00:00"]["close_price"] == 12.0
    saturday = bars["d", "2024-03-08 16:00:00"]
    assert (saturday["volume"], saturday["turnover"], saturday["open_interest"]) == (20.0, 0.0, None)
    week = bars["w", "2024-03-03 16:00:00"]
    assert [week[c] for c in BAR.measures] == [50.0, 0.0, None, 10.0, 12.0, 9.0, 9.0]
    assert bars["w", "2024-03-10 16:00:00"]["turnover"] == 10.0


def test_gaps_count_due_times_only(spark):
    due = ["09:00", "10:00", "10:00", "11:00", "14:00"]
    calendar = spark.createDataFrame(
        [("X", "1h", at(f"2024-03-{d} {t}")) for d in ("08", "11") for t in due] + [("X", "1h", None)],
        "exchange string, interval string, datetime timestamp_ntz",
    )
    series = {"symbol": "a", "exchange": "X", "interval": "1h"}
    live = [f"2024-03-08 {t}" for t in ("09:00", "11:00", "12:30", "14:00")] + ["2024-03-11 11:00", "2024-03-12 00:00"]
    bars = [series | {"datetime": at(t)} for t in live] + [series | {"datetime": at("2024-03-08 10:00"), "deleted": True}]
    bars += [series | {"exchange": "Y", "datetime": at(t)} for t in live]
    got = interval_gaps(rows_of(spark, BAR, bars), calendar, "UTC").orderBy("gap_start").collect()
    assert [(str(r["gap_start"]), str(r["gap_end"]), r["missing_bars"]) for r in got] == [
        ("2024-03-08 09:00:00", "2024-03-08 11:00:00", 1),
        ("2024-03-08 14:00:00", "2024-03-11 11:00:00", 2),
        ("2024-03-11 11:00:00", "2024-03-12 00:00:00", 1),
    ]


def backtested(bars, width):
    """The rule applied bar by bar."""
    position = trades = 0
    profit = peak = fall = 0.0
    for i, (_, _, close) in enumerate(bars):
        if i:
            profit += position * (close - bars[i - 1][2])
            peak = max(peak, profit)
            fall = max(fall, peak - profit)
        if i >= width:
            before = bars[i - width : i]
            new = 1 if close > max(b[0] for b in before) else -1 if close < min(b[1] for b in before) else position
            trades += new != position
            position = new
    return len(bars), trades, position, pytest.approx(profit, abs=1e-6), pytest.approx(fall, abs=1e-6)


@pytest.mark.parametrize("chunk_bars", [1, 7, 50, 10_000])
def test_backtest_equals_the_rule_applied_bar_by_bar(spark, chunk_bars):
    rng = random.Random(4)
    series, rows = {"a": 260, "b": 8, "c": 1}, []
    prices = {}
    for symbol, count in series.items():
        close, prices[symbol] = 100.0, []
        for i in range(count):
            close += rng.choice([-2, -1, -0.5, 0, 0.5, 1, 2.25])
            prices[symbol].append((close + rng.random(), close - rng.random(), close))
            time = at("2024-01-30 00:00:00") + dt.timedelta(hours=i)
            columns = dict(zip(("high_price", "low_price", "close_price"), prices[symbol][-1]))
            rows.append({"symbol": symbol, "exchange": "X", "interval": "1h", "datetime": time} | columns)
    # A bar without a finite price does not count.
    rows.append(rows[100] | {"datetime": rows[100]["datetime"] + dt.timedelta(minutes=1), "high_price": math.inf})
    got = breakout_results(rows_of(spark, BAR, rows), windows=(3, 10), chunk_bars=chunk_bars).collect()
    assert len(got) == 6
    for r in got:
        assert tuple(r)[4:] == backtested(prices[r["symbol"]], r["window_bars"])


def test_orders_take_book_levels_in_turn(spark):
    book = {"bid_price_1": 9.0, "ask_price_1": 11.0, "ask_volume_1": 4.0, "ask_price_2": float("nan"), "ask_volume_2": 50.0}
    book |= {"ask_price_3": 12.0, "ask_volume_3": 6.0, "bid_volume_1": None}
    ticks = [
        {"symbol": "a", "exchange": "X", "datetime": at("2024-01-02 09:00"), **book},
        {"symbol": "a", "exchange": "X", "datetime": at("2024-01-02 09:01"), **book, "ask_volume_3": 5.0},
        {"symbol": "a", "exchange": "X", "datetime": at("2024-01-02 09:02"), **book, "bid_price_1": 0.0},
    ]
    got = {(r.side, r.order_volume): r[4:] for r in order_slippage(rows_of(spark, TICK, ticks), (10, 100)).collect()}
    assert got["buy", 10] == (2, 1, pytest.approx((4 * 11 + 6 * 12) / 10 - 10))
    assert got["buy", 100] == got["sell", 10] == got["sell", 100] == (2, 0, None)


def test_continuous_history_has_no_jump_where_contracts_change(spark):
    def bar(symbol, day, close, interest):
        prices = dict.fromkeys(("open_price", "high_price", "low_price", "close_price"), close)
        return {"symbol": symbol, "exchange": "X", "interval": "d", "datetime": at(day), "open_interest": interest, **prices}

    bars = [bar("c2401", "2024-01-02", 100.0, 9.0), bar("c2402", "2024-01-02", 110.0, 9.0), bar("c2402", "2024-01-03", 220.0, 5.0)]
    bars += [bar("c2401x", "2024-01-03", 1.0, 99.0), bar("c2403", "2024-01-04", 110.0, 1.0)]
    got = [(r.symbol, r.close_price, r.adjustment) for r in continuous_bars(rows_of(spark, BAR, bars)).orderBy("datetime").collect()]
    # The first ratio is 220 / 100 and the second 110 / 220.
    assert got == [("c2401", pytest.approx(110.0), pytest.approx(1.1)), ("c2402", 110.0, 0.5), ("c2403", 110.0, 1.0)]

"""Analyses of stored market data: quotes for bars, bars from ticks, gaps, order costs, continuous
futures, and backtests.

Each takes a session and the folder of input tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.flags import live
from ticklake.functions.times import DEFAULT_DB_TZ
from ticklake.operators.backtest import breakout_results
from ticklake.operators.books import order_slippage
from ticklake.operators.continuous import continuous_bars
from ticklake.operators.gaps import interval_gaps
from ticklake.operators.momentum import momentum_results
from ticklake.operators.neighbours import as_of_join
from ticklake.operators.resample import bars_from_ticks
from ticklake.plans import sqlparts as sql
from ticklake.plans.jobs import conform, save_into
from ticklake.plans.writes import stored_copy
from ticklake.sources.inputs import read_given_store, read_trading_calendar
from ticklake.sources.store import read_store
from ticklake.tables import BAR, TICK
from ticklake.workspace import materialize

QUOTE = ("last_price", "bid_price_1", "ask_price_1", "bid_volume_1", "ask_volume_1")


def bar_start_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every live stored bar with the quote standing when it starts, so that a backtest fills orders at real
    prices. The quote is the instrument's latest live tick at or before the bar's time, of any age."""
    bars = read_given_store(spark, folder, BAR).where(live()).select(*BAR.key, "open_price")
    ticks = read_given_store(spark, folder, TICK).where(live())
    quotes = ticks.select(*TICK.series, "datetime", *QUOTE)
    joined = as_of_join(bars, quotes, TICK.series, "datetime", "quote")
    return joined.select(*bars.columns, F.col("quote.datetime").alias("tick_datetime"), *[f"quote.{c}" for c in QUOTE])


def build_bars_from_ticks(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Minute, hourly, daily and weekly bars of all live stored ticks, saved into the bar store. Returns the
    bars built, as the store holds them; all other stored bars stay as they are."""
    path = stored_copy(spark, folder, BAR, "built-bars")
    built = materialize(bars_from_ticks(read_given_store(spark, folder, TICK), db_tz), "bars-from-ticks")
    save_into(spark, path, BAR, conform(built, BAR), "UTC")
    return read_store(spark, path, BAR).select(*BAR.columns).join(built.select(*BAR.key), list(BAR.key), "left_semi")


def bar_interval_gaps(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Holes in stored bar history that a backfill should close: consecutive live bars with due times of the
    trading calendar between them."""
    return interval_gaps(read_given_store(spark, folder, BAR), read_trading_calendar(spark, folder), db_tz)


def breakout_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """A channel-breakout rule with windows of 10, 20 and 55 bars, run on every stored bar series."""
    return breakout_results(read_given_store(spark, folder, BAR))


def market_order_slippage(spark: SparkSession, folder: str) -> DataFrame:
    """What market orders of 10, 100 and 1000 lose against the mid price on the books of all live stored ticks,
    as the slippage setting of backtests."""
    return order_slippage(read_given_store(spark, folder, TICK))


def continuous_futures_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The daily bars of successive futures contracts as one back-adjusted history per exchange, for backtests
    longer than one contract's life."""
    return continuous_bars(read_given_store(spark, folder, BAR))


def momentum_portfolio_backtest(spark: SparkSession, folder: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """A monthly portfolio that buys the fifth of all instruments that rose most in a year and sells the
    weakest fifth short."""
    return momentum_results(read_given_store(spark, folder, BAR), db_tz)


# DuckDB statements of what the queries above return, over the input tables.

BAR_START_QUOTES_SQL = f"""SELECT b.symbol, b.exchange, b.interval, b.datetime, b.open_price, t.datetime AS tick_datetime,
  {', '.join(f't.{c}' for c in QUOTE)}
FROM (SELECT * FROM bar_store WHERE NOT deleted) b
ASOF LEFT JOIN (SELECT * FROM tick_store WHERE NOT deleted) t
  ON b.symbol = t.symbol AND b.exchange = t.exchange AND b.datetime >= t.datetime"""


def _built_sql(interval: str, start: str) -> str:
    return f"""SELECT symbol, exchange, '{interval}' AS interval, {start} AS datetime,
  sum(dv) AS volume, sum(dt) AS turnover, arg_max(struct_pack(v := open_interest), datetime).v AS open_interest,
  arg_min(last_price, datetime) AS open_price, max(last_price) AS high_price, min(last_price) AS low_price,
  arg_max(last_price, datetime) AS close_price, false AS deleted
FROM moves GROUP BY symbol, exchange, {start}"""


_LOCAL = sql.from_utc("datetime")

BUILD_BARS_FROM_TICKS_SQL = f"""WITH counted AS (
  SELECT * FROM tick_store WHERE NOT deleted AND isfinite(last_price) AND last_price > 0),
rises AS (
  SELECT *, volume - lag(volume) OVER w AS rv, turnover - lag(turnover) OVER w AS rt
  FROM counted WINDOW w AS (PARTITION BY symbol, exchange ORDER BY datetime)),
moves AS (
  SELECT *, CASE WHEN isfinite(rv) AND rv > 0 THEN rv ELSE 0 END AS dv,
    CASE WHEN isfinite(rt) AND rt > 0 THEN rt ELSE 0 END AS dt FROM rises)
{_built_sql('1m', "date_trunc('minute', datetime)")}
UNION ALL {_built_sql('1h', "date_trunc('hour', datetime)")}
UNION ALL {_built_sql('d', sql.to_utc(f"CAST(date_trunc('day', {_LOCAL}) AS TIMESTAMP)"))}
UNION ALL {_built_sql('w', sql.to_utc(f"CAST(date_trunc('week', {_LOCAL}) AS TIMESTAMP)"))}"""

BAR_INTERVAL_GAPS_SQL = f"""WITH due AS (SELECT DISTINCT exchange, interval, {sql.to_utc('datetime')} AS due FROM trading_calendar),
pairs AS (
  SELECT symbol, exchange, interval, lag(datetime) OVER w AS gap_start, datetime AS gap_end
  FROM bar_store WHERE NOT deleted WINDOW w AS (PARTITION BY symbol, exchange, interval ORDER BY datetime))
SELECT p.symbol, p.exchange, p.interval, gap_start, gap_end, count(*) AS missing_bars
FROM pairs p JOIN due d ON p.exchange = d.exchange AND p.interval = d.interval AND d.due > gap_start AND d.due < gap_end
GROUP BY ALL"""


def _backtest_sql(width: int) -> str:
    return f"""SELECT symbol, exchange, interval, CAST({width} AS INTEGER) AS window_bars, count(*) AS bar_count,
  count(*) FILTER (WHERE held <> before) AS trades, CAST(arg_max(held, n) AS INTEGER) AS final_position,
  round(sum(earned), 6) AS profit, round(max(peak - total), 6) AS max_drawdown
FROM (SELECT *, greatest(max(total) OVER o, 0) AS peak FROM (SELECT *, sum(earned) OVER o AS total FROM (
  SELECT *, coalesce(before * (close_price - lag(close_price) OVER o), 0) AS earned FROM (
    SELECT *, coalesce(lag(held) OVER o, 0) AS before FROM (
      SELECT *, coalesce(last_value(signal IGNORE NULLS) OVER o, 0) AS held FROM (
        SELECT *, CASE WHEN n <= {width} THEN NULL
          WHEN close_price > max(high_price) OVER e THEN 1 WHEN close_price < min(low_price) OVER e THEN -1 END AS signal
        FROM counted WINDOW e AS (PARTITION BY symbol, exchange, interval ORDER BY n ROWS BETWEEN {width} PRECEDING AND 1 PRECEDING))
      WINDOW o AS (PARTITION BY symbol, exchange, interval ORDER BY n))
    WINDOW o AS (PARTITION BY symbol, exchange, interval ORDER BY n))
  WINDOW o AS (PARTITION BY symbol, exchange, interval ORDER BY n))
  WINDOW o AS (PARTITION BY symbol, exchange, interval ORDER BY n))
  WINDOW o AS (PARTITION BY symbol, exchange, interval ORDER BY n))
GROUP BY symbol, exchange, interval"""


BREAKOUT_BACKTEST_SQL = f"""WITH counted AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, exchange, interval ORDER BY datetime) AS n
  FROM bar_store WHERE NOT deleted AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price))
{' UNION ALL '.join(map(_backtest_sql, (10, 20, 55)))}"""


def _levels_sql(side: str, book: str) -> str:
    prices, volumes = (", ".join(f"{book}_{kind}_{i}" for i in range(1, 6)) for kind in ("price", "volume"))
    return f"""SELECT symbol, exchange, datetime, mid, '{side}' AS side, unnest([1, 2, 3, 4, 5]) AS level,
  unnest([{prices}]) AS price, unnest([{volumes}]) AS volume FROM counted"""


MARKET_ORDER_SLIPPAGE_SQL = f"""WITH counted AS (
  SELECT *, (bid_price_1 + ask_price_1) / 2 AS mid FROM tick_store
  WHERE NOT deleted AND isfinite(bid_price_1) AND bid_price_1 > 0 AND isfinite(ask_price_1) AND ask_price_1 > 0),
levels AS ({_levels_sql('buy', 'ask')} UNION ALL {_levels_sql('sell', 'bid')}),
usable AS (
  SELECT *, coalesce(isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0, false) AS ok FROM levels),
orders AS (
  SELECT * REPLACE (CASE WHEN ok THEN volume ELSE 0 END AS volume, CASE WHEN ok THEN price ELSE 0 END AS price)
  FROM usable, (SELECT unnest([10, 100, 1000]) AS order_volume)),
taken AS (
  SELECT *, greatest(0, least(volume, order_volume - coalesce(sum(volume) OVER (
    PARTITION BY symbol, exchange, datetime, side, order_volume ORDER BY level
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS part FROM orders),
fills AS (
  SELECT symbol, exchange, side, order_volume, sum(part) >= order_volume AS filled,
    sum(part * price) / order_volume - any_value(mid) AS loss
  FROM taken GROUP BY symbol, exchange, datetime, side, order_volume)
SELECT symbol, exchange, side, order_volume, count(*) AS tick_count, count(*) FILTER (WHERE filled) AS filled_count,
  avg(CASE side WHEN 'buy' THEN loss ELSE -loss END) FILTER (WHERE filled) AS slippage
FROM fills GROUP BY ALL"""

CONTINUOUS_FUTURES_BARS_SQL = """WITH counted AS (
  SELECT * FROM bar_store
  WHERE NOT deleted AND interval = 'd' AND regexp_full_match(symbol, '[A-Za-z]+[0-9]{4}') AND isfinite(open_interest)
    AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
    AND least(open_price, high_price, low_price, close_price) > 0),
leaders AS (
  SELECT *, lag(symbol) OVER (PARTITION BY exchange ORDER BY datetime) AS old FROM (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY exchange, datetime ORDER BY open_interest DESC, symbol) = 1)),
ratios AS (
  SELECT l.*, CASE WHEN l.old <> l.symbol THEN l.close_price / (
    SELECT arg_max(c.close_price, c.datetime) FROM counted c
    WHERE c.exchange = l.exchange AND c.symbol = l.old AND c.datetime <= l.datetime) END AS ratio
  FROM leaders l),
scaled AS (
  SELECT *, coalesce(product(ratio) OVER (
    PARTITION BY exchange ORDER BY datetime ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjustment
  FROM ratios)
SELECT exchange, datetime, symbol, open_price * adjustment AS open_price, high_price * adjustment AS high_price,
  low_price * adjustment AS low_price, close_price * adjustment AS close_price, volume, open_interest, adjustment
FROM scaled"""

MOMENTUM_PORTFOLIO_BACKTEST_SQL = f"""WITH closes AS (
  SELECT symbol, exchange, CAST(date_trunc('month', {_LOCAL}) AS DATE) AS month, arg_max(close_price, datetime) AS close
  FROM bar_store WHERE NOT deleted AND interval = 'd' AND isfinite(close_price) AND close_price > 0 GROUP BY ALL),
ranked AS (
  SELECT c.month, coalesce(n.close / c.close - 1, 0) AS moved, count(*) OVER (PARTITION BY c.month) AS size,
    row_number() OVER (PARTITION BY c.month ORDER BY c.close / p.close DESC, c.symbol, c.exchange) AS place
  FROM closes c
  JOIN closes p ON p.symbol = c.symbol AND p.exchange = c.exchange AND p.month = c.month - INTERVAL 12 MONTH
  LEFT JOIN closes n ON n.symbol = c.symbol AND n.exchange = c.exchange AND n.month = c.month + INTERVAL 1 MONTH),
months AS (
  SELECT month, size AS ranked_count, size // 5 AS held_count,
    coalesce(avg(moved) FILTER (WHERE place <= size // 5), 0) AS long_return,
    coalesce(avg(moved) FILTER (WHERE place > size - size // 5), 0) AS short_return
  FROM ranked GROUP BY month, size)
SELECT *, long_return - short_return AS profit, sum(long_return - short_return) OVER (ORDER BY month) AS total_profit
FROM months"""

"""Building blocks of the DuckDB statements that state what the queries return.

The statements read the input tables registered as views under their own names and use the
database zone ``Asia/Shanghai``. They are kept beside the queries as plain SQL text so that
tests can run them with DuckDB and compare results.
"""

from __future__ import annotations

DB_TZ = "Asia/Shanghai"

SERIES = {"bar": ("symbol", "exchange", "interval"), "tick": ("symbol", "exchange")}
TIMES = {"bar": ("datetime",), "tick": ("datetime", "localtime")}
UNIT = {"bar": "month", "tick": "day"}


def to_utc(x: str) -> str:
    return f"timezone('UTC', timezone('{DB_TZ}', {x}))"


def from_utc(x: str) -> str:
    return f"timezone('{DB_TZ}', timezone('UTC', {x}))"


def part(t: str, x: str) -> str:
    return f"CAST(date_trunc('month', {x}) AS DATE)" if UNIT[t] == "month" else f"CAST({x} AS DATE)"


def series(t: str, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in SERIES[t])


def key(t: str, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in SERIES[t] + ("datetime",))


def same_key(t: str, a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} = {b}.{c}" for c in SERIES[t] + ("datetime",))


def missing(t: str) -> str:
    return " OR ".join(f"{c} IS NULL" for c in SERIES[t])


def winners_cte(t: str) -> str:
    """``bad``: rejected batches; ``prepared``: valid rows in UTC; ``winners``: one row per key."""
    times = ", ".join(f"{to_utc(c)} AS {c}" for c in TIMES[t])
    return f"""bad AS (SELECT DISTINCT batch_id FROM {t}_arrivals WHERE {missing(t)}),
prepared AS (
  SELECT * REPLACE ({times}) FROM {t}_arrivals
  WHERE batch_id NOT IN (SELECT batch_id FROM bad)),
winners AS (
  SELECT * FROM prepared
  QUALIFY row_number() OVER (PARTITION BY {key(t)} ORDER BY seq DESC) = 1)"""


def store_columns(t: str) -> list[str]:
    from ticklake.tables import SPECS

    return list(SPECS[t].columns)


def value_columns(t: str) -> list[str]:
    from ticklake.tables import SPECS

    return list(SPECS[t].values)


def saved_store_cte(t: str) -> str:
    """``saved``: the store after saving every valid incoming batch."""
    cols = ", ".join(store_columns(t)[:-1])
    return f"""{winners_cte(t)},
stored AS (SELECT DISTINCT * FROM {t}_store),
saved AS (
  SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE {same_key(t, 'w', 's')})
  UNION ALL
  SELECT {cols}, false AS deleted FROM winners)"""


def replayed_store_cte(t: str) -> str:
    """``final``: the store after every save and delete in recorded order."""
    cols = ", ".join(store_columns(t)[:-1])
    wcols = ", ".join(f"w.{c}" for c in store_columns(t)[:-1])
    scols = ", ".join(f"s.{c}" for c in store_columns(t)[:-1])
    on = " AND ".join(f"d.{c} = x.{c}" for c in SERIES[t])
    return f"""{winners_cte(t)},
ld AS (SELECT {series(t)}, max(batch_id) AS last_delete FROM series_deletes
       WHERE table_name = '{t}' GROUP BY ALL),
stored AS (SELECT DISTINCT * FROM {t}_store),
final AS (
  SELECT {scols}, (s.deleted OR d.last_delete IS NOT NULL) AS deleted
  FROM stored s LEFT JOIN ld d ON {on.replace('x.', 's.')}
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE {same_key(t, 'w', 's')})
  UNION ALL
  SELECT {wcols}, coalesce(d.last_delete >= w.batch_id, false) AS deleted
  FROM winners w LEFT JOIN ld d ON {on.replace('x.', 'w.')})"""


def overview_from(t: str, source: str, ranked: bool = True, count_name: str = "count") -> str:
    rank = f", row_number() OVER (ORDER BY {series(t)}) AS position" if ranked else ""
    count = "count" if count_name == "count" else f"CAST(count AS DOUBLE) AS {count_name}"
    return f"""summary AS (
  SELECT {series(t)}, count(*) AS count, min(datetime) AS f, max(datetime) AS l
  FROM {source} WHERE NOT deleted GROUP BY ALL)
SELECT {series(t)}, {count}, {from_utc('f')} AS start_datetime, {from_utc('l')} AS end_datetime{rank}
FROM summary"""


def requests_cte(t: str) -> str:
    return f"""req AS (
  SELECT request_id, {series(t)}, {to_utc('start_time')} AS s, {to_utc('end_time')} AS e
  FROM load_requests WHERE table_name = '{t}')"""


def matches(t: str, store: str) -> str:
    on = " AND ".join(f"r.{c} = b.{c}" for c in SERIES[t])
    return f"""{store} b JOIN req r ON {on}
WHERE NOT b.deleted AND b.datetime BETWEEN r.s AND r.e"""

"""Streaming saves equal batch saves, across restarts and micro-batch groupings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticklake.plans.jobs import replay_into, save_into, write_store_copy
from ticklake.sources.inputs import SERIES_DELETES_SCHEMA
from ticklake.sources.store import create_store, read_store
from ticklake.streaming.ingest import finish_replay, landing_stream, replay_stream, save_stream
from ticklake.tables import BAR, TICK

D = dt.datetime


def arrivals(spark):
    # Made-up bars for the test, with one batch missing a symbol.
    rows = []
    seq = 0
    for batch in range(1, 9):
        for i in range(6):
            seq += 1
            symbol = None if (batch == 4 and i == 2) else ("AAA" if i % 2 else "BBB")
            # Minutes repeat across batches, so later batches correct earlier ones; batch 6 is late.
            minute = (i + batch) % 5 if batch != 6 else i
            rows.append({
                "seq": seq, "batch_id": batch, "symbol": symbol, "exchange": "X1", "interval": "1m",
                "datetime": D(2024, 1 + batch % 3, 28, 23, minute), "volume": float(seq),
                "turnover": float("nan") if seq % 7 == 0 else 1.0, "open_interest": None,
                "open_price": 1.0, "high_price": 0.5, "low_price": 2.0, "close_price": float(seq),
                "gateway_name": "SIM",
            })
    return spark.createDataFrame(rows, BAR.arrival_schema)


def store_rows(spark, path):
    return sorted(
        tuple("NaN" if isinstance(x, float) and x != x else x for x in r)
        for r in read_store(spark, path, BAR).select(*BAR.columns).collect()
    )


def deletes(spark):
    rows = [(1, 2, "bar", "AAA", "X1", "1m"), (2, 5, "bar", "BBB", "X1", "1m"), (3, 5, "bar", "BBB", "X1", "1m"),
            (4, 20, "bar", "AAA", "X1", "1m")]
    return spark.createDataFrame(rows, SERIES_DELETES_SCHEMA)


def test_stream_save_equals_batch_save(spark, workdir):
    data = arrivals(spark)
    batch_store = f"{workdir}/batch"
    create_store(spark, batch_store, BAR)
    save_into(spark, batch_store, BAR, data, "Asia/Shanghai")

    stream_store, landing, checkpoint = f"{workdir}/stream", f"{workdir}/landing", f"{workdir}/ckpt"
    for lo, hi in [(1, 1), (2, 4), (5, 8)]:
        data.where(F.col("batch_id").between(lo, hi)).coalesce(1).write.mode("append").parquet(landing)
        query = save_stream(landing_stream(spark, landing, BAR.arrival_schema), stream_store, BAR, checkpoint,
                            "Asia/Shanghai")
        query.awaitTermination()
    assert store_rows(spark, stream_store) == store_rows(spark, batch_store)
    # A restart with nothing new changes nothing.
    save_stream(landing_stream(spark, landing, BAR.arrival_schema), stream_store, BAR, checkpoint,
                "Asia/Shanghai").awaitTermination()
    assert store_rows(spark, stream_store) == store_rows(spark, batch_store)


def test_stream_replay_holds_early_deletes(spark, workdir):
    data, requests = arrivals(spark), deletes(spark)
    batch_store = f"{workdir}/batch"
    create_store(spark, batch_store, BAR)
    replay_into(spark, batch_store, BAR, data, requests, "Asia/Shanghai")

    store, checkpoint = f"{workdir}/stream", f"{workdir}/ckpt"
    saves_landing, deletes_landing = f"{workdir}/saves", f"{workdir}/deletes"
    # Every delete request lands first, before the saves it must wait for.
    requests.write.parquet(deletes_landing)
    for lo, hi in [(1, 3), (4, 8)]:
        data.where(F.col("batch_id").between(lo, hi)).coalesce(1).write.mode("append").parquet(saves_landing)
        replay_stream(
            landing_stream(spark, saves_landing, BAR.arrival_schema),
            landing_stream(spark, deletes_landing, SERIES_DELETES_SCHEMA),
            store, BAR, checkpoint, "Asia/Shanghai",
        ).awaitTermination()
    assert finish_replay(spark, store, BAR) == 1
    assert store_rows(spark, store) == store_rows(spark, batch_store)


@pytest.mark.parametrize("spec", [BAR, TICK], ids=["bars", "ticks"])
def test_stream_replay_equals_batch_replay_wherever_deletes_land(spark, workdir, spec):
    # Batches 1 to 6 save rows of two series; some rows are saved again later.
    times = {(1, "AAA"): 0, (2, "BBB"): 0, (3, "AAA"): 1, (4, "BBB"): 1, (5, "AAA"): 0, (6, "AAA"): 2}
    rows = []
    for (batch, symbol), minute in times.items():
        row = {"seq": batch, "batch_id": batch, "symbol": symbol, "exchange": "X1", "interval": "1m", "datetime": D(2024, 3, 4, 9, minute)}
        rows.append(tuple((row | {"volume": float(batch)}).get(c) for c in spec.arrival_schema.names))
    data = spark.createDataFrame(rows, spec.arrival_schema)
    interval = "1m" if spec is BAR else None
    # Positions 2, 4 and 3, landing late by two chunks, with their saves, and before them.
    requests = {2: [(1, 2, spec.name, "AAA", "X1", interval)], 1: [(2, 4, spec.name, "BBB", "X1", interval)], 0: [(3, 3, spec.name, "AAA", "X1", interval)]}
    stored = spark.createDataFrame([tuple({"symbol": "AAA", "exchange": "X1", "interval": "1m", "datetime": D(2024, 3, 1), "deleted": False}.get(c) for c in spec.columns)], spec.store_schema)

    batch_store, store = f"{workdir}/batch", f"{workdir}/stream"
    for path in (batch_store, store):
        write_store_copy(stored, path, spec)
    everything = spark.createDataFrame(sum(requests.values(), []), SERIES_DELETES_SCHEMA)
    replay_into(spark, batch_store, spec, data, everything, "Asia/Shanghai")
    for chunk, (lo, hi) in enumerate([(1, 2), (3, 5), (6, 6)]):
        data.where(F.col("batch_id").between(lo, hi)).coalesce(1).write.mode("append").parquet(f"{workdir}/saves")
        spark.createDataFrame(requests[chunk], SERIES_DELETES_SCHEMA).write.mode("append").parquet(f"{workdir}/deletes")
        replay_stream(
            landing_stream(spark, f"{workdir}/saves", spec.arrival_schema),
            landing_stream(spark, f"{workdir}/deletes", SERIES_DELETES_SCHEMA),
            store, spec, f"{workdir}/ckpt", "Asia/Shanghai",
        ).awaitTermination()
    finish_replay(spark, store, spec)

    def flags(path):
        return sorted((r["symbol"], r["datetime"], r["volume"], r["deleted"]) for r in read_store(spark, path, spec).select("symbol", "datetime", "volume", "deleted").fillna(0.0).collect())

    assert flags(store) == flags(batch_store)
    assert [f[-1] for f in flags(store)] == [True, False, True, False, True, True]


def test_rerun_of_the_last_micro_batch_changes_nothing(spark, workdir):
    import os

    data = arrivals(spark)
    store, landing, checkpoint = f"{workdir}/stream", f"{workdir}/landing", f"{workdir}/ckpt"
    for lo, hi in [(1, 4), (5, 8)]:
        data.where(F.col("batch_id").between(lo, hi)).coalesce(1).write.mode("append").parquet(landing)
        save_stream(landing_stream(spark, landing, BAR.arrival_schema), store, BAR, checkpoint,
                    "Asia/Shanghai").awaitTermination()
    finished = store_rows(spark, store)
    # As if the process had stopped after applying the last micro-batch but before recording it:
    # Spark runs that micro-batch again on restart.
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    if os.path.exists(f"{checkpoint}/commits/.{commits[-1]}.crc"):
        os.remove(f"{checkpoint}/commits/.{commits[-1]}.crc")
    save_stream(landing_stream(spark, landing, BAR.arrival_schema), store, BAR, checkpoint,
                "Asia/Shanghai").awaitTermination()
    assert sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()) == commits
    assert store_rows(spark, store) == finished

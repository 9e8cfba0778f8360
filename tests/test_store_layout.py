"""What a save or delete writes on disk, and recovery after a rewrite stopped midway."""

import glob
import os

from pyspark.sql import functions as F

from conftest import tables
from ticklake.operators.upsert import as_store_rows, latest_per_key, merge_rows
from ticklake.operators.batches import prepared_arrivals
from ticklake.plans.jobs import delete_from, replay_into, save_into, write_store_copy
from ticklake.sources.inputs import SERIES_DELETES_SCHEMA, read_arrivals, read_given_store, read_series_deletes
from ticklake.sources.store import consistent_read, create_store, read_store, recover, stage, unpublished_runs
from ticklake.tables import BAR, PART, TICK
from ticklake.workspace import materialize


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/part=*/*.parquet")}


def rows(spark, path, spec):
    return sorted(
        tuple("NaN" if isinstance(x, float) and x != x else x for x in r)
        for r in read_store(spark, path, spec).select(*spec.columns).collect()
    )


def test_save_rewrites_only_touched_partitions(spark, workdir):
    folder = tables("sf0.001")
    path = f"{workdir}/bars"
    write_store_copy(read_given_store(spark, folder, BAR), path, BAR)
    before = files(path)
    batch = read_arrivals(spark, folder, BAR).where(F.col("batch_id") == 20)
    touched = {r[0] for r in prepared_arrivals(batch, BAR, "Asia/Shanghai").select(PART).distinct().collect()}
    assert save_into(spark, path, BAR, batch, "Asia/Shanghai") == len(touched)
    after = files(path)
    for f, mtime in before.items():
        part = f.split("part=")[1].split("/")[0]
        if part in {d.isoformat() for d in touched}:
            assert f not in after
        else:
            assert after.get(f) == mtime


def test_delete_that_flags_nothing_writes_nothing(spark, workdir):
    folder = tables("sf0.001")
    path = f"{workdir}/ticks"
    write_store_copy(read_given_store(spark, folder, TICK), path, TICK)
    before = files(path)
    request = spark.createDataFrame([(1, 1, "tick", "no such symbol", "XCE", None)], SERIES_DELETES_SCHEMA)
    counts = delete_from(spark, path, TICK, request, f"{workdir}/counts")
    assert [r["deleted_count"] for r in counts.collect()] == [0]
    assert files(path) == before


def test_recover_finishes_an_interrupted_save(spark, workdir):
    folder = tables("sf0.001")
    arrivals = read_arrivals(spark, folder, BAR)
    expected_path = f"{workdir}/expected"
    write_store_copy(read_given_store(spark, folder, BAR), expected_path, BAR)
    save_into(spark, expected_path, BAR, arrivals, "Asia/Shanghai")

    path = f"{workdir}/bars"
    write_store_copy(read_given_store(spark, folder, BAR), path, BAR)
    winners = materialize(latest_per_key(prepared_arrivals(arrivals, BAR, "Asia/Shanghai"), BAR), "winners")
    parts = [r[0] for r in winners.select(PART).distinct().collect()]
    run, staging = stage(merge_rows(read_store(spark, path, BAR, parts), winners, BAR), path, BAR)
    # The process stops after replacing only some of the staged partitions.
    staged = spark.read.schema(BAR.partitioned_schema).parquet(staging)
    some = sorted(parts)[: len(parts) // 2]
    (
        staged.where(F.col(PART).isin(some))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PART)
        .parquet(path)
    )
    assert rows(spark, path, BAR) != rows(spark, expected_path, BAR)
    assert [r for r, _ in unpublished_runs(spark, path)] == [run]
    assert recover(spark, path, BAR) == [run]
    assert rows(spark, path, BAR) == rows(spark, expected_path, BAR)
    assert unpublished_runs(spark, path) == []
    assert recover(spark, path, BAR) == []


def test_consistent_read_hides_a_publish_in_progress(spark, workdir):
    from ticklake.operators.overview import overview

    folder = tables("sf0.001")
    arrivals = read_arrivals(spark, folder, TICK)
    expected_path = f"{workdir}/expected"
    write_store_copy(read_given_store(spark, folder, TICK), expected_path, TICK)
    save_into(spark, expected_path, TICK, arrivals, "Asia/Shanghai")

    path = f"{workdir}/ticks"
    write_store_copy(read_given_store(spark, folder, TICK), path, TICK)
    winners = materialize(latest_per_key(prepared_arrivals(arrivals, TICK, "Asia/Shanghai"), TICK), "winners")
    parts = [r[0] for r in winners.select(PART).distinct().collect()]
    _, staging = stage(merge_rows(read_store(spark, path, TICK, parts), winners, TICK), path, TICK)
    # The publish has replaced only some partitions so far.
    staged = spark.read.schema(TICK.partitioned_schema).parquet(staging)
    (
        staged.where(F.col(PART).isin(sorted(parts)[::2]))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PART)
        .parquet(path)
    )

    def summary(store):
        return overview(store, TICK, "UTC").drop("position")

    mixed = sorted(summary(read_store(spark, path, TICK)).collect())
    finished = sorted(summary(read_store(spark, expected_path, TICK)).collect())
    assert mixed != finished
    assert sorted(consistent_read(spark, path, TICK, summary).collect()) == finished


def test_first_load_writes_each_row_once_and_saves_leave_no_staged_files(spark, workdir, monkeypatch):
    from ticklake.sources import store

    folder = tables("sf0.001")
    path, expected = f"{workdir}/bars", f"{workdir}/expected"
    arrivals = read_arrivals(spark, folder, BAR)
    staged = {}

    def remember(*args):
        staged.update(files(args[4]))
        return publish(*args)

    publish = store.publish
    monkeypatch.setattr(store, "publish", remember)
    store.create_store(spark, path, BAR)
    assert save_into(spark, path, BAR, arrivals.limit(0), "Asia/Shanghai") == 0
    count = save_into(spark, path, BAR, arrivals, "Asia/Shanghai")
    assert count == len(glob.glob(f"{path}/part=*"))
    # The very files that were staged are now the store's.
    assert {os.path.basename(f): t for f, t in files(path).items()} == {os.path.basename(f): t for f, t in staged.items()}
    first = rows(spark, path, BAR)

    # Where folders can't be moved, partitions are written again, with the same result.
    monkeypatch.setattr(store, "MOVES_FOLDERS", ())
    save_into(spark, expected, BAR, arrivals, "Asia/Shanghai")
    assert rows(spark, expected, BAR) == first

    for _ in range(2):
        save_into(spark, path, BAR, arrivals, "Asia/Shanghai")
    assert rows(spark, path, BAR) == first
    assert os.listdir(f"{path}/_staging") == []


def test_recover_finishes_a_publish_that_moved_only_some_partitions(spark, workdir):
    path = f"{workdir}/bars"
    winners = latest_per_key(prepared_arrivals(read_arrivals(spark, tables("sf0.001"), BAR), BAR, "Asia/Shanghai"), BAR)
    save_into(spark, path, BAR, read_arrivals(spark, tables("sf0.001"), BAR), "Asia/Shanghai")
    expected = rows(spark, path, BAR)

    other = f"{workdir}/others"
    create_store(spark, other, BAR)
    run, staging = stage(as_store_rows(winners, BAR), other, BAR)
    for part in sorted(os.listdir(staging))[:40:2]:
        if part.startswith("part="):
            os.rename(f"{staging}/{part}", f"{other}/{part}")
    assert sorted(consistent_read(spark, other, BAR, lambda s: s.groupBy(PART).count()).collect()) == sorted(
        read_store(spark, path, BAR).groupBy(PART).count().collect()
    )
    assert recover(spark, other, BAR) == [run]
    assert rows(spark, other, BAR) == expected


def test_save_moves_staged_files_in_place_of_its_own_and_overwrites_those_of_others(spark, workdir, monkeypatch):
    from ticklake.sources import store

    folder, path = tables("sf0.001"), f"{workdir}/bars"
    arrivals = read_arrivals(spark, folder, BAR)
    requests = spark.createDataFrame([(1, 1, "bar", *arrivals.select(*BAR.series).dropna().first())], SERIES_DELETES_SCHEMA)
    staged = []

    def remember(*args):
        staged.append({os.path.basename(f) for f in files(args[4])})
        return publish(*args)

    publish = store.publish
    monkeypatch.setattr(store, "publish", remember)
    write_store_copy(read_given_store(spark, folder, BAR), path, BAR)
    save_into(spark, path, BAR, arrivals, "Asia/Shanghai")
    assert staged[-1] and staged[-1] <= {os.path.basename(f) for f in files(path)}
    saved = rows(spark, path, BAR)
    delete_from(spark, path, BAR, requests, f"{workdir}/counts")
    assert staged[-1] and staged[-1] <= {os.path.basename(f) for f in files(path)}

    # As in a process that wrote none of these files.
    monkeypatch.setattr(store, "_written", set())
    save_into(spark, path, BAR, arrivals, "Asia/Shanghai")
    assert not staged[-1] & {os.path.basename(f) for f in files(path)}
    again = rows(spark, path, BAR)
    assert len(again) == len(saved) and os.listdir(f"{path}/_staging") == []


def test_consistent_read_is_not_repeated_for_a_rewrite_that_replaces_none_of_its_files(spark, workdir):
    folder, path = tables("sf0.001"), f"{workdir}/bars"
    write_store_copy(read_given_store(spark, folder, BAR), path, BAR)
    reads = []

    def count(store):
        reads.append(store)
        if len(reads) < 3:
            stage(read_store(spark, path, BAR).limit(1), path, BAR)
        return store.groupBy().count()

    expected = read_store(spark, path, BAR).count()
    assert consistent_read(spark, path, BAR, count).first()[0] == expected
    assert len(reads) == 1


def test_save_and_replay_read_incoming_rows_once_to_count_and_once_to_write(spark, workdir):
    folder, path = tables("sf0.001"), f"{workdir}/bars"
    write_store_copy(read_given_store(spark, folder, BAR), path, BAR)
    arrivals, reads = read_arrivals(spark, folder, BAR), spark.sparkContext.accumulator(0)

    def noted(row):
        reads.add(1)
        return row

    counted = spark.createDataFrame(arrivals.rdd.map(noted), BAR.arrival_schema)
    save_into(spark, path, BAR, counted, "Asia/Shanghai")
    assert reads.value == 2 * arrivals.count()
    replay_into(spark, path, BAR, counted, read_series_deletes(spark, folder, BAR), "Asia/Shanghai")
    assert reads.value == 4 * arrivals.count()


def test_a_large_partition_is_split_evenly_and_keys_stay_together(spark, monkeypatch):
    from ticklake.sources import store

    monkeypatch.setattr(store, "ROWS_PER_TASK", 1000)
    # Made-up ticks for the test: nine in ten fall on one day, every key comes twice, one row has no time.
    made = spark.range(5000).crossJoin(spark.range(2).select(F.col("id").alias("copy"))).selectExpr(
        "concat('S', id % 700) AS symbol", "'X' AS exchange",
        "timestamp_ntz'2024-01-05' + make_dt_interval(if(id % 10 = 0, id % 7, 0), id % 24, 0, id) AS datetime",
    )
    made = made.unionByName(made.limit(1).withColumn("datetime", F.lit(None).cast("timestamp_ntz")))
    rows = made.withColumn(PART, F.to_date("datetime"))
    tasks = store.dealt_out(rows, TICK, store.rows_per_partition(rows)).withColumn("_ran", F.spark_partition_id())
    sizes = [r["count"] for r in tasks.groupBy("_ran").count().collect()]
    assert sum(sizes) == 10001 and len(sizes) >= 10 and max(sizes) <= 1500
    assert tasks.groupBy(*TICK.key).agg(F.count_distinct("_ran").alias("n")).agg(F.max("n")).first()[0] == 1

"""Jobs that change a store on disk: save, delete and replay.

Each job first finishes any rewrite that stopped midway, since finishing it later would undo newer
rows. It then reads the store fresh, works out the partitions it must rewrite, and replaces only those
(see :mod:`ticklake.sources.store`). Incoming rows go straight into the new content of their partitions,
in one shuffle; which partitions these are is counted beforehand.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.functions.times import partition_of
from ticklake.operators.batches import counted_arrivals, missing_code
from ticklake.operators.delete import (
    apply_deletes,
    delete_counts,
    flag_stored,
    flagged_partitions,
    last_deletes,
    replayed_store,
)
from ticklake.operators.upsert import PRIORITY, incoming_rows, merge_rows
from ticklake.sources.store import (
    partition_folders,
    read_store,
    recover,
    rewrite_partitions,
    rows_per_partition,
    write_new_store,
)
from ticklake.tables import PART, TableSpec


def _parts(df: DataFrame) -> list:
    """Distinct partition values of ``df``; bounded by the calendar span, not by row count."""
    return [r[0] for r in df.select(PART).distinct().collect()]


def _incoming(arrivals: DataFrame, spec: TableSpec, db_tz: str) -> tuple[DataFrame, Counter]:
    """Valid arrivals in UTC, and how many of them fall into each partition."""
    prepared, sizes = counted_arrivals(arrivals, spec, db_tz)
    counts = sizes.groupBy(PART).agg(F.sum("row_count").alias("row_count")).collect()
    return prepared, Counter({r[PART]: r["row_count"] for r in counts})


def conform(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Incoming records cast to the arrival schema; zoned times stay zoned, to keep their instant.

    ``localtime`` may be left out, and a frame without ``batch_id`` is one batch. Without ``seq``, the
    record with the largest values wins among those of one key, so every run gives the same store.
    """
    given = {f.name: f.dataType for f in records.schema.fields}
    cols = []
    for field in spec.arrival_schema.fields:
        if field.name in spec.times and isinstance(given.get(field.name), T.TimestampType):
            cols.append(F.col(field.name))
        elif field.name in records.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in spec.optional_times or field.name in ("gateway_name", "batch_id", "seq"):
            default = F.lit(0) if field.name in ("batch_id", "seq") else F.lit(None)
            cols.append(default.cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"incoming {spec.name} records lack column {field.name!r}")
    return records.select(*cols)


def check_batch(records: DataFrame, spec: TableSpec) -> None:
    """Raise ``ValueError`` when a row lacks a series code. Runs before anything is written."""
    if not records.where(missing_code(spec)).isEmpty():
        raise ValueError(f"{spec.name} records with a missing {', '.join(spec.series)} code")


def save_into(spark: SparkSession, path: str, spec: TableSpec, arrivals: DataFrame, db_tz: str) -> int:
    """Upsert ``arrivals`` (arrival schema) into the store at ``path``; last write wins per key.

    Batches with a missing code are skipped whole. Returns the number of partitions rewritten;
    0 means that no row was written. A first load into an empty store has nothing to merge with, so its
    rows go straight to the new partitions.
    """
    recover(spark, path, spec)
    prepared, counts = _incoming(arrivals, spec, db_tz)
    if not counts:
        return 0
    if not partition_folders(spark, path):
        return rewrite_partitions(incoming_rows(prepared, spec), path, spec, counts)
    stored = read_store(spark, path, spec, counts)
    rewrite_partitions(merge_rows(stored, prepared, spec), path, spec, counts + rows_per_partition(stored))
    return len(counts)


def delete_from(
    spark: SparkSession, path: str, spec: TableSpec, deletes: DataFrame, result_path: str
) -> DataFrame:
    """Apply series delete requests in order, as soft deletes. Returns, per request, the live
    rows it flagged, counted before anything is written and saved at ``result_path``.

    Only partitions holding a flagged row are rewritten; when nothing is flagged, nothing is.
    """
    recover(spark, path, spec)
    stored = read_store(spark, path, spec)
    delete_counts(stored, deletes, spec).write.parquet(result_path)
    parts = _parts(flagged_partitions(stored, deletes, spec))
    if parts:
        touched = read_store(spark, path, spec, parts)
        rewrite_partitions(apply_deletes(touched, deletes, spec), path, spec, in_place=True)
    return spark.read.parquet(result_path)


def replay_into(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    arrivals: DataFrame,
    deletes: DataFrame,
    db_tz: str,
    continued: bool = False,
) -> int:
    """Apply save batches and delete requests, in their recorded order, to the store at ``path``.

    A delete with position ``d`` runs after every save batch with ``batch_id <= d``. Everything in the
    inputs must come after what the store already holds; with ``continued``, this holds for saves only, and
    a delete may come late: it spares rows that earlier continued calls saved after its position. Returns
    the number of partitions rewritten.
    """
    recover(spark, path, spec)
    prepared, counts = _incoming(arrivals, spec, db_tz)
    flagged = set(_parts(flagged_partitions(read_store(spark, path, spec), deletes, spec))) - set(counts)
    kept = None
    if flagged:
        # Where nothing comes in, deletes leave every stored row in its place.
        kept = flag_stored(read_store(spark, path, spec, flagged), last_deletes(deletes, spec), spec, continued)
    if counts:
        old = read_store(spark, path, spec, counts)
        rows = replayed_store(old, prepared, deletes, spec, continued)
        rewrite_partitions(rows, path, spec, counts + rows_per_partition(old), kept=kept)
    elif flagged:
        rewrite_partitions(kept, path, spec, in_place=True)
    return len(counts) + len(flagged)


def write_store_copy(
    given: DataFrame, path: str, spec: TableSpec, dedupe: bool = True, mode: str = "errorifexists"
) -> None:
    """Write a store handed over as one table (stored columns, UTC) into the partitioned layout.

    With ``dedupe``, copies of one key collapse to one row; copies are identical, so any one
    will do. The collapse happens in the shuffle that lays the store out.
    """
    rows = given.withColumn(PART, partition_of("datetime", spec.unit))
    if dedupe:
        rows = rows.withColumn(PRIORITY, F.lit(0))
    write_new_store(rows, path, spec, rows_per_partition(rows), mode)

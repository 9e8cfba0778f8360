"""The store on disk: Parquet partitioned by the UTC month (bars) or UTC day (ticks).

Parquet tables have no ``UPDATE`` or ``MERGE``, so a save or delete rewrites every partition it
touches, whole, and leaves every other partition and its files alone. A rewrite runs in two steps:

1. **Stage.** The new content of the touched partitions is written under
   ``<store>/_staging/<run>``. Reading the old partitions and writing the new ones never touch
   the same files, and the staged table cuts the lineage, so a lost executor recomputes from
   written files rather than from the inputs.
2. **Publish.** Where the file system moves a folder in one step, staged partitions are moved into
   the store, so their rows are not written again. That holds for partitions that the store lacks, and for
   those whose present files this process wrote itself: these are moved out and removed with the staged
   files. Files of other processes are never removed here; a dynamic partition overwrite replaces them, and
   leaves untouched partitions as they are.

Each step appends a line to ``<store>/_journal``. A publish that stopped midway can leave a
partition replaced, old, or missing; :func:`recover` publishes every staged run that has no
``published`` line again. A partition is moved whole or not at all, and what was moved into the store is no
longer staged, so repeating a publish is always safe.

Names starting with ``_`` are invisible to Spark's readers, so neither folder shows in the
table. One writer per store at a time is assumed.

**Reads during writes.** :func:`consistent_read` gives a reader one state of the store while a
writer works: partitions of a staged but unpublished run are read from the staging folder, so
a publish in progress is invisible. The files to read are listed first, and listed again if a rewrite was
staged or published meanwhile. As files are replaced but never changed, a read that finds all it listed has
read one state; one that misses a file is repeated.
"""

from __future__ import annotations

import math
import time
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.operators.upsert import PRIORITY, keep_latest, saved_by
from ticklake.tables import PART, SAVED_BY, TableSpec
from ticklake.workspace import materialize

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("staging", T.StringType()),
        T.StructField("at", T.TimestampNTZType()),
    ]
)


# Names of the store files that this process wrote. Spark gives every write names of its own.
_written: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists; a batch read checks its paths when the frame is made."""
    try:
        spark.read.schema(T.StructType([])).parquet(path)
        return True
    except AnalysisException:
        return False


# The task that lays out a row.
TASK = "_task"

# Packs store files about a sixth tighter than the default.
COMPRESSION = "zstd"

# File systems that move a folder in one step. Object stores copy its files one by one instead.
MOVES_FOLDERS = ("file", "hdfs", "viewfs")


def _file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that holds ``path``, and ``path`` as that file system takes it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def partition_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the partition folders of the store at ``path``, bounded by the calendar span."""
    files, root = _file_system(spark, path)
    if not files.exists(root):
        return []
    names = (entry.getPath().getName() for entry in files.listStatus(root))
    return sorted(name for name in names if name.startswith(f"{PART}="))


def _remember_files(spark: SparkSession, path: str, spec: TableSpec, parts: Iterable | None = None) -> None:
    """Note the files of the store or staging folder at ``path`` as written by this process."""
    _written.update(file.rpartition("/")[2] for file in read_store(spark, path, spec, parts).inputFiles())


def create_store(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Create an empty store with the full schema when none exists; an existing one is untouched."""
    empty = spark.createDataFrame([], spec.partitioned_schema)
    empty.write.mode("ignore").partitionBy(PART).parquet(path)


def read_store(spark: SparkSession, path: str, spec: TableSpec, parts: Iterable | None = None) -> DataFrame:
    """The store with its partition column; ``parts`` limits the scan to those partitions."""
    df = spark.read.schema(spec.partitioned_schema).parquet(path)
    if parts is not None:
        df = df.where(F.col(PART).isin(list(parts)))
    return df


# Most rows per task when a store is laid out: about 50 MB to 300 MB of Parquet for bars or ticks.
ROWS_PER_TASK = 1_000_000


def rows_per_partition(rows: DataFrame) -> Counter:
    """How many of ``rows`` fall into each partition; bounded by the calendar span. Counts of a store come from
    file footers."""
    return Counter({r[PART]: r["count"] for r in rows.groupBy(PART).count().collect()})


def dealt_out(rows: DataFrame, spec: TableSpec, counts: Mapping) -> DataFrame:
    """``rows`` spread evenly over tasks, whose number is added as a column.

    ``counts`` are those of :func:`rows_per_partition`. Partitions follow each other from task to task, so most
    lie in one or two, and each of these writes one file; a large day or month is split across more, by series
    and hour. As the counts are known, rows need not be read a second time to find even ranges.
    """
    spark, total = rows.sparkSession, sum(counts.values())
    # Files are opened in parallel, but no more of them than there are partitions to write.
    parallel = min(2 * spark.sparkContext.defaultParallelism, len(counts))
    tasks = max(1, math.ceil(total / ROWS_PER_TASK), parallel)
    places, before = [], 0
    for part in sorted(p for p in counts if p is not None):
        places.append((part, before, counts[part]))
        before += counts[part]
    place = F.broadcast(spark.createDataFrame(places, "_place date, _before long, _count long"))
    share = F.pmod(F.xxhash64(*spec.series, F.hour("datetime")), F.lit(1 << 20)) / F.lit(1 << 20)
    task = F.floor((F.col("_before") + share * F.col("_count")) * F.lit(tasks) / F.lit(max(1, total)))
    placed = rows.join(place, F.col(PART) == F.col("_place"), "left").select(
        *rows.columns, F.least(F.coalesce(task, F.lit(0)), F.lit(tasks - 1)).cast("int").alias(TASK)
    )
    return placed.repartitionById(tasks, F.col(TASK))


def laid_out(rows: DataFrame, spec: TableSpec, counts: Mapping | None = None) -> DataFrame:
    """Rows spread over tasks by partition and sorted by key, so files are even and row groups hold narrow key
    ranges. A large day or month is split across tasks, never sent to one. Without ``counts``, the rows of each
    partition, rows are spread by range of partition and key, and adaptive execution sizes the ranges.

    A prioritised union (see :func:`ticklake.operators.upsert.merge_rows`) is resolved to one
    row per key in the same shuffle: the layout already keeps each key in one task.
    """
    order = [PART, *spec.key]
    spread = dealt_out(rows, spec, counts) if counts else rows.repartitionByRange(*order)
    if PRIORITY in rows.columns:
        resolved = keep_latest(spread, spec, [TASK] if counts else [])
    else:
        resolved = spread.sortWithinPartitions(*order)
    return resolved.select(*spec.columns, saved_by(rows).alias(SAVED_BY), PART)


def write_new_store(
    rows: DataFrame, path: str, spec: TableSpec, counts: Mapping | None = None, mode: str = "errorifexists"
) -> None:
    """Write ``rows`` (stored columns plus ``part``) as a new store at ``path``; with ``mode`` set to
    ``append``, into an empty one."""
    laid_out(rows, spec, counts).write.mode(mode).partitionBy(PART).parquet(path, compression=COMPRESSION)
    _remember_files(rows.sparkSession, path, spec)


def _journal(spark: SparkSession, path: str, run: str, state: str, staging: str) -> None:
    line = [(run, state, staging, datetime.now(timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(line, JOURNAL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/_journal")


def stage(
    rows: DataFrame,
    path: str,
    spec: TableSpec,
    counts: Mapping | None = None,
    in_place: bool = False,
    kept: DataFrame | None = None,
) -> tuple[str, str]:
    """Write the full new content of the partitions in ``rows`` beside the store. With ``in_place``, ``rows``
    are stored rows that keep their keys, so they need not be dealt out anew. ``kept`` are such rows of other
    partitions, written besides."""
    spark = rows.sparkSession
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    staging = f"{path}/_staging/{run}"
    placed = [rows.sortWithinPartitions(PART, *spec.key) if in_place else laid_out(rows, spec, counts)]
    if kept is not None:
        placed.append(kept.sortWithinPartitions(PART, *spec.key))
    for part in placed:
        part.write.mode("append").partitionBy(PART).parquet(staging, compression=COMPRESSION)
    _remember_files(spark, staging, spec)
    _journal(spark, path, run, "staged", staging)
    return run, staging


def _move(spark: SparkSession, source: str, target: str) -> None:
    files, location = _file_system(spark, source)
    if not files.rename(location, _file_system(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _move_partitions(spark: SparkSession, path: str, staging: str, names: list[str]) -> list[str]:
    """Move staged partitions to their place, if that takes one step each and replaces no file of another
    process. Returns the names of those that stay staged."""
    files, replaced = _file_system(spark, f"{staging}/_replaced")
    if files.getUri().getScheme() not in MOVES_FOLDERS:
        return names
    present, left = set(partition_folders(spark, path)), []
    for name in names:
        if name in present:
            held = files.listStatus(_file_system(spark, f"{path}/{name}")[1])
            if not all(entry.getPath().getName() in _written for entry in held):
                left.append(name)
                continue
            files.mkdirs(replaced)
            _move(spark, f"{path}/{name}", f"{staging}/_replaced/{name}")
        _move(spark, f"{staging}/{name}", f"{path}/{name}")
    return left


def replace_partitions(spark: SparkSession, path: str, spec: TableSpec, staging: str, names: list[str]) -> None:
    """Put the staged partitions ``names`` in the place of the store's."""
    left = _move_partitions(spark, path, staging, names)
    if left:
        parts = [date.fromisoformat(name.partition("=")[2]) for name in left]
        (
            read_store(spark, staging, spec, parts)
            .sortWithinPartitions(PART, *spec.key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PART)
            .parquet(path, compression=COMPRESSION)
        )
        _remember_files(spark, path, spec, parts)


def publish(spark: SparkSession, path: str, spec: TableSpec, run: str, staging: str) -> None:
    """Put the staged partitions in the place of the store's; other partitions stay as they are."""
    replace_partitions(spark, path, spec, staging, partition_folders(spark, staging))
    _journal(spark, path, run, "published", staging)


def rewrite_partitions(
    rows: DataFrame,
    path: str,
    spec: TableSpec,
    counts: Mapping | None = None,
    in_place: bool = False,
    kept: DataFrame | None = None,
) -> int:
    """Stage and publish ``rows`` as the new content of the partitions they cover, then remove the
    staged files. Returns the number of partitions. ``in_place`` and ``kept`` are those of :func:`stage`."""
    spark = rows.sparkSession
    run, staging = stage(rows, path, spec, counts, in_place, kept)
    count = len(partition_folders(spark, staging))
    publish(spark, path, spec, run, staging)
    files, folder = _file_system(spark, staging)
    files.delete(folder, True)
    return count


def unpublished_runs(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Staged runs with no ``published`` line, oldest first. The journal holds one line per
    step of a save or delete, so it stays small and is read on the driver."""
    if not exists(spark, f"{path}/_journal"):
        return []
    journal = spark.read.schema(JOURNAL_SCHEMA).parquet(f"{path}/_journal")
    states = journal.groupBy("run", "staging").agg(F.count_if(F.col("state") == "published").alias("done"))
    pending = states.where(F.col("done") == 0).orderBy("run").collect()
    return [(r["run"], r["staging"]) for r in pending]


def journal_lines(spark: SparkSession, path: str) -> tuple:
    """Every journal line as a sorted tuple: a fingerprint of all rewrites so far."""
    if not exists(spark, f"{path}/_journal"):
        return ()
    rows = spark.read.schema(JOURNAL_SCHEMA).parquet(f"{path}/_journal").select("run", "state", "staging").collect()
    return tuple(sorted(tuple(r) for r in rows))


def current_view(spark: SparkSession, path: str, spec: TableSpec, lines: tuple) -> DataFrame:
    """The store as it is once every staged run in ``lines`` is published.

    Partitions of unpublished runs are read from their staging folders, the latest run per
    partition winning; all other partitions are read from the store.
    """
    published = {run for run, state, _ in lines if state == "published"}
    pending = sorted({(run, staging) for run, state, staging in lines if state == "staged" and run not in published})
    # Staging folders are listed before the store: a partition moved meanwhile is then in both lists, and
    # reading its old place fails, instead of being in neither.
    staged = {staging: read_store(spark, staging, spec) for _, staging in pending}
    store = read_store(spark, path, spec)
    owner = {row[0]: staging for staging, rows in staged.items() for row in rows.select(PART).distinct().collect()}
    view = store.where(~F.col(PART).isin(list(owner))) if owner else store
    for staging in sorted(set(owner.values())):
        parts = [p for p, s in owner.items() if s == staging]
        view = view.unionByName(staged[staging].where(F.col(PART).isin(parts)))
    return view


def consistent_read(
    spark: SparkSession, path: str, spec: TableSpec, query, deadline: float | None = None
) -> DataFrame:
    """``query`` applied to one consistent state of the store, even while a writer works.

    ``query`` maps the store (stored columns plus ``part``) to a result, which is written once
    to the shared folder; keep it small, such as an overview or a load. The read is repeated
    when a rewrite was staged or published while its files were listed, or when one of these was replaced before
    it was read, until it succeeds or, with a ``deadline`` in seconds, that time has passed.
    """
    started = time.monotonic()
    while deadline is None or time.monotonic() - started <= deadline:
        before = journal_lines(spark, path)
        try:
            view = current_view(spark, path, spec, before)
            if journal_lines(spark, path) != before:
                continue
            return materialize(query(view), "consistent-read")
        except Exception as error:
            # A file listed before a publish replaced or moved it, or a staging folder removed after one.
            replaced = "FILE_NOT_EXIST" in str(error) or "FileNotFound" in str(error)
            removed = "PATH_NOT_FOUND" in str(error) and journal_lines(spark, path) != before
            if not replaced and not removed:
                raise
    raise RuntimeError(f"the store at {path} kept changing; no consistent read in {deadline} seconds")


def recover(spark: SparkSession, path: str, spec: TableSpec) -> list[str]:
    """Finish every rewrite that was staged but not published, in the order they ran.

    A run that stopped while staging left no ``staged`` line and changed nothing in the store.
    """
    done = []
    for run, staging in unpublished_runs(spark, path):
        publish(spark, path, spec, run, staging)
        done.append(run)
    return done

"""Streaming ingestion into a store with Structured Streaming.

Incoming records land as Parquet files in a folder, whole save batches at a time and in
``batch_id`` order; a landing writer makes a batch visible only once it is complete, for
example by writing it elsewhere and moving it in. The file source picks files up in that order.

Each micro-batch is applied with ``foreachBatch`` as an ordinary save (or replay), so a stream
and a batch job on the same input give the same store. There is no watermark: the store accepts
rows of any age, and corrections always apply.

**Exactly once.** Spark records the files of a micro-batch in the checkpoint before running it
and marks it done afterwards. After a stop, only the last unfinished micro-batch runs again.
Applying a save or a replay twice leaves the same store, and each micro-batch first finishes any
rewrite that stopped midway (see :func:`ticklake.sources.store.recover`), so a restart at any
point neither loses nor doubles an operation.

**Deletes in the stream.** A delete request at position ``d`` must wait until every save batch
up to ``d`` has applied. Requests that arrive early are held in a small state table beside the
store, tagged with the micro-batch that wrote it, together with the highest save batch seen.
A request may also arrive late, after saves beyond its position. Stored rows remember the batch that
saved them, so it flags only rows saved up to ``d``. The batches of one store must come from one feed, whose
numbers go on rising.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake.plans.jobs import replay_into, save_into
from ticklake.sources.inputs import SERIES_DELETES_SCHEMA
from ticklake.sources.store import create_store, exists, recover
from ticklake.tables import TableSpec
from ticklake.workspace import materialize

STATE_SCHEMA = T.StructType(
    [
        T.StructField("epoch", T.LongType()),
        T.StructField("written", T.StringType()),
        T.StructField("high", T.LongType()),
    ]
    + list(SERIES_DELETES_SCHEMA.fields)
)


def landing_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of Parquet files landing in ``path``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(frame: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = frame.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def save_stream(
    arrivals: DataFrame,
    store_path: str,
    spec: TableSpec,
    checkpoint: str,
    db_tz: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert every micro-batch of incoming records (arrival schema) into the store.

    Invalid batches are skipped and the stream goes on. ``trigger`` takes the keyword of
    ``DataStreamWriter.trigger``; by default the stream drains what is available and stops.
    """
    spark = arrivals.sparkSession
    create_store(spark, store_path, spec)

    def apply(batch: DataFrame, epoch: int) -> None:
        recover(batch.sparkSession, store_path, spec)
        save_into(batch.sparkSession, store_path, spec, batch, db_tz)

    return _start(arrivals, apply, checkpoint, trigger)


def _state_path(store_path: str) -> str:
    return f"{store_path}/_stream_state"


def _held(spark: SparkSession, store_path: str, epoch: int | None) -> tuple[int | None, int, DataFrame]:
    """Highest save batch applied, the micro-batch that recorded it, and the delete requests
    still held, as last recorded before micro-batch ``epoch`` (or at all, for ``None``)."""
    empty = spark.createDataFrame([], SERIES_DELETES_SCHEMA)
    path = _state_path(store_path)
    if not exists(spark, path):
        return None, -1, empty
    state = spark.read.schema(STATE_SCHEMA).parquet(path)
    if epoch is not None:
        state = state.where(F.col("epoch") < epoch)
    last = state.agg(F.max(F.struct("epoch", "written"))).first()[0]
    if last is None:
        return None, -1, empty
    rows = state.where((F.col("epoch") == last["epoch"]) & (F.col("written") == last["written"]))
    high = rows.agg(F.max("high")).first()[0]
    held = rows.where(F.col("request_id").isNotNull()).select(*SERIES_DELETES_SCHEMA.names).dropDuplicates(
        ["request_id"]
    )
    return high, last["epoch"], held


def _record(spark: SparkSession, store_path: str, epoch: int, high: int | None, held: DataFrame) -> None:
    """Append the state after ``epoch``: one marker row, then the requests still held."""
    written = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    marker = spark.createDataFrame([(epoch, written, high) + (None,) * 6], STATE_SCHEMA)
    rows = held.select(
        F.lit(epoch).cast("long").alias("epoch"),
        F.lit(written).alias("written"),
        F.lit(high).cast("long").alias("high"),
        "*",
    )
    marker.unionByName(rows).coalesce(1).write.mode("append").parquet(_state_path(store_path))


def replay_stream(
    saves: DataFrame,
    deletes: DataFrame,
    store_path: str,
    spec: TableSpec,
    checkpoint: str,
    db_tz: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply a stream of save batches and a stream of series delete requests to the store.

    Both streams run as one query with one checkpoint, so their progress is recorded together.
    A delete at position ``d`` applies once a save batch at or after ``d`` has been seen; call
    :func:`finish_replay` once the save feed has ended to apply the rest.
    """
    spark = saves.sparkSession
    create_store(spark, store_path, spec)
    arrival_cols = spec.arrival_schema.names
    as_saves = saves.select(F.lit("save").alias("_kind"), F.lit(None).cast("long").alias("request_id"), *arrival_cols)
    kinds = {f.name: f.dataType for f in spec.arrival_schema.fields}
    as_deletes = deletes.where(F.col("table_name") == spec.name).select(
        F.lit("delete").alias("_kind"),
        "request_id",
        *[
            F.col(c) if c in ("batch_id", *spec.series) else F.lit(None).cast(kinds[c]).alias(c)
            for c in arrival_cols
        ],
    )

    def apply(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        recover(session, store_path, spec)
        high, _, held = _held(session, store_path, epoch)
        save_rows = batch.where(F.col("_kind") == "save").select(*arrival_cols)
        # Every use of a micro-batch reads it anew, so its requests and batch numbers are written down once.
        codes = [F.when(F.col("_kind") == "delete", F.col(c)).alias(c) for c in spec.series]
        heads = materialize(batch.select("_kind", "request_id", "batch_id", *codes).distinct(), "micro-batch")
        new = heads.where(F.col("_kind") == "delete").select(
            "request_id", "batch_id", F.lit(spec.name).alias("table_name"), *spec.series,
            *([] if "interval" in spec.series else [F.lit(None).cast("string").alias("interval")]),
        ).select(*SERIES_DELETES_SCHEMA.names)
        seen = heads.where(F.col("_kind") == "save").agg(F.max("batch_id")).first()[0]
        known = [x for x in (high, seen) if x is not None]
        high = max(known) if known else None
        pending = held.unionByName(new).dropDuplicates(["request_id"])
        # A delete is due once a save batch at or after its position has been applied.
        due = F.col("batch_id") <= F.lit(high) if high is not None else F.lit(False)
        replay_into(session, store_path, spec, save_rows, pending.where(due), db_tz, continued=True)
        _record(session, store_path, epoch, high, pending.where(~due))

    return _start(as_saves.unionByName(as_deletes), apply, checkpoint, trigger)


def finish_replay(spark: SparkSession, store_path: str, spec: TableSpec) -> int:
    """Apply every held delete request once no more save batches will come. Returns how many.

    The state is recorded under the last micro-batch, so a stream resumed later starts from it.
    """
    recover(spark, store_path, spec)
    high, epoch, held = _held(spark, store_path, None)
    count = held.count()
    if count:
        none = spark.createDataFrame([], spec.arrival_schema)
        replay_into(spark, store_path, spec, none, held, "UTC", continued=True)
        _record(spark, store_path, epoch, high, held.where(F.lit(False)))
    return count


__all__ = ["finish_replay", "landing_stream", "replay_stream", "save_stream"]

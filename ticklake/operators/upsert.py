"""Last-write-wins upserts.

Per row key the incoming row with the largest ``seq`` wins and replaces the stored row whole,
with ``deleted`` set to false. Reports find the winner with ``max(struct(seq, ...))`` per key: an
aggregate that combines map-side, so a key delivered many times is reduced before the shuffle.
Rows with equal ``seq`` are copies, so the struct comparison never has to break a real tie.

A save writes the whole rows anyway, in one shuffle by key. There the winner is the first row of its key, so
incoming rows travel once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.tables import PART, SAVED_BY, TableSpec


def latest_per_key(prepared: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key: the winning arrival, with its ``seq``, ``batch_id`` and partition."""
    winner = F.max(F.struct("seq", "batch_id", *spec.values)).alias("_winner")
    return prepared.groupBy(*spec.key, PART).agg(winner).select(*spec.key, PART, "_winner.*")


def as_store_rows(winners: DataFrame, spec: TableSpec) -> DataFrame:
    """Winning arrivals as stored rows: live, with the partition column kept."""
    return winners.select(*spec.key, *spec.values, F.lit(False).alias("deleted"), PART)


PRIORITY = "_priority"

# Arrival order of incoming rows in a prioritised union; null for stored rows.
ARRIVAL = {"seq": "_seq", "batch_id": "_batch_id"}


def saved_by(stored: DataFrame) -> Column:
    """The batch that last wrote each row, null for a table that does not record it."""
    return F.col(SAVED_BY) if SAVED_BY in stored.columns else F.lit(None).cast("long")


def arrival_order(incoming: bool) -> list[Column]:
    """The columns that order incoming rows of one key."""
    return [(F.col(c) if incoming else F.lit(None).cast("long")).alias(name) for c, name in ARRIVAL.items()]


def incoming_rows(arrivals: DataFrame, spec: TableSpec) -> DataFrame:
    """Prepared arrivals as live stored rows, with the priority and order that :func:`keep_latest` goes by."""
    return arrivals.select(
        *spec.key,
        *spec.values,
        F.lit(False).alias("deleted"),
        F.lit(None).cast("long").alias(SAVED_BY),
        PART,
        F.lit(1).alias(PRIORITY),
        *arrival_order(True),
    )


def merge_rows(stored: DataFrame, arrivals: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows and incoming rows together, each tagged with a priority; incoming ones rank higher.
    ``arrivals`` are prepared arrivals or, with the same result, only the winner of each key.

    The union is not yet one row per key: :func:`keep_latest` resolves it, and the store
    layout does the same in the shuffle it needs anyway, so no join is spent on it.
    """
    old = stored.select(
        *spec.columns, saved_by(stored).alias(SAVED_BY), PART, F.lit(0).alias(PRIORITY), *arrival_order(False)
    )
    return old.unionByName(incoming_rows(arrivals, spec))


def keep_latest(rows: DataFrame, spec: TableSpec, placed_by: Sequence[str] = ()) -> DataFrame:
    """One row per key of a prioritised union: the one with the highest priority, and of incoming rows
    the one that :func:`latest_per_key` finds.

    Stored rows of one key are copies, so which of them is kept does not matter. ``placed_by`` names columns that
    are equal within a key and by which the rows were dealt out already, so they are not shuffled again.
    """
    latest = [*ARRIVAL.values(), *spec.values] if set(ARRIVAL.values()) <= set(rows.columns) else []
    order = Window.partitionBy(PART, *spec.key, *placed_by).orderBy(*[F.col(c).desc() for c in (PRIORITY, *latest)])
    ranked = rows.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") == 1).drop("_rank", PRIORITY, *ARRIVAL.values())


def save_changes(winners: DataFrame, stored: DataFrame, prepared: DataFrame, spec: TableSpec) -> DataFrame:
    """Per series: incoming rows, and winning keys that insert, replace a live row, or revive one.

    For tables with optional times (ticks), also the replaced or revived keys whose stored
    optional time was set and whose winner has none, since a save replaces the row whole.
    """
    had = [F.max(F.col(c).isNotNull().cast("int")).alias(f"_had_{c}") for c in spec.optional_times]
    state = stored.groupBy(*spec.key).agg(F.min(F.col("deleted").cast("int")).alias("_was_deleted"), *had)
    joined = winners.select(*spec.key, *spec.optional_times).join(state, list(spec.key), "left")
    cleared = [
        F.count_if((F.col(f"_had_{c}") == 1) & F.col(c).isNull()).alias(f"{c}_cleared")
        for c in spec.optional_times
    ]
    counts = joined.groupBy(*spec.series).agg(
        F.count_if(F.col("_was_deleted").isNull()).alias("inserted"),
        F.count_if(F.col("_was_deleted") == 0).alias("replaced"),
        F.count_if(F.col("_was_deleted") == 1).alias("revived"),
        *cleared,
    )
    arrivals = prepared.groupBy(*spec.series).agg(F.count_distinct("seq").alias("arrivals"))
    return counts.join(arrivals, list(spec.series)).select(
        *spec.series, "arrivals", "inserted", "replaced", "revived", *[f"{c}_cleared" for c in spec.optional_times]
    )


def revivals(winners: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows flagged deleted whose key an incoming row saves again, with the winning ``seq``."""
    dead = stored.where(F.col("deleted")).select(*spec.key).distinct()
    return dead.join(winners.select(*spec.key, F.col("seq").alias("winner_seq")), list(spec.key))


def superseded(prepared: DataFrame, winners: DataFrame, spec: TableSpec) -> DataFrame:
    """Incoming rows that lose to a later arrival of the same key, one per distinct ``seq``."""
    rows = prepared.select(*spec.key, "seq", "batch_id").distinct()
    return (
        rows.join(winners.select(*spec.key, F.col("seq").alias("winner_seq")), list(spec.key))
        .where(F.col("seq") != F.col("winner_seq"))
        .select("seq", "batch_id", "winner_seq")
    )

"""Near-duplicate embeddings: Euclidean hashing finds candidates, exact cosines decide.

Vectors are scaled to length one, where a cosine fixes a Euclidean distance. Each of ``TABLES``
hash tables projects them on ``PROJECTIONS`` random Gaussian directions and cuts each projection,
shifted at random, into steps of ``STEP``; vectors in the same steps share a bucket. Two vectors
with a cosine of 0.93 meet in at least one table with probability above 0.999, closer ones more
surely. Vectors in a bucket are then compared by their exact cosine in double precision.

Equal vectors are merged first and compared once. A bucket with more than ``BLOCK`` vectors is
split into parts, and each pair of parts is one unit of work, so no task holds a whole hot
bucket. A pair is counted only in the first table where it meets. Tasks return counts and links to
one vector of each local group, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import read_corpus
from ticklake.llm.components import connected_components
from ticklake.llm.groups import whole_groups
from ticklake.workspace import materialize

TABLES, PROJECTIONS, STEP, SEED = 32, 10, 2.0, 20_240

# Most vectors compared with each other in one unit of work; larger buckets are split.
BLOCK = 1_500

# Groups up to this size are compared together, by their distance in the sorted batch.
SMALL_GROUP = 24


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision. Scaling by the largest component first keeps
    very small and very large vectors exact."""
    v = vectors.astype(np.float64)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def bucket_hashes(units: np.ndarray) -> np.ndarray:
    """One 64-bit bucket number per row and table."""
    size = units.shape[1]
    rng = np.random.default_rng(SEED + size)
    directions = rng.standard_normal((size, TABLES * PROJECTIONS))
    steps = np.floor((units @ directions + rng.uniform(0, STEP, TABLES * PROJECTIONS)) / STEP).astype(np.int64)
    odd = rng.integers(1, 2**62, (TABLES, PROJECTIONS)) * 2 + 1
    mixed = (steps.reshape(-1, TABLES, PROJECTIONS) * odd).sum(axis=2)
    return mixed ^ (mixed >> 29) ^ (np.arange(TABLES) + size * TABLES)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the smallest row it reaches over the links ``a``-``b``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    return root


def _linked_pairs(frame: pd.DataFrame, dtype: str, least: float):
    """Row pairs of each group whose cosine is at least ``least`` and that meet here first."""
    units = _units(np.frombuffer(b"".join(frame["vector"]), dtype).reshape(len(frame), -1))
    buckets = np.stack(frame["buckets"].to_numpy())
    table, part = frame["table"].to_numpy(), frame["part"].to_numpy()
    crossing = (frame["low"] != frame["high"]).to_numpy()
    group = np.r_[0, np.cumsum((frame[["bucket", "low", "high"]].diff().iloc[1:] != 0).any(axis=1))]
    starts = np.flatnonzero(np.r_[True, np.diff(group) != 0])
    sizes = np.diff(np.r_[starts, len(frame)])

    def first_meeting(a, b):
        same = buckets[a] == buckets[b]
        return (same.argmax(axis=1) == table[a]) & (~crossing[a] | (part[a] != part[b]))

    small = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes))
    for distance in range(1, SMALL_GROUP):
        a = small[small + distance < len(frame)]
        a = a[group[a] == group[a + distance]]
        if not len(a):
            break
        a = a[np.einsum("ij,ij->i", units[a], units[a + distance]) >= least]
        a = a[first_meeting(a, a + distance)]
        yield a, a + distance
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        for top in range(start, start + size, 64):
            rows = np.arange(top, min(top + 64, start + size))
            a, b = np.nonzero(units[rows] @ units[top : start + size].T >= least)
            a, b = rows[a], top + b
            later = a < b
            a, b = a[later], b[later]
            new = first_meeting(a, b)
            yield a[new], b[new]


def near_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``vec_id``, ``n_links``,
    ``component_id`` and ``kept``.

    Two vectors link when their labels are equal and not null and their cosine is at least ``least``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable over links, and ``kept`` marks that vector. Vectors that are null, empty,
    zero, or hold a null or non-finite component link with nothing, nor do vectors of different
    lengths. Repeated rows are copies that link with each other. Other columns are ignored.
    """
    element = vectors.schema["embedding"].dataType.elementType.typeName()
    dtype = "<f8" if element == "double" else "<f4"
    values = F.col("embedding").cast("array<double>" if element == "double" else "array<float>")
    id_type = dict(vectors.dtypes)["vec_id"]
    usable = (
        F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select("vec_id", "label", values.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable"))
    usable_rows = rows.where("usable")
    distinct = materialize(
        usable_rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )

    def hashed(batches):
        for batch in batches:
            lengths = batch["embedding"].map(len)
            for _, part in batch.groupby(lengths):
                v = np.stack(part["embedding"].to_numpy()).astype(dtype)
                yield pd.DataFrame(
                    {
                        "id": part["id"],
                        "label": part["label"],
                        "copies": part["copies"],
                        "vector": [x.tobytes() for x in v],
                        "buckets": list(bucket_hashes(_units(v))),
                    }
                )

    label_type = dict(vectors.dtypes)["label"]
    schema = f"id {id_type}, label {label_type}, copies long, vector binary, buckets array<long>"
    signed = materialize(distinct.mapInPandas(hashed, schema), "vector-buckets")
    # The label becomes part of the bucket, so only vectors of one label meet.
    of_label = F.transform("buckets", lambda b: F.xxhash64(b, F.col("label")))
    signed = signed.select("id", "copies", "vector", of_label.alias("buckets"))
    met = signed.select("id", F.posexplode("buckets").alias("table", "bucket"))
    sizes = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(sizes.select("bucket", F.ceil(F.col("n") / BLOCK).alias("parts")), "shared-buckets")
    placed = (
        met.join(shared, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("id", "table", "bucket", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    work = placed.join(signed, "id").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")

    def compared(batches):
        for everything in whole_groups(batches, ["bucket", "low", "high"], 8_000):
            for _, frame in everything.groupby(everything["vector"].map(len)):
                frame = frame.reset_index(drop=True)
                copies, ids = frame["copies"].to_numpy(), frame["id"].to_numpy()
                links = np.zeros(len(frame), np.int64)
                root = np.arange(len(frame))
                for a, b in _linked_pairs(frame, dtype, least):
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    a, b = root[a], root[b]
                    apart = a != b
                    if apart.any():
                        root = _roots(len(frame), a[apart], b[apart])[root]
                linked = links > 0
                yield pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    found = materialize(work.mapInPandas(compared, f"id {id_type}, links long, root {id_type}"), "vector-links")
    components = connected_components(found.select("id", "root").distinct())
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(totals, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "embedding",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    known = materialize(known, "vector-classes")
    linked = usable_rows.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    both = linked.union(alone)
    return both.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`near_duplicates` of the ``embeddings`` table."""
    return near_duplicates(read_corpus(spark, folder, "embeddings"))

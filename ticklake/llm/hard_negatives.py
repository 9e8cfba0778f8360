"""Hard negatives: for an anchor and a row like it, the unlike rows that score nearly as high.

Scores are inner products of whole-number vectors, so they are exact and have a fixed order. Anchors are
dealt into blocks, and those of a block form a minimum spanning tree. Where the score of a candidate
with an anchor is known, its score with a neighbour in the tree lies within the length of the edge
between them times the length of the candidate. From the root down, each anchor so gets bounds for every
candidate, and only candidates whose bounds overlap a wanted range of scores are scored.

Each task compares one block of anchors with one part of the rows and keeps a few results per anchor, so
neither the number of anchors nor that of rows is limited by memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.operators.ordering import with_global_position
from ticklake.workspace import materialize

# A component c of a vector is rounded to floor(SCALE * c).
SCALE = 256

# Anchors in a block and rows in a part, on average.
BLOCK, PART_ROWS = 2_048, 2_048

# Below this share of overlapping candidates, scores are computed one by one instead of as a matrix.
FEW = 0.05

_LEAST, _MOST = -(2**62), 2**62


def whole_number_rows(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the rounded ``vector`` (packed 64-bit integers) of each row that takes part.
    Repeated rows are one row."""
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    )

    def pack(batches):
        for batch in batches:
            whole = [np.floor(np.asarray(v, np.float64) * SCALE) for v in batch["embedding"]]
            if any(np.square(v).sum() >= _MOST for v in whole):
                raise ValueError("an embedding is too large for exact scores")
            yield batch[["vec_id", "label"]].assign(vector=[v.astype("<i8").tobytes() for v in whole])

    types = dict(vectors.dtypes)
    schema = f"vec_id {types['vec_id']}, label {types['label']}, vector binary"
    packed = vectors.where(usable).select("vec_id", "label", "embedding").mapInPandas(pack, schema)
    return packed.dropDuplicates()


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<i8").reshape(len(packed), -1)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The minimum spanning tree of the rows of ``points``: parent, depth and edge length of each. Row 0 is
    the root, its own parent at depth 0."""
    points = points.astype(np.float64)
    squares = (points * points).sum(axis=1)
    n = len(points)
    parent, depth = np.zeros(n, np.int64), np.zeros(n, np.int64)
    nearest = np.full(n, np.inf)
    outside = np.ones(n, bool)
    last = 0
    for _ in range(n - 1):
        outside[last] = False
        distance = squares + squares[last] - 2 * (points @ points[last])
        closer = outside & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], last
        last = int(np.where(outside, nearest, np.inf).argmin())
        depth[last] = depth[parent[last]] + 1
    return parent, depth, np.linalg.norm(points - points[parent], axis=1)


def anchor_blocks(anchors: DataFrame) -> DataFrame:
    """``anchors`` with their ``block``, ``node`` in its tree, and that node's ``parent``, ``depth`` and ``edge``."""
    placed = with_global_position(anchors, ["label", "vec_id"])
    placed = placed.withColumn("block", F.floor((F.col("position") - 1) / BLOCK).cast("int")).drop("position")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        parent, depth, edge = spanning_tree(_matrix(group["vector"]))
        return group.assign(node=np.arange(len(group)), parent=parent, depth=depth, edge=edge)

    types = dict(placed.dtypes)
    kept = ", ".join(f"{c} {types[c]}" for c in placed.columns)
    return placed.groupBy("block").applyInPandas(link, f"{kept}, node long, parent long, depth long, edge double")


def _scores(anchors: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Inner products of ``anchors`` and ``rows`` at the places ``wanted``, and anything elsewhere."""
    if wanted.mean() >= FEW:
        # Products of doubles are exact as long as no partial sum exceeds 53 bits.
        if float(np.abs(anchors).max()) * float(np.abs(rows).max()) * anchors.shape[1] < 2**53:
            return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
        return anchors @ rows.T
    scores = np.zeros(wanted.shape, np.int64)
    a, r = np.nonzero(wanted)
    scores[a, r] = np.einsum("ij,ij->i", anchors[a], rows[r])
    return scores


def best_in_windows(
    anchors: pd.DataFrame, rows: pd.DataFrame, low: np.ndarray, high: np.ndarray, most: int, alike: bool
) -> pd.DataFrame:
    """Per anchor and window, the ``most`` highest-scoring rows with ``low <= score <= high``.

    ``anchors`` is a block of :func:`anchor_blocks` ordered by node; ``low`` and ``high`` have a row per anchor
    and a column per window; windows with ``low > high`` are empty. ``alike`` asks for rows of the anchor's
    label, its own id excepted, otherwise for rows of other labels. Ties go to the smaller ``vec_id``.
    """
    rows = rows.sort_values("vec_id", kind="stable")
    points, others = _matrix(anchors["vector"]), _matrix(rows["vector"])
    if points.shape[1] != others.shape[1]:
        raise ValueError(f"embeddings of different lengths: {points.shape[1]} and {others.shape[1]}")
    ids, row_labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    parent, depth = anchors["parent"].to_numpy(), anchors["depth"].to_numpy()
    lengths = np.linalg.norm(others.astype(np.float64), axis=1) * (1 + 1e-9)
    edges = anchors["edge"].to_numpy() * (1 + 1e-9)
    found = []
    above = least = largest = None
    for level in range(int(depth.max()) + 1):
        nodes = np.flatnonzero(depth == level)
        fits = anchor_labels[nodes][:, None] == row_labels
        fits = fits & (anchor_ids[nodes][:, None] != ids) if alike else ~fits
        if level == 0:
            least, largest = np.full(fits.shape, -np.inf), np.full(fits.shape, np.inf)
            overlapping = np.ones(fits.shape, bool)  # the root is scored with every row, to start the bounds
        else:
            at = np.searchsorted(above, parent[nodes])
            slack = edges[nodes][:, None] * lengths + 1
            least, largest = least[at] - slack, largest[at] + slack
            overlapping = np.zeros(fits.shape, bool)
            for window in range(low.shape[1]):
                overlapping |= (largest >= low[nodes, window][:, None]) & (least <= high[nodes, window][:, None])
            overlapping &= fits
        scores = _scores(points[nodes], others, overlapping)
        least = np.where(overlapping, scores, least)
        largest = np.where(overlapping, scores, largest)
        above = nodes
        for window in range(low.shape[1]):
            inside = overlapping & fits & (scores >= low[nodes, window][:, None]) & (scores <= high[nodes, window][:, None])
            if not inside.any():
                continue
            if scores.shape[1] > most:
                ranked = np.where(inside, scores, _LEAST)
                inside &= scores >= np.partition(ranked, -most, axis=1)[:, -most][:, None]
            a, r = np.nonzero(inside)
            order = np.lexsort((r, -scores[a, r], a))
            a, r = a[order], r[order]
            first = np.searchsorted(a, a)
            best = np.arange(len(a)) - first < most
            a, r = a[best], r[best]
            found.append(pd.DataFrame({"node": nodes[a], "window": window, "other": ids[r], "score": scores[a, r]}))
    return pd.concat(found) if found else pd.DataFrame({"node": [], "window": [], "other": [], "score": []})


def _search(anchors: DataFrame, rows: DataFrame, most: int, windows=None) -> DataFrame:
    """:func:`best_in_windows` of all anchors over all rows: ``block``, ``node``, ``window``, ``rank``, ``other``, ``score``.

    Without ``windows``, rows of the anchor's label with any score; otherwise rows of other labels, in the
    windows that this function makes of the anchors' ``positives``.
    """
    id_type = dict(rows.dtypes)["vec_id"]
    parts = max(1, -(-rows.count() // PART_ROWS))
    blocks = anchors.agg(F.max("block")).first()[0] + 1
    left = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = rows.withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int"))
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(key, block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(part):
            return pd.DataFrame({c: [] for c in columns})
        block = block.sort_values("node")
        if windows is None:
            low, high = np.full((len(block), 1), _LEAST), np.full((len(block), 1), _MOST)
        else:
            low, high = windows(block["positives"])
        best = best_in_windows(block, part, low, high, most, alike=windows is None)
        return best.assign(block=key[0])[columns]

    columns = ["block", "node", "window", "other", "score"]
    schema = f"block int, node long, window int, other {id_type}, score long"
    keys = ["block", "part"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, schema)
    order = Window.partitionBy("block", "node", "window").orderBy(F.desc("score"), "other")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives in a range below the positive's score.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on ``vec_id``. The
    ``positives`` of an anchor are the other rows of its label with the highest scores. The negatives of a
    pair are the first ``negatives`` rows of other labels that score from ``least`` to ``most`` percent of the
    positive, ends included. Higher scores come first, and the smaller ``vec_id`` among equal ones. Where
    fewer rows qualify, all are returned, so a pair may have none and then gives no row.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``,
    ``negative_score``.

    Rows take no part when their id, label or vector is null, or when the vector is empty or has a null or
    non-finite component. Repeated rows count once; different rows under one id are never each other's
    positives. Vectors of different lengths raise an error. Other columns are ignored. Without anchors the
    result is empty.
    """
    rows = materialize(whole_number_rows(vectors), "whole-number-rows")
    anchors = materialize(anchor_blocks(rows.where(is_anchor)), "anchor-blocks")
    id_type = dict(vectors.dtypes)["vec_id"]
    if anchors.isEmpty():
        schema = f"anchor_id {id_type}, positive_id {id_type}, rank int, negative_id {id_type}"
        return vectors.sparkSession.createDataFrame([], f"{schema}, positive_score long, negative_score long")

    def windows(scores: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.ones((len(scores), positives), np.int64), np.zeros((len(scores), positives), np.int64)
        for i, of_anchor in enumerate(scores):
            score = np.asarray(of_anchor, np.int64)
            low[i, : len(score)], high[i, : len(score)] = -(-least * score // 100), most * score // 100
        return low, high

    best = materialize(_search(anchors, rows, positives), "positives")
    ranked = F.array_sort(F.collect_list(F.struct("rank", "score")))["score"]
    wanted = anchors.join(best.groupBy("block", "node").agg(ranked.alias("positives")), ["block", "node"])
    found = _search(wanted, rows, negatives, windows).withColumnRenamed("other", "negative_id")
    pairs = best.select("block", "node", (F.col("rank") - 1).alias("window"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    named = pairs.join(anchors.select("block", "node", F.col("vec_id").alias("anchor_id")), ["block", "node"])
    return found.join(named, ["block", "node", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")
    )

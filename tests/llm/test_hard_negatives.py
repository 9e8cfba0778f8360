"""Hard negatives against a direct search over all pairs, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.llm import hard_negatives as module
from ticklake.llm.hard_negatives import hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, node long, window string"


def searched(rows, positives=5, negatives=3):
    """What :func:`hard_negatives` must return for distinct ``(vec_id, vector, label)`` rows."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64)
    found = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in order[(labels[order] == labels[a]) & (ids[order] != ids[a])][:positives]:
            fits = (labels[order] != labels[a]) & (50 * scores[p] <= 100 * scores[order]) & (100 * scores[order] <= 95 * scores[p])
            for rank, n in enumerate(order[fits][:negatives], 1):
                found.add((ids[a], ids[p], rank, ids[n], scores[p], scores[n]))
    return found


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_direct_search_over_several_blocks(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "BLOCK", 7)
    monkeypatch.setattr(module, "PART_ROWS", 60)
    rng = np.random.default_rng(5)
    # With a small spread, rows of a group are nearly equal: bounds are tight and most rows are passed over.
    centres = rng.normal(size=(9, 8))
    vectors = centres[rng.integers(9, size=240)] + spread * rng.normal(size=(240, 8))
    vectors[40:60] = vectors[100:120]  # ties
    labels = rng.integers(3, size=240).tolist()
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors.astype(np.float32).tolist(), labels))]
    odd = [(500, None, 1), (510, [1.0] * 8, None), (None, [1.0] * 8, 1), (520, [None] * 8, 1), (530, [float("nan")] * 8, 1), (540, [], 1)]
    table = spark.createDataFrame([(*r, None, "x") for r in [*rows, *rows[:30], *odd]], SCHEMA)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = searched(rows)
    assert len(expected) > 50
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_pairs_without_negatives_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.0, 1.0], 2)], "vec_id long, embedding array<double>, label int")
    anchor = F.col("vec_id") == 0
    assert hard_negatives(table, anchor).collect() == []
    assert hard_negatives(table, F.col("vec_id") == 9).collect() == []
    assert hard_negatives(table.limit(0), anchor).collect() == []
    only = hard_negatives(table, anchor, least=0).collect()
    assert [tuple(r) for r in only] == [(0, 1, 1, 2, 65536, 0)]


def test_spanning_tree_is_minimal():
    parent, depth, edge = spanning_tree(np.array([[0, 0], [10, 0], [1, 0], [11, 0], [3, 0]]))
    assert sorted(edge.tolist()) == [0, 1, 1, 2, 7]
    assert parent.tolist() == [0, 4, 0, 1, 2] and depth.tolist() == [0, 3, 1, 4, 2]

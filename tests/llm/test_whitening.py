"""Whitened embeddings against plain numpy on small tables, with odd rows among them."""

import numpy as np
import pytest

from ticklake.llm.whitening import pair_squares, pairs, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n string, x string"


def expected(x):
    """Variances, components and deviations of the distinct rows of ``x``, computed directly."""
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    return n, variances[::-1], components[:, ::-1], ((n * x - sums) ** 2).sum(axis=1)


def test_components_deviations_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(200, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    vectors[1] = vectors[0]
    rows = [(i, v.tolist(), 0, "a", "b") for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6)]
    odd_rows = [(i, v, None, None, None) for i, v in odd]
    # Row 0 occurs twice, and a row without an id is whitened like any other.
    table = spark.createDataFrame(rows + rows[:1] + odd_rows + [(None, vectors[5].tolist(), None, None, None)], SCHEMA)
    got = whiten(table, most=4).toPandas()
    assert len(got) == 202 * 4 and got["vec_id"].dropna().max() == 199

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    n, variances, components, deviations = expected(x)
    assert set(got["n"]) == {n} and n == 199
    assert got["identity_error"].max() < 1e-9
    for component in range(4):
        mine = got[(got["component"] == component + 1) & got["vec_id"].notna()].drop_duplicates("vec_id").sort_values("vec_id")
        assert mine["deviation"].tolist() == deviations.tolist()
        assert mine["explained"].to_numpy() == pytest.approx(variances[component] / variances.sum())
        plain = (x - np.unique(x, axis=0).mean(axis=0)) @ components[:, component] / np.sqrt(variances[component])
        assert np.abs(mine["whitened"]).to_numpy() == pytest.approx(np.abs(plain), abs=1e-8)


def test_fewer_vectors_than_dimensions_leave_components_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [2.0, 4.0, 5.0])], "vec_id long, embedding array<double>")
    got = whiten(table).orderBy("vec_id", "component").collect()
    assert [r["component"] for r in got] == [1, 2, 3] * 2
    assert [r["whitened"] is None for r in got] == [False, True, True] * 2
    assert abs(got[0]["whitened"]) == pytest.approx(1)
    alone = whiten(table.where("vec_id = 1")).collect()
    assert [(r["deviation"], r["whitened"]) for r in alone] == [(0, None)] * 3


def test_empty_table_and_different_lengths(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    with pytest.raises(ValueError, match="different lengths"):
        whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema))


def test_squares_stay_exact_beyond_64_bits():
    z = np.array([[2**40, -(2**41)], [3, 5]])
    first, second = pairs(2)
    values = [[int(v) for v in row] for row in z]
    want = [sum((r[i] if i == j else r[i] + r[j]) ** 2 for r in values) for i, j in zip(first, second)]
    assert [int(v) for v in pair_squares(z)] == want

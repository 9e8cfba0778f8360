"""Whitened embeddings: principal components of unit variance, from an exact covariance.

Components of the vectors are first rounded to whole numbers, so that every sum can be exact. The
covariance then comes from squares alone (polarisation): with the variance of each dimension and of
the sum of each pair of dimensions,

    cov(i, j) = (var(i + j) - var(i) - var(j)) / 2.

Values are centred on the whole number next to their mean before they are squared, which keeps the
squares small; what remains of the mean is accounted for in whole numbers afterwards. So no
digit is lost, whatever the order of the rows and the size of the table. Tasks send one sum per
dimension and per pair, and only these ``d * (d + 1) / 2`` totals reach the driver, where they are
assembled and the components found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import read_corpus
from ticklake.workspace import materialize

# A component c of a vector is rounded to floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000

# Components returned at most, those of the largest variance.
COMPONENTS = 16

# A component with less than this share of the total variance has none beyond rounding errors.
NO_VARIANCE = 1e-13

LONGEST = 2**63 - 1


def whole_number_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the rounded vector ``x`` of each row whose ``embedding`` has finite components only."""
    usable = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    )
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    return vectors.where(usable).select("vec_id", x.alias("x"))


def _exact(bound: int) -> type:
    """The number type of exact sums up to ``bound``: 64-bit integers, or Python's where they are too short."""
    return np.int64 if bound <= LONGEST else object


def _dimension_sums(x: np.ndarray) -> np.ndarray:
    return x.astype(_exact(int(np.abs(x).max()) * len(x))).sum(axis=0)


def pair_squares(z: np.ndarray) -> np.ndarray:
    """Sums over the rows of ``z`` of each squared dimension and each squared sum of two dimensions,
    in the order of :func:`pairs`."""
    z = z.astype(_exact(4 * int(np.abs(z).max()) ** 2 * len(z)))
    out = []
    for i in range(z.shape[1]):
        both = z[:, i:] + z[:, i : i + 1]
        both[:, 0] = z[:, i]
        out.append((both * both).sum(axis=0))
    return np.concatenate(out)


def pairs(size: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of dimensions ``i <= j``; ``i = j`` stands for the dimension alone."""
    return np.triu_indices(size)


def _totals(rows: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """``partial`` of all vectors of ``rows``, added up in tasks and then by Spark."""
    convert = (lambda v: Decimal(int(v))) if kind.startswith("decimal") else float

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                found = partial(np.stack(batch["x"].to_numpy())).astype(object)
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "total": [convert(v) for v in total]})

    sums = rows.select("x").mapInPandas(add, f"place int, total {kind}")
    found = sums.groupBy("place").agg(F.sum("total").alias("total")).collect()
    return [r["total"] for r in sorted(found, key=lambda r: r["place"])]


@dataclass(frozen=True)
class Whitening:
    """Components of a table of whole-number vectors, largest variance first.

    ``centre`` holds the whole number next to the mean of each dimension and ``rest`` what
    ``n * centre`` exceeds the sum by. Columns of ``components`` are unit vectors.
    """

    n: int
    centre: np.ndarray
    rest: list[int]
    variances: np.ndarray
    explained: np.ndarray
    components: np.ndarray

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Projections of the centred rows of ``x``, scaled to unit variance; NaN for components without any."""
        centred = (x - self.centre) + np.array([r / self.n for r in self.rest])
        flat = ~(self.explained > NO_VARIANCE)
        scale = np.where(flat, np.nan, np.sqrt(np.where(flat, 1, self.variances)))
        return centred @ self.components / scale

    def deviations(self, x: np.ndarray) -> pd.Series:
        """Per row the exact sum of ``(n * x - sum)`` squared; missing above the range of a long."""
        z = x - self.centre
        n, largest, size = self.n, int(np.abs(z).max()), x.shape[1]
        most = n * largest + max(map(abs, self.rest))
        kind = _exact(size * most * most)
        whole = z.astype(kind) * n + np.array(self.rest, kind)
        sums = (whole * whole).sum(axis=1)
        return pd.Series([v if v <= LONGEST else None for v in sums] if kind is object else sums, dtype="Int64")


def fit(distinct: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """The components of ``distinct``, a table of whole-number vectors ``x`` of one length; None if it is empty."""
    facts = distinct.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, size = facts[0], facts[1]
    if not n:
        return None
    if size != facts[2]:
        raise ValueError(f"embeddings of different lengths: {size} and {facts[2]}")
    sums = [int(v) for v in _totals(distinct, _dimension_sums, "decimal(38,0)")]
    nearest = [(2 * s + n) // (2 * n) for s in sums]
    centre = np.array(nearest, np.int64)
    rest = [n * c - s for c, s in zip(nearest, sums)]
    squares = _totals(distinct, lambda x: pair_squares(x - centre), "decimal(38,0)")
    # n squared times each variance; the centred values of a dimension add up to -rest.
    first, second = pairs(size)
    scaled = np.zeros((size, size), object)
    for i, j, square in zip(first.tolist(), second.tolist(), squares):
        remaining = rest[i] if i == j else rest[i] + rest[j]
        scaled[i, j] = n * int(square) - remaining * remaining
    covariance = np.zeros((size, size))
    for i, j in zip(first.tolist(), second.tolist()):
        product = scaled[i, i] if i == j else (scaled[i, j] - scaled[i, i] - scaled[j, j]) // 2
        covariance[i, j] = covariance[j, i] = product / (n * n)
    variances, components = np.linalg.eigh(covariance)
    largest = np.argsort(-variances, kind="stable")[:most]
    variances, components = variances[largest], components[:, largest]
    # Either sign is right; the entry furthest from zero is made positive.
    components = components * np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(largest))])
    trace = np.trace(covariance)
    explained = variances / trace if trace else np.zeros(len(largest))
    return Whitening(n, centre, rest, variances, explained, components)


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity,
    measured over all rows of ``distinct``. Components without variance are left out."""
    some = model.explained > NO_VARIANCE
    if not some.any():
        return 0.0
    first, second = pairs(int(some.sum()))

    def products(x: np.ndarray) -> np.ndarray:
        w = model.whitened(x)[:, some]
        return (w.T @ w)[first, second]

    found = np.array(_totals(distinct, products, "double")) / model.n
    return float(np.abs(found - (first == second)).max())


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whitened components of the rows of ``vectors`` (``vec_id``, ``embedding``), one row per component.

    Columns: ``vec_id``, ``component`` from 1, ``n`` (distinct rounded vectors, which the components are
    fitted on), ``deviation`` (sum of squared differences from the mean, times ``n`` squared),
    ``whitened``, ``explained`` (share of the total variance) and ``identity_error``.

    Rows whose vector is null, empty, or holds a null or non-finite component give no rows. Repeated rows
    are all returned, but count once in the fit, as do different rows with equal rounded vectors.
    A component without variance, as when there are fewer vectors than dimensions, has a null
    ``whitened``; a ``deviation`` too large for a long is null. Vectors of different lengths raise an
    error. Other columns are ignored. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = materialize(whole_number_vectors(vectors), "whole-number-vectors")
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    schema = (
        f"vec_id {dict(vectors.dtypes)['vec_id']}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    model = fit(distinct, most)
    if model is None:
        return spark.createDataFrame([], schema)
    error = identity_error(distinct, model)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = len(model.variances)
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"].to_numpy())
            yield pd.DataFrame(
                {
                    "vec_id": batch["vec_id"].repeat(count).reset_index(drop=True),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                    "n": model.n,
                    "deviation": model.deviations(x).repeat(count).reset_index(drop=True),
                    "whitened": model.whitened(x).ravel(),  # Arrow turns NaN into null
                    "explained": np.tile(model.explained, len(x)),
                    "identity_error": error,
                }
            )

    return rows.mapInPandas(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`whiten` of the ``embeddings`` table."""
    return whiten(read_corpus(spark, folder, "embeddings"))

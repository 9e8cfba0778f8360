"""Selection of documents by an ordinal regression on graded ratings.

Ratings are ordered grades, 0 the worst. One weight per hashed text feature gives each document
a score ``s``, and ordered thresholds ``t`` cut the score into grades: P(grade <= k) is the
logistic function of ``t[k] - s``. All grades share the weights, so a rating of any grade teaches
the model about all others. The model gives each document an expected grade and the probability of
the top grade, by which documents are selected.

The model is fitted on at most ``per_grade`` rated documents of each grade, a documented bound;
their features are hashed in tasks and the small matrix is solved in one place. Scoring covers
all documents in parallel, with the weights sent to each executor once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import read_corpus

# Number of hashed features, and rated documents used per grade.
FEATURES = 1 << 20
PER_GRADE = 2_000

# Occurrences a feature needs in the sample to get a weight, and the penalty on weights.
LEAST_HOLDERS, SMOOTHING, RIDGE = 10, 5.0, 1.0

# Features of the sample that the fit multiplies at once.
ENTRIES_AT_ONCE = 1 << 20

# Distinct words whose features a task remembers; a full memory is emptied and filled anew.
REMEMBERED_WORDS = 300_000

_LETTERS = re.compile(r"[^\W\d_]+")


def _word_features(word: str) -> tuple[int, int, int]:
    """Hashed features of one word: its letters in lower case, their first five (words built on
    one stem share them), and the shape left when letters are taken out, with a mark for capitals."""
    plain = word.isalpha()
    letters = (word if plain else "".join(_LETTERS.findall(word))).lower()
    shape = ("a" if plain else _LETTERS.sub("a", word)) + ("A" if len(word) > 3 and word.isupper() else "")
    return tuple(zlib.crc32(x.encode("utf-8", "replace")) % FEATURES for x in (letters, "^" + letters[:5], "#" + shape))


def _layout_feature(n_words: int, n_distinct: int) -> int:
    """One hashed feature of the whole text: how far its words repeat, at its length."""
    length, variety = n_words.bit_length(), 10 * n_distinct // max(1, n_words)
    return zlib.crc32(f"={length},{variety}".encode()) % FEATURES


def text_features(text: str | None) -> tuple[list[int], float]:
    """Feature numbers of the distinct words of ``text``, then its layout feature; and the weight
    of a word's features. Long texts do not outweigh short ones. Null counts as empty."""
    words = (text or "").split()
    distinct = set(words)
    ids = [i for word in sorted(distinct) for i in _word_features(word)]
    return [*ids, _layout_feature(len(words), len(distinct))], 1 / max(1.0, len(distinct)) ** 0.5


@dataclass(frozen=True)
class GradeModel:
    """Feature weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: list[float]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_grades(
    features: list[np.ndarray], word_weights: np.ndarray, grades: np.ndarray, steps: int = 80, ridge: float = RIDGE
) -> GradeModel:
    """Weights and thresholds of the most likely cumulative-link model, with a ridge penalty.

    With fewer than two different grades there is nothing to tell apart: the model then has no
    weights and places every document in the top grade.
    """
    top = int(grades.max(initial=0))
    if len(np.unique(grades)) < 2:
        return GradeModel(np.zeros(FEATURES, np.float32), [-35.0])
    ids = np.concatenate(features)
    sizes = np.array([len(f) for f in features])
    values = np.repeat(word_weights.astype(np.float32), sizes)
    values[np.cumsum(sizes) - 1] = 1.0
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    # Features count by how differently the grades use them, smoothed so that a feature of a few
    # documents, or one that all grades share, teaches the model little.
    used_by = np.stack([np.bincount(ids[grades[row] == g], minlength=FEATURES) for g in range(top + 1)])
    rate = np.log((used_by + SMOOTHING) / (np.bincount(grades, minlength=top + 1)[:, None] + 2 * SMOOTHING))
    contrast = rate.max(axis=0) - rate.min(axis=0)
    contrast[used_by.sum(axis=0) < LEAST_HOLDERS] = 0.0
    # Features without contrast get no weight, so they are left out before the fit.
    used = np.flatnonzero(contrast)
    contrast = contrast[used]
    place = np.full(FEATURES, -1, np.int32)
    place[used] = np.arange(len(used))
    index = place[ids]
    counts = index >= 0
    index, row, values = index[counts], row[counts], values[counts]
    values *= contrast.astype(np.float32)[index]
    blocks = [slice(i, i + ENTRIES_AT_ONCE) for i in range(0, len(index), ENTRIES_AT_ONCE)]

    def summed(to: np.ndarray, size: int, factor: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Sums of ``values`` times ``factor[of]`` by ``to``, in blocks that bound the memory."""
        total = np.zeros(size)
        for b in blocks:
            total += np.bincount(to[b], values[b] * factor[of[b]], size)
        return total

    weights = np.zeros(len(used))
    shares = np.cumsum(np.bincount(grades, minlength=top + 1))[:-1] / len(grades)
    shares = np.clip(shares, 1e-3, 1 - 1e-3)
    first = np.log(shares[0] / (1 - shares[0]))
    gaps = np.diff(np.log(shares / (1 - shares)), prepend=first)
    # Thresholds are the first one plus positive gaps, so they stay in order.
    cuts = np.r_[first, np.log(np.maximum(gaps[1:], 0.1))]
    parameters = [weights, cuts]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    rates = (0.3, 0.05)
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.r_[cuts[0], np.exp(cuts[1:])])
        score = summed(row, len(sizes), weights, index)
        below = _sigmoid(np.r_[thresholds, np.inf][grades] - score)
        under = np.where(grades > 0, _sigmoid(np.r_[-np.inf, thresholds][grades] - score), 0.0)
        chance = np.maximum(below - under, 1e-9)
        slope_below, slope_under = below * (1 - below), under * (1 - under)
        by_score = (slope_below - slope_under) / chance / len(grades)
        by_threshold = np.array(
            [
                (slope_under[grades == k + 1] / chance[grades == k + 1]).sum()
                - (slope_below[grades == k] / chance[grades == k]).sum()
                for k in range(top)
            ]
        ) / len(grades)
        later = np.cumsum(by_threshold[::-1])[::-1]
        slopes = [
            summed(index, len(used), by_score, row) + ridge * weights / len(grades),
            np.r_[later[0], later[1:] * np.exp(cuts[1:])],
        ]
        for p, slope, (mean, square), rate in zip(parameters, slopes, moments, rates):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    dense = np.zeros(FEATURES, np.float32)
    dense[used] = weights * contrast
    return GradeModel(dense, np.cumsum(np.r_[cuts[0], np.exp(cuts[1:])]).tolist())


def train(docs: DataFrame, ratings: DataFrame, per_grade: int = PER_GRADE) -> GradeModel:
    """The model for ``ratings`` (``doc_id``, ``grade`` from 0 up) of texts in ``docs``.

    Of each grade, the ``per_grade`` documents with the smallest hashed ids are used. Ratings
    without a grade, or of documents that are not in ``docs``, are left out.
    """
    ratings = ratings.select(F.col("doc_id"), F.col("grade").cast("int")).where("grade >= 0 AND doc_id IS NOT NULL")
    grades = [r[0] for r in ratings.select("grade").distinct().collect()]
    if not grades:
        return fit_grades([], np.zeros(0), np.zeros(0, int))
    chosen = [ratings.where(F.col("grade") == g).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_grade) for g in grades]
    sample = chosen[0]
    for more in chosen[1:]:
        sample = sample.union(more)

    def hashed(batches):
        for batch in batches:
            found = [text_features(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "grade": batch["grade"],
                    "features": [np.array(ids, np.int32).tobytes() for ids, _ in found],
                    "word_weight": [w for _, w in found],
                }
            )

    # The sample is at most ``per_grade`` ids per grade, which bounds its broadcast.
    rated = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    schema = f"doc_id {dict(rated.dtypes)['doc_id']}, grade int, features binary, word_weight double"
    rows = rated.mapInPandas(hashed, schema).toPandas().sort_values("doc_id", kind="stable")
    features = [np.frombuffer(f, np.int32) for f in rows["features"]]
    return fit_grades(features, rows["word_weight"].to_numpy(), rows["grade"].to_numpy())


def text_score(text: str | None, weights: np.ndarray, known: dict[str, float]) -> float:
    """The score of one text. ``known`` holds the summed weights of words met before, and is filled."""
    words = (text or "").split()
    distinct = set(words)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    new = [word for word in distinct if word not in known]
    if new:
        ids = np.array([_word_features(word) for word in new])
        known.update(zip(new, weights[ids].sum(axis=1).tolist()))
    layout = float(weights[_layout_feature(len(words), len(distinct))])
    return sum(map(known.__getitem__, distinct)) / max(1.0, len(distinct)) ** 0.5 + layout


def score_column(spark: SparkSession, text: Column, model: GradeModel) -> Column:
    """The model's score of each text."""
    shared = spark.sparkContext.broadcast(model.weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            yield pd.Series([text_score(text, shared.value, known) for text in texts], dtype="float64")

    # So marked, a filter on the score does not compute it a second time.
    return score.asNondeterministic()(text)


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_grade_probability``, replacing columns so named.

    Null texts are graded as empty ones. Each row is graded by its text alone, so repeated rows
    get equal grades.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("expected_grade", "top_grade_probability")]
    scored = docs.select(F.struct(*rest).alias("_row"), score_column(docs.sparkSession, F.col("text"), model).alias("_s"))
    above = [1 / (1 + F.exp(F.lit(t) - F.col("_s"))) for t in model.thresholds]
    expected = above[0]
    for more in above[1:]:
        expected = expected + more
    return scored.select("_row.*", expected.alias("expected_grade"), above[-1].alias("top_grade_probability"))


def select_documents(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """The graded documents whose probability of the top grade is at least ``least``."""
    return grade_documents(docs, model).where(F.col("top_grade_probability") >= least)


def label_grades(labels: DataFrame) -> DataFrame:
    """Ordered grades from yes/no labels: 0 poor quality, 1 readable but toxic, 2 readable and clean.

    A missing ``toxic`` label counts as clean; rows without a ``quality`` label have no grade.
    """
    toxic = F.coalesce(F.col("toxic"), F.lit(0)) != 0
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality").isNotNull(), F.when(toxic, 1).otherwise(2))
    return labels.select("doc_id", grade.alias("grade"))


def selected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents worth training on, with expected grade and probability of the top grade,
    by a model fitted on the ``labels`` table."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, label_grades(read_corpus(spark, folder, "labels")))
    return select_documents(docs, model).select("doc_id", "expected_grade", "top_grade_probability")

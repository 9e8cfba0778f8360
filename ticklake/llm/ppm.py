"""Scores of texts by prediction by partial matching, beside a word-frequency baseline.

The model predicts each byte of a lower-cased text from the ``ORDER`` bytes before it. A context
that has met the next byte predicts it by its count. Otherwise the context escapes to the next
shorter one, with the chance that the number of its distinct symbols suggests; symbols of the longer
context are then excluded, since they are known not to come. An end mark closes each text, so the
probabilities of all texts sum to one. The score of a text is its log10 probability.

Counts cover every training text, and every branch of the context trie is kept, however rare. The
score of a branch depends only on branches whose contexts end in the same bytes, so a shuffle by the
last two bytes of the context brings together all that is needed, and at most 2**24 branches meet.
Branches that hold at least one in ``SHARE`` of the training bytes are few at any size of corpus:
their scores go to every task, which looks up most bytes of a text there. Each other branch is scored
once and joined with the texts by a shuffle. The words of the baseline are split in the same way.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import read_corpus
from ticklake.llm.groups import whole_groups
from ticklake.workspace import materialize

ORDER = 4

# A branch or word is looked up in tasks when it holds at least this share of the corpus, as one in
# SHARE; others are joined by a shuffle. The share does not change results.
SHARE = 1 << 20

# Marks the end of a text, and fills the context before its start. It never occurs in UTF-8.
END = 0xFF

# Bytes of text treated at once, and slots of the table for the most frequent branches.
BYTES_AT_ONCE, SLOT_BITS = 2_000_000, 21

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(text: str | None) -> bytes:
    """``text`` in UTF-8 with A-Z in lower case; empty for null."""
    return (text or "").encode("utf-8", "replace").lower()


def branches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and end mark of ``texts`` packed with the ``ORDER`` bytes before it, and where each text starts."""
    pad = bytes([END]) * ORDER
    data = np.frombuffer(b"".join(pad + t + bytes([END]) for t in texts), np.uint8)
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    packed = np.zeros(len(data) - ORDER, np.uint64)
    for back in range(ORDER + 1):
        packed |= data[ORDER - back : len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    # Drop the places whose next byte is padding: ORDER of them before each text but the first.
    keep = np.ones(len(packed), bool)
    starts = np.cumsum(lengths + ORDER)[:-1]
    for k in range(ORDER):
        keep[starts - ORDER + k] = False
    return packed[keep], np.r_[0, np.cumsum(lengths)[:-1]]


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in a sorted ``table``; -1 where absent."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, and the sum of ``n`` for each."""
    if not len(keys):
        return keys, n
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(n[order], starts)


@dataclass
class Level:
    """Contexts of one length. ``free`` and ``escape`` are the denominator and the escape's share of it
    when nothing is excluded; ``rest`` and ``rest_escape`` those of the next shorter context without
    the symbols of this one."""

    pairs: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    free: np.ndarray
    escape: np.ndarray
    rest: np.ndarray
    rest_escape: np.ndarray


class PartialMatchModel:
    """A context trie, or the part of one that predicts bytes after certain endings."""

    def __init__(self, tables: list[tuple[np.ndarray, np.ndarray]]):
        """``tables``: per order from 0, the branches (context and symbol, packed) in order, and their counts."""
        self.levels: list[Level] = []
        for order, (pairs, n) in enumerate(t for t in tables if len(t[0])):
            contexts, of = np.unique(pairs >> np.uint64(8), return_inverse=True)
            kinds = np.bincount(of, minlength=len(contexts)).astype(np.float64)
            free = np.bincount(of, n, len(contexts)) + kinds
            level = Level(pairs, n.astype(np.float64), contexts, free, kinds, np.zeros(0), np.zeros(0))
            if order:
                lower = self.levels[-1]
                mask = np.uint64((1 << 8 * order) - 1)
                excluded = np.bincount(of, lower.counts[_find(lower.pairs, pairs & mask)], len(contexts))
                below = _find(lower.contexts, contexts & (mask >> np.uint64(8)))
                level.rest = lower.free[below] - excluded - kinds
                level.rest_escape = lower.escape[below] - kinds
            self.levels.append(level)
        self.unseen = max(1, 256 - (len(self.levels[0].pairs) if self.levels else 0))

    def branch_scores(self, packed: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each packed branch, given the bytes before it."""
        scores = np.zeros(len(packed))
        waiting = np.arange(len(packed))
        longer = np.full(len(packed), -1)
        with np.errstate(divide="ignore", invalid="ignore"):
            for order in range(len(self.levels) - 1, -1, -1):
                level = self.levels[order]
                keys = packed[waiting] & np.uint64((1 << 8 * (order + 1)) - 1)
                node = _find(level.contexts, keys >> np.uint64(8))
                whole, escape = level.free[node], level.escape[node]
                if order + 1 < len(self.levels):
                    above = self.levels[order + 1]
                    excluding = longer >= 0
                    whole = np.where(excluding, above.rest[longer], whole)
                    escape = np.where(excluding, above.rest_escape[longer], escape)
                pair = _find(level.pairs, keys)
                found = pair >= 0
                scores[waiting[found]] += np.log10(level.counts[pair[found]] / whole[found])
                # A context with no symbol left escapes for certain; an unknown one is passed over.
                escapes = ~found & (node >= 0) & (whole > 0)
                scores[waiting[escapes]] += np.log10(escape[escapes] / whole[escapes])
                waiting, longer = waiting[~found], node[~found]
        scores[waiting] -= np.log10(self.unseen)
        return scores


class FrequentBranches:
    """Scores of the most frequent branches, for looking up the bytes of whole texts."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, scores: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], scores[order]
        # Most lookups end in a slot. Equal slots keep the last key written, the most frequent one.
        by_count = np.argsort(n[order], kind="stable")
        self.slots = np.full(1 << SLOT_BITS, -1, np.int32)
        self.slots[self._slots(self.keys[by_count])] = by_count

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def text_scores(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Per text, end mark included: the summed scores of its frequent branches, its other branches,
        and how often it holds each of those."""
        packed, starts = branches(texts)
        scores = np.zeros(len(packed))
        missed = np.arange(len(packed))
        if len(self.keys):
            at = self.slots[self._slots(packed)]
            hit = (at >= 0) & (self.keys[at] == packed)
            scores[hit] = self.scores[at[hit]]
            missed = np.flatnonzero(~hit)
            at = _find(self.keys, packed[missed])
            scores[missed[at >= 0]] = self.scores[at[at >= 0]]
            missed = missed[at < 0]
        text = (np.searchsorted(starts, missed, "right") - 1).astype(np.uint64)
        width = np.uint64(8 * (ORDER + 1))
        others, n = np.unique(text << width | packed[missed], return_counts=True)
        cuts = np.searchsorted(others >> width, np.arange(1, len(texts), dtype=np.uint64))
        others = (others & ((np.uint64(1) << width) - np.uint64(1))).view(np.int64)
        return np.add.reduceat(scores, starts), np.split(others, cuts), np.split(n, cuts)


def _in_pieces(texts, size: int = BYTES_AT_ONCE):
    """Lists of lower-cased texts of about ``size`` bytes."""
    held, total = [], 0
    for text in texts:
        held.append(text_bytes(text))
        total += len(held[-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def branch_counts(texts: DataFrame) -> DataFrame:
    """``branch`` and ``n``: how often each byte follows each context of ``ORDER`` bytes in ``text``."""

    def count(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged():
            return _summed(np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held]))

        for batch in batches:
            for texts in _in_pieces(batch["text"]):
                held.append(np.unique(branches(texts)[0], return_counts=True))
                if len(held) == 8:
                    held = [merged()]
                    if len(held[0][0]) > 4_000_000:
                        yield pd.DataFrame({"branch": held[0][0].view(np.int64), "n": held[0][1]})
                        held = []
        if held:
            keys, n = merged()
            for i in range(0, len(keys), 500_000):
                yield pd.DataFrame({"branch": keys[i : i + 500_000].view(np.int64), "n": n[i : i + 500_000]})

    return texts.select("text").mapInPandas(count, "branch long, n long").groupBy("branch").agg(F.sum("n").alias("n"))


def branch_scores(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``branch`` and ``score`` for each distinct ``branch`` of ``wanted``: the log10 probability of its
    last byte after the others, by a model of all ``counts``. Without counts, every byte is equally likely."""
    ending = F.shiftright("branch", 8).bitwiseAND(F.lit(0xFFFF))
    # At most 2**16 branches of one byte of context; longer contexts are at hand where their ending is.
    short = counts.groupBy(F.col("branch").bitwiseAND(F.lit(0xFFFF)).alias("branch")).agg(F.sum("n").alias("n")).toPandas()
    short = _summed(short["branch"].to_numpy(np.uint64), short["n"].to_numpy(np.int64))
    shortest = _summed(short[0] & np.uint64(0xFF), short[1])
    # Counts are at least 1, so 0 marks a wanted branch.
    rows = counts.select("branch", "n").union(wanted.select("branch").distinct().select("branch", F.lit(0).cast("long")))

    def score(batches):
        for group in whole_groups(batches, ["ending"], 500_000):
            branch, n = group["branch"].to_numpy(np.uint64), group["n"].to_numpy(np.int64)
            keys, seen = np.sort(branch[n == 0]), n > 0
            if len(keys):
                masks = [np.uint64((1 << 8 * (order + 1)) - 1) for order in range(2, ORDER + 1)]
                model = PartialMatchModel([shortest, short, *(_summed(branch[seen] & m, n[seen]) for m in masks)])
                yield pd.DataFrame({"branch": keys.view(np.int64), "score": model.branch_scores(keys)})

    grouped = rows.withColumn("ending", ending).repartition("ending").sortWithinPartitions("ending")
    return grouped.mapInPandas(score, "branch long, score double")


def _word_keys(text: bytes) -> Counter:
    """Counts of the words of a lower-cased text by 64-bit hash, with its end under key 0."""
    from xxhash import xxh3_64_intdigest

    counts = Counter({(xxh3_64_intdigest(w) >> 1) + 1: n for w, n in Counter(text.split()).items()})
    counts[0] = 1
    return counts


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hashed) and ``n`` over all rows of ``texts``, the end of each text included."""

    def count(batches):
        from xxhash import xxh3_64_intdigest

        counts, ends = Counter(), 0

        def rows():
            keys = [(xxh3_64_intdigest(w) >> 1) + 1 for w in counts]
            return pd.DataFrame({"word": [0, *keys], "n": [ends, *counts.values()]}).astype("int64")

        for batch in batches:
            for text in batch["text"]:
                counts.update(text_bytes(text).split())
                ends += 1
                if len(counts) > 700_000:
                    yield rows()
                    counts, ends = Counter(), 0
        if ends:
            yield rows()

    return texts.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, share: int = SHARE) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are words and one end per text. ``base_score`` is the log10 probability of the tokens by
    their frequency in ``training``, with one added to every count; ``n_known`` counts those that occur
    there. ``score`` is the log10 probability of the text by partial matching. Null texts are empty.
    Both tables need ``text``; other columns but ``doc_id`` are ignored, and repeated rows are scored
    alike. With an empty ``training`` every token is unknown. ``share`` decides only which branches and
    words are looked up in tasks, and which are joined.
    """
    branches_seen = materialize(branch_counts(training), "branch-counts")
    total = branches_seen.agg(F.sum("n")).first()[0] or 0
    often = branches_seen.where(F.col("n") * share >= total)
    often = often.join(branch_scores(branches_seen, often), "branch").toPandas()
    model = FrequentBranches(often["branch"].to_numpy(np.uint64), often["n"].to_numpy(), often["score"].to_numpy())
    counts = materialize(word_counts(training), "word-counts")
    sums = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    tokens, distinct = sums["n"] or 0, sums["v"]
    frequent = counts.where(F.col("n") * share >= tokens).toPandas()
    known = dict(zip(frequent["word"].tolist(), np.log10(frequent["n"].to_numpy() + 1.0).tolist()))
    shared = docs.sparkSession.sparkContext.broadcast((model, known))

    def score(batches):
        model, known = shared.value
        for batch in batches:
            at = 0
            for texts in _in_pieces(batch["text"]):
                rows = []
                for text in texts:
                    words = _word_keys(text)
                    rare = {w: n for w, n in words.items() if w not in known}
                    common = [(n, known[w]) for w, n in words.items() if w in known]
                    rows.append((sum(words.values()), sum(n for n, _ in common), sum(n * x for n, x in common), [*rare], [*rare.values()]))
                part = batch.iloc[at : at + len(texts)]
                at += len(texts)
                out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "log_counts", "words", "words_n"])
                out.insert(0, "doc_id", part["doc_id"].to_numpy())
                out.insert(0, "row", part["row"].to_numpy())
                out["score"], out["branches"], out["branches_n"] = model.text_scores(texts)
                yield out

    schema = (
        f"row long, doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, n_known long, log_counts double, "
        "words array<long>, words_n array<long>, score double, branches array<long>, branches_n array<long>"
    )
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scored = materialize(rows.mapInPandas(score, schema), "text-scores")

    def rare(column: str, key: str) -> DataFrame:
        pairs = scored.select("row", F.explode(F.arrays_zip(F.col(column).alias("key"), F.col(f"{column}_n").alias("m"))).alias("r"))
        return pairs.select("row", F.col("r.key").alias(key), F.col("r.m").alias("m"))

    of_words = rare("words", "word").join(counts.where(F.col("n") * share < tokens), "word")
    of_branches = rare("branches", "branch").join(branch_scores(branches_seen, rare("branches", "branch")), "branch")
    none = F.lit(0.0)
    rest = (
        of_words.select("row", "m", (F.col("m") * F.log10(F.col("n") + 1)).alias("logs"), none.alias("scores"))
        .union(of_branches.select("row", F.lit(0).cast("long"), none, F.col("m") * F.col("score")))
        .groupBy("row")
        .agg(F.sum("m").alias("more"), F.sum("logs").alias("more_logs"), F.sum("scores").alias("more_scores"))
    )
    logs = F.col("log_counts") + F.coalesce("more_logs", none)
    return scored.drop("words", "words_n", "branches", "branches_n").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("more_scores", none)).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` scored by a model of six sevenths of them, chosen by hashed id;
    ``held_out`` marks the others, which the model has not seen."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")

    def held_out():
        return F.crc32(F.col("doc_id").cast("string")) % 7 == 2

    scores = score_texts(docs, docs.where(~held_out()))
    rest = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", held_out().alias("held_out"), *rest)

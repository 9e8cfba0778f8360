"""Documents whose sets of word n-grams are similar: an exact, size-aware join.

Two sets link when their intersection holds at least a given share of their union. Equal sets are merged
first. The elements of each set are then put in one order for all, the rarest first. Two sets that link
share an element among the first few of each, and small sets even two:

* **Small sets** enumerate the pairs of their first elements. Few small sets share such a pair by chance.
* **Large sets**, whose pairs would be too many, are found by scanning the lists of sets that hold one of
  their first elements.

The size that divides them is the one that costs least, counted on the table itself. How far down the order
a shared element stands bounds the intersection, which rules out most other candidates. So does an outline
of each set, whose bits tell whether an odd number of elements fall on them: two outlines differ in at most as
many bits as their sets differ in elements.

Only groups are asked for, so links that join two groups are enough. Under each key, the set with the
fewest rare elements before it is compared with the others first: of edited copies that is the one nearest
to the original. What remains apart is then compared in full. So a group of copies costs about one comparison for each
copy, and no link between two groups is lost.

How rare an element is comes from a table of counts by hash. It covers all texts and has a fixed size; as
it only orders elements, elements that share a count cost time but never a link.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.llm.common import read_corpus
from ticklake.llm.components import connected_components
from ticklake.operators.joins import bounded_broadcast, join_small
from ticklake.workspace import materialize

# Counts of elements by hash, and the pieces in which tasks send them.
COUNT_BITS, PIECES = 20, 64

# A set may be small when it has at most so many pairs of first elements.
MOST_SUBSETS = 16

# Columns of 64 bits that hold the outline of a set.
OUTLINE = [f"outline{i}" for i in range(8)]

_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_ODD[0])
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words of ``text``, with A-Z in lower case.
    A text with fewer words is one run; without any, the set is empty."""
    from xxhash import xxh3_64_intdigest

    # On bytes, lower() touches A-Z only and split() separates by ASCII white space only.
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    runs = len(found) - width + 1
    mixed = np.full(runs, width, np.uint64)
    for i in range(width):
        mixed = _mix(mixed + hashed[i : i + runs])
    mixed.sort()
    first = np.ones(len(mixed), bool)
    np.not_equal(mixed[1:], mixed[:-1], out=first[1:])
    return mixed[first]


def outline(elements: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of ``elements`` fall on it."""
    size = 64 * len(OUTLINE)
    falls = np.bincount((elements % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits((falls & 1).astype(np.uint8)).view(np.int64)


def _described(docs: DataFrame, words: int) -> DataFrame:
    """Size, content hashes and outline of each row's set.

    The counts of elements by hash travel in rows of their own, which have a ``piece`` and ``counts``.
    """

    def describe(batches):
        counts = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            rows, held, size = [], [], 0
            for text in batch["text"]:
                elements = shingles(text, words)
                h1 = _mix(elements).sum(dtype=np.uint64)
                h2 = _mix(elements * np.uint64(_ODD[2])).sum(dtype=np.uint64)
                rows.append((len(elements), h1.view(np.int64), h2.view(np.int64), *outline(elements)))
                held.append((elements >> np.uint64(64 - COUNT_BITS)).astype(np.int32))
                size += len(elements)
                if size > 1_000_000:
                    counts += np.bincount(np.concatenate(held), minlength=len(counts)).astype(np.uint32)
                    held, size = [], 0
            if size:
                counts += np.bincount(np.concatenate(held), minlength=len(counts)).astype(np.uint32)
            out = pd.DataFrame(rows, columns=["n", "h1", "h2", *OUTLINE]).assign(piece=None, counts=None)
            out.insert(0, "doc", batch["doc"].to_numpy())
            yield out
        pieces = [(i, part.tobytes()) for i, part in enumerate(np.split(counts, PIECES)) if part.any()]
        if pieces:
            yield pd.DataFrame(pieces, columns=["piece", "counts"]).assign(doc=None, n=0, h1=0, h2=0, **dict.fromkeys(OUTLINE, 0))[columns]

    columns = ["doc", "n", "h1", "h2", *OUTLINE, "piece", "counts"]
    outlines = ", ".join(f"{c} long" for c in OUTLINE)
    return docs.mapInPandas(describe, f"doc {dict(docs.dtypes)['doc']}, n long, h1 long, h2 long, {outlines}, piece int, counts binary")


def element_counts(described: DataFrame) -> np.ndarray:
    """How often elements of each hash occur in all sets, summed in tasks that each hold a few pieces."""

    def add(batches):
        total = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"], batch["counts"]):
                counts = np.frombuffer(counts, np.uint32).astype(np.int64)
                total[piece] = total[piece] + counts if piece in total else counts
        yield pd.DataFrame({"piece": [*total], "counts": [c.tobytes() for c in total.values()]})

    parts = described.where("piece IS NOT NULL").select("piece", "counts").repartition("piece")
    total = np.zeros((PIECES, (1 << COUNT_BITS) // PIECES), np.int64)
    for r in parts.mapInPandas(add, "piece int, counts binary").collect():
        total[r["piece"]] = np.frombuffer(r["counts"], np.int64)
    return total.ravel()


def first_elements(elements: np.ndarray, ranks: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` rarest elements in order. ``ranks`` orders the hashes of elements; it leads the result, and
    the element's own hash follows."""
    rank = ranks[(elements >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64)
    ordered = (rank << np.uint64(64 - COUNT_BITS)) | (elements & np.uint64((1 << 64 - COUNT_BITS) - 1))
    if count < len(ordered):
        ordered = np.partition(ordered, count - 1)[:count]
    return np.sort(ordered)


def set_keys(elements: np.ndarray, ranks: np.ndarray, percent: int, most_subsets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which a set meets all sets it may link with: single elements, and for a small set pairs too.

    Returns the keys, whether each is a pair, and its ``room``: the largest intersection with a set that shares
    no earlier element.
    """
    n = len(elements)
    single = n + (-n * percent) // 100 + 1
    first = first_elements(elements, ranks, min(n, single + 1))
    keys, room = first[:single], n - np.arange(min(n, single))
    if len(first) < 2 or comb(single + 1, 2) > most_subsets:
        return _mix(keys), np.zeros(len(keys), bool), room
    a, b = np.array(list(combinations(range(len(first)), 2))).T
    pairs = _mix(_mix(first[a]) + first[b])
    return np.r_[_mix(keys), pairs], np.arange(len(keys) + len(pairs)) >= len(keys), np.r_[room, n - b + 1]


def _keyed(docs: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """``doc``, ``n``, ``key``, ``pair`` and ``room`` of the keys of each row's set."""

    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, (1 << COUNT_BITS) - 1).astype(np.uint32))

    most_subsets = MOST_SUBSETS

    def keys_of(batches):
        ranks = shared.value
        for batch in batches:
            held, size = [], 0
            for doc, text in zip(batch["doc"], batch["text"]):
                elements = shingles(text, words)
                if len(elements):
                    keys, pair, room = set_keys(elements, ranks, percent, most_subsets)
                    held.append((np.full(len(keys), doc), np.full(len(keys), len(elements)), keys.view(np.int64), pair, room))
                    size += len(keys)
                if size > 500_000:
                    yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held)))))
                    held, size = [], 0
            if held:
                yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held)))))

    columns = ["doc", "n", "key", "pair", "room"]
    return docs.mapInPandas(keys_of, f"doc {dict(docs.dtypes)['doc']}, n long, key long, pair boolean, room long")


def largest_small_set(percent: int) -> int:
    """The largest size whose first elements have few enough pairs."""
    n = 1
    while comb(n + 1 + (-(n + 1) * percent) // 100 + 2, 2) <= MOST_SUBSETS:
        n += 1
    return n


def size_boundary(shared: DataFrame, percent: int) -> int:
    """The size below which sets meet by pairs of elements: the one with the least total length of the groups
    that small sets and large sets then meet in."""
    of_key = F.count(F.lit(1)).over(Window.partitionBy("key"))
    costs = shared.withColumn("m", of_key).where(F.col("n") <= largest_small_set(percent)).groupBy("n", "pair").agg(F.sum("m").alias("cost")).collect()
    # Small sets have few elements, so there are few sizes.
    sizes = sorted({r["n"] for r in costs})
    pair = {r["n"]: r["cost"] for r in costs if r["pair"]}
    single = {r["n"]: r["cost"] for r in costs if not r["pair"]}

    def total(boundary: int) -> int:
        return sum(pair.get(n, 0) if n < boundary else single.get(n, 0) for n in sizes)

    return min([0, *[n + 1 for n in sizes]], key=total)


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets really link.

    What travels is the text: its blocks compress well in a shuffle, while hashes don't at all. Both
    texts are dealt by the pair, so a document with many partners fills no single task.
    """

    @F.pandas_udf("boolean")
    def similar(of_a: pd.Series, of_b: pd.Series) -> pd.Series:
        def link(a: str, b: str) -> bool:
            a, b = shingles(a, words), shingles(b, words)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * shared >= percent * (len(a) + len(b) - shared)

        return pd.Series([link(a, b) for a, b in zip(of_a, of_b, strict=True)], dtype=bool)

    near = bounded_broadcast(pairs)
    # Repeated rows of a document are combined before the shuffle.
    left = texts.toDF("a", "text").join(near, "a").groupBy("a", "b").agg(F.first("text").alias("of_a"))
    right = texts.toDF("b", "text").join(near, "b").groupBy("a", "b").agg(F.first("text").alias("of_b"))
    return left.join(right, ["a", "b"]).where(similar("of_a", "of_b")).select("a", "b")


def _may_link(percent: int) -> Column:
    """Whether sizes, places under a shared key and outlines of the rows ``a`` and ``b`` allow a link."""
    sizes = 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")
    both = F.col("a.n") + F.col("b.n")
    places = (100 + percent) * F.least("a.room", "b.room") >= percent * both
    differing = sum(F.bit_count(F.col(f"a.outline.{c}").bitwiseXOR(F.col(f"b.outline.{c}"))) for c in OUTLINE)
    return sizes & places & ((100 + percent) * differing <= (100 - percent) * both)


def _similar_groups(shared: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The components over all links between sets that share a key."""
    ordered = F.struct(F.least("a.doc", "b.doc").alias("a"), F.greatest("a.doc", "b.doc").alias("b"))
    entries = shared.count()
    links = checked = shared.select(F.col("doc").alias("a"), F.col("doc").alias("b")).where("false")
    components, before, turn = None, None, 0
    while True:
        placed = shared.withColumn("component", F.col("doc"))
        if components is not None:
            moved = components.toDF("doc", "moved")
            placed = shared.join(moved, "doc", "left").withColumn("component", F.coalesce("moved", "doc")).drop("moved")
        parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("m"))
        apart = (F.sum("m") * F.sum("m") - F.sum(F.col("m") * F.col("m"))) / 2
        open_keys = materialize(parts.groupBy("key").agg(apart.alias("pairs")).where("pairs > 0"), "open-keys")
        remaining = open_keys.agg(F.sum("pairs")).first()[0] or 0
        unsettled = placed.join(open_keys.select("key"), "key")
        # Another turn of one set against the others is worth it only while it settles most of what is left.
        last = turn > 0 and (remaining <= 4 * entries or remaining > before / 2)
        if last:
            others = unsettled
        else:
            # At first the set with the fewest elements before the shared one, later that of another component.
            place = [F.col("n") - F.col("room"), "doc"]
            order = place if turn == 0 else [F.xxhash64("component", F.lit(turn)), *place]
            nearest = F.min_by(F.struct("doc", "n", "room", "component", "outline"), F.struct(*order))
            others = unsettled.groupBy("key").agg(nearest.alias("nearest")).select("key", "nearest.*")
        met = unsettled.alias("a").join(others.alias("b"), "key")
        met = met.where((F.col("a.component") != F.col("b.component")) & _may_link(percent))
        pairs = met.select(ordered.alias("pair")).select("pair.*").distinct().join(checked, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "candidate-pairs")
        links = links.union(materialize(_links(pairs, texts, words, percent), "similar-pairs"))
        checked = checked.union(pairs)
        components = connected_components(links)
        if last:
            return components
        before, turn = remaining, turn + 1


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Two rows link when ``percent`` of the union of their sets of ``words``-word n-grams, more than 50, is in
    both. ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own included. Null and
    empty texts, and texts of white space, have no n-grams and link with nothing. Repeated rows get
    equal results; rows without a ``doc_id`` are described but link with nothing. Other columns are
    ignored. ``doc_id`` names a document: different texts under one id are not told apart.
    """
    if percent <= 50:
        raise ValueError("percent must be above 50")
    texts = docs.select(F.col("doc_id").alias("doc"), "text")
    named = texts.where("doc IS NOT NULL")
    described = materialize(_described(named, words), "set-sizes")
    sets = described.where("piece IS NULL").select("doc", "n", "h1", "h2")
    same = ["n", "h1", "h2"]
    classes = materialize(sets.where("n > 0").groupBy(*same).agg(F.min("doc").alias("first")), "equal-sets")
    copies = join_small(sets.where("n > 0"), classes, same).where("doc <> first").select("doc").distinct()
    distinct = join_small(named, copies, "doc", "left_anti")

    keyed = _keyed(distinct, element_counts(described), words, percent)
    # Only sets that another one under the same key may link with are kept.
    of_key = Window.partitionBy("key")
    fits = percent * (F.col("n") + F.col("smallest")) <= (100 + percent) * F.col("room")
    shared = keyed.withColumn("smallest", F.min("n").over(of_key)).where(fits)
    shared = shared.withColumn("least", F.min("doc").over(of_key)).withColumn("most", F.max("doc").over(of_key))
    shared = materialize(shared.where("least <> most").drop("smallest", "least", "most").distinct(), "shared-keys")
    boundary = size_boundary(shared, percent)
    large = 100 * F.col("n") >= percent * boundary
    shared = shared.where(F.when(F.col("pair"), F.col("n") < boundary).otherwise(large))
    # Of repeated rows of a document, one outline is enough.
    outlines = described.where("n > 0").groupBy("doc").agg(F.first(F.struct(*OUTLINE)).alias("outline"))
    shared = materialize(shared.join(outlines, "doc"), "outlined-keys")
    components = _similar_groups(shared, distinct, words, percent)

    ends = components.select(F.col("node").alias("first"), "component")
    of_class = classes.join(ends, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    grouped = sets.join(materialize(of_class, "set-components"), same, "left")
    unnamed = _described(texts.where("doc IS NULL"), words).where("piece IS NULL").select("doc", "n", F.col("doc").alias("component"))
    both = grouped.select("doc", "n", F.coalesce("component", "doc").alias("component")).union(unnamed)
    return both.toDF("doc_id", "n_shingles", "component_id")


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of :func:`group_similar`: the one with the smallest id.
    Of repeated rows of that document all stay; rows without a ``doc_id`` stay too."""
    groups = group_similar(docs, words, percent)
    copies = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_copy")).distinct()
    return join_small(docs, copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the ``documents`` table by three-word n-grams and a similarity of 0.9."""
    return group_similar(read_corpus(spark, folder, "documents"), words=3, percent=90)

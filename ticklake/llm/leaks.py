"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts are turned into templates: numbers, capitalised words and units of measure become typed
placeholders, and punctuation is dropped. Windows of ``WINDOW`` template words of every benchmark
item are joined by hash with the windows of every document. A match alone could be chance where
placeholders stand, so each window must be consistent: where a name or unit that fills several of
its places is replaced, it must be by one value. Places that keep their value always fit, and equal
numbers may count different things, so each may get a value of its own. Windows with too few plain
words to be told from chance are searched word for word, and so are items shorter than a window.

An item counts as found by the share of its windows, or by a run of ``RUN`` words in a row, so that
a long item is also found by a passage that is a small part of it.

Everything runs as DataFrame expressions. Windows leave the scan as hashes, and only those that
occur in the benchmark go further; texts are read a second time for matching documents only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import read_corpus
from ticklake.operators.joins import join_small
from ticklake.workspace import materialize

# Words in a window, and how many of them must be plain words rather than placeholders.
WINDOW, LEAST_PLAIN = 8, 5

# Words in a row that show a copy, however long the item is.
RUN = 13

# Plain words that must match where an item is judged by its templates alone.
LEAST_MATCHED = 10

# Items with up to so many words are found only where they fill a line.
ALONE = 2

# Units of measure that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi g mg kg t lb oz ml cl l gal s sec min h hr hours minutes seconds days weeks months years "
    "miles meters metres kilometers kilometres grams kilograms pounds liters litres percent dollars euros usd eur"
).split()


def _words(text: Column) -> Column:
    """Words of ``text`` without punctuation."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}\s]+", ""))


def _template(words: Column) -> Column:
    """``words`` with placeholders; they keep their places between white space."""
    named = F.regexp_replace(words, r"(?<!\p{L})\p{Lu}\p{L}*", "<name>")
    numbered = F.regexp_replace(named, r"\p{N}+", "<number>")
    return F.regexp_replace(numbered, r"(?<=<number>\s?)(?:" + "|".join(UNITS) + r")(?!\p{L})", "<unit>")


def _split(words: Column) -> Column:
    return F.split(words, r"\s+")


def _windows(words: Column) -> Column:
    """A hash per window of ``WINDOW`` words, in order; empty for shorter texts. Windows with at least
    ``LEAST_PLAIN`` plain words are hashed as templates, others as they stand. The word hashes are
    bound as lambda variables, so they are computed once per text."""

    def over(hashed):
        template, literal, plain = (hashed.getField(name) for name in ("template", "literal", "plain"))

        def window(i):
            def hash_of(hashes):
                return F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])

            n_plain = sum((F.get(plain, i + k) for k in range(1, WINDOW)), F.get(plain, i))
            return F.when(n_plain >= LEAST_PLAIN, hash_of(template)).otherwise(hash_of(literal))

        return F.transform(_places(F.size(template), WINDOW), window)

    kinds = _split(_template(words))
    hashed = F.struct(
        F.transform(kinds, lambda w: F.xxhash64(w)).alias("template"),
        F.transform(_split(words), lambda w: F.xxhash64(w)).alias("literal"),
        F.transform(kinds, lambda w: (~w.startswith("<")).cast("int")).alias("plain"),
    )
    return F.flatten(F.transform(F.array(hashed), over))


def _places(size: Column, length: int) -> Column:
    """Where runs of ``length`` words start in a text of ``size`` words."""
    return F.when(size >= length, F.sequence(F.lit(0), size - length)).otherwise(F.array().cast("array<int>"))


def _template_places() -> Column:
    """Where the windows of ``item_template`` start that are searched as templates."""

    def is_template(i):
        return F.size(F.filter(F.slice("item_template", i + 1, WINDOW), lambda w: ~w.startswith("<"))) >= LEAST_PLAIN

    return F.filter(_places(F.size("item_template"), WINDOW), is_template)


def _short_items_found(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``texts`` that hold all words of an item shorter than a window, in a row."""
    short = items.where((F.size("item_words") < WINDOW) & (F.get("item_words", F.lit(0)) != ""))
    short = materialize(
        short.select("item_id", F.size("item_words").alias("length"), F.xxhash64("item_words").alias("run")).distinct(),
        "benchmark-short-items",
    )
    lengths = [row["length"] for row in short.select("length").distinct().collect()]
    lines = F.transform(F.split("text", "\n"), _words) if min(lengths, default=WINDOW) <= ALONE else F.lit(None)
    words = texts.select("doc_id", "version", _split(F.col("words")).alias("words"), lines.alias("lines"))

    def runs(length):
        if length <= ALONE:
            whole = F.filter(F.transform("lines", _split), lambda line: F.size(line) == length)
            return F.coalesce(F.transform(whole, lambda line: F.xxhash64(line)), F.array().cast("array<bigint>"))
        return F.transform(_places(F.size("words"), length), lambda i: F.xxhash64(F.slice("words", i + 1, length)))

    every = F.flatten(F.array(F.array().cast("array<bigint>"), *[runs(n) for n in lengths]))
    held = words.select("doc_id", "version", F.explode(F.array_distinct(every)).alias("run"))
    found = join_small(held, short.select("item_id", "run"), ["run"])
    return found.select("doc_id", "version", "item_id", F.lit(1.0).alias("share"))


def _consistent(at: Column) -> Column:
    """Whether each name and unit of the item's window at ``at`` has at most one other value in the
    document's window. Reads the columns ``item_template``, ``item_words``, ``doc_words`` and ``shift``."""

    def replaced(i):
        kind = F.get("item_template", i)
        return kind.startswith("<") & ~kind.startswith("<number>") & (F.get("item_words", i) != F.get("doc_words", i + F.col("shift")))

    values = F.transform(
        F.filter(F.sequence(at, at + WINDOW - 1), replaced),
        lambda i: F.struct(F.get("item_words", i).alias("item"), F.get("doc_words", i + F.col("shift")).alias("doc")),
    )
    return F.size(F.array_distinct(values)) == F.size(F.array_distinct(values.getField("item")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.25) -> DataFrame:
    """Pairs of a document and a benchmark item found in it: ``doc_id``, ``version`` (a hash of the
    text, to tell rows that share an id apart), ``item_id`` and ``share`` of the item's windows found.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. A pair is returned when at least ``least_share`` of the item's windows, or of those that
    may have other values, are found with consistent values, or windows that cover ``RUN`` words in a
    row. Where few of an item's windows may have other values, ``LEAST_MATCHED`` plain words must match too.
    Items with fewer than ``WINDOW`` words are found where all their words stand in a row, and those of one
    or two words where they fill a line. Null texts are empty and match nothing. Repeated rows give one pair.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    items = benchmark.select("item_id", F.xxhash64(body).alias("item_version"), _words(F.col("text")).alias("words"))
    items = materialize(
        items.distinct().select(
            "item_id",
            "item_version",
            _split(F.col("words")).alias("item_words"),
            _split(_template(F.col("words"))).alias("item_template"),
            _windows(F.col("words")).alias("windows"),
        ),
        "benchmark-templates",
    )
    wanted = items.select("item_id", "item_version", F.posexplode("windows").alias("at", "window"))
    wanted = materialize(wanted, "benchmark-windows")

    texts = docs.select("doc_id", F.xxhash64(body).alias("version"), _words(F.col("text")).alias("words"), "text")
    seen = texts.select("doc_id", "version", F.posexplode(_windows(F.col("words"))).alias("place", "window"))
    aligned = join_small(seen, wanted, ["window"]).groupBy(
        "doc_id", "version", "item_id", "item_version", (F.col("place") - F.col("at")).alias("shift")
    )
    aligned = materialize(aligned.agg(F.collect_set("at").alias("found")), "benchmark-alignments")

    # Only ids and places may be broadcast; the words of items join the few texts that are left.
    renamed = aligned.withColumnsRenamed({"doc_id": "_doc", "version": "_version"})
    same_row = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))
    matched = join_small(texts.drop("text"), renamed, same_row).withColumn("doc_words", _split(F.col("words")))
    checked = matched.join(items, ["item_id", "item_version"])
    consistent = checked.withColumn("found", F.filter("found", _consistent)).where(F.size("found") > 0)
    in_order = F.array_sort("found")
    last = RUN - WINDOW
    runs = F.filter(in_order, lambda at, i: F.get(in_order, i + last) == at + last)
    pairs = consistent.groupBy("doc_id", "version", "item_id", "item_version").agg(
        F.array_distinct(F.flatten(F.collect_list("found"))).alias("places"),
        F.max(F.size(runs) > 0).alias("has_run"),
        F.first(F.size("windows")).alias("n_windows"),
        F.first(_template_places()).alias("free"),
        F.first("item_template").alias("item_template"),
    )
    plain = F.filter(F.transform("item_template", lambda w, i: F.when(~w.startswith("<"), i)), lambda i: i.isNotNull())
    covered = F.flatten(F.transform("places", lambda at: F.sequence(at, at + WINDOW - 1)))
    enough = F.size(F.array_intersect(covered, plain)) >= LEAST_MATCHED
    share = F.size("places") / F.col("n_windows")
    free_share = F.when((F.size("free") > 0) & enough, F.size(F.array_intersect("places", "free")) / F.size("free"))
    long_items = (
        pairs.withColumn("share", F.greatest(share, free_share))
        .where(F.col("has_run") | (F.col("share") >= least_share))
        .select("doc_id", "version", "item_id", "share")
    )
    found = long_items.unionByName(_short_items_found(texts, items))
    return found.groupBy("doc_id", "version", "item_id").agg(F.max("share").alias("share"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.25) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which :func:`find_leaks` finds no item."""
    leaked = find_leaks(docs, benchmark, least_share).select(F.col("doc_id").alias("_leak"), F.col("version").alias("_version"))
    same_row = F.col("doc_id").eqNullSafe(F.col("_leak")) & (
        F.xxhash64(F.coalesce(F.col("text"), F.lit(""))) == F.col("_version")
    )
    return join_small(docs, leaked.distinct(), same_row, "left_anti")


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the ``documents`` table that holds a ``benchmark`` item, with the item."""
    found = find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "share")

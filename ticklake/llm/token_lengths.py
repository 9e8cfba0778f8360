"""Token counts of a corpus for every context limit, from an exact histogram of encoded lengths.

Documents are encoded in tasks and aggregated by length, so what follows works on one row per
distinct length. Sums over the shorter and the longer lengths then answer, for any limit, how
many tokens the corpus has in all and how many remain when each document is cut at the limit.
The sums run over blocks of lengths first and inside each block second, so no task needs the
whole histogram.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.llm.bpe import vocabulary_path
from ticklake.llm.common import read_corpus
from ticklake.llm.encoder import text_encoder
from ticklake.workspace import materialize

BLOCK = 1024


def token_count(text, path: str):
    """Column with the number of tokens of ``text`` by the vocabulary at ``path``; 0 for a null or empty text."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = text_encoder(path)
        return pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def length_histogram(docs: DataFrame, path: str) -> DataFrame:
    """``length`` and ``documents``: how many rows of ``docs`` encode to each number of tokens."""
    lengths = docs.select(token_count(F.col("text"), path).alias("length"))
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit costs, one row per distinct length, taken as the limit:

    ``context_limit``; ``documents`` of exactly that length; ``documents_within`` (no longer than
    it) and ``documents_cut`` (longer); ``share_within``, the quantile of the limit among all
    documents; ``total_tokens`` of the corpus; ``kept_tokens`` when every document is cut at the
    limit; ``cut_tokens``, the rest. Between two limits ``kept_tokens`` grows by
    ``documents_cut`` per token, so other limits follow exactly. An empty histogram gives no rows.
    """
    # Read twice below; written once, so that no text is encoded twice.
    histogram = materialize(histogram, "token-lengths")
    h = histogram.withColumn("tokens", F.col("length") * F.col("documents")).withColumn(
        "block", F.floor(F.col("length") / BLOCK)
    )
    blocks = h.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("total_tokens"),
    )
    inside = Window.partitionBy("block").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    sums = h.join(blocks, "block").select(
        F.col("length").alias("context_limit"),
        "documents",
        (F.col("documents_before") + F.sum("documents").over(inside)).alias("documents_within"),
        (F.col("tokens_before") + F.sum("tokens").over(inside)).alias("tokens_within"),
        "all_documents",
        "total_tokens",
    )
    cut = F.col("all_documents") - F.col("documents_within")
    kept = F.col("tokens_within") + cut * F.col("context_limit")
    return sums.select(
        "context_limit",
        "documents",
        "documents_within",
        cut.alias("documents_cut"),
        (F.col("documents_within") / F.col("all_documents")).alias("share_within"),
        "total_tokens",
        kept.alias("kept_tokens"),
        (F.col("total_tokens") - kept).alias("cut_tokens"),
    )


def context_limit_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """:func:`context_limits` of the ``documents`` table. ``path`` defaults to the byte-level vocabulary in
    the folder that ``TOKENIZER_DIR`` names."""
    path = path or vocabulary_path()
    return context_limits(length_histogram(read_corpus(spark, folder, "documents"), path))

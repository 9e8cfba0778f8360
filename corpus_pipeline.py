"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes a session, the documents that the stage before it kept, and the folder of input
tables. Its result is written as Parquet and read again by the next stage, so a stage can be run
again without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.llm import bpe, leaks, lines, quality, similar_sets
from ticklake.llm.common import read_corpus
from ticklake.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the graded ratings of the ``labels`` table speak against."""
    model = quality.train(docs, quality.label_grades(read_corpus(spark, folder, "labels")))
    return quality.select_documents(docs, model).select(*[f"`{c}`" for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share, except in one of them."""
    return lines.drop_repeated_lines(docs).select(*[f"`{c}`" for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, by five-word n-grams and a similarity of 0.8."""
    return similar_sets.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a question of the ``benchmark`` table."""
    return leaks.without_leaks(docs, read_corpus(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as token ids."""
    return bpe.encode_documents(docs, bpe.vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` table of ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

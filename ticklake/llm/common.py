"""Pieces shared by the corpus operations: a table reader and ASCII lower-casing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.sources.inputs import table_path

# The white space that separates words and is stripped from lines: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the corpus tables of ``folder``, such as ``documents`` or ``pages``."""
    return spark.read.parquet(table_path(folder, name))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

"""Removal of lines that repeat across many documents, such as menus, notices and boilerplate.

Lines are compared by a normalised key: white space stripped at both ends, A-Z in lower case. A
key of at least ``min_chars`` characters that occurs in at least ``min_docs`` distinct documents
loses all its lines, except in the document with the largest id that holds it.

Only hashes and positions of long lines are shuffled to find the repeated keys. A key in a third
of all documents is counted map-side before it reaches one task. Texts move once, to meet the
positions they lose. Everything runs as DataFrame expressions inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import WHITE_SPACE, ascii_lower, read_corpus
from ticklake.operators.joins import join_small
from ticklake.workspace import materialize


def _without(lines, dropped):
    """``lines`` without the positions in the sorted array ``dropped``, joined by line feeds.

    The runs between dropped positions are sliced out, so the work is linear in the lines. The
    arrays are bound as a lambda variable, or each run would split the text again.
    """

    def runs(row):
        lines, dropped = row["lines"], row["dropped"]

        def run(k):
            start = F.when(k == 0, 0).otherwise(F.get(dropped, k - 1) + 1)
            end = F.when(k == F.size(dropped), F.size(lines)).otherwise(F.get(dropped, k))
            return F.slice(lines, start + 1, end - start)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), run)), "\n")

    return F.get(F.transform(F.array(F.struct(lines.alias("lines"), dropped.alias("dropped"))), runs), F.lit(0))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are kept, except that ``n_chars`` is
    recounted and columns called ``n_lines`` or ``n_dropped`` are replaced. A null or empty text
    is one empty line and comes back empty. Repeated rows count as one document and are treated
    alike. Rows without a ``doc_id`` do not count as documents, and lose every repeated line.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    # A row is known by its id and text, so rows that share an id keep their own positions.
    lines = docs.select(
        F.col("doc_id").alias("doc"),
        F.xxhash64(body).alias("version"),
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"),
    )
    long = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where(F.char_length("line") >= min_chars)
    key = ascii_lower(F.col("line"))
    # Two hashes with different seeds make one key of 128 bits.
    keyed = long.select("doc", "version", "pos", F.xxhash64(key).alias("key"), F.xxhash64(F.lit(1), key).alias("key2"))
    keyed = materialize(keyed, "line-keys")

    holders = keyed.where("doc IS NOT NULL").select("key", "key2", "doc").distinct()
    repeated = (
        holders.groupBy("key", "key2")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("key", "key2", "keeper")
    )
    dropped = (
        join_small(keyed, repeated, ["key", "key2"])
        .where(~F.col("doc").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version"))
        .agg(F.sort_array(F.collect_set("pos")).alias("_dropped"))
    )
    rest = [c for c in docs.columns if c not in ("text", "n_chars", "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("_row"), body.alias("_body"))
    joined = rows.join(
        dropped,
        F.col("_row.doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("_body") == F.col("_version")),
        "left",
    )
    text_lines = F.split("_body", "\n", -1)
    kept = F.when(F.col("_dropped").isNull(), F.col("_body")).otherwise(_without(text_lines, F.col("_dropped")))
    counted = joined.select(
        "_row",
        kept.alias("_text"),
        (F.char_length("_body") - F.char_length(F.translate(F.col("_body"), "\n", "")) + 1).alias("_n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).alias("_n_dropped"),
    )
    new = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("_text").cast("long")
    order = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return counted.select(
        *[new[c].alias(c) if c in new else F.col(f"_row.`{c}`") for c in order],
        F.col("_n_lines").cast("long").alias("n_lines"),
        F.col("_n_dropped").cast("long").alias("n_dropped"),
    )


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the ``documents`` table with its line counts and a digest of what stays."""
    done = drop_repeated_lines(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


REPEATED_LINE_REPORT_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT doc_id, pos, line, keeper IS NOT NULL AND doc_id <> keeper AS dropped
    FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""

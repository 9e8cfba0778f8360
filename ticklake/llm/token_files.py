"""Token ids in compact binary files: frequency-ranked ids in one to four bytes each.

The ids of a corpus are counted and ranked, the most frequent first, and a file holds ranks instead of
ids, so that most take one byte. The length of each rank stands apart in control bytes, four lengths to
a byte; so a whole document is decoded at once, by looking up its control bytes in a table.

A file holds documents in ascending ``doc_id`` order, and files follow each other in that order:

    8 bytes          ``TOKENS01``
    3 x 8 bytes      sizes of the three parts below, little-endian
    control bytes    per document, two bits for each rank: its bytes less one, lowest bits first
    data bytes       the ranks, little-endian, without leading zero bytes
    index            JSON: ``doc_ids`` (as text) and ``tokens`` (ids per document)

Beside the files, ``ranks`` lists the id of each rank and ``manifest`` the finished files, with the number of
ids before each. Files of lost or repeated tasks are in no manifest; they are removed at the end.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pandas as pd
import pyarrow.fs as fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.llm.bpe import vocabulary_path
from ticklake.llm.common import read_corpus
from ticklake.llm.encoder import text_encoder
from ticklake.workspace import materialize, run_folder

MAGIC = b"TOKENS01"

# The id that ends each document.
END_ID = 0

# Bytes of packed ids per task and bytes after which a file is closed.
TASK_BYTES, FILE_BYTES = 64 << 20, 16 << 20

MANIFEST_SCHEMA = "file string, task int, number int, documents long, tokens long, bytes long"

# Lengths of the four ranks that a control byte describes, and the bits that a rank of each length uses.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of ``ranks`` (unsigned 32-bit integers)."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    used = np.arange(4) <= extra[:, None]
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_ranks(control: np.ndarray, data: np.ndarray, at: int, count: int) -> tuple[np.ndarray, int]:
    """``count`` ranks from the bytes of ``data`` at ``at`` on, and where they end. ``data`` needs three more bytes at its end."""
    lengths = LENGTHS[control].ravel()[:count]
    ends = at + np.cumsum(lengths, dtype=np.int64)
    starts = ends - lengths
    ranks = data[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        ranks |= data[starts + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks & MASKS[lengths], int(ends[-1]) if count else at


def id_type(path: str) -> str:
    """The number type in which ids travel between tasks: two bytes where the vocabulary of ``path`` allows it."""
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_file(path).get_vocab().values()) < 1 << 16 else "<u4"


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the packed ``ids`` of each row's ``text``, with the end id, as numbers of :func:`id_type`."""
    numbers = id_type(path)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        of_text = text_encoder(path)
        return pd.Series([np.append(of_text(t or ""), END_ID).astype(numbers).tobytes() for t in texts], dtype=object)

    return docs.select("doc_id", encode("text").alias("ids"))


def rank_ids(encoded: DataFrame, numbers: str) -> DataFrame:
    """``rank`` from 0 and ``id`` of the ids in use, the most frequent first and the smaller id among equals."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.bincount(np.frombuffer(ids, numbers))
                if len(found) > len(total):
                    total = np.r_[total, np.zeros(len(found) - len(total), np.int64)]
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counts = encoded.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per entry of the vocabulary, so a single window is small at any size of corpus.
    return counts.select((F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"), "id")


def _ids_by_rank(spark: SparkSession, folder: str) -> np.ndarray:
    return spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()["id"].to_numpy(np.uint32)


def write_token_files(docs: DataFrame, folder: str, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the token ids of each row of ``docs`` to files under ``folder``, a new folder; returns the manifest.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``path`` is the vocabulary. Null and empty
    texts have the end id only. Repeated rows and ids are all written, next to each other; rows without a
    ``doc_id`` come first. An empty table writes no file.
    """
    spark = docs.sparkSession
    encoded = materialize(encode_texts(docs, path), "token-ids")
    numbers = id_type(path)
    rank_ids(encoded, numbers).write.parquet(f"{folder}/ranks")
    ids_by_rank = _ids_by_rank(spark, folder)
    rank_of = np.zeros(int(ids_by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[ids_by_rank] = np.arange(len(ids_by_rank))
    size = encoded.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    tasks = max(1, size // TASK_BYTES, min(spark.sparkContext.defaultParallelism, size // (1 << 20)))

    @F.pandas_udf("control binary, data binary, tokens int")
    def pack(packed: pd.Series) -> pd.DataFrame:
        rows = [(*pack_ranks(rank_of[np.frombuffer(ids, numbers)]), len(ids) // width) for ids in packed]
        return pd.DataFrame(rows, columns=["control", "data", "tokens"])

    width = np.dtype(numbers).itemsize
    # Packed before the shuffle, which moves less that way. The ids of a document decide among rows of one
    # doc_id, so these may be split too.
    order = ["doc_id", F.xxhash64("packed.data")]
    run = uuid.uuid4().hex[:12]

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        task, number = TaskContext.get().partitionId(), 0
        control, data, doc_ids, tokens, held = [], [], [], [], 0

        def close():
            index = json.dumps({"doc_ids": doc_ids, "tokens": tokens}).encode()
            parts = [b"".join(control), b"".join(data), index]
            name = f"tokens-{task:06d}-{number:04d}-{run}-{uuid.uuid4().hex[:8]}.bin"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(MAGIC + np.array([len(p) for p in parts], "<u8").tobytes())
                for part in parts:
                    out.write(part)
            total = len(MAGIC) + 24 + sum(map(len, parts))
            return pd.DataFrame([(name, task, number, len(tokens), sum(tokens), total)], columns=columns)

        for batch in batches:
            for row in batch.itertuples(index=False):
                control.append(row.control)
                data.append(row.data)
                doc_ids.append(row.doc_id)
                tokens.append(row.tokens)
                held += len(row.control) + len(row.data)
                if held >= file_bytes:
                    yield close()
                    number += 1
                    control, data, doc_ids, tokens, held = [], [], [], [], 0
        if tokens:
            yield close()

    columns = [c.split()[0] for c in MANIFEST_SCHEMA.split(", ")]
    packed = encoded.select("doc_id", pack("ids").alias("packed"))
    ordered = packed.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    ordered = ordered.select(F.col("doc_id").cast("string"), "packed.*")
    written = materialize(ordered.mapInPandas(write, MANIFEST_SCHEMA), "token-manifest")
    # One row per file of many megabytes.
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")
    written.select("file", start, "documents", "tokens", "bytes").write.parquet(f"{folder}/manifest")
    manifest = spark.read.parquet(f"{folder}/manifest")
    _remove_unlisted(folder, run, {r["file"] for r in manifest.select("file").toLocalIterator()})
    return manifest


def _remove_unlisted(folder: str, run: str, listed: set[str]) -> None:
    """Remove the files that repeated tasks of ``run`` left beside those in its manifest."""
    store, root = fs.FileSystem.from_uri(folder)
    for info in store.get_file_info(fs.FileSelector(root)):
        if f"-{run}-" in info.base_name and info.base_name.endswith(".bin") and info.base_name not in listed:
            store.delete_file(info.path)


def decode_file(content: bytes, ids_by_rank: np.ndarray):
    """The documents of a file in order: each ``doc_id`` and its ids as an array."""
    if content[:8] != MAGIC:
        raise ValueError("not a file of token ids")
    sizes = np.frombuffer(content, "<u8", 3, 8).astype(int).tolist()
    control = np.frombuffer(content, np.uint8, sizes[0], 32)
    data = np.frombuffer(content, np.uint8, sizes[1], 32 + sizes[0])
    data = np.r_[data, np.zeros(3, np.uint8)]
    index = json.loads(content[32 + sizes[0] + sizes[1] :])
    at = group = 0
    for doc_id, count in zip(index["doc_ids"], index["tokens"]):
        groups = -(-count // 4)
        ranks, at = unpack_ranks(control[group : group + groups], data, at, count)
        group += groups
        yield doc_id, ids_by_rank[ranks]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the files that the manifest of ``folder`` names: ``doc_id`` (as text), ``start`` (ids of
    all documents before it), ``n_tokens`` and ``token_ids`` (packed little-endian unsigned 32-bit integers)."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    ids_by_rank = _ids_by_rank(spark, folder)

    def decode(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    content = stream.read()
                rows, size = [], 0
                for doc_id, ids in decode_file(content, ids_by_rank):
                    rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start += len(ids)
                    size += 4 * len(ids)
                    if size >= FILE_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "start", "n_tokens", "token_ids"]
    files = manifest.repartitionByRange(max(1, manifest.count()), "start")
    return files.mapInPandas(decode, "doc_id string, start long, n_tokens long, token_ids binary")


def written_tokens(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The ``documents`` table written as token files in the shared folder, as read back from them: place, length
    and checksum of the ids of each document."""
    docs = read_corpus(spark, folder, "documents")
    files = run_folder(spark, "token-files")
    write_token_files(docs, files, path or vocabulary_path())
    return read_token_files(spark, files).select(
        F.col("doc_id").cast(dict(docs.dtypes)["doc_id"]), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )

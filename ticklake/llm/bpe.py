"""Byte-pair encoding and decoding of whole documents with a given vocabulary.

A text is split into short pieces (words with their leading space, numbers, punctuation). Each
piece starts as a contiguous array of single-byte parts with the merge rank of every adjacent
pair beside it. The smallest rank is found by a scan, its boundary is deleted, and the ranks of
the two neighbouring pairs are refreshed, until no pair can be merged. All new pieces of a batch
that have the same length go through these steps together, as rows of one array.

Pieces recur, so each worker process remembers the ids of pieces it has met, up to a fixed
number. Token ids travel as packed little-endian unsigned 32-bit integers in a binary column, the
layout of training shards; ``numpy.frombuffer(value, "<u4")`` reads them.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import read_corpus

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces remembered by a worker process; a full memory is emptied and filled anew.
REMEMBERED_PIECES = 400_000

# Pieces merged together in one array, and the longest piece treated that way.
ROWS, SHORT = 50_000, 64

NO_PAIR = np.int32(2**31 - 1)


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file: itself for
    printable Latin-1 bytes, and code points from 256 on, in order, for the other bytes."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCoder:
    """Encodes and decodes texts with the vocabulary and merges of a tokenizer's JSON file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        characters = _byte_characters()
        vocabulary = spec["model"]["vocab"]
        self.tokens: dict[int, bytes] = {i: bytes(characters[c] for c in t) for t, i in vocabulary.items()}
        byte_id = np.zeros(256, np.int64)
        for i, token in self.tokens.items():
            if len(token) == 1:
                byte_id[token[0]] = i
        self.byte_id = byte_id
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: content.encode() for content, i in self.added.items()}
        self.split_added = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
            if self.added
            else None
        )
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; ``NO_PAIR`` where the pair is no merge or an id is -1."""
        key = (left << 32) | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR)

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of pieces of one length, merged together as the rows of one array."""
        width = len(pieces[0])
        parts = self.byte_id[np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, width)]
        out = np.full(parts.shape, -1, np.int64)
        rows = np.arange(len(parts))
        ranks = np.full(parts.shape, NO_PAIR, np.int32)
        ranks[:, :-1] = self._rank(parts[:, :-1], parts[:, 1:])
        columns = np.arange(width)
        while len(rows):
            best = ranks.argmin(axis=1)
            smallest = ranks[np.arange(len(rows)), best]
            busy = smallest != NO_PAIR
            if not busy.all():
                out[rows[~busy]] = parts[~busy]
                rows, parts, ranks, best, smallest = rows[busy], parts[busy], ranks[busy], best[busy], smallest[busy]
                if not len(rows):
                    break
            at = np.arange(len(rows))
            parts[at, best] = self.merged[smallest]
            # Delete the boundary after ``best``: later parts and their ranks move one place left.
            source = np.minimum(columns + (columns > best[:, None]), width - 1)
            parts = np.take_along_axis(parts, source, axis=1)
            ranks = np.take_along_axis(ranks, source, axis=1)
            parts[:, -1], ranks[:, -1] = -1, NO_PAIR
            right = np.where(best + 1 < width, parts[at, np.minimum(best + 1, width - 1)], -1)
            ranks[at, best] = self._rank(parts[at, best], right)
            left = best > 0
            ranks[at[left], best[left] - 1] = self._rank(parts[at[left], best[left] - 1], parts[at[left], best[left]])
        lengths = (out >= 0).sum(axis=1) * 4
        packed = out[out >= 0].astype("<u4").tobytes()
        ends = np.cumsum(lengths)
        return [packed[e - n : e] for e, n in zip(ends.tolist(), lengths.tolist())]

    def _merge_long(self, piece: bytes) -> bytes:
        """Packed ids of one long piece. Every place of the smallest rank is merged in one scan,
        from the left; merging never creates a pair of a smaller rank, so the order is the same."""
        parts = self.byte_id[np.frombuffer(piece, np.uint8)]
        while len(parts) > 1:
            ranks = self._rank(parts[:-1], parts[1:])
            smallest = ranks.min()
            if smallest == NO_PAIR:
                break
            places = np.flatnonzero(ranks == smallest)
            # In a run of adjacent places, only every second one can be merged.
            run_start = np.r_[True, np.diff(places) != 1]
            first = np.maximum.accumulate(np.where(run_start, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - first) % 2 == 0]
            parts[places] = self.merged[smallest]
            parts = np.delete(parts, places + 1)
        return parts.astype("<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        new = sorted((p.encode() for p in pieces if p not in self.known), key=len)
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known = {}
            new = sorted((p.encode() for p in pieces), key=len)
        for width, group in groupby(new, key=len):
            group = list(group)
            if width > SHORT:
                self.known.update((p.decode(), self._merge_long(p)) for p in group)
                continue
            for i in range(0, len(group), ROWS):
                block = group[i : i + ROWS]
                self.known.update(zip((p.decode() for p in block), self._merge_short(block)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text. Added tokens such as an end-of-text mark are found first."""
        split = []
        for text in texts:
            if self.split_added and any(token in text for token in self.added):
                split.append([x if i % 2 else self.pieces(x) for i, x in enumerate(self.split_added.split(text))])
            else:
                split.append([self.pieces(text)])
        self._learn({piece for parts in split for part in parts if isinstance(part, list) for piece in part})
        known = self.known.__getitem__
        return [
            b"".join(
                b"".join(map(known, part)) if isinstance(part, list) else self.added[part].to_bytes(4, "little")
                for part in parts
            )
            for parts in split
        ]

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are no valid UTF-8 become replacement characters."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(path: str) -> BytePairCoder:
    """The coder for a vocabulary file, built once in each worker process."""
    return BytePairCoder(path)


# Characters of text that are split and merged together, to bound a worker's memory.
CHARACTERS_AT_ONCE = 4_000_000


def encode_column(text: Column, path: str) -> Column:
    """Packed token ids of ``text``; empty for a null or empty text."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        out: list[bytes] = []
        batch: list[str] = []
        size = 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size >= CHARACTERS_AT_ONCE:
                out += coder(path).encode_all(batch)
                batch, size = [], 0
        return pd.Series(out + coder(path).encode_all(batch), dtype=object)

    return encode(text)


def decode_column(token_ids: Column, path: str) -> Column:
    """The text of packed token ids; empty for null."""

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return pd.Series([coder(path).decode(p or b"") for p in packed], dtype=object)

    return decode(token_ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``token_ids`` (packed ids of ``text``) and ``n_tokens``.

    Columns of these names are replaced; all others are kept. Null and empty texts have no
    tokens. Rows are independent, so repeated rows and repeated ids get equal results.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("token_ids", "n_tokens")]
    encoded = docs.select(*rest, encode_column(F.col("text"), path).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoding_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its token count and digests of ids and text."""
    path = path or vocabulary_path()
    encoded = encode_documents(read_corpus(spark, folder, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode_column(F.col("token_ids"), path), 256).alias("decoded_sha256"),
    )

"""Token files against the ids of the tokenizers library, with odd rows among made-up texts."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticklake.llm import token_files
from ticklake.llm.encoder import LONG_RUN
from ticklake.llm.token_files import pack_ranks, read_token_files, unpack_ranks, write_token_files
from ticklake.workspace import run_folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string, task string, start long"


def expected_ids(text):
    return [*Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids, 0]


def test_round_trip_of_odd_texts_in_several_files(spark):
    texts = [
        None, "", " \n\t", "one", "a<|endoftext|>b", "ÀB ç\r\n\r\n  x 日本語", "it's 12 o'clock, isn't it?  ",
        " " * (LONG_RUN + 5) + "a", "b" * (LONG_RUN + 5), "same words " * 3000, "same words " * 3000,
    ]
    large = 2**60 + 1  # no double holds it
    rows = [(100 - i, t) for i, t in enumerate(texts)] + [(large, "z"), (100, None), (None, "no id"), (7, "x"), (7, "y")]
    docs = spark.createDataFrame([(*r, "a", None, 5) for r in rows], SCHEMA).repartition(3)
    folder = run_folder(spark, "test-token-files")
    manifest = write_token_files(docs, folder, VOCABULARY, file_bytes=3_000).orderBy("start").collect()
    assert len(manifest) > 2
    assert {m["file"] for m in manifest} == {f for f in os.listdir(folder) if f.endswith(".bin")}

    got = read_token_files(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, "7", "7", *map(str, range(90, 100)), "100", "100", str(large)]
    ids = [np.frombuffer(r["token_ids"], "<u4").tolist() for r in got]
    key = [(r[0] is not None, r[0] or 0) for r in rows]
    wanted = [expected_ids(rows[i][1]) for i in sorted(range(len(rows)), key=key.__getitem__)]
    assert sorted(ids[1:3]) == sorted(wanted[1:3])  # of one doc_id, in either order
    assert ids[:1] + ids[3:] == wanted[:1] + wanted[3:]
    assert [r["n_tokens"] for r in got] == [len(i) for i in ids]
    assert [r["start"] for r in got] == np.r_[0, np.cumsum([len(i) for i in ids])[:-1]].tolist()


def test_empty_table(spark):
    folder = run_folder(spark, "test-token-files")
    assert write_token_files(spark.createDataFrame([], SCHEMA), folder, VOCABULARY).collect() == []
    assert read_token_files(spark, folder).collect() == []


@pytest.mark.parametrize("count", [0, 1, 4, 1001])
def test_ranks_of_every_length(count):
    rng = np.random.default_rng(count)
    ranks = (rng.integers(0, 2**32, count, np.uint64) >> rng.integers(0, 32, count).astype(np.uint64)).astype(np.uint32)
    control, data = pack_ranks(ranks)
    assert len(control) == -(-count // 4)
    padded = np.frombuffer(b"??" + data + b"\0\0\0", np.uint8)
    got, end = unpack_ranks(np.frombuffer(control, np.uint8), padded, 2, count)
    assert got.tolist() == ranks.tolist() and end == 2 + len(data)


def test_frequent_ids_take_one_byte(spark):
    encoded = token_files.encode_texts(spark.createDataFrame([(1, "b a a"), (2, "a a a")], "doc_id long, text string"), VOCABULARY)
    first = token_files.rank_ids(encoded, token_files.id_type(VOCABULARY)).orderBy("rank").first()
    assert (first["rank"], first["id"]) == (0, expected_ids(" a")[0])

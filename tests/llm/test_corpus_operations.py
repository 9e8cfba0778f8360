"""Corpus operations on small made-up tables with odd rows, against plain Python versions.

All texts, labels and vectors here are invented for the tests.
"""

import base64
import collections
import hashlib
import math
import os
import random

import duckdb
import numpy as np
import pytest

from conftest import tables
from ticklake.llm import bpe, embeddings, leaks, licenses, lines, ppm, quality, similar_sets, token_lengths, warc

DOCS = "doc_id long, text string, n_chars long, n_lines long, label string, row string"
VOCABULARY_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))


def documents(spark, texts):
    """Rows with extra columns whose names operations use themselves."""
    rows = [(i, t, None if t is None else len(t), 7, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_texts(seed=1):
    rng = random.Random(seed)
    long = words(rng, 3_000)
    return [None, "", " \n\t", "one", "two words", "ÀB c\r\nÀB c", long, long, words(rng, 60), words(rng, 60)]


@pytest.fixture(params=["odd", "empty"])
def odd(spark, request):
    docs = documents(spark, odd_texts())
    return docs if request.param == "odd" else docs.limit(0)


def test_repeated_lines_match_sql(spark):
    for scale in ("sf0.001", "odd"):
        folder = tables(scale)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        expected = sorted(con.execute(lines.REPEATED_LINE_REPORT_SQL).fetchall())
        assert sorted(map(tuple, lines.repeated_line_report(spark, folder).collect())) == expected


def test_repeated_line_stays_in_the_last_document_only(spark):
    shared = "  A line that is shared by several documents, in full.\t"
    texts = [f"{shared}\nown {i}\n{shared.upper()}" for i in range(5)] + [None]
    out = {r.doc_id: r for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [out[i].text for i in range(4)] == [f"own {i}" for i in range(4)]
    assert out[4].text == texts[4] and out[5].text == ""
    assert (out[0].n_lines, out[0].n_dropped, out[0].n_chars, out[0].label) == (3, 2, 5, None)


def test_repeated_lines_of_odd_rows(odd):
    out = lines.drop_repeated_lines(odd.union(odd))
    assert out.count() == 2 * odd.count() and out.where("n_dropped > 0").count() == 0


def test_byte_pairs_match_the_tokenizers_library():
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [t or "" for t in odd_texts()] + ["<|endoftext|>a<|endoftext|>", "a" * 500, "日本 !!??" * 30, "\x00 ​"]
    texts += ["".join(rng.choices("ab é1!\n", k=200)) for _ in range(50)]
    own, reference = bpe.coder(bpe.vocabulary_path()), Tokenizer.from_file(bpe.vocabulary_path())
    packed = own.encode_all(texts)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [
        e.ids for e in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [own.decode(p) for p in packed] == texts


def test_encoded_rows_keep_their_columns(odd):
    out = bpe.encode_documents(odd, bpe.vocabulary_path())
    assert out.columns == [*odd.columns, "token_ids", "n_tokens"]
    assert [r.n_tokens for r in out.where("doc_id < 2").collect()] == [0] * min(2, odd.count())


def test_context_limits_match_direct_sums(spark):
    lengths = [0, 0, 3, 5, 5, 1023, 1024, 5000]
    histogram = spark.createDataFrame(sorted(collections.Counter(lengths).items()), "length long, documents long")
    rows = token_lengths.context_limits(histogram).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.kept_tokens == sum(min(n, r.context_limit) for n in lengths)
        assert r.documents_within == sum(n <= r.context_limit for n in lengths)
        assert (r.total_tokens, r.total_tokens - r.kept_tokens) == (sum(lengths), r.cut_tokens)


def test_token_counts_of_odd_rows(odd):
    assert sum(r.documents for r in token_lengths.length_histogram(odd, VOCABULARY_FILE).collect()) == odd.count()


def test_license_blocks_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(12)]
    templates = {f"t{i}": " ".join(rng.sample(vocabulary, rng.randint(1, 8))) for i in range(12)}
    texts = ["\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(0, 12))) for _ in range(4)) for _ in range(40)]
    found = licenses.scan_licenses(documents(spark, texts), templates, {"w1 w2": "pair"}, 0.8).collect()
    for r in found:
        of_lines = [line.split() for line in texts[r.doc_id].split("\n")]
        expected = set()
        for i, line in enumerate(of_lines):
            for label, t in templates.items():
                wanted, following = set(t.split()), []
                for later in of_lines[i + 1 :]:
                    if not later or len(following) >= len(t.split()) - 1:
                        break
                    following += later
                blocks = [set(line)]
                if wanted & set(line) - set(following):
                    blocks.append({*line, *following})
                if any(len(b & wanted) >= 0.8 * len(wanted) - 1e-9 for b in blocks):
                    expected.add((i, label))
        assert {(b.block, b.label) for b in r.blocks} == expected
        run = texts[r.doc_id].split()
        assert [p.start for p in r.phrases] == [i for i in range(len(run)) if run[i : i + 2] == ["w1", "w2"]]


def test_wrapped_licenses_are_found(spark):
    bsd = (
        "Copyright (c) The Authors\n\nRedistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are met:\n\n1. Keep this notice."
    )
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal\nin the Software'
    )
    narrow = "# " + "\n# ".join(licenses.TEMPLATES["bsd"].split())
    apart = "all\n\nrights\n\nreserved"
    rows = licenses.scan_licenses(documents(spark, [bsd, mit, narrow, apart])).collect()
    assert {r.doc_id: [(b.block, b.label) for b in r.blocks] for r in rows} == {
        0: [(2, "bsd")],
        1: [(0, "mit-grant")],
        2: [(0, "bsd"), (2, "bsd")],  # Without "redistribution" enough words are left.
        3: [],
    }


def test_licenses_of_odd_rows(odd):
    rows = licenses.scan_licenses(odd).collect()
    assert len(rows) == odd.count() and all(not r.phrases for r in rows)


def test_grades_of_held_out_texts(spark):
    rng = random.Random(7)
    marks = {0: "zzbad", 1: "zzrude", 2: "zzfine"}
    texts = [words(rng, 40) + f" {marks[i % 3]} " + words(rng, 40) for i in range(600)]
    docs = documents(spark, texts)
    ratings = docs.selectExpr("doc_id", "int(doc_id % 3) AS grade", "'x' AS text")
    graded = quality.grade_documents(docs, quality.train(docs, ratings.where("doc_id < 450"))).where("doc_id >= 450")
    right = [(r.top_grade_probability >= 0.5) == (r.doc_id % 3 == 2) for r in graded.collect()]
    assert sum(right) >= 0.95 * len(right)


def test_without_ratings_every_document_is_kept(odd):
    model = quality.train(odd, odd.selectExpr("doc_id", "int(null) AS grade"))
    assert quality.select_documents(odd, model).count() == odd.count()


def brute_groups(texts, n_words, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        runs = {tuple(w[i : i + n_words]) for i in range(len(w) - n_words + 1)}
        sets.append(runs or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize(("percent", "subsets"), [(80, 16), (90, 0), (90, 300)])
def test_similar_sets_match_brute_force(spark, percent, subsets, monkeypatch):
    # Up to 300 pairs make nearly all sets small ones; with none, all are found by lists.
    monkeypatch.setattr(similar_sets, "MOST_SUBSETS", subsets)
    rng = random.Random(percent)
    texts = odd_texts()
    for size in (4, 9, 11, 22, 60, 150, 400):
        base = words(rng, size).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + size // 50)):
                copy[rng.randrange(size)] = words(rng, 1)
            texts.append(" ".join(copy))
    out = similar_sets.group_similar(documents(spark, texts), 3, percent)
    assert sorted(map(tuple, out.collect())) == brute_groups(texts, 3, percent)


def test_edited_copies_of_a_missing_original_are_grouped_in_full(spark):
    # Each copy changes one or two words of its own, so many pairs miss the threshold narrowly.
    rng = random.Random(8)
    texts = []
    for size in (45, 90):
        base = words(rng, size).split()
        for i in range(40):
            copy = list(base)
            for _ in range(1 + i % 2):
                copy[rng.randrange(size)] = words(rng, 1) + str(i)
            texts.append(" ".join(copy))
    out = similar_sets.group_similar(documents(spark, texts), 3, 90)
    assert sorted(map(tuple, out.collect())) == brute_groups(texts, 3, 90)


def test_outlines_differ_in_no_more_bits_than_sets_in_elements():
    rng = np.random.default_rng(3)
    for size, changed in [(0, 1), (5, 2), (300, 40), (5_000, 700)]:
        a = np.unique(rng.integers(0, 2**63, size, np.uint64))
        b = np.r_[a[changed:], rng.integers(0, 2**63, changed, np.uint64)]
        differing = sum(int(x).bit_count() for x in (similar_sets.outline(a) ^ similar_sets.outline(b)).view(np.uint64))
        assert differing <= len(np.setxor1d(a, b)) and not (similar_sets.outline(a) ^ similar_sets.outline(a[::-1])).any()


def test_no_similar_sets_in_an_empty_table(spark):
    assert similar_sets.without_near_copies(documents(spark, ["a"]).limit(0)).count() == 0


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((6, 16))
    vectors = [(b + rng.standard_normal(16) * s).tolist() for b in base for s in (0, 0, 0.1, 0.2, 0.3)]
    rows = [(i, v, i % 2 if i < 20 else 1) for i, v in enumerate(vectors)]
    rows += [(90, None, 1), (91, [0.0] * 16, 1), (92, [math.nan] * 16, 1), (93, [None] * 16, 1), (94, vectors[0], None), (95, [], 1)]
    out = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = {r.vec_id: r for r in out.collect()}
    assert len(found) == len(rows)
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i in range(len(vectors)):
        linked = [j for j in range(len(vectors)) if j != i and rows[i][2] == rows[j][2] and units[i] @ units[j] >= 0.93]
        assert found[i].n_links == len(linked)
        assert found[i].component_id <= min([i, *linked])
    assert all(found[i].n_links == 0 and found[i].kept for i in range(90, 96))


def test_archives_round_trip(spark, workdir):
    texts = ["same", None, "", "same", "Äß" * 50, "same"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    for folder in ("a", "b"):
        warc.write_archives(pages, f"{workdir}/{folder}", shard_bytes=60, file_bytes=100)
    names = [sorted(f for f in os.listdir(f"{workdir}/{x}") if f.endswith(".gz")) for x in "ab"]
    assert names[0] == names[1] and len(names[0]) > 1
    assert all(open(f"{workdir}/a/{f}", "rb").read() == open(f"{workdir}/b/{f}", "rb").read() for f in names[0])
    rows = {int(r.page_id): r for r in warc.read_archives(spark, f"{workdir}/a").collect()}
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        last = max(j for j, t in enumerate(texts) if (t or "") == (text or ""))
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[i].payload_bytes, rows[i].refers_to) == (len(payload), None if last == i else str(last))
        assert (bytes(rows[i].payload) == payload) if last == i else rows[i].payload is None


def test_archives_keep_every_payload_of_a_repeated_page(spark, workdir):
    pages = [(1, "u", "same"), (1, "u", "only here"), (2, "u", "same"), (2, "u", "same"), (1, "u", "same")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{workdir}/c")
    got = [(r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_archives(spark, f"{workdir}/c").collect()]
    expected = [("1", "2", None), ("1", "2", None), ("1", None, b"only here"), ("2", None, b"same"), ("2", None, b"same")]
    assert sorted(got, key=str) == sorted(expected, key=str)


QUESTION = "while Anna walked slowly along the river for 12 km and then Anna rested quietly under a tree until evening came"


def test_leaks_with_other_values_are_found(spark):
    other = QUESTION.replace("Anna", "Bob").replace("12", "7")
    mixed = QUESTION.replace("Anna", "Bob", 1)
    texts = [None, "", f"Before. {QUESTION}! After.", f"x {other} y", f"x {mixed} y", "a clean text of no interest " * 9]
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short")], "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark).collect()} == {(2, 1), (3, 1), (4, 1)}
    assert {r.doc_id for r in leaks.without_leaks(docs, benchmark).collect()} == {0, 1, 5}
    assert leaks.without_leaks(docs.limit(0), benchmark).count() == 0


def test_equal_values_may_be_replaced_by_different_ones(spark):
    question = "how long will it last if 2 apples rot every 2 days and nobody eats any"
    names = "then Anna told Anna that it was over"
    benchmark = spark.createDataFrame([(1, question), (2, names)], "item_id long, text string")
    texts = [
        question.replace("2", "5", 1).replace("2", "7"),
        names.replace("Anna", "Bob", 1),
        names.replace("Anna", "Bob"),
        names.replace("Anna", "Bob", 1).replace("Anna", "Carl"),
    ]
    found = {(r.doc_id, r.item_id, r.share) for r in leaks.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0)}


def test_long_short_and_placeholder_items_are_found(spark):
    rng = random.Random(11)
    long = [f"{w}x" for w in words(rng, 400).split()]
    title = "The Old Man And The Sea By Ernest Hemingway"
    items = [(1, " ".join(long)), (2, "What is 12 + 7?"), (3, title), (4, "")]
    texts = [
        "before " + " ".join(long[200:213]) + " after",
        "before " + " ".join(long[200:210]) + " after",
        "Now: what is more, What is 12 + 7? It is 19.",
        "What is 12 + 8?",
        f"They read {title}, twice.",
        "A Big Dog And The Cat By Some Person",
        None,
    ]
    found = leaks.find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (2, 2), (4, 3)}


def test_lengths_are_those_of_encoded_texts(spark):
    docs = documents(spark, [*odd_texts(), "a<|endoftext|>b", " " * 1_000_000 + "a"])
    lengths = token_lengths.length_histogram(docs, VOCABULARY_FILE)
    encoded = bpe.encode_documents(docs, VOCABULARY_FILE).groupBy("n_tokens").count()
    assert sorted(map(tuple, lengths.collect())) == sorted(map(tuple, encoded.collect()))


def test_common_names_and_phrases_are_no_leaks(spark):
    # An item of names alone but for a few plain words, and items of one and two words.
    names = " ".join(f"Name{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)) + " went to the shop with my aunt"
    items = spark.createDataFrame([(1, "Paris"), (2, "New York."), (3, names)], "item_id long, text string")
    texts = ["Yesterday in Paris, New York was far.", "yesterday John Smith Jones went to the shop with my aunt", "one line\nparis\n\n Paris! \nNew York", f"so: {names}"]
    found = leaks.find_leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 1), (2, 2), (3, 3)}


def test_next_byte_probabilities_sum_to_one(spark):
    counts = ppm.branch_counts(documents(spark, ["abracadabra", "abrac", "cadabra", None]))
    contexts = [b"abra", b"\xff\xff\xff\xff", b"zzzz", b"dabr", b"xxca"]
    wanted = [((int.from_bytes(c, "big") << 8) + s,) for c in contexts for s in range(256)]
    sums = collections.Counter()
    for r in ppm.branch_scores(counts, spark.createDataFrame(wanted, "branch long")).collect():
        sums[r.branch >> 8] += 10**r.score
    assert len(sums) == len(contexts) and list(sums.values()) == pytest.approx([1] * len(contexts))


def matched_score(training, text):
    """The log10 probability of ``text`` and its end, symbol by symbol from plain counts."""
    seen = collections.defaultdict(collections.Counter)
    for t in training:
        t = [255] * ppm.ORDER + [*t, 255]
        for i in range(ppm.ORDER, len(t)):
            for order in range(ppm.ORDER + 1):
                seen[tuple(t[i - order : i])][t[i]] += 1
    score, text = 0.0, [255] * ppm.ORDER + [*text, 255]
    for i in range(ppm.ORDER, len(text)):
        excluded = set()
        for order in range(ppm.ORDER, -1, -1):
            left = {s: n for s, n in seen[tuple(text[i - order : i])].items() if s not in excluded}
            whole = sum(left.values()) + len(left)
            if text[i] in left:
                score += math.log10(left[text[i]] / whole)
                break
            if left:
                score += math.log10(len(left) / whole)
            excluded |= set(left)
        else:
            score -= math.log10(256 - len(excluded))
    return score


@pytest.mark.parametrize("share", [1, 50, ppm.SHARE])
def test_scores_follow_every_context_however_rare(spark, share):
    rng = random.Random(5)
    texts = [*odd_texts(), "a rare zebra quagga", "the quagga again", *(words(rng, 40) for _ in range(20)), "\U0001f993 ÿ\x00"]
    docs = documents(spark, texts)
    training = [ppm.text_bytes(t) for i, t in enumerate(texts) if i % 3]
    scores = {r.doc_id: r.score for r in ppm.score_texts(docs, docs.where("doc_id % 3 <> 0"), share).collect()}
    assert scores == pytest.approx({i: matched_score(training, ppm.text_bytes(t)) for i, t in enumerate(texts)})


def test_text_scores_and_word_baseline(odd):
    rows = ppm.score_texts(odd, odd.where("doc_id <> 3")).collect()
    assert len(rows) == odd.count()
    counts = collections.Counter(w for i, t in enumerate(odd_texts()) if i != 3 for w in [*(t or "").encode().lower().split(), None])
    total = sum(counts.values()) + len(counts) + 1
    for r in rows:
        tokens = [*(odd_texts()[r.doc_id] or "").encode().lower().split(), None]
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in tokens))
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens)) and r.score < 0

"""Licence statements in documents: exact phrases, and text blocks that contain a template.

A block matches a template when it holds at least ``threshold`` of the template's distinct words.
It is one line, or a line with as many of the next ones as a sentence of the template's length can
reach when it is wrapped; lines without words end it. Only texts that hold enough of a template's
words at all are split into blocks. They are found by an exact set-similarity join:

* words are ordered by how many lines of the whole corpus hold them, rarest first;
* **prefix filter**: a matching text must hold one of a template's first
  ``size - needed + 1`` words in that order, so only texts with such a rare word are looked at;
* **length filter**: the text must have at least ``needed`` distinct words;
* **positional filter**: when the first shared word stands at position ``p``, at most
  ``size - p`` words can be shared.

The templates are an argument and few, so their index travels with the code and blocks are
matched where they are read; no text is shuffled. Two passes read the corpus: one counts the
templates' words over all lines, one matches.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import read_corpus

# Phrases that name a licence wherever their words stand in a row, with the licence's label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Sentences by which common licences are granted or referred to, with a label for each.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mit-notice": "Released under the MIT License",
}

# A word is a run of ASCII letters or digits and of any characters beyond ASCII. In UTF-8 the
# latter are bytes from 0x80 on, so words can be found in bytes, whose lower() touches A-Z only.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


def needed_words(size: int, threshold: float) -> int:
    """The fewest shared words by which a block contains a template of ``size`` words."""
    return max(1, math.ceil(threshold * size - 1e-9))


class Template(NamedTuple):
    """A template's distinct words, rarest first, how many a block needs, and its length with repeated words."""

    label: str
    words: list[bytes]
    needed: int
    length: int

    def blocks(self, lines: list[list[bytes]]) -> list[tuple[int, float]]:
        """First line and containment of every block that matches. A block of several lines counts
        only when its first line holds a word that the others lack."""
        wanted, found = frozenset(self.words), []
        shared = [wanted.intersection(line) for line in lines]
        for i, first in enumerate(shared):
            held = first
            if first and len(first) < self.needed:
                rest, reach, j = set(), 0, i + 1
                while j < len(lines) and lines[j] and reach < self.length - 1:
                    rest |= shared[j]
                    reach += len(lines[j])
                    j += 1
                if not first <= rest:
                    held = first | rest
            if len(held) >= self.needed:
                found.append((i, len(held) / len(self.words)))
        return found


class TemplateIndex:
    """Templates, indexed by the words of their prefixes."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], threshold: float):
        self.templates: list[Template] = []
        self.by_prefix: dict[bytes, list[int]] = defaultdict(list)
        for label, text in sorted(templates.items()):
            all_words = _WORDS.findall(_bytes(text))
            words = sorted(set(all_words), key=lambda w: (frequency.get(w, 0), w))
            if not words:
                continue
            needed = needed_words(len(words), threshold)
            for word in words[: len(words) - needed + 1]:
                self.by_prefix[word].append(len(self.templates))
            self.templates.append(Template(label, words, needed, len(all_words)))
        self.rare = frozenset(self.by_prefix)

    def candidates(self, held: set[bytes]) -> list[Template]:
        """Every template of which a text with the words ``held`` has enough words."""
        found = []
        for t in sorted({t for word in self.rare & held for t in self.by_prefix[word]}):
            template = self.templates[t]
            words, needed = template.words, template.needed
            if len(held) < needed:
                continue
            first = next(p for p, w in enumerate(words) if w in held)
            if len(words) - first >= needed and sum(w in held for w in words[first:]) >= needed:
                found.append(template)
        return found


def template_word_counts(docs: DataFrame, templates: dict[str, str]) -> dict[bytes, int]:
    """In how many lines of ``docs`` each word of ``templates`` occurs."""
    vocabulary = {w for text in templates.values() for w in _WORDS.findall(_bytes(text))}

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                for line in _bytes(text).split(b"\n"):
                    counts.update(vocabulary & set(_WORDS.findall(line)))
        yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())}).astype({"n": "int64"})

    totals = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in totals.collect()}


def phrase_places(words: list[bytes], text: bytes, phrases: list[tuple[list[bytes], str]]) -> list[tuple[int, str]]:
    """Start, counted in words, and label of each place where a phrase's words stand in a row."""
    places = []
    for phrase, label in phrases:
        if all(w in text for w in phrase):
            n, first = len(phrase), phrase[0]
            places += [(i, label) for i, w in enumerate(words) if w == first and words[i : i + n] == phrase]
    return places


SCAN_SCHEMA = (
    "n_words long, phrases array<struct<start: long, label: string>>, "
    "blocks array<struct<block: long, label: string, containment: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, str] | None = None,
    phrases: dict[str, str] | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, ``phrases`` (each place of a phrase, with
    its label) and ``blocks`` (number of the first line, label and containment of each template match).

    Only ``doc_id`` and ``text`` are read. A null text is empty: no words and empty lists. Repeated
    rows get equal results.
    """
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases
    index = TemplateIndex(templates, template_word_counts(docs, templates), threshold)
    wanted = [(_WORDS.findall(_bytes(p)), label) for p, label in phrases.items()]

    @F.pandas_udf(SCAN_SCHEMA)
    def scan(texts: pd.Series) -> pd.DataFrame:
        n_words, found_phrases, found_blocks = [], [], []
        for value in texts:
            text = _bytes(value)
            words, blocks = _WORDS.findall(text), []
            if templates_held := index.candidates(set(words)):
                lines = [_WORDS.findall(line) for line in text.split(b"\n")]
                blocks = sorted((i, t.label, share) for t in templates_held for i, share in t.blocks(lines))
            n_words.append(len(words))
            places = phrase_places(words, text, wanted)
            found_phrases.append([{"start": i, "label": label} for i, label in sorted(places)])
            found_blocks.append([{"block": i, "label": label, "containment": share} for i, label, share in blocks])
        return pd.DataFrame({"n_words": n_words, "phrases": found_phrases, "blocks": found_blocks})

    scanned = docs.select("doc_id", scan(F.col("text")).alias("found"))
    return scanned.select("doc_id", "found.*")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where licence phrases stand, and the labels of phrases and templates.

    ``score`` is 1 where a phrase stands, else the largest containment of a matched template, else 0.
    """
    found = scan_licenses(read_corpus(spark, folder, "documents"))
    starts = F.col("phrases.start")

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    best = F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "blocks.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(best).alias("score"),
    )

"""Token ids of whole texts by a vocabulary file, with the fastest library that gives them exactly."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

from ticklake.llm.bpe import SPLIT_PATTERN, _byte_characters

# Texts with as many characters of one piece in a row are left to the slower library, which has no limit.
LONG_RUN = 50_000


@lru_cache(maxsize=2)
def text_encoder(path: str):
    """A function from a text to its ids, equal to those of the ``tokenizers`` library."""
    import regex
    import tiktoken
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    characters, vocabulary = _byte_characters(), spec["model"]["vocab"]
    merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in spec["model"]["merges"]]
    merged = [vocabulary[m] for m in merges]
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    fast = None
    # The faster library merges the smallest id first, so ids must be in the order of the merges.
    if merged == sorted(set(merged)):
        ranks = {bytes(characters[c] for c in token): i for token, i in vocabulary.items()}
        ranks = {token: i for token, i in ranks.items() if i not in set(added.values())}
        fast = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    long_run = regex.compile(r"\s{%d}|\S{%d}" % (LONG_RUN, LONG_RUN)).search

    def encode(text: str) -> np.ndarray:
        if fast is None or (len(text) >= LONG_RUN and long_run(text)):
            return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.asarray(fast.encode_to_numpy(text, allowed_special="all"), np.uint32)

    return encode

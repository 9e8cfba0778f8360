"""Whole groups out of sorted partitions, for array code inside ``mapInPandas``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd


def whole_groups(batches: Iterable[pd.DataFrame], key: list[str], least_rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Regroup ``batches`` of a partition sorted by ``key`` so that no group is cut in two.

    Each frame holds many whole groups, so array code can treat them together. Memory is bounded
    by ``least_rows`` plus the largest group.
    """
    held: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        rows += len(batch)
        if rows < least_rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        last = frame[key].iloc[-1]
        tail = (frame[key] == last).all(axis=1).to_numpy()
        cut = int(len(frame) - tail[::-1].argmin()) if not tail.all() else 0
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        held, rows = [frame.iloc[cut:]], len(frame) - cut
    if rows:
        yield pd.concat(held, ignore_index=True)

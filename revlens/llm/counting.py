"""Summing counts of many keys within a task, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Keys held at a time before they are merged, and sent on if that leaves many.
HELD_KEYS = 1_500_000


def merge_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the counts of each."""
    every = np.concatenate(keys)
    if not len(every):
        return every, np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.concatenate([[0], np.flatnonzero(every[1:] != every[:-1]) + 1])
    return every[first], np.add.reduceat(np.concatenate(counts)[order], first)


def running_counts(pieces: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge counted pieces into as few as fit in bounded memory; a key may recur in a later one."""
    keys: list[np.ndarray] = []
    counts: list[np.ndarray] = []
    for new, n in pieces:
        keys.append(new)
        counts.append(n)
        if sum(map(len, keys)) > HELD_KEYS:
            merged = merge_counts(keys, counts)
            keys, counts = [merged[0]], [merged[1]]
            if len(merged[0]) > HELD_KEYS // 2:
                yield merged
                keys, counts = [], []
    if keys:
        yield merge_counts(keys, counts)

"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return), with A-Z lower-cased.
Texts are hashed many at a time: one running sum of weighted bytes gives the
hash of every word between two positions, so the cost per byte is a few
array operations and no Python runs per word.

The shingles of a text are its runs of five successive words; a text of one
to four words has one shingle, the whole sequence, and a text without words
has none.  Two different shingles share a 64-bit hash with a chance of about
one in 10**19.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

WIDTH = 5
#: Bytes of text hashed at a time; a longer text is hashed whole, on its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20240229)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_CODE = _rng.integers(1, 2**63, size=256, dtype=np.uint64)[_LOWER]
_PLACE = _rng.integers(1, 2**63, size=WIDTH, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            table = np.multiply.accumulate(steps)
            if size > 4 * BLOCK_BYTES:  # for one very long text only
                _powers.pop(name, None)
            _powers[name] = table
    return _powers["up"], _powers["down"]


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts as UTF-8, each of about ``BLOCK_BYTES``, with the index of their first."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace") if text else b""
        if held and size + len(raw) > BLOCK_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, held


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts`` in order, and where each text's words begin.

    The second array has one more entry than ``texts``; text ``i`` has the
    words from ``begins[i]`` up to ``begins[i + 1]``.
    """
    joined = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = _SPACE[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_tables(len(joined))
    sums = np.cumsum(_CODE[joined] * up[: len(joined)], dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, text_ends + 1)])


def shingle_hashes(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """One hash per shingle of a text with these word hashes, in text order, repeats kept."""
    n = len(words)
    if n == 0:
        return words
    width = min(n, width)
    total = words[: n - width + 1] * _PLACE[0]
    for k in range(1, width):
        total = total + words[k : n - width + 1 + k] * _PLACE[k]
    return mix(total + np.uint64(width))


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in the order given."""
    for _, block in blocks(list(texts)):
        words, begins = word_hashes(block)
        for i in range(len(block)):
            yield np.unique(shingle_hashes(words[begins[i] : begins[i + 1]]))

"""The hash buckets of all runs of words in whole texts, found by a dictionary automaton.

A word is a run of ASCII letters and digits and of characters beyond ASCII,
with A-Z lower-cased; all else is a delimiter.  The distinct words of a few
megabytes of text, each between two delimiters, go into an Aho-Corasick
automaton.  Every word carries its CRC-32 and its length, and one scan of the
text emits them in order.  The CRC of a longer run follows from those of its
neighbours and their lengths, so runs are never put together as text.

A dictionary only serves the piece of text it was made from: its size is
bounded, and no word is ever missing from it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np

from revlens.llm.columns import text_blocks

#: Bytes of text that share one dictionary; only a longer single word makes it larger.
PIECE_BYTES = 1 << 22

_DELIMITER = ord(" ")
#: Bytes of UTF-8 with A-Z lower-cased and every delimiter as a space.
_PLAIN = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else _DELIMITER for b in range(256))


def _first_step() -> np.ndarray:
    """What each byte of a CRC-32 turns into when one zero byte follows, a row per byte."""
    value = np.arange(256, dtype=np.uint32)
    low = value
    for _ in range(8):
        low = np.where(low & 1, (low >> 1) ^ np.uint32(0xEDB88320), low >> 1)
    return np.stack([low, value, value << 8, value << 16])


def _step(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def carried(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part that texts with these CRCs have in that of a text ``lengths`` bytes longer."""
    table = _first_step()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        crc = np.where(lengths >> bit & 1, _step(table, crc), crc)
        table = _step(table, table)
    return crc


def _dictionary(words: set[bytes]) -> ahocorasick.Automaton:
    """An automaton that emits length and CRC of each word that stands between delimiters."""
    automaton = ahocorasick.Automaton()
    for word in words:
        automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    automaton.make_automaton()
    return automaton


def scan_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC, length and text number of every word in ``texts``, in order."""
    joined = b" ".join([b"", *texts, b""]).translate(_PLAIN)
    ends, payloads = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    at, last = 0, len(joined) - 1
    while at < last:
        stop = joined.find(b" ", min(at + PIECE_BYTES, last))
        piece = joined[at : stop + 1]
        words = set(piece.split())
        if words:
            hits = _dictionary(words).iter(piece.decode("latin-1"))
            found = np.fromiter(chain.from_iterable(hits), np.int64).reshape(-1, 2)
            ends.append(found[:, 0] + at)
            payloads.append(found[:, 1])
        at = stop
    payload = np.concatenate(payloads)
    # A word's closing delimiter stands at most where the next text begins.
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(text_ends, np.concatenate(ends))
    return (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32, owner


def run_buckets(texts: Sequence[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, then bucket and text number of every run of 1 to ``longest`` words joined by single spaces."""
    crc, length, owner = scan_words(texts)
    runs, of = [crc % buckets], [owner]
    joined = crc
    for n in range(2, longest + 1):
        with_space = carried(joined[:-1], np.ones(max(0, len(joined) - 1), np.int64)) ^ np.uint32(zlib.crc32(b" "))
        joined = carried(with_space, length[n - 1 :]) ^ crc[n - 1 :]
        same_text = owner[n - 1 :] == owner[: len(joined)]
        runs.append(joined[same_text] % buckets)
        of.append(owner[n - 1 :][same_text])
    return np.bincount(owner, minlength=len(texts)), np.concatenate(runs), np.concatenate(of)


def bucket_lists(texts: Sequence[str | None], longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words of each text and the buckets of all its runs, repeats kept; null texts have none."""
    for block in text_blocks(texts, PIECE_BYTES):
        words, found, owner = run_buckets([(t or "").encode() for t in block], longest, buckets)
        if longest > 1:
            found = found[np.argsort(owner, kind="stable")]
        yield from zip(words.tolist(), np.split(found, np.cumsum(np.bincount(owner, minlength=len(block)))[:-1]))

"""Language-model scores by context-tree weighting over bytes.

Each byte is eight binary decisions.  For every decision, in every context of
the 0 to ``DEPTH`` bytes before it, a Krichevsky-Trofimov estimator counts how
the training texts decided.  A node of the context tree mixes its own estimate
with the product of its children's, half and half, so each decision is
predicted by all depths at once, weighted by how well they have coded the
training texts.  Minus the log-probability of a text is its code length.

Training counts runs of ``DEPTH + 1`` bytes over the corpus.  Runs that occur
only in texts outside the training set are listed too, with count zero, so the
table holds the probability of every byte that will be scored.  Subtrees below
a pair of recent bytes are weighted apart, in parallel; only the top two
levels, of at most 65,280 nodes, meet on the driver.

Texts are read as lower-cased words, each followed by one space, the last by an
end mark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.counting import running_counts
from revlens.session import checkpoint_root

DEPTH = 5
#: Rows of the probability table sent to every task at a time (16 bytes each).
TABLE_ROWS = 4_000_000
PIECE = 1 << 20
_END = b"\n"
_BITS = np.arange(8)


def canonical(raw: bytes) -> bytes:
    """Lower-cased words joined by single spaces, closed by the end mark."""
    return b" ".join(raw.lower().split()) + _END


def byte_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each byte with the ``DEPTH`` bytes before it, and where each text's codes begin.

    Before a text stand end marks.  The byte itself is the lowest of a code,
    then come the bytes before it, the latest first.
    """
    pad = _END * DEPTH
    joined = np.frombuffer(b"".join(pad + t for t in texts), dtype=np.uint8)
    code = joined[DEPTH:].astype(np.int64)
    for k in range(1, DEPTH + 1):
        code |= joined[DEPTH - k : len(joined) - k].astype(np.int64) << (8 * k)
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    # Drop the codes that end in the padding between two texts.
    own = np.arange(begins[-1]) + np.repeat(np.arange(len(texts)) * DEPTH, lengths)
    return code[own], begins


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = canonical((text or "").encode("utf-8", "replace"))
        if held and size + len(raw) > PIECE:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield first, held


def count_runs(docs: DataFrame, text_col: str, training_col: str) -> DataFrame:
    """``(code, n)``: every run of bytes in ``docs``, and how often the training texts hold it."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            training = np.array(batch.column(1).to_pylist(), dtype=bool)
            for at, texts in _pieces(batch.column(0).to_pylist()):
                found, begins = byte_runs(texts)
                learned = np.repeat(training[at : at + len(texts)], np.diff(begins))
                for part, counted in ((found[learned], True), (found[~learned], False)):
                    runs, n = np.unique(part, return_counts=True)
                    yield runs, n * counted

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, n in running_counts(pieces(batches)):
            yield pa.RecordBatch.from_pydict({"code": codes, "n": n})

    rows = docs.select(text_col, F.col(training_col).cast("boolean").alias("training"))
    return rows.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after shifting the argument up to where it is accurate."""
    shift = np.ones_like(x)
    for k in range(7):
        shift = shift * (x + k)
    y = x + 7
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(shift)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


class Level:
    """The nodes of one depth: a context of ``depth`` bytes and the bits decided so far."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.keys, self.one = keys, (ones + 0.5) / (zeros + ones + 1.0)
        own = log_kt(zeros, ones)
        if below is None:  # deepest level
            self.log_weighted, self.share = own, np.ones(len(keys))
        else:
            self.log_weighted = np.logaddexp(own, below) - np.log(2)
            self.share = np.exp(own - np.logaddexp(own, below))

    def mixed(self, said: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add this level's part of the prediction; ``left`` is the weight of deeper levels."""
        return said + left * self.share * self.one, left * (1 - self.share)


def _decisions(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code and bit: the node of full depth (context, then bits so far after a 1), and the bit."""
    byte = codes & 255
    so_far = (1 << _BITS) | (byte[:, None] >> (8 - _BITS))
    return (codes >> 8 << 8)[:, None] | so_far, (byte[:, None] >> (7 - _BITS)) & 1


def _levels(codes: np.ndarray, counts: np.ndarray, least: int) -> tuple[dict[int, Level], np.ndarray, np.ndarray, np.ndarray]:
    """The levels from ``DEPTH`` up to ``least``; the counts at the last one."""
    nodes, bits = _decisions(codes)
    levels, below = {}, None
    keys, where = np.unique(nodes.ravel(), return_inverse=True)
    weight = np.repeat(counts, 8).astype(np.float64)
    ones = np.bincount(where, weight * bits.ravel(), len(keys))
    zeros = np.bincount(where, weight, len(keys)) - ones
    for depth in range(DEPTH, least - 1, -1):
        levels[depth] = Level(keys, zeros, ones, below)
        if depth == least:
            break
        parents, where = np.unique(keys & ((1 << (8 * depth)) - 1), return_inverse=True)
        below = np.bincount(where, levels[depth].log_weighted, len(parents))
        zeros, ones = (np.bincount(where, x, len(parents)) for x in (zeros, ones))
        keys = parents
    return levels, zeros, ones, levels[least].log_weighted


def _whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    columns = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches]
    if not columns:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*columns))


def byte_probabilities(runs: DataFrame) -> DataFrame:
    """``(code, log10_p)`` for every run of ``(code, n)``: its last byte's probability after the others."""
    checkpoint_root(runs.sparkSession)
    # All runs with the same two recent bytes meet in one partition; its share
    # of the table is what a task holds.
    placed = runs.repartition(F.shiftright("code", 8).bitwiseAND(0xFFFF)).select("code", "n").checkpoint()

    def lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = _whole(batches)
        if len(codes):
            levels, zeros, ones, weighted = _levels(codes, counts, 2)
            node = (levels[2].keys & 0xFFFF).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"node": node, "zeros": zeros, "ones": ones, "weighted": weighted})

    tops = placed.mapInArrow(lower, "node long, zeros double, ones double, weighted double").groupBy("node")
    rows = tops.agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]).orderBy("node").collect()
    keys, zeros, ones, below = (np.array([r[i] for r in rows], dtype=np.float64) for i in range(4))
    keys = keys.astype(np.int64)
    first = Level(keys, zeros, ones, below)
    roots, where = np.unique(keys & 0xFF, return_inverse=True)
    root = Level(roots, *(np.bincount(where, x, len(roots)) for x in (zeros, ones, first.log_weighted)))
    said, left = root.mixed(np.zeros(len(roots)), np.ones(len(roots)))
    said, left = first.mixed(said[where], left[where])
    top = runs.sparkSession.sparkContext.broadcast((keys, said, left))

    def upper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = _whole(batches)
        if not len(codes):
            return
        levels, *_ = _levels(codes, counts, 2)
        known, said, left = top.value
        for depth in range(2, DEPTH + 1):
            at = np.searchsorted(known, levels[depth].keys & ((1 << (8 * depth)) - 1))
            said, left = levels[depth].mixed(said[at], left[at])
            known = levels[depth].keys
        nodes, bits = _decisions(codes)
        one = said[np.searchsorted(known, nodes)]
        log10_p = np.log10(np.where(bits == 1, one, 1 - one)).sum(axis=1)
        yield pa.RecordBatch.from_pydict({"code": codes, "log10_p": log10_p})

    return placed.mapInArrow(upper, "code long, log10_p double")


class RunTable:
    """Looks up many codes at once: one probe of a hashed slot finds most, a binary search the rest."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.values = np.append(codes[order], -1), np.append(values[order], 0.0)
        self.bits = max(4, int(len(codes)).bit_length() + 2)
        self.slots = np.full(1 << self.bits, len(codes), dtype=np.int32)
        self.slots[self._slot(self.codes[:-1])] = np.arange(len(codes), dtype=np.int32)

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def sums(self, codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Sum of the values of each text's codes; codes of another table add nothing."""
        at = self.slots[self._slot(codes)]
        lost = np.flatnonzero(self.codes[at] != codes)
        if len(lost):
            low = np.searchsorted(self.codes[:-1], codes[lost])
            at[lost] = np.where(self.codes[low] == codes[lost], low, len(self.codes) - 1)
        return np.add.reduceat(self.values[at], begins[:-1])


def probability_tables(probabilities: DataFrame) -> Iterator[RunTable]:
    """The whole table in parts of bounded size."""
    probabilities = probabilities.checkpoint()
    parts = max(1, -(-probabilities.count() // TABLE_ROWS))
    for part in range(parts):
        rows = probabilities.where(F.pmod(F.xxhash64("code"), F.lit(parts)) == part).toArrow()
        yield RunTable(*(rows.column(i).to_numpy() for i in range(2)))


def text_log10(table: RunTable, texts: list[str | None]) -> np.ndarray:
    """The part of each text's log10 probability that ``table`` holds."""
    out = np.zeros(len(texts))
    for at, block in _pieces(texts):
        out[at : at + len(block)] = table.sums(*byte_runs(block))
    return out

"""Which tokens of two tokenizers cover the same bytes of a text, and which pairs go together most.

Both tokenizers cut the same bytes.  Wherever both end a token, one group of
tokens ends.  Most texts have long stretches in which every token has exactly
one partner: there the ends of both agree at a constant shift between their
indices, and doubling steps find how far.  Where they differ, single steps lead
to the next common end, which sets the new shift.

Neither tokenizer joins what stands before a space with the space, so both end
a token before every word's leading space.  The distinct words of many texts
are therefore tokenized and aligned once, as one long sequence, and each text
takes the groups of its words in order.

Tokenizer files are read by the driver and sent to the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revlens.llm.columns import WIDE_SPACES, add_from_text, text_blocks
from revlens.session import scratch_path, stored

#: Distinct words whose tokens a task remembers, about 100 MB.
HELD_WORDS = 200_000
#: Texts aligned at a time: their groups written out take several times the room of the texts.
ROWS = 1000
#: Pairs in at least this share of all links between texts and pairs go to every task; at most half a million can be.
COMMON_SHARE = 2e-6

_WHITE = rf"\t-\r {WIDE_SPACES}"
#: Parts that begin with a space after other than white space.
_WORD = re.compile(rf" [^ ]*(?:(?<=[{_WHITE}]) [^ ]*)*")


def stretches(a: Sequence[int], b: Sequence[int]) -> Iterator[tuple[int, int, int, int, bool]]:
    """Cut two rising lists of token ends, the last of which agree, into ``(a_from, a_to, b_from, b_to, one_to_one)``.

    Tokens of a stretch are partners one to one, or form a single group.
    """
    i = j = 0
    while i < len(a):
        if a[i] == b[j]:
            run, width = 1, 1
            while a[i + run : i + run + width] == b[j + run : j + run + width] and i + run < len(a):
                run, width = run + width, width * 2
            while width > 1:
                width //= 2
                if a[i + run : i + run + width] == b[j + run : j + run + width]:
                    run += width
            k, m = min(i + run, len(a)), min(j + run, len(b))
        else:
            k, m = i, j
            while a[k] != b[m]:
                if a[k] < b[m]:
                    k += 1
                else:
                    m += 1
            k, m = k + 1, m + 1
        yield i, k, j, m, a[i] == b[j]
        i, j = k, m


class TokenPair:
    """Two tokenizers and the aligned tokens of the latest words, each with its leading space."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [c for c in range(256) if c not in visible]
        # A byte-level vocabulary writes bytes that can't be seen as characters from 256 on.
        byte = {chr(c): c for c in visible} | {chr(256 + i): c for i, c in enumerate(hidden)}
        names = (self.a.id_to_token(i) for i in range(self.a.get_vocab_size()))
        self.a_bytes = [bytes(byte.get(c, 63) for c in name) for name in names]
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        #: Tokens of the first tokenizer, groups and linked pairs; none if the tokens differ from the word.
        self.words: dict[str, tuple[int, str, bytes] | None] = {}

    def _piece(self, i: int) -> bytes:
        name = self.b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()

    def learn(self, words: set[str]) -> None:
        """Align the words not remembered yet, one after the other; of the rest, only these stay once there are too many."""
        new = words - self.words.keys()
        if len(self.words) + len(new) > HELD_WORDS:
            self.words = {w: self.words[w] for w in words & self.words.keys()}
        a: list[int] = []
        b: list[int] = []
        ends: list[tuple[str, int, int]] = []
        for word in new:
            ours, raw = self.a.encode(word, add_special_tokens=False).ids, word.encode()
            # The second tokenizer adds the leading space itself, except to nothing.
            theirs = self.b.encode(word[1:]) or [self.b.piece_to_id("▁")]
            if b"".join([self.a_bytes[i] for i in ours]) == raw == b"".join([self.b_bytes[i] for i in theirs]):
                a += ours
                b += theirs
                ends.append((word, len(a), len(b)))
            else:
                self.words[word] = None
        groups, group_ends, codes = self._groups(a, b)
        a_from = b_from = group = link = 0
        for (word, a_to, b_to), last in zip(ends, np.searchsorted(group_ends, [e[1] for e in ends], "right").tolist()):
            # A group of n tokens has n - 1 links.
            links = a_to - a_from + b_to - b_from - (last - group)
            self.words[word] = a_to - a_from, ";".join(groups[group:last]), codes[link : link + links].tobytes()
            a_from, b_from, group, link = a_to, b_to, last, link + links

    def _groups(self, a: list[int], b: list[int]) -> tuple[list[str], list[int], np.ndarray]:
        """The groups as text, the place in ``a`` where each ends, and the codes of all linked pairs in order."""
        a_ends = list(accumulate([len(self.a_bytes[i]) for i in a]))
        b_ends = list(accumulate([len(self.b_bytes[i]) for i in b]))
        groups: list[str] = []
        group_ends: list[int] = []
        left: list[int] = []
        right: list[int] = []
        for i, k, j, m, one_to_one in stretches(a_ends, b_ends):
            if one_to_one:
                left += a[i:k]
                right += b[j:m]
                groups += [f"{x}|{y}" for x, y in zip(a[i:k], b[j:m])]
                group_ends += range(i + 1, k + 1)
                continue
            groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
            group_ends.append(k)
            while i < k:
                left.append(a[i])
                right.append(b[j])
                end = a_ends[i]
                i += end <= b_ends[j]
                j += b_ends[j] <= end
        return groups, group_ends, np.array(left, np.int64) << 32 | np.array(right, np.int64)

    def align(self, texts: Sequence[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """Per text the tokens of both, the groups, these written out, and the distinct linked pairs with their counts."""
        for block in text_blocks(texts):
            words = [_WORD.findall(" " + t) if t else [] for t in block]
            self.learn(set(chain.from_iterable(words)))
            for found in words:
                known = [self.words[w] for w in found]
                if not known or None in known:
                    yield 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
                    continue
                sizes, groups, codes = zip(*known)
                n_a, written, links = sum(sizes), ";".join(groups), np.frombuffer(b"".join(codes), np.int64)
                n_groups = written.count(";") + 1
                yield n_a, len(links) + n_groups - n_a, n_groups, written, *np.unique(links, return_counts=True)


@lru_cache(maxsize=1)
def _token_pair(byte_level: str, pieces: bytes) -> TokenPair:
    return TokenPair(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with both tokenizations of a space and the text, aligned.

    Adds ``n_a``, ``n_b`` and ``n_groups``; ``groups``, the token ids of each
    group as in ``a1,a2|b1;a3|b2,b3``; and ``pairs`` with ``times``, the
    distinct pairs of tokens that share bytes (the first id times 2**32 plus the
    second) and how often each occurs.  Null and
    empty texts, and those that either tokenizer alters, have no tokens.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        sent = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    long, text = LongType(), StringType()
    added = {"n_a": long, "n_b": long, "n_groups": long, "groups": text, "pairs": ArrayType(long), "times": ArrayType(IntegerType())}

    def compute(texts: list[str | None]) -> list[pa.Array]:
        aligned = list(_token_pair(*sent.value).align(texts))
        *plain, pairs, times = zip(*aligned) if aligned else [()] * len(added)
        ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
        lists = [pa.array(np.concatenate([np.empty(0, np.int64), *x]).astype(t)) for x, t in ((pairs, np.int64), (times, np.int32))]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return [*(pa.array(x, t) for x, t in zip(plain, types)), *(pa.ListArray.from_arrays(ends, x) for x in lists)]

    return add_from_text(docs, text_col, added, compute, rows=ROWS)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    A pair's count is the number of rows that hold it.  ``n_best`` counts links
    whose pair has the highest count of all pairs with its first token, ties
    included; ``count_sum`` adds the counts up over all links.

    The rows are stored first.  Common pairs, whose number is bounded, go to
    every task; the others are joined, and none of them is in many rows.
    """
    path = scratch_path(aligned.sparkSession, "token-links")
    aligned.withColumn("__row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = aligned.sparkSession.read.parquet(path)
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("held"))
    counts = stored(counts.withColumn("first", F.shiftright("pair", 32)))
    highest = counts.groupBy("first").agg(F.max("held").alias("highest"))  # at most one row per token
    counts = counts.join(F.broadcast(highest), "first").select("pair", "held", (F.col("held") == F.col("highest")).alias("best"))
    common = F.col("held") >= COMMON_SHARE * (counts.agg(F.sum("held")).first()[0] or 0)
    links = rows.select("__row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "__row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )

    def summed(counted: DataFrame) -> DataFrame:
        return counted.groupBy("__row").agg(
            F.sum("times").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("held")).alias("count_sum"),
        )

    known = F.broadcast(counts.where(common))
    rare = links.join(known, "pair", "left_anti").join(counts.where(~common), "pair")
    names = ["n_links", "n_best", "count_sum"]
    sums = summed(links.join(known, "pair")).unionByName(summed(rare)).groupBy("__row").agg(*[F.sum(n).alias(n) for n in names])
    kept = [c for c in aligned.columns if c not in ("pairs", "times", *names)]
    return rows.join(sums, "__row", "left").select(*kept, *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])

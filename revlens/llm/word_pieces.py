"""Encode texts with a byte-pair vocabulary that marks word ends, and decode them again.

The vocabulary comes from a tokenizer file in the JSON format of the
``tokenizers`` library, whose own steps clean the text and cut it into words.
White space only parts words in such vocabularies, so each distinct run of
other characters is cut and encoded once for many texts; ``bpe_trie`` encodes
its words.  The names of special tokens in a text stand for those tokens.

Every task gets the file's content from the driver; its size doesn't depend on
the texts.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from revlens.llm.bpe_trie import Merges, encode_words
from revlens.llm.columns import WIDE_SPACES, add_from_text, in_slices, text_blocks

#: Distinct runs of characters whose tokens a task remembers with their words, about 90 MB.
HELD_RUNS = 300_000
#: Texts that are encoded or decoded at a time.
ROWS = 1000
#: Runs that are cleaned and cut into words at once.
CUT_TOGETHER = 200

_WIDE_SPACE = re.compile(f"[{WIDE_SPACES}]")


class WordPieces:
    """Encodes runs of characters without white space, remembering the latest ones."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        if not model.get("end_of_word_suffix") or self.tokenizer.decoder is not None:
            raise ValueError("the vocabulary must mark word ends and have no decoder of its own")
        self.merges = Merges(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"])
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        names = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.names = re.compile(f"({names})" if names else r"(?!)")
        self.runs: dict[bytes, bytes] = {}
        self.words = {name: np.int32(i).tobytes() for name, i in self.special.items()}

    def _cut(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """The words of a text without special tokens, and where they stand in its clean form."""
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)

    def _cut_alone(self, run: str) -> list[str]:
        """The words and special tokens of one run."""
        parts = enumerate(self.names.split(run))
        clean = self.tokenizer.normalizer.normalize_str
        return [w for i, p in parts for w in ([p] if i % 2 else [word for word, _ in self._cut(clean(p))] if p else [])]

    def _cut_all(self, runs: list[bytes]) -> Iterator[list[str]]:
        """The words of every run; many runs are cleaned and cut at once, which is faster."""
        for at in range(0, len(runs), CUT_TOGETHER):
            joined = b" ".join(runs[at : at + CUT_TOGETHER]).decode()
            if _WIDE_SPACE.search(joined) or self.names.search(joined):
                yield from map(self._cut_alone, joined.split(" "))
                continue
            clean = self.tokenizer.normalizer.normalize_str(joined)
            cleaned = clean.split(" ")
            found: list[list[str]] = [[] for _ in cleaned]
            ends = list(accumulate(len(c) + 1 for c in cleaned))
            run = 0
            for word, (start, _) in self._cut(clean):
                while start >= ends[run]:
                    run += 1
                found[run].append(word)
            yield from found

    def learn(self, runs: set[bytes]) -> None:
        """Encode the runs that are not remembered yet; of the others, only these stay once there are too many."""
        new = list(runs - self.runs.keys())
        full = len(self.runs) + len(new) > HELD_RUNS
        if full:
            self.runs = {run: self.runs[run] for run in runs & self.runs.keys()}
        cut = list(self._cut_all(new))
        words = set(chain.from_iterable(cut))
        if full:
            self.words = {w: self.words[w] for w in (words & self.words.keys()) | self.special.keys()}
        for word, ids in encode_words(self.merges, words - self.words.keys()):
            self.words[word] = array("i", ids).tobytes()
        for run, found in zip(new, cut):
            self.runs[run] = b"".join([self.words[w] for w in found])

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text; null texts have none."""
        for block in text_blocks(texts):
            runs = [(t or "").encode().split() for t in block]
            self.learn(set(chain.from_iterable(runs)))
            for found in runs:
                yield np.frombuffer(b"".join(map(self.runs.__getitem__, found)), np.int32)


@lru_cache(maxsize=1)
def _word_pieces(definition: str) -> WordPieces:
    return WordPieces(definition)


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every text; null and empty texts have none."""
    sent = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))

    def compute(texts: list[str | None]) -> list[pa.Array]:
        found = list(_word_pieces(sent.value).encode(texts))
        ends = np.cumsum([0, *map(len, found)])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *found])))]

    return add_from_text(docs, text_col, {ids_col: ArrayType(IntegerType())}, compute, ROWS)


def decode(docs: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the tokens written out, parted by spaces; ids must be in the vocabulary, null lists give null."""
    sent = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))
    at = docs.columns.index(ids_col)
    kept = [i for i, c in enumerate(docs.columns) if c != decoded_col]
    schema = docs.select(*[docs.columns[i] for i in kept]).schema.add(decoded_col, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(sent.value)
        names = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])
        for batch in in_slices(batches, ROWS):
            ids = batch.column(at)
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
            written = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names.take(ids.flatten()))
            decoded = pc.if_else(ids.is_valid(), pc.binary_join(written, " "), None)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), decoded], names=schema.names)

    return docs.mapInArrow(run, schema)

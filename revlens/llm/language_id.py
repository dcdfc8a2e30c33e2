"""Language identification by rank-order profiles of character n-grams.

The n-grams (one to three characters, word edges marked) of all training
texts of a language, in order of frequency, are its profile.  A document is
ranked the same way and given the language whose profile its ranks are out of
place with the least.

Letters alone form n-grams: digits, punctuation and white space only mark
word edges.  Whole texts are counted, in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from revlens.functions.ranking import top_k_per_group
from revlens.llm.columns import add_from_text
from revlens.llm.counting import merge_counts

PROFILE_LENGTH = 300
PIECE = 1 << 20
UNKNOWN = "und"
#: Stands for everything that is not a letter.
_EDGE = 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as sorted codes of 21 bits a character, and their counts."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    chars = np.concatenate([[_EDGE], np.where(_letters()[points], points, _EDGE), [_EDGE]]).astype(np.int64)
    codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(chars), PIECE):
        a = chars[at : at + PIECE]
        b, c = chars[at + 1 : at + PIECE + 1], chars[at + 2 : at + PIECE + 2]
        pairs = a[: len(b)] | b << 21
        triples = pairs[: len(c)] | c << 42
        found = np.concatenate(
            [
                a[a != _EDGE],
                pairs[(a[: len(b)] != _EDGE) | (b != _EDGE)],
                triples[b[: len(c)] != _EDGE],
            ]
        )
        new, n = np.unique(found, return_counts=True)
        codes, counts = (new, n) if not len(codes) else merge_counts([codes, new], [counts, n])
    return codes, counts


def language_profiles(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", length: int = PROFILE_LENGTH
) -> DataFrame:
    """``(lang, ngram, rank)``: the ``length`` most frequent n-grams of each language, ranked from 0.

    All texts with a language are counted.  Ties go to the smaller code.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[str, list] = {}
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                held.setdefault(lang, []).append(ngram_counts(text))
            for lang, found in held.items():
                codes, counts = merge_counts([x for x, _ in found], [x for _, x in found])
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()), "ngram": codes, "n": counts})

    counted = (
        labelled.where(F.col(lang_col).isNotNull())
        .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .mapInArrow(count, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    top = top_k_per_group(counted, ["lang"], [F.desc("n"), F.asc("ngram")], length, "ngram")
    return top.select("lang", "ngram", (F.col("rank") - 1).alias("rank"))


def identify(docs: DataFrame, profiles: DataFrame, text_col: str = "text", length: int = PROFILE_LENGTH) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, 1: ranks exactly as in the profile) to ``docs``.

    The profiles are gathered once: ``length`` rows per language.  Texts that
    are null or hold no letter get ``und`` and score 0, as does everything if
    there are no profiles.  Equal distances go to the smaller language name.
    Columns of ``docs`` with the two new names are replaced.
    """
    rows = sorted((r["lang"], r["ngram"], r["rank"]) for r in profiles.collect())
    names = sorted({r[0] for r in rows})
    codes = np.unique(np.array([r[1] for r in rows], dtype=np.int64))
    ranks = np.full((len(codes) + 1, len(names)), -1, dtype=np.int64)  # the last row: n-grams of no profile
    column = {name: i for i, name in enumerate(names)}
    for lang, code, rank in rows:
        ranks[np.searchsorted(codes, code), column[lang]] = rank
    model = docs.sparkSession.sparkContext.broadcast((names, codes, ranks))

    def predict(text: str | None) -> tuple[str, float]:
        names, codes, ranks = model.value
        found, counts = ngram_counts(text)
        if not len(found) or not names:
            return UNKNOWN, 0.0
        own = found[np.argsort(-counts, kind="stable")[:length]]
        at = np.searchsorted(codes, own)
        at[(at == len(codes)) | (codes[np.minimum(at, len(codes) - 1)] != own)] = len(codes)
        theirs = ranks[at]
        out = np.where(theirs < 0, length, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(out.argmin())
        return names[best], 1.0 - float(out[best]) / (length * len(own))

    def predict_all(texts: list[str | None]) -> list[np.ndarray]:
        said = [predict(t) for t in texts]
        return [np.array([x for x, _ in said], dtype=object), np.array([x for _, x in said], dtype=np.float64)]

    return add_from_text(docs, text_col, {"lang_pred": StringType(), "score": DoubleType()}, predict_all)

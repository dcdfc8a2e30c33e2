"""Toxicity scores of texts whose abusive words may be disguised.

Writers hide words by look-alike characters (``1d10t``), spacing
(``i d i o t``) and repetition (``idiooot``).  Such a word is taken as the
noisy output of a channel: every character has a few readings, which make a
lattice, and Viterbi decoding finds the reading that is likeliest under a
character language model.  In a run of three or more pieces of one or two
characters, each space may part words or be part of the disguise; the model
decides that too.  So it does for an unknown word with a double letter, and for
two pieces of any length that make a known word where at least one of them is
none; known words are those that the labelled texts repeat.  A word without
disguise has one reading and is taken as it is.  The restored words are then
scored.

Scoring adds up the evidence of word beginnings and whole words that favour
toxic texts, as log-odds; inflected forms share their beginning.  Both models
are fitted on all labelled texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from revlens.llm.columns import add_from_text, likely_among
from revlens.llm.shingles import shingle_sets
from revlens.session import checkpoint_root, packed, stored

#: What a character may stand for, besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
_DISGUISE = set(LOOKALIKES)
_PIECE, _GAP = r"(?:[^\W_]|[@$!|+]){1,2}", r"[\s.\-_*]{1,3}"
_SPACED = re.compile(rf"(?<![\w@$!|+'.\-*]){_PIECE}(?:{_GAP}{_PIECE}){{2,}}(?![\w@$|+'])")
_GAPS = re.compile(_GAP)
_FOREIGN = re.compile(r"[^\w\s\x00-\x7F]")
_REPEATED, _DOUBLED = re.compile(r"([^\W\d_])\1\1"), re.compile(r"([a-z])\1")
_TRIM = "\"'.,;:?()[]{}<>&%#*~-_=/\\^`"
#: Log-probabilities of the channel: a letter shown as a look-alike, a letter written once more,
#: a space put between two single characters of a word or next to a longer piece, and a sign that is no letter.
_SWAP, _AGAIN, _SPREAD, _SPLIT, _SIGN = (math.log(p) for p in (0.05, 0.02, 0.5, 0.05, 0.5))
ORDER = 4
PREFIXES = (4, 5, 6, 7, 8)
#: What a feature adds to the log-odds that a text is toxic, and the chance that it means on its own.
Weights = dict[str, tuple[float, float]]
#: Known words make up at least this share of all words, so that at most ten million are known.
KNOWN_SHARE = 1e-7
#: The first weight under this name is what every text starts from.
START = ""


def _plain(found: re.Match) -> str:
    """What a sign outside ASCII leaves: accents stay, invisible characters go, others part words."""
    kind = unicodedata.category(found.group())
    return found.group() if kind[0] == "M" else "" if kind == "Cf" else " "


def plain_signs(text: str) -> str:
    """The text in lower case, with ASCII signs only."""
    text = text.lower()
    return text if text.isascii() else _FOREIGN.sub(_plain, text)


class CharModel:
    """Character n-gram model of words, backing off to shorter contexts."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        self.total = sum(n for g, n in counts.items() if len(g) == 1) or 1
        self.words = {g[1:-1] for g in counts if len(g) > 2 and g[0] == "^" and g[-1] == "$"}
        self.decoded: dict[str, str] = {}
        self.log_probs: dict[tuple[str, str], float] = {}

    def log_prob(self, context: str, char: str) -> float:
        known = self.log_probs.get((context, char))
        if known is None:
            if len(self.log_probs) >= 200_000:
                self.log_probs.clear()
            known = self.log_probs[context, char] = self._log_prob(context, char)
        return known

    def _log_prob(self, context: str, char: str) -> float:
        back = 0.0
        for k in range(min(len(context), ORDER - 1), 0, -1):
            seen = self.counts.get(context[-k:] + char)
            if seen:
                return back + math.log(seen / max(seen, self.counts.get(context[-k:], seen)))
            back += math.log(0.4)
        return back + math.log((self.counts.get(char, 0) + 0.5) / (self.total + 20))

    def rejoined(self, tokens: list[str], unknown: set[str]) -> set[str]:
        """Known words that stand in two successive tokens, at least one of them unknown."""
        out = set()
        places = [i for i, token in enumerate(tokens) if token in unknown]
        for first, second in {pair for i in places for pair in zip(tokens[max(i - 1, 0) : i + 1], tokens[max(i - 1, 0) + 1 : i + 2])}:
            first, second = first.lstrip(_TRIM), second.rstrip(_TRIM)
            if first and second and first + second in self.words:
                out.update(self.decode(f"{first} {second}").split())
        return out

    def decode(self, shown: str) -> str:
        """The likeliest reading of a disguised word, or of pieces with spaces between them."""
        known = self.decoded.get(shown)
        if known is not None:
            return known
        pieces = " " in shown
        # Partial readings that end in the same characters compete: only the best goes on.
        # A reading is a chain of characters, the last one first.
        best: dict[str, tuple[float, tuple | None]] = {"^": (0.0, None)}
        for i, c in enumerate(shown):
            following: dict[str, tuple[float, tuple | None]] = {}
            readings = [(c, 0.0)] if c.isalpha() or c not in _DISGUISE else []
            readings += [(r, _SWAP) for r in LOOKALIKES.get(c, "")]
            single = c == " " and shown[i - 2 : i - 1] in ("", " ") and shown[i + 2 : i + 3] in ("", " ")
            for context, (score, said) in best.items():
                inside = context != "^"
                if c == " ":
                    steps = [(score + (_SPREAD if single else _SPLIT), context, said)] if inside else []
                else:
                    steps = [(score + cost + self.log_prob(context, r), context + r, (said, r)) for r, cost in readings]
                    if inside and (c == context[-1] or context[-1] in LOOKALIKES.get(c, "")):
                        steps.append((score + _AGAIN, context, said))
                if c == " " or pieces and c in _DISGUISE and not c.isdigit():
                    ended = score + (0.0 if c == " " else _SIGN)
                    steps.append((ended + self.log_prob(context, "$"), "^", (said, " ")) if inside else (ended, "^", said))
                for value, tail, text in steps:
                    tail = tail[1 - ORDER :]
                    if tail not in following or following[tail][0] < value:
                        following[tail] = (value, text)
            best = following
        ends = ((score + (self.log_prob(context, "$") if context != "^" else 0.0), said) for context, (score, said) in best.items())
        chain = max(ends, key=lambda end: end[0])[1]
        letters = []
        while chain:
            chain, letter = chain
            letters.append(letter)
        word = "".join(reversed(letters))
        if len(shown) <= 64:
            if len(self.decoded) >= 200_000:
                self.decoded.clear()
            self.decoded[shown] = word
        return word

    def restore(self, text: str) -> set[str]:
        """The distinct words of a text, lower-cased, with disguises undone."""
        text = plain_signs(text)
        tokens = text.split()
        words = set(tokens)
        unknown = {w for w in words - self.words if w.isascii() and (bare := w.strip(_TRIM)).isalpha() and bare not in self.words}
        out = self.rejoined(tokens, unknown)
        for run in _SPACED.finditer(text):
            if any(c.isalpha() for c in run.group()):
                out.update(self.decode(_GAPS.sub(" ", run.group())).split())
        for word in words:
            if not word.isalpha():
                word = word.strip(_TRIM)
                if not word.isalpha():
                    tail = word.rstrip("!$+|@")
                    # Signs repeated at the end are ornament, not letters.
                    word = tail if len(word) - len(tail) > 1 or word.endswith("!") else word
                    word = word.rstrip(_TRIM)
                    if not word.isalpha() and _DISGUISE.intersection(word) and any(c.isalpha() for c in word):
                        word = self.decode(word)
            if _REPEATED.search(word):
                word = self.decode(word)
            elif word not in self.words and _DOUBLED.search(word):
                out.add(self.decode(word))
            out.add(word)
        out.discard("")
        return out


def features(words: Iterable[str]) -> set[str]:
    """Whole words, and the beginnings of longer ones (marked by a hyphen)."""
    out = set()
    for word in words:
        out.add(word)
        for n in PREFIXES:
            if len(word) >= n:
                out.add(word[:n] + "-")
    return out


def evidence(words: Iterable[str], weights: Weights, heads: set[str]) -> tuple[float, float]:
    """Summed log-odds of a text's words, and the highest chance that one feature means on its own.

    In the sum a word counts by its most telling feature, and a feature once.
    ``heads`` holds the first ``PREFIXES[0]`` characters of every feature.
    """
    telling, alone = {}, 0.0
    for word in words:
        if word[: PREFIXES[0]] in heads:
            known = [(weights[f], f) for f in features([word]) if f in weights]
            if known:
                (added, _), feature = max(known)
                telling[feature] = added
                alone = max(alone, *(share for (_, share), _ in known))
    return math.fsum(telling.values()), alone


def _heads(weights: Weights) -> set[str]:
    return {f[: PREFIXES[0]] for f in weights if f != START}


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(log_odds, -500, 500)))


def fair_start(sums: np.ndarray, texts: np.ndarray, positive: int) -> float:
    """The log-odds to start from so that the chances of all texts add up to ``positive``.

    ``texts`` is the number of texts with each sum.
    """
    low, high = -500.0, 500.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if (_chance(sums + middle) * texts).sum() > positive else (middle, high)
    return low


def _counted(rows: DataFrame, column: str, count) -> DataFrame:
    """Sum over all rows of what ``count`` (values of a column to a Counter) finds in each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = count(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_pydict({"what": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    return rows.select(column).mapInArrow(run, "what string, n long").groupBy("what").agg(F.sum("n").alias("n"))


def char_counts(texts: Iterable[str]) -> Counter:
    """Counts of the words in a-z, between ``^`` and ``$``, and of their character runs up to ``ORDER`` long."""
    words: Counter = Counter()
    for text in texts:
        words.update(w for w in (x.strip(_TRIM) for x in plain_signs(text).split()) if w.isascii() and w.isalpha())
    runs: Counter = Counter()
    for word, n in words.items():
        word = f"^{word}$"
        for k in range(1, ORDER + 1):
            for i in range(len(word) - k + 1):
                runs[word[i : i + k]] += n
        if len(word) > ORDER:
            runs[word] += n
    return runs


def one_of_similar(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``(row, label)`` of the labelled ``texts``, less those whose lowest or highest shingle another has.

    Copies are no further evidence.  ``texts`` has ``id``, ``text`` and ``row``; ``labels`` has ``id`` and ``label``.
    """

    def ends(texts: list[str | None]) -> list[np.ndarray]:
        sets = [s.view(np.int64) for s in shingle_sets(texts)]
        return [np.array([s[i] if len(s) else 0 for s in sets], dtype=np.int64) for i in (0, -1)]

    marked = add_from_text(texts, "text", {"lowest": LongType(), "highest": LongType()}, ends)
    left = marked.select("id", "row", "lowest", "highest").join(labels, "id").drop("id")
    for end, other in (("lowest", "highest"), ("highest", "lowest")):
        left = left.groupBy(end).agg(F.min(F.struct("row", "label", other)).alias("first")).select(end, "first.*")
    return left.select("row", "label")


def training_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``(text, label)`` for one of each group of similar labelled texts.

    They are chosen by their shingles first, so that only the chosen texts are shuffled.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    chosen = stored(one_of_similar(likely_among(texts, known, "id"), known))
    found = likely_among(texts.select("row", "text"), chosen, "row").join(chosen.hint("merge"), "row")
    return found.dropDuplicates(["row"]).select("text", "label")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    least_share: float = 0.95,
) -> tuple[CharModel, Weights]:
    """The character model and the weight of every telling feature.

    Learns from all labelled texts; rows with a null id, text or label take no
    part, and of similar texts one does.  A feature must favour toxic texts more clearly than any of
    as many features would by chance.  It adds smoothed log-odds to a text;
    features overlap, so their sum says too much, and the log-odds that texts
    start from (``START``) make up for it.  A feature whose share of toxic
    texts reaches ``least_share`` also tells on its own, by that share.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    known = packed(training_texts(docs, labels, id_col, text_col, label_col))
    # At most 28**4 different runs (letters of a-z and two edges), and the words that the texts repeat.
    counts = stored(_counted(known, "text", char_counts))
    words = counts.where("what = '^'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts = counts.where((F.length("what") <= ORDER) | (F.col("n") > max(1, KNOWN_SHARE * words)))
    model = CharModel({r["what"]: r["n"] for r in counts.collect()})
    held = spark.sparkContext.broadcast(model)

    def restored(texts: list[str]) -> list[list[list[str]]]:
        return [[list(held.value.restore(t)) for t in texts]]

    known = packed(add_from_text(known, "text", {"words": ArrayType(StringType())}, restored, rows=1000).select("words", "label"))

    def in_texts(texts: list[list[str]]) -> Counter:
        return Counter(f for words in texts for f in features(words))

    total, positive = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < positive < total:
        return model, {}
    base = positive / total
    toxic = stored(_counted(known.where("label = 1"), "words", in_texts))
    # Of m features, none should reach log(20 m) nats by chance in 19 of 20 samples.
    evidence_needed = math.log(20 * max(1, toxic.count()))
    support = {r["what"]: r["n"] for r in toxic.where(F.col("n") * -math.log(base) >= evidence_needed).collect()}
    wanted = spark.sparkContext.broadcast(set(support))

    def in_clean(texts: list[list[str]]) -> Counter:
        return Counter(f for words in texts for f in features(words) & wanted.value)

    clean = {r["what"]: r["n"] for r in _counted(known.where("label = 0"), "words", in_clean).collect()}
    weights = {}
    for feature, n in support.items():
        others = clean.get(feature, 0)
        share = n / (n + others)
        gained = n * math.log(share / base) + (others * math.log((1 - share) / (1 - base)) if others else 0.0)
        if share > base and gained >= evidence_needed:
            added = math.log((n + base) / (others + 1 - base) * (total - positive) / positive)
            weights[feature] = (added, n / (n + others + 1.0) if share >= least_share else 0.0)
    # A beginning that owes its toxic texts to one longer beginning or word only adds mistakes.
    for feature in sorted(weights):
        for k in PREFIXES:
            shorter = feature[:k] + "-"
            if k < len(feature.rstrip("-")) and shorter in weights and support[feature] >= 0.9 * support[shorter] and weights[feature] > weights[shorter]:
                del weights[shorter]
    if weights:
        told = spark.sparkContext.broadcast((weights, _heads(weights)))

        def sums(texts: list[list[str]]) -> list[np.ndarray]:
            return [np.array([evidence(words, *told.value)[0] for words in texts], dtype=np.float64)]

        # Rounded, so that the number of different sums is bounded.
        found = add_from_text(known.select("words"), "words", {"sum": DoubleType()}, sums).groupBy(F.round("sum", 3).alias("sum")).count().collect()
        start = fair_start(np.array([r["sum"] for r in found]), np.array([r["count"] for r in found]), positive)
        weights = weights | {START: (start, 0.0)}
    return model, weights


def score_toxicity(docs: DataFrame, model: CharModel, weights: Weights, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``: the chance that the text is toxic.

    It is the chance by the summed evidence of all words or that by the most
    telling word alone, whichever is higher.  Null and empty texts, and those
    without a telling word, score 0.  A column named ``score`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast((model, weights, _heads(weights)))

    def scores(texts: list[str | None]) -> list[np.ndarray]:
        model, weights, heads = held.value
        found = np.array([evidence(model.restore(t or ""), weights, heads) for t in texts], dtype=np.float64).reshape(-1, 2)
        sums, alone = found.T
        start = weights.get(START, (0.0, 0.0))[0]
        return [np.where(sums > 0, np.maximum(alone, _chance(sums + start)), 0.0)]

    return add_from_text(docs, text_col, {"score": DoubleType()}, scores)

"""Word dictionaries, byte-pair encoding and token alignment against plain versions and the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revlens.llm import bpe_trie, queries, target_sampling, token_alignment, word_buckets, word_pieces

#: Characters that tokenizers treat in their own ways: white space, signs, marks, letters that change when lower-cased.
LETTERS = "aAbBeéÉİΣσß'stm1٣²!?.,-_<|> \x1c\x85\xa0 ​̧́한漢\U0001f600\t\n\r\x0b\x00﻿▁"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return {n.split(".")[0]: os.path.join(folder, n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")}


@pytest.fixture(scope="module")
def strange_texts():
    """Made-up texts, seeded."""
    rnd = random.Random(11)
    ends = ["", "<|endoftext|>", "<|startoftext|>x", "I'Ll they'RE", " the <s> house<unk>"]
    texts = ["".join(rnd.choices(LETTERS, k=rnd.randint(0, 40))) + rnd.choice(ends) for _ in range(3000)]
    return [*texts, None, "", " ", "  ", "a ", " a", "\n", "\n \n  b", "ab" * 5000]


def plain_buckets(text, longest=1, buckets=10_000):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [words[i : i + n] for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(" ".join(r).encode()) % buckets for r in runs]


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_buckets_of_word_runs(strange_texts, monkeypatch, longest):
    monkeypatch.setattr(word_buckets, "PIECE_BYTES", 1000)  # many dictionaries
    found = [runs.tolist() for _, runs in word_buckets.bucket_lists(strange_texts, longest, 10_000)]
    assert found == [plain_buckets(t, longest) for t in strange_texts]


def test_sample_like_target(spark, sf0001):
    docs, bench = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    runs = {r["doc_id"]: plain_buckets(r["text"]) for r in docs.collect()}
    raw, target = Counter(b for f in runs.values() for b in f), Counter(b for r in bench.collect() for b in plain_buckets(r["text"]))
    s, t = raw.total() + 10_000, target.total() + 10_000
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * s / ((raw[b] + 1) * t))) for b in raw}
    expected = {}
    for i, f in runs.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        expected[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i, f in runs.items() if len(f) >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(order[: 10 * len(order) // 100], 1):
        expected[i][3] = rank
    got = queries.documents_like_benchmark(spark, sf0001).collect()
    assert {r["doc_id"]: list(r)[1:] for r in got} == expected and len(got) == len(runs)


def test_sample_takes_odd_rows(spark, odd_docs, no_docs):
    got = target_sampling.sample_like_target(odd_docs, no_docs, percent=50, least_words=2).collect()
    # Of the ten rows, seven hold two words.
    assert len(got) == 10 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert {r["weight"] for r in got if r["doc_id"] in (3, 4, 5)} == {0}
    assert target_sampling.sample_like_target(no_docs, odd_docs).collect() == []


def test_word_pieces_equal_those_of_the_library(strange_texts, files, monkeypatch):
    library = Tokenizer.from_file(files["word_bpe_49k"])
    with open(files["word_bpe_49k"], encoding="utf-8") as file:
        ours = word_pieces.WordPieces(file.read())
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in strange_texts]
    assert [ids.tolist() for ids in ours.encode(strange_texts)] == expected
    monkeypatch.setattr(word_pieces, "HELD_RUNS", 100)  # forget most words between two calls
    assert [next(ours.encode([t])).tolist() for t in strange_texts[:500]] == expected[:500]


def test_merges_must_build_on_earlier_ones():
    letters = {c: i for i, c in enumerate(["a", "b", "c", "ab", "abc"])}
    bpe_trie.Merges(letters, [("a", "b"), ("ab", "c")], "</w>")
    with pytest.raises(ValueError, match="earlier merges"):
        bpe_trie.Merges(letters, [("ab", "c"), ("a", "b")], "</w>")


def test_encode_and_decode_documents(spark, odd_docs, no_docs, sf0001, files):
    library = Tokenizer.from_file(files["word_bpe_49k"])
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}

    def digests(text):
        ids = library.encode(text, add_special_tokens=False).ids
        parts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return [len(ids), *(hashlib.sha256(p.encode()).hexdigest() for p in parts)]

    got = queries.document_word_pieces(spark, sf0001).collect()
    assert {r["doc_id"]: list(r)[1:] for r in got} == {i: digests(t) for i, t in texts.items()}
    odd = word_pieces.decode(word_pieces.encode(odd_docs, files["word_bpe_49k"]), files["word_bpe_49k"]).collect()
    assert [r["decoded"] for r in odd if r["doc_id"] in (3, 4, 5, 6)] == ["", "", "", "one</w> two</w>"]
    assert len(odd) == 10 and odd[0]["text_key"] == "x"
    assert word_pieces.encode(no_docs, files["word_bpe_49k"]).count() == 0


def plain_alignment(pair, first, second, text):
    """Groups and linked pairs of one text, from the definition."""
    a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
    whole = (" " + (text or "")).encode()
    if not text or b"".join(pair.a_bytes[i] for i in a) != whole or b"".join(pair.b_bytes[i] for i in b) != whole:
        return 0, 0, 0, "", Counter()
    spans = []
    for ids, raw in ((a, pair.a_bytes), (b, pair.b_bytes)):
        spans.append([(end - len(raw[i]), end, i) for i, end in zip(ids, accumulate(len(raw[i]) for i in ids))])
    cuts = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
    groups = ["|".join(",".join(str(i) for _, e, i in side if start < e <= end) for side in spans) for start, end in zip([0, *cuts], cuts)]
    links = Counter(i << 32 | j for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e)
    return len(a), len(b), len(groups), ";".join(groups), links


@pytest.fixture(scope="module")
def tokenizers(files):
    first, second = Tokenizer.from_file(files["byte_bpe_50k"]), SentencePieceProcessor(model_file=files["piece_bpe_32k"])
    first.encode_special_tokens = True
    with open(files["byte_bpe_50k"], encoding="utf-8") as a, open(files["piece_bpe_32k"], "rb") as b:
        return token_alignment.TokenPair(a.read(), b.read()), first, second


def test_alignment_equals_its_definition(strange_texts, tokenizers):
    pair = tokenizers[0]
    texts = [t for t in strange_texts if not t or len(t) < 1000]
    got = [(*plain, dict(zip(codes.tolist(), times.tolist()))) for *plain, codes, times in pair.align(texts)]
    assert got == [plain_alignment(*tokenizers, t) for t in texts]
    assert sum(n_a > 0 for n_a, *_ in got) > 1000


def test_long_stretches_are_jumped():
    a = [*range(1, 1001), 1003, 1004, *range(1010, 1100)]
    b = [*range(1, 1001), 1002, 1004, *range(1010, 1100)]
    assert list(token_alignment.stretches(a, b)) == [(0, 1000, 0, 1000, True), (1000, 1002, 1000, 1002, False), (1002, 1092, 1002, 1092, True)]
    assert list(token_alignment.stretches([], [])) == []


def test_link_counts_of_documents(spark, sf0001, tokenizers, odd_docs, no_docs, files):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    aligned = {i: plain_alignment(*tokenizers, t) for i, t in texts.items() if len(t or "") < 20_000}
    got = {r["doc_id"]: list(r)[1:] for r in queries.aligned_document_tokens(spark, sf0001).collect()}
    assert got.keys() == texts.keys()
    for i, (n_a, n_b, n_groups, groups, links) in aligned.items():
        assert got[i][:4] == [n_a, n_b, n_groups, links.total()]
        assert got[i][6] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    few = spark.createDataFrame([(i, t) for i, t in texts.items() if i in aligned], "doc_id long, text string")
    held = Counter(p for *_, links in aligned.values() for p in links)
    highest = {}
    for p, n in held.items():
        highest[p >> 32] = max(n, highest.get(p >> 32, 0))
    two = files["byte_bpe_50k"], files["piece_bpe_32k"]
    for r in token_alignment.with_link_counts(token_alignment.align_tokens(few, *two)).collect():
        links = aligned[r["doc_id"]][4]
        assert r["count_sum"] == sum(n * held[p] for p, n in links.items())
        assert r["n_best"] == sum(n for p, n in links.items() if held[p] == highest[p >> 32])
    odd = token_alignment.with_link_counts(token_alignment.align_tokens(odd_docs, *two)).collect()
    assert len(odd) == 10 and [r["n_links"] for r in odd if r["doc_id"] in (3, 4)] == [0, 0]
    assert token_alignment.with_link_counts(token_alignment.align_tokens(no_docs, *two)).collect() == []


def test_texts_are_aligned_a_few_at_a_time(no_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "add_from_text", lambda docs, text_col, added, compute, rows=None: rows)
    (tmp_path / "vocabulary").write_text("{}")
    assert 0 < token_alignment.align_tokens(no_docs, *[f"{tmp_path}/vocabulary"] * 2) <= 1000

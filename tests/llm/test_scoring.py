"""Language, toxicity, importance and log-probability scores on small made-up texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from revlens.llm import context_tree, importance, language_id, toxicity, word_model
from revlens.llm.columns import labelled_texts, likely_among

ENGLISH = "the house and the garden were quiet while they were waiting for the other children to come home"
GERMAN = "das haus und der garten waren ruhig während sie auf die anderen kinder warteten die nach hause kamen"


def test_languages(spark, odd_docs, no_docs):
    rows = [(i, t + " " + t[i:], lang) for i in range(10) for t, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    profiles = language_id.language_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, "they were home with the children"), (2, "die kinder waren nicht zu hause")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify(new, profiles).collect()} == {1: "en", 2: "de"}
    odd = language_id.identify(odd_docs, profiles).collect()
    assert [r["lang_pred"] for r in odd if r["doc_id"] in (3, 4, 5, 7)] == ["und"] * 4
    assert len(odd) == 10 and all(0 <= r["score"] <= 1 for r in odd)
    nothing_learned = language_id.identify(new, language_id.language_profiles(no_docs))
    assert {r["lang_pred"] for r in nothing_learned.collect()} == {"und"}


def test_pieces_of_a_text_count_like_the_whole(monkeypatch):
    whole = language_id.ngram_counts(ENGLISH)
    monkeypatch.setattr(language_id, "PIECE", 7)
    pieces = language_id.ngram_counts(ENGLISH)
    assert all(np.array_equal(a, b) for a, b in zip(whole, pieces))


def test_disguised_words_are_restored():
    words = "idiot stupid moron the thing and letter loose idle lot".split()
    model = toxicity.CharModel(dict(toxicity.char_counts([" ".join(words)] * 50)))
    for shown, meant in [("1d10t", "idiot"), ("$tup1d", "stupid"), ("mooooron", "moron"), ("an i.d.i.o.t", "idiot"), ("i d i o t", "idiot")]:
        assert meant in model.restore(f"such {shown} here"), shown
    assert model.restore("The thing, and 1234.") == {"the", "thing", "and", "1234"}
    assert model.restore("") == set()


def test_spaces_and_signs_around_disguised_words():
    words = "idiot stupid moron the thing and letter loose idle lot you are a as is it".split()
    model = toxicity.CharModel(dict(toxicity.char_counts([" ".join(words)] * 50)))
    for shown, meant in [
        ("a s t u p i d", "stupid"), ("i d ! o t", "idiot"), ("$ t u p i d", "stupid"), ("st up id", "stupid"), ("i d i o t !", "idiot"),
        ("¡idiota!", "idiota"), ("“idiot”", "idiot"), ("idiot—you", "idiot"), ("«1d10t».", "idiot"), ("id\u00adiot", "idiot"),
    ]:
        assert meant in model.restore(f"such {shown} here"), (shown, model.restore(shown))
    assert model.restore("it is as it is") == {"it", "is", "as"}
    assert len(model.restore("a " * 100_000)) < 100


def test_unknown_words_are_read_without_doubled_letters_and_gaps():
    words = "idiot stupid moron the thing and letter loose lose idle lot you are of off such here".split()
    model = toxicity.CharModel(dict(toxicity.char_counts([" ".join(words)] * 50)))
    for shown, meant in [("stuupid", "stupid"), ("idi ot", "idiot"), ("(stu pid)", "stupid"), ("moroon", "moron")]:
        assert meant in model.restore(f"such {shown} here"), (shown, model.restore(shown))
    # Known words stay as they are, next to each other or with double letters.
    assert model.restore("loose letter off the lot") == {"loose", "letter", "off", "the", "lot"}
    assert model.restore("idi, ot") == {"idi", "ot"}


def test_toxicity_is_learned_and_found_in_disguise(spark, odd_docs, no_docs):
    neutral = [f"word{chr(97 + i % 26)} thing{chr(97 + i // 26)} and some more of item{chr(97 + i % 7)}" for i in range(300)]
    rows = [(i, t + (" you idiot" if i % 5 == 0 else ""), int(i % 5 == 0)) for i, t in enumerate(neutral)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model, weights = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    new = spark.createDataFrame([(1, "what an 1d10t"), (2, "what a nice thing"), (3, None)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(new, model, weights).collect()}
    assert scores[1] > 0.8 and scores[2] == scores[3] == 0
    assert toxicity.score_toxicity(odd_docs, model, weights).count() == 10
    assert toxicity.fit(no_docs, labelled)[1] == {}


def test_every_labelled_text_is_learned_from(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "'a text' AS text", "1 AS toxic")
    assert labelled_texts(docs.drop("toxic"), docs.drop("text"), "doc_id", "text", "toxic").count() == 60_000


def test_most_texts_without_a_label_are_left_out_before_the_join(spark):
    docs = spark.range(-50_000, 50_000).selectExpr("id AS doc_id", "'a text' AS text")
    labels = spark.range(-50_000, 50_000, 10).selectExpr("id AS doc_id")
    left = likely_among(docs, labels, "doc_id")
    assert left.join(labels, "doc_id").count() == 10_000 and left.count() < 10_200
    assert likely_among(docs, labels.selectExpr("CAST(doc_id AS INT) AS doc_id"), "doc_id").join(labels, "doc_id").count() == 10_000
    assert likely_among(docs, labels.limit(0), "doc_id").count() == 0


def test_one_of_similar_texts_is_learned_from_and_always_the_same(spark):
    # Made-up texts: each comes with three endings; only the first two have labels, and one row comes twice.
    rows = [(3 * i + k, f"number {i} of {i * 7} quite different texts, {i * 13} words or {i * 29} {'abc'[k]}") for i in range(50) for k in range(3)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    labels = docs.distinct().where("doc_id % 3 < 2").selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic")
    learned = [sorted(toxicity.training_texts(d, labels, "doc_id", "text", "toxic").collect()) for d in (docs, docs.repartition(7), docs.orderBy("text"))]
    assert learned[0] == learned[1] == learned[2]
    labelled = {(t, i % 2) for i, t in rows if i % 3 < 2}
    assert len(learned[0]) == len(set(learned[0])) and {tuple(r) for r in learned[0]} < labelled


def test_toxic_stems_are_told_from_clean_words_with_the_same_start(spark):
    # Made-up words: "bomentec" is toxic with any ending, "bomentar" is clean.
    ends = [chr(97 + i % 26) + chr(97 + i // 26) for i in range(400)]
    rows = [(i, f"text{e} thing{e[::-1]} bomen{'tec' if i % 5 == 0 else 'tar' if i % 5 == 1 else 'ia'}{e}", int(i % 5 == 0)) for i, e in enumerate(ends)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model, weights = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    new = spark.createDataFrame([(1, "such bomentecxyz here"), (2, "such bomentarxyz here")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(new, model, weights).collect()}
    assert scores[1] > 0.8 and scores[2] < 0.2


def test_resampling_prefers_target_like_texts(spark, odd_docs, no_docs):
    good, junk = "plain words in a fair order every time", "buy now $$$ click !!! win"
    docs = spark.createDataFrame([(i, good if i % 2 else junk) for i in range(200)], "doc_id long, text string")
    got = importance.resample(docs, docs.where("doc_id % 2 = 1"), share=0.5).collect()
    assert {r["doc_id"] for r in got if r["kept"]} == set(range(1, 200, 2))
    odd = importance.resample(odd_docs, docs, share=0.5).collect()
    assert len(odd) == 10 and sum(r["kept"] for r in odd) >= 5
    assert importance.resample(no_docs, docs, share=0.5).count() == 0


def test_kth_largest_among_ties(spark):
    values = [1.0, 5.0, 5.0, 5.0, 2.0, -7.5, 1e9, 5.0000001]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in range(1, len(values) + 1):
        assert importance.kth_largest(df, "v", k, bins=3) == sorted(values, reverse=True)[k - 1]


def plain_context_tree(train, text, depth):
    """Context-tree weighting straight from its definition: log10 of the text's probability."""
    count = {}
    end = b"\n" * depth
    for t in train:
        s = end + t
        for i in range(depth, len(s)):
            for b in range(8):
                node = (1 << b) | s[i] >> (8 - b)
                for d in range(depth + 1):
                    count.setdefault((s[i - d : i], node), [0, 0])[s[i] >> (7 - b) & 1] += 1
    children = {}
    for context, node in count:
        if context:
            children.setdefault((context[1:], node), set()).add((context, node))

    def log_kt(a, b):
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    def parts(key):
        own = log_kt(*count.get(key, (0, 0)))
        return own, sum(weighted(c) for c in children.get(key, ()))

    def weighted(key):
        own, below = parts(key)
        return own if len(key[0]) == depth else np.logaddexp(own, below) - math.log(2)

    def one(s, i, node, d):
        key = (s[i - d : i], node)
        a, b = count.get(key, (0, 0))
        if d == depth:
            return (b + 0.5) / (a + b + 1)
        own, below = parts(key)
        share = math.exp(own - np.logaddexp(own, below))
        return share * (b + 0.5) / (a + b + 1) + (1 - share) * one(s, i, node, d + 1)

    s, total = end + text, 0.0
    for i in range(depth, len(s)):
        for b in range(8):
            p = one(s, i, (1 << b) | s[i] >> (8 - b), 0)
            total += math.log10(p if s[i] >> (7 - b) & 1 else 1 - p)
    return total


def test_log_probabilities(spark):
    texts = ["the cat sat", "the  cat ran\tfar", "a dog sat on the cat", "The dog", "unseen words zz", None]
    rows = [(i, t, i < 4) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in word_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    seen = Counter(w for ws in tokens[:4] for w in ws)
    total = sum(seen.values())
    train = [context_tree.canonical(t.encode()) for t in texts[:4]]
    for i, ws in enumerate(tokens):
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in seen for w in ws), total)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws), rel_tol=1e-9)
        expected = plain_context_tree(train, context_tree.canonical((texts[i] or "").encode()), context_tree.DEPTH)
        assert math.isclose(r["score"], expected, rel_tol=1e-6)


def test_log_probabilities_of_odd_rows(odd_docs, no_docs):
    trained = odd_docs.selectExpr("*", "doc_id < 6 AS training")
    got = word_model.score_texts(trained).collect()
    assert len(got) == 9  # the repeated row gives one
    assert all(r["score"] < 0 and r["base_score"] < 0 for r in got)
    assert len(word_model.score_texts(odd_docs.selectExpr("*", "false AS training")).collect()) == 9
    assert word_model.score_texts(no_docs.selectExpr("*", "true AS training")).count() == 0

"""Source mixing, credentials, archive audits and the pipeline on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import queries
from revlens.llm.credentials import described, find_credentials, redact
from revlens.llm.fixity import audit, warc_records
from revlens.llm.source_mixing import mix_copies, source_targets


def test_targets_share_the_excess_of_full_sources(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 90), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # Weights 1, 2, 3, 1; b fills at 30, and a and c share the other 170 as 1 to 3.
    assert {k: round(v, 9) for k, v in got.items()} == {"a": 42.5, "b": 30.0, "c": 127.5, None: 0.0}


def test_mix_takes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 37 + 1), "abc"[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, second = (sorted(map(tuple, mix_copies(d).collect())) for d in (docs, docs.repartition(7)))
    assert first == second
    for target in {r[3] for r in first}:
        taken = sum(r[1] * r[4] for r in first if r[3] == target)
        assert abs(taken - target) <= 37
    assert max(r[4] for r in first) <= 3


def test_a_very_long_document_does_not_miss_the_target(spark):
    rows = [(i, "w " * (5 + i % 40), f"s{i % 3}") for i in range(3000)] + [(9000, "w " * 20_000, "s0"), (9001, "w " * 15_000, "s1")]
    mixed = mix_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).withColumn("source", F.col("target"))
    sums = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(sums) == 3
    assert all(abs(r["taken"] - r["source"]) < 100 and r["most"] <= 3 for r in sums)


def test_nothing_good_means_an_empty_sample(spark, tmp_path):
    spark.createDataFrame([(i, f"text number {i}") for i in range(20)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r["kept"] for r in queries.target_like_documents(spark, str(tmp_path)).collect()} == {False}


def test_mix_of_odd_rows(odd_docs, no_docs):
    got = mix_copies(odd_docs).collect()
    assert len(got) == 10 and all(0 <= r["copies"] <= 3 for r in got)
    assert mix_copies(no_docs).count() == 0


# Made up for this test; none of these was ever valid.
ACCESS = "AKIA" + "A1B2C3D4E5F6G7H8"
KEY = "Ab3/" * 10
FAR = " filler" * 60


def spans(spark, text):
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return [r[0] for r in find_credentials(df).select(described(F.col("spans"))).collect()]


def test_strong_credentials_stand_alone(spark):
    text = f'é🙂 Password = "abcdefghijkl" and {ACCESS}, token=short1'
    assert spans(spark, text) == [f"assign:3:27,access:33:{33 + len(ACCESS)},short:{text.index('token')}:{len(text)}"]
    assert spans(spark, "token=a.secret:abcdefghijklmnop") == []  # the short match takes the second name
    assert spans(spark, "nothing here") == []


def test_weak_parts_need_their_complement(spark):
    assert spans(spark, KEY) == []
    assert spans(spark, f"{ACCESS}{FAR} {KEY}") == [f"access:0:{len(ACCESS)}"]
    near = f"{ACCESS} {KEY} at https://s3.example.com/x"
    at = near.index("https")
    assert spans(spark, near) == [f"access:0:20,key:21:61,endpoint:{at}:{at + 22}"]


def test_parts_of_one_block_are_linked_over_any_distance(spark):
    # Made-up settings.
    comments = "# a comment on the settings\n" * 30
    assert [x.split(":")[0] for x in spans(spark, f"id = {ACCESS}\n{comments}aws_secret_access_key = {KEY}\n")[0].split(",")] == ["access", "key"]
    assert spans(spark, f"id = {ACCESS}\n{comments}\n \nother = {KEY}\n") == [f"access:5:{5 + len(ACCESS)}"]


@pytest.mark.parametrize(
    "text",
    [
        "The secret: nothing beats practice.\nhttps://example.com/practice",
        "token: optional, see https://example.com/docs",
        "token: optional\nhttps://example.com/docs",
        f"See https://example.com for the hash {KEY} of it",
    ],
)
def test_prose_near_an_address_stays(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert redact(docs).first()["text"] == text


def test_settings_link_a_short_value_to_its_address(spark):
    # Made-up settings.
    text = "# service\nexport API_TOKEN=abc123\nurl = 'https://api.example.com:80/v1'\n"
    assert spans(spark, text) == [f"short:{text.index('TOKEN')}:{text.index('123') + 3}"]
    assert spans(spark, text.replace("\nurl", "\n\n" + "# far\n" * 60 + "url")) == []


def test_distance_runs_from_end_to_start(spark):
    # Made-up secret, longer than the distance that links parts.
    found = spans(spark, f"password={'Zz' * 150} https://s3.example.com/x {ACCESS}")[0]
    assert [x.split(":")[0] for x in found.split(",")] == ["assign", "endpoint", "access"]


def test_redaction_keeps_everything_else(spark, odd_docs):
    text = f"a {ACCESS} b 0123456789abcdef0123 c"
    docs = spark.createDataFrame([(1, text, "k"), (1, "clean", "k"), (2, None, "k")], "doc_id long, text string, spans string")
    assert sorted(map(str, redact(docs).collect())) == sorted(
        map(str, spark.createDataFrame([(1, "a [REDACTED] b [REDACTED] c", "k"), (1, "clean", "k"), (2, None, "k")], docs.schema).collect())
    )
    assert sorted(map(str, redact(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))


def test_audit_finds_every_difference_and_no_other(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<p>{i}</p>" * 50) for i in range(300)] + [(None, None, None)], "page_id long, url string, html string")
    records = warc_records(pages, files=3).checkpoint()
    assert audit(records, records, leaf_bytes=2000).count() == 0
    # Damaged on purpose.
    bad = records.where("record_id IS NULL OR record_id != 17").withColumn(
        "record", F.when(F.col("record_id") == 40, F.lit(b"?")).otherwise(F.col("record"))
    )
    extra = records.where("record_id = 5").withColumn("offset", F.lit(10**9).cast("long"))
    got = {(r["record_id"], r["finding"]) for r in audit(records, bad.unionByName(extra), leaf_bytes=2000).collect()}
    assert got == {(17, "missing"), (40, "changed"), (5, "extra")}
    assert audit(records.limit(0), records.limit(0)).count() == 0


def test_pipeline_stages(spark, tmp_path):
    long = lambda word: " ".join(f"{word}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    texts = [long("ab"), long("ab") + " more", "12 34", f"{long('cd')} {long('item')}", f"{long('ef')} {ACCESS}", long("gh"), None]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, long("item"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {0, 4, 5}
    assert got[4]["text"] == f"{long('ef')} [REDACTED]" and got[4]["n_chars"] == len(got[4]["text"])


def test_missing_languages_are_named_and_unwanted_ones_go(spark):
    english, german = "the house and the garden were quiet while they were there", "das haus und der garten waren ruhig als sie dort waren"
    rows = [(i, f"{t} {t[i:]}", lang) for i in range(10) for t, lang in ((english, "en"), (german, "de"))]
    rows += [(20, "they were in the garden", None), (21, "sie waren in der garten", None), (22, "123", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    named = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").where("doc_id >= 20").collect()}
    assert named == {20: "en", 21: "de"}
    assert {r["lang"] for r in corpus_pipeline.keep_known_languages(spark, docs, "", wanted=["de"]).collect()} == {"de"}


def test_documents_without_any_language_label_stay(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert kept.columns == odd_docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 1, 2, 6, 8]


def test_stages_take_missing_and_repeated_ids(spark, odd_docs, tmp_path):
    spark.createDataFrame([(1, "nothing that any document holds")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == odd_docs.columns
    assert sorted((r["doc_id"] or 0) for r in docs.collect()) == [0, 1, 6, 8]


def test_mixing_one_source_takes_every_row_once(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (1, "c d e", "s"), (None, "f", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.mix_to_target_weights(spark, docs, "").drop("copy")
    assert sorted(map(str, got.collect())) == sorted(map(str, docs.collect()))

"""Joins on ids of which one holds most rows must be split by adaptive execution."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.operators import exports, recommendations, text
from revlens.session import dealt

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_hot_business_is_split(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        hot = F.when(F.col("id") % 10 < 8, F.lit("b0")).otherwise(F.concat(F.lit("b"), F.col("id") % 500))
        reviews = spark.range(0, 60_000, 1, 8).select(
            F.col("id").cast("string").alias("review_id"), hot.alias("business_id"), F.col("id").cast("string").alias("user_id"),
            F.lit(4.0).alias("stars"), F.timestamp_micros(F.col("id")).alias("date"),
        )
        businesses = spark.range(500).select(F.concat(F.lit("b"), "id").alias("business_id"), F.lit("n").alias("name"), F.lit("c").alias("city"))
        users = spark.range(100).select(F.col("id").cast("string").alias("user_id"), F.lit("u").alias("name"))
        joined = exports.reviews_enriched(businesses, users, reviews)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_terms_are_found_before_they_are_lowered(spark):
    rows = [("İstanbul Café café",), ("Café 2go 🙂x",), (None,), ("",)]
    got = {tuple(r) for r in text.review_text_terms(spark.createDataFrame(rows, "text string")).collect()}
    assert got == {("i̇stanbul", 1, 1), ("café", 2, 3), ("go", 1, 1), ("x", 1, 1)}


def steps(node) -> list:
    """All steps of an executed plan, without those that made the tables it keeps."""
    kind, children = node.getClass().getSimpleName(), node.children()
    below = [children.apply(i) for i in range(children.size())]
    below += [node.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [node.plan()] if kind.endswith("QueryStageExec") else []
    return [node, *(step for n in below for step in steps(n))]


def most_rows(node) -> int:
    """The most rows that a step of an executed plan gave."""
    rows = [step.metrics().get("numOutputRows") for step in steps(node)]
    return max(r.get().value() for r in rows if r.isDefined())


def test_likes_of_a_star_are_not_listed_for_every_follower(spark):
    users = spark.createDataFrame([(f"u{i}", ["star", "quiet"]) for i in range(100)], "user_id string, friends array<string>")
    likes = [("star", f"b{i}", 5.0) for i in range(200)] + [("other", f"b{i}", 5.0) for i in range(200) if i not in (7, 8)]
    likes += [("quiet", "b7", 4.0), ("quiet", "b8", 4.0), ("u3", "b8", 1.0)]
    current = spark.createDataFrame(likes, "user_id string, business_id string, stars double")
    found = recommendations.recommended_businesses(users, current.select("business_id").distinct(), current)
    # b8 has one review more, that of u3.
    expected = {(f"u{i}", rank, b, 2) for i in range(100) if i != 3 for rank, b in ((1, "b8"), (2, "b7"))} | {("u3", 1, "b7", 2)}
    assert {tuple(r) for r in found.collect()} == expected
    assert most_rows(found._jdf.queryExecution().executedPlan()) < 100 * 200


def test_dealt_tables_stay_in_place_when_joined(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    table = dealt(spark.range(1000).select((F.col("id") % 50).alias("key")), "key")
    try:
        joined = table.join(spark.range(40).select(F.col("id").alias("key"), F.lit(1).alias("one")), "key")
        assert len(joined.collect()) == 800
        kinds = [step.getClass().getSimpleName() for step in steps(joined._jdf.queryExecution().executedPlan())]
        assert kinds.count("ShuffleExchangeExec") == 1
    finally:
        table.unpersist()
        spark.conf.set(name, before)

"""Models: the split rule, held-out accuracy on made-up signal, and the rating model on the tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from revlens.operators import models as M
from revlens.operators.current import current_reviews
from revlens.plans import models as MP


def test_split_is_first_80_percent_by_id(spark):
    rows = spark.createDataFrame([(f"id{i:03d}",) for i in random.Random(3).sample(range(200), 37)], "review_id string")
    got = sorted((r.review_id, r.split) for r in M.split_by_id(rows).collect())
    cut = int(0.8 * 37)
    assert [s for _, s in got] == ["train"] * cut + ["test"] * (37 - cut)


def test_text_model_learns_made_up_signal(spark):
    # Made-up reviews whose wording follows their stars, plus filler words.
    rng = random.Random(5)
    cue = {1: "awful", 2: "poor", 3: "fine", 4: "good", 5: "superb"}
    filler = ["soup", "table", "night", "menu", "street", "coffee", "parking", "music"]
    rows = []
    for i in range(1500):
        stars = rng.randint(1, 5)
        words = rng.sample(filler, 5) + [cue[stars]] * 2
        rng.shuffle(words)
        rows.append((f"r{i:05d}", " ".join(words), float(stars) if i % 50 else None))
    current = spark.createDataFrame(rows, "review_id string, text string, stars double")
    scored = M.stars_from_text(current, num_features=1 << 12).join(current, "review_id")
    assert scored.count() == 1500
    assert scored.where((F.col("predicted") < 1) | (F.col("predicted") > 5)).count() == 0
    test = scored.where((F.col("split") == "test") & F.col("stars").isNotNull())
    mean = scored.where((F.col("split") == "train") & F.col("stars").isNotNull()).agg(F.avg("stars")).first()[0]
    mae = test.agg(F.avg(F.abs(F.col("predicted") - F.col("stars")))).first()[0]
    base = test.agg(F.avg(F.abs(F.lit(mean) - F.col("stars")))).first()[0]
    assert mae <= 0.5 * base


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_rating_model_beats_business_offset_baseline(spark, data_root, folder):
    current = current_reviews(spark.read.parquet(f"{data_root}/{folder}/reviews.parquet"))
    scored = M.rating_matrix(current).join(current.select("review_id", "stars"), "review_id").cache()
    train = scored.where(F.col("split") == "train")
    mu = train.agg(F.avg("stars")).first()[0]
    offsets = train.groupBy("business_id").agg(F.avg(F.col("stars") - F.lit(mu)).alias("off"))
    test = (
        scored.where(F.col("split") == "test")
        .join(train.select("user_id").distinct(), "user_id", "left_semi")
        .join(offsets, "business_id")
    )
    model_rmse, base_rmse = test.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("stars")) ** 2)),
        F.sqrt(F.avg((F.lit(mu) + F.col("off") - F.col("stars")) ** 2)),
    ).first()
    assert model_rmse <= 0.95 * base_rmse
    assert scored.where((F.col("predicted") < 1) | (F.col("predicted") > 5)).count() == 0


def test_text_model_meets_its_error_limit_on_partner_reviews(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = MP.stars_from_text_model(spark, folder)
    counts = {(r["source"], r["split"]): r["count"] for r in scored.groupBy("source", "split").count().collect()}
    partner, own = (current_reviews(spark.read.parquet(f"{folder}/{t}.parquet")).where("text IS NOT NULL") for t in ("partner_reviews", "reviews"))
    n = partner.count()
    assert counts == {("partner_reviews", "train"): n * 4 // 5, ("partner_reviews", "test"): n - n * 4 // 5, ("reviews", "new"): own.count()}
    rated = scored.join(partner.select("review_id", "stars"), "review_id").where("stars IS NOT NULL")
    mean = rated.where("split = 'train'").agg(F.avg("stars")).first()[0]
    error, plain = rated.where("split = 'test'").agg(F.avg(F.abs(F.col("predicted") - F.col("stars"))), F.avg(F.abs(mean - F.col("stars")))).first()
    assert error <= 0.9 * plain

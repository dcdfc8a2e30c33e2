"""Learned models over reviews, trained and applied with Spark ML.

Both models split reviews the same way: ordered by review_id, the first
``floor(0.8 n)`` are training rows and the rest test rows.  Positions come
from a range-partitioned numbering, so no task sorts the whole table.

``stars_from_text`` hashes each text's terms into a fixed-width vector
(no vocabulary on the driver), weighs them by inverse document frequency
and fits a regularised linear regression with a near-absolute (Huber)
loss, since predictions are judged by absolute error; predictions are
clipped to the star range.

``rating_matrix`` predicts a reviewer's stars for a business as the
training mean plus a business offset and a reviewer offset (both shrunk
toward zero), plus an ALS factor model fitted to what those offsets leave
unexplained.  Ids are numbered densely with the same distributed
numbering, so ALS gets exact integer ids without a driver-side index.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.ranking import with_positions
from revlens.session import stored

MIN_STARS, MAX_STARS = 1.0, 5.0


def _clip(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(MIN_STARS)), F.lit(MAX_STARS))


def split_by_id(rows: DataFrame, train_share: float = 0.8, key: str = "review_id") -> DataFrame:
    """Add ``split``: 'train' for the first ``floor(train_share * n)`` rows by ``key``, else 'test'.

    Only the keys are sorted, to find the last one of the training rows.
    """
    keys = with_positions(rows.select(key), key, "__pos")
    last = keys.where(F.col("__pos") == int(train_share * keys.count())).first()
    trained = F.lit(False) if last is None else F.col(key) <= last[key]
    return rows.withColumn("split", F.when(trained, "train").otherwise("test"))


def stars_from_text(
    rated: DataFrame, new: DataFrame | None = None, num_features: int = 1 << 16, reg: float = 0.1
) -> DataFrame:
    """``(review_id, predicted, split)`` for every current review with text.

    The reviews in ``rated`` are split and learned from; those in ``new`` are
    only scored, with the split 'new'.  ``num_features`` hash buckets keep every task's gradient and document
    frequency arrays small (64k doubles); IDF weights already put the
    features on a common scale, so no per-feature standardisation pass runs.
    """
    rows = split_by_id(rated.where(F.col("text").isNotNull()).select("review_id", "text", "stars"))
    if new is not None:
        rows = rows.unionByName(new.where(F.col("text").isNotNull()).select("review_id", "text", "stars", F.lit("new").alias("split")))
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="terms", pattern=r"\p{L}+", gaps=False, toLowercase=True),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            # Scored by absolute error, so fit a Huber loss at its smallest
            # threshold: nearly absolute loss, still smooth for L-BFGS.
            LinearRegression(featuresCol="features", labelCol="stars", regParam=reg, elasticNetParam=0.0,
                             loss="huber", epsilon=1.01, maxIter=50, standardization=False),
        ]
    )
    train = rows.where((F.col("split") == "train") & F.col("stars").isNotNull())
    model = pipeline.fit(train)
    return model.transform(rows).select(
        "review_id", _clip(F.col("prediction")).alias("predicted"), "split"
    )


def _dense_ids(rows: DataFrame, column: str, out: str) -> DataFrame:
    distinct = rows.select(column).distinct()
    return with_positions(distinct, column, out).withColumn(out, F.col(out).cast("int"))


def rating_matrix(
    current: DataFrame, rank: int = 8, reg: float = 1.0, shrink: float = 2.0, max_iter: int = 10
) -> DataFrame:
    """``(review_id, user_id, business_id, predicted, split)`` per rated review with a reviewer."""
    rows = split_by_id(
        current.where(F.col("user_id").isNotNull() & F.col("stars").isNotNull()).select(
            "review_id", "user_id", "business_id", "stars"
        )
    )
    train = rows.where(F.col("split") == "train")
    mu = train.agg(F.avg("stars")).first()[0]
    b_item = train.groupBy("business_id").agg(
        (F.sum(F.col("stars") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(shrink))).alias("bi")
    )
    # Stored, so that joins on a hot business or reviewer can be split.
    b_item = stored(b_item)
    with_bi = train.join(b_item, "business_id")
    b_user = with_bi.groupBy("user_id").agg(
        (F.sum(F.col("stars") - F.lit(mu) - F.col("bi")) / (F.count(F.lit(1)) + F.lit(shrink))).alias("bu")
    )
    b_user = stored(b_user)
    users = _dense_ids(rows, "user_id", "uid")
    items = _dense_ids(rows, "business_id", "iid")
    residuals = (
        with_bi.join(b_user, "user_id")
        .join(users, "user_id")
        .join(items, "business_id")
        .select("uid", "iid", (F.col("stars") - F.lit(mu) - F.col("bi") - F.col("bu")).alias("r"))
    )
    blocks = current.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        numUserBlocks=blocks, numItemBlocks=blocks,
        rank=rank, regParam=reg, maxIter=max_iter, userCol="uid", itemCol="iid", ratingCol="r",
        coldStartStrategy="nan", seed=11, nonnegative=False,
    )
    model = als.fit(residuals)
    scored = model.transform(
        rows.join(users, "user_id").join(items, "business_id")
    ).withColumnRenamed("prediction", "factor")
    base = (
        F.lit(mu)
        + F.coalesce(F.col("bi"), F.lit(0.0))
        + F.coalesce(F.col("bu"), F.lit(0.0))
        + F.when(F.isnan("factor"), F.lit(0.0)).otherwise(F.col("factor"))
    )
    return (
        scored.join(b_item, "business_id", "left")
        .join(b_user, "user_id", "left")
        .select("review_id", "user_id", "business_id", _clip(base).alias("predicted"), "split")
    )

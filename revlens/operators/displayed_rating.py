"""The rating a business displayed at the moment each of its reviews was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.time import utc_day
from revlens.operators.current import version_periods


def rating_when_written(reviews: DataFrame) -> DataFrame:
    """``(review_id, business_id, stars, date, reviews_shown, mean_shown)`` for every current review.

    A version of a review is shown from its arrival until that of the next one;
    the review itself never counts.

    Arrivals and departures of versions are changes to a business's running
    count and sum of stars.  Each day of a business starts from its balance of
    the days before, so that no task handles more than a day of one business.
    """
    versions = version_periods(reviews.select("review_id", "business_id", "stars", "date", "ingested_at"))
    latest = F.max_by(F.struct("business_id", "stars", "date"), "version").alias("written")
    by_review = versions.groupBy("review_id").agg(latest, F.collect_list(F.struct("business_id", "stars", "valid_from", "valid_to")).alias("versions"))
    star = "coalesce(v.stars, 0D)"
    shown_then = "v.valid_from <= written.date AND (v.valid_to IS NULL OR v.valid_to > written.date) AND v.business_id = written.business_id"
    own = F.expr(f"filter(versions, v -> {shown_then})")
    change = "named_struct('business_id', v.business_id, 'at', {at}, 'n', {sign}1L, 'rated', {sign}CAST(v.stars IS NOT NULL AS LONG), 'stars', {sign}" + star + ")"
    changes = F.expr(
        "concat(transform(versions, v -> " + change.format(at="v.valid_from", sign="") + "),"
        " transform(filter(versions, v -> v.valid_to IS NOT NULL), v -> " + change.format(at="v.valid_to", sign="-") + "))"
    )
    questions = by_review.select(
        "written.business_id",
        F.col("written.date").alias("at"),
        F.lit(2).alias("step"),
        *[F.lit(0).cast(t).alias(c) for c, t in (("n", "long"), ("rated", "long"), ("stars", "double"))],
        F.struct("review_id", F.col("written.stars").alias("stars"), own.alias("own")).alias("asked"),
    )
    asked_type = questions.schema["asked"].dataType
    moved = by_review.select(F.inline(changes)).withColumn("step", F.lit(1)).withColumn("asked", F.lit(None).cast(asked_type))
    events = moved.unionByName(questions).withColumn("day", utc_day(F.col("at")))

    sums = ["n", "rated", "stars"]
    before = Window.partitionBy("business_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = events.groupBy("business_id", "day").agg(*[F.sum(c).alias(c) for c in sums])
    balances = daily.select("business_id", "day", F.lit(0).alias("step"), *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast(daily.schema[c].dataType).alias(c) for c in sums])
    within = Window.partitionBy("business_id", "day").orderBy("opening", "at", "step").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        events.unionByName(balances, allowMissingColumns=True)
        .withColumn("opening", F.col("step") != 0)
        .select("business_id", "at", "asked", *[F.sum(c).over(within).alias(c) for c in sums])
        .where(F.col("asked").isNotNull())
    )
    own_rated = F.filter("asked.own", lambda v: v["stars"].isNotNull())
    own_stars = F.aggregate(own_rated, F.lit(0.0), lambda total, v: total + v["stars"])
    rated = F.col("rated") - F.size(own_rated)
    return running.select(
        "asked.review_id",
        "business_id",
        "asked.stars",
        F.col("at").alias("date"),
        (F.col("n") - F.size("asked.own")).cast("long").alias("reviews_shown"),
        F.when(rated > 0, (F.col("stars") - own_stars) / rated).alias("mean_shown"),
    )

"""Stretches of days in which a business got unusually many reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.time import utc_day


def review_bursts(current: DataFrame, factor: int = 2) -> DataFrame:
    """``(business_id, first_day, last_day, reviews, score, mean_stars, usual_stars)`` of businesses with a burst.

    A stretch with r reviews in d days scores r less ``factor`` times the
    reviews that the business usually gets in d days.  The highest score above 0
    is the burst; of equal ones the earliest, then the shortest.

    Reviews are counted by day first, so a business has at most as many rows as
    the calendar has days.  Scores are compared as whole numbers: for the best
    stretch that ends on a day, the running minimum of what precedes its start
    is enough.
    """
    day = F.datediff(utc_day(F.col("date")), F.lit("1970-01-01")).cast("long")
    daily = current.groupBy("business_id", day.alias("day")).agg(
        F.count("*").alias("n"), F.count("stars").alias("rated"), F.coalesce(F.sum("stars"), F.lit(0.0)).alias("stars")
    )
    whole = Window.partitionBy("business_id")
    until = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = ["n", "rated", "stars"]
    days = daily.select(
        "business_id",
        "day",
        (F.max("day").over(whole) - F.min("day").over(whole) + 1).alias("span"),
        *[F.sum(c).over(whole).alias(f"all_{c}") for c in sums],
        *[F.sum(c).over(until).alias(f"sum_{c}") for c in sums],
        *[(F.sum(c).over(until) - F.col(c)).alias(f"before_{c}") for c in sums],
    )
    expected = factor * F.col("all_n")
    start = F.struct((F.col("before_n") * F.col("span") - expected * F.col("day")).alias("level"), "day", *[f"before_{c}" for c in sums])
    ending = days.withColumn("start", F.min(start).over(until))
    level = F.col("sum_n") * F.col("span") - expected * (F.col("day") + 1) - F.col("start.level")
    best = ending.groupBy("business_id").agg(
        F.max(
            F.struct(
                level.alias("level"), (-F.col("start.day")).alias("first"), (-F.col("day")).alias("last"), "span",
                *[(F.col(f"sum_{c}") - F.col(f"start.before_{c}")).alias(c) for c in sums], *[f"all_{c}" for c in sums],
            )
        ).alias("b")
    )
    usual = F.col("all_rated") - F.col("rated")
    return best.select("business_id", "b.*").where(F.col("level") > 0).select(
        "business_id",
        F.date_from_unix_date((-F.col("first")).cast("int")).alias("first_day"),
        F.date_from_unix_date((-F.col("last")).cast("int")).alias("last_day"),
        F.col("n").alias("reviews"),
        (F.col("level") / F.col("span")).alias("score"),
        F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("mean_stars"),
        F.when(usual > 0, (F.col("all_stars") - F.col("stars")) / usual).alias("usual_stars"),
    )

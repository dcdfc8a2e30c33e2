"""Per-reviewer analytics recomputed from current reviews.

One reviewer may write a large share of all reviews, so per-user results
are keyed aggregations, and the session split works on per-(user, day)
aggregates: a gap longer than a day can only fall between two UTC days,
never inside one, so sessions are built from at most one row per user and
calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.time import utc_day, utc_month, utc_year
from revlens.session import stored


def reviewer_activity_span(current: DataFrame) -> DataFrame:
    """``(user_id, reviews, businesses, first_date, last_date, active_days)`` per reviewer."""
    return (
        current.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("business_id").alias("businesses"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct(utc_day(F.col("date"))).alias("active_days"),
        )
    )


def reviewer_count_reconcile(users: DataFrame, current: DataFrame) -> DataFrame:
    """Stored versus actual review count and mean stars for every distinct user_id."""
    stored = users.groupBy("user_id").agg(
        F.max("review_count").alias("stored_count"),
        F.max("average_stars").alias("stored_average"),
    )
    actual = current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actual_count"), F.avg("stars").alias("actual_average")
    )
    return stored.join(actual, "user_id", "left").select(
        "user_id",
        "stored_count",
        F.coalesce(F.col("actual_count"), F.lit(0)).cast("bigint").alias("actual_count"),
        "stored_average",
        "actual_average",
    )


def reviewer_rating_bias(current: DataFrame) -> DataFrame:
    """``(user_id, rated, mean_deviation)``: stars minus the business mean, averaged per reviewer."""
    rated = current.where(F.col("stars").isNotNull())
    business_mean = rated.groupBy("business_id").agg(F.avg("stars").alias("__bmean"))
    return (
        rated.where(F.col("user_id").isNotNull())
        .join(stored(business_mean), "business_id")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("rated"),
            F.avg(F.col("stars") - F.col("__bmean")).alias("mean_deviation"),
        )
    )


def elite_year_stats(users: DataFrame, current: DataFrame) -> DataFrame:
    """``(year, elite_users, reviews, mean_stars)`` per elite year.

    Reviews count when written in that UTC year by a user elite that year.
    Reviews are first reduced per (user, year), then joined to the distinct
    (user, elite year) pairs.
    """
    elite = users.select("user_id", F.explode("elite").alias("year")).distinct()
    per_user_year = (
        current.where(F.col("user_id").isNotNull())
        .groupBy("user_id", utc_year(F.col("date")).alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("rated"))
    )
    joined = elite.join(per_user_year, ["user_id", "year"], "left")
    rated = F.sum("rated")
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("elite_users"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
        F.when(rated > 0, F.sum("s") / rated).alias("mean_stars"),
    ).select(F.col("year").cast("int"), "elite_users", "reviews", "mean_stars")


def yearly_review_trend(current: DataFrame) -> DataFrame:
    """``(year, reviews, reviewers, mean_stars, growth)`` per UTC year of writing.

    ``growth`` compares with the previous calendar year (null when that
    year has no reviews); the per-year table is tiny, so it is joined to
    itself shifted by one year.
    """
    per_year = current.groupBy(utc_year(F.col("date")).alias("year")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"),
        F.avg("stars").alias("mean_stars"),
    )
    prev = per_year.select((F.col("year") + 1).alias("year"), F.col("reviews").alias("__prev"))
    return per_year.join(prev, "year", "left").select(
        F.col("year").cast("int"),
        "reviews",
        "reviewers",
        "mean_stars",
        (F.col("reviews") / F.col("__prev") - 1).alias("growth"),
    )


def review_sessions(current: DataFrame, gap_hours: float = 24.0) -> DataFrame:
    """Each reviewer's reviews split into sessions at gaps longer than ``gap_hours``.

    ``(user_id, session, session_start, session_end, reviews, businesses)``,
    sessions numbered from 1 in time order.  ``gap_hours`` must be at least
    24 so that no gap fits inside one UTC day.
    """
    if gap_hours < 24:
        raise ValueError("gap_hours must be at least 24")
    gap_micros = int(gap_hours * 3_600_000_000)
    rows = current.where(F.col("user_id").isNotNull()).withColumn("__day", utc_day(F.col("date")))
    days = rows.groupBy("user_id", "__day").agg(
        F.min("date").alias("__first"), F.max("date").alias("__last")
    )
    w = Window.partitionBy("user_id").orderBy("__day")
    prev_last = F.lag("__last").over(w)
    starts = days.withColumn(
        "__start",
        F.when(
            prev_last.isNull()
            | ((F.unix_micros("__first") - F.unix_micros(prev_last)) > gap_micros),
            1,
        ).otherwise(0),
    )
    numbered = starts.withColumn(
        "session", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    day_to_session = numbered.select("user_id", "__day", "session")
    return (
        rows.select("user_id", "__day", "date", "business_id")
        .join(day_to_session, ["user_id", "__day"])
        .groupBy("user_id", "session")
        .agg(
            F.min("date").alias("session_start"),
            F.max("date").alias("session_end"),
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("business_id").alias("businesses"),
        )
    )


def cohort_retention(current: DataFrame) -> DataFrame:
    """``(cohort, months_since, active, cohort_size, retention)``: who still writes, by month of the first review.

    A reviewer has at most one entry per month, so the set of months gathered
    for each stays small, however much it writes.
    """
    months = current.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(utc_month(F.col("date"))).alias("months"))
    active = (
        months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # Everyone is active in the first month, which is therefore the cohort's size.
    size = F.first("active").over(Window.partitionBy("cohort").orderBy("month"))
    since = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    return active.select(
        "cohort", since.cast("int").alias("months_since"), "active", size.alias("cohort_size"), (F.col("active") / size).alias("retention")
    )

"""Streaming jobs over the review feed.

The live tables per business and per reviewer compare each micro-batch with
what earlier ones brought.  A batch is first reduced to one row per review (its
newest version, say) and stored; joined with the rows stored before, it gives
the changes: a new review, a later version that replaces an earlier one, or
nothing for an exact repeat.  These rows are a few numbers per review and never
expire: an edit may come years after the review, and a delivery may come in any
file.  The changes are folded into per-key partial sums.

Both are written under the batch id, so a replayed batch overwrites its own
parts.  Every ``MERGED_PARTS`` parts are merged into
one larger part, as many of those into a larger one still, and so on.  The live
per-business, per-reviewer or per-day table is the sum of a few parts,
however many batches there were.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from revlens.functions.time import utc_day
from revlens.operators.current import latest_per_key
from revlens.streaming.feed import compact_state, run_available

_DAY_US = 86_400_000_000

#: So many parts of one size are merged into one of the next size.
MERGED_PARTS = 16


def _run_to_files(stream: DataFrame, out_dir: str) -> DataFrame:
    writer = stream.writeStream.format("parquet").outputMode("append")
    run_available(writer, f"{out_dir}/_checkpoint", f"{out_dir}/log")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{out_dir}/log")


def ingest_reviews(feed: DataFrame, out_dir: str) -> DataFrame:
    """Append every distinct (review_id, ingested_at) delivery exactly once; later versions stay."""
    deduped = feed.dropDuplicates(["review_id", "ingested_at"])
    with compact_state(feed.sparkSession):
        return _run_to_files(deduped, out_dir)


def _part(table: str, level: int, last_batch: int) -> str:
    """Folder of the rows of the ``MERGED_PARTS ** level`` batches that end with ``last_batch``."""
    return f"{table}/level={level}/batch={last_batch}"


def _parts_of(table: str, batches: int) -> list[str]:
    """The fewest parts that together hold the first ``batches`` batches."""
    level = 0
    while MERGED_PARTS ** (level + 1) <= batches:
        level += 1
    parts, held = [], 0
    for level in range(level, -1, -1):
        while held + MERGED_PARTS**level <= batches:
            held += MERGED_PARTS**level
            parts.append(_part(table, level, held - 1))
    return parts


def _read_first(spark: SparkSession, table: str, batches: int, schema: str) -> DataFrame:
    """The rows of the first ``batches`` batches."""
    parts = _parts_of(table, batches)
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def _add_part(rows: DataFrame, table: str, batch_id: int, merge: Callable[[DataFrame], DataFrame], schema: str) -> None:
    """Store the rows of a batch, and merge parts where enough of one size are there."""
    rows.write.mode("overwrite").parquet(_part(table, 0, batch_id))
    level, width = 0, 1
    while (batch_id + 1) % (width * MERGED_PARTS) == 0:
        parts = [_part(table, level, batch_id - n * width) for n in range(MERGED_PARTS)]
        level, width = level + 1, width * MERGED_PARTS
        merge(rows.sparkSession.read.schema(schema).parquet(*parts)).write.mode("overwrite").parquet(_part(table, level, batch_id))


class _Memory(NamedTuple):
    """What is kept of each batch, and how the next ones are compared with it."""

    schema: str
    #: Reduces the rows of one or more batches to those that are kept.
    reduce: Callable[[DataFrame], DataFrame]
    #: Earlier rows matter to a batch that has the same value here.
    key: str
    #: Turns the kept rows of a batch and the earlier ones that matter into changes.
    changes: Callable[[DataFrame, DataFrame], DataFrame]

    def compare(self, batch: DataFrame, table: str, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        _add_part(self.reduce(batch), table, batch_id, self.reduce, self.schema)
        now = spark.read.schema(self.schema).parquet(_part(table, 0, batch_id))
        before = _read_first(spark, table, batch_id, self.schema)
        return self.changes(now, self.reduce(before.join(now.select(self.key), self.key, "left_semi")))


def _run_to_partials(stream: DataFrame, out_dir: str, partial, merge, schema: str, memory: _Memory | None = None) -> DataFrame:
    """Run ``stream`` and return the partial sums of all its batches so far.

    Each micro-batch's rows, or the changes that ``memory`` finds in them, are
    folded by ``partial`` into per-key sums, and
    ``merge`` folds the sums of several batches into one row per key.  A
    replayed batch overwrites what it wrote, merged parts included, so the sums
    stay exact after a restart.
    """
    spark = stream.sparkSession
    sums = f"{out_dir}/sums"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = memory.compare(batch, f"{out_dir}/known", batch_id) if memory else batch
        _add_part(partial(rows), sums, batch_id, merge, schema)

    run_available(stream.writeStream.outputMode("append").foreachBatch(write_batch), f"{out_dir}/_checkpoint")
    last = None
    with suppress(AnalysisException):  # before the first batch
        last = spark.read.schema(schema + ", batch long").parquet(f"{sums}/level=0").agg(F.max("batch")).first()[0]
    return _read_first(spark, sums, 0 if last is None else last + 1, schema)


def _totals(parts: DataFrame, *keys: str) -> DataFrame:
    """One row per key: the latest of every time, the sum of every other column."""
    kinds = dict(parts.dtypes)
    values = [(F.max(c) if kinds[c] == "timestamp" else F.sum(c)).alias(c) for c in parts.columns if c not in keys]
    return parts.groupBy(*keys).agg(*values)


_BUSINESS_PARTIAL = "business_id string, reviews bigint, sum_stars double, rated bigint"


def newest_versions(deliveries: DataFrame) -> DataFrame:
    """The newest version of every review, as far as a rating needs it."""
    return latest_per_key(deliveries.select("review_id", "business_id", "stars", "ingested_at"))


def version_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """What newer versions add to their business, and what those they replace take from theirs."""
    old = before.select("review_id", *[F.col(c).alias(f"old_{c}") for c in ("business_id", "stars", "ingested_at")])
    newer = now.join(old, "review_id", "left").where(F.col("old_ingested_at").isNull() | (F.col("old_ingested_at") < F.col("ingested_at")))

    def change(prefix: str, sign: int) -> Column:
        stars = F.col(f"{prefix}stars")
        rated = stars.isNotNull() & ~F.isnan(stars)
        return F.struct(
            F.col(f"{prefix}business_id").alias("business_id"),
            F.lit(sign).alias("new_review"),
            F.when(rated, sign * stars).otherwise(0.0).alias("d_stars"),
            F.when(rated, sign).otherwise(0).alias("d_rated"),
        )

    both = F.when(F.col("old_ingested_at").isNull(), F.array(change("", 1))).otherwise(F.array(change("", 1), change("old_", -1)))
    return newer.select(F.inline(both))


def business_rating_partial(changes: DataFrame) -> DataFrame:
    """Per-business sums of changes: reviews, stars, rated reviews."""
    return changes.groupBy("business_id").agg(
        F.sum("new_review").cast("bigint").alias("reviews"),
        F.sum("d_stars").alias("sum_stars"),
        F.sum("d_rated").cast("bigint").alias("rated"),
    )


def business_rating_totals(parts: DataFrame) -> DataFrame:
    return _totals(parts, "business_id")


def _mean_stars() -> Column:
    return F.when(F.col("rated") > 0, F.col("sum_stars") / F.col("rated")).alias("mean_stars")


def business_rating(feed: DataFrame, out_dir: str) -> DataFrame:
    """Live review count and mean stars per business, later versions replacing earlier ones.

    Each micro-batch adds one partial row per business it touched.
    """
    memory = _Memory("review_id string, business_id string, stars double, ingested_at timestamp", newest_versions, "review_id", version_changes)
    deliveries = feed.select("review_id", "business_id", "stars", "ingested_at")
    parts = _run_to_partials(deliveries, out_dir, business_rating_partial, business_rating_totals, _BUSINESS_PARTIAL, memory)
    return business_rating_totals(parts).where(F.col("reviews") > 0).select("business_id", "reviews", _mean_stars())


_REVIEWER_PARTIAL = "user_id string, reviews bigint, last_review timestamp, last_seen timestamp"


def reviews_by_user(deliveries: DataFrame) -> DataFrame:
    """Every reviewer's reviews, each with its latest date and delivery."""
    return _totals(deliveries.select("user_id", "review_id", "date", "ingested_at"), "user_id", "review_id")


def activity_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """The reviews of a batch, and whether each is new for its reviewer."""
    known = before.select("user_id", "review_id", F.lit(0).alias("new_review"))
    joined = now.join(known, ["user_id", "review_id"], "left")
    return joined.withColumn("new_review", F.coalesce("new_review", F.lit(1)))


def reviewer_activity_partial(changes: DataFrame) -> DataFrame:
    """Per-reviewer partials: new reviews, latest review date, latest delivery."""
    return changes.groupBy("user_id").agg(
        F.sum("new_review").cast("bigint").alias("reviews"),
        F.max("date").alias("last_review"),
        F.max("ingested_at").alias("last_seen"),
    )


def reviewer_activity_totals(parts: DataFrame) -> DataFrame:
    return _totals(parts, "user_id")


def reviewer_activity(feed: DataFrame, out_dir: str) -> DataFrame:
    """Each reviewer's running review count, last review and last delivery time."""
    users = feed.where(F.col("user_id").isNotNull()).select("user_id", "review_id", "date", "ingested_at")
    memory = _Memory("user_id string, review_id string, date timestamp, ingested_at timestamp", reviews_by_user, "review_id", activity_changes)
    return reviewer_activity_totals(
        _run_to_partials(users, out_dir, reviewer_activity_partial, reviewer_activity_totals, _REVIEWER_PARTIAL, memory)
    )


def on_time(feed: DataFrame, late_days: int = 7) -> DataFrame:
    """Rows arriving at most ``late_days`` after the end of the UTC day they were written."""
    day_end_us = (F.floor(F.unix_micros("date") / _DAY_US) + 1) * _DAY_US
    return feed.where(F.unix_micros("ingested_at") <= day_end_us + late_days * _DAY_US)


_DAILY_PARTIAL = "business_id string, day date, review_id string, deliveries bigint, sum_stars double, rated bigint"


def daily_reviews_partial(deliveries: DataFrame) -> DataFrame:
    """Per review, with its business and UTC day of writing, the sums of its counted deliveries."""
    return deliveries.groupBy("business_id", utc_day(F.col("date")).alias("day"), "review_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("stars").alias("sum_stars"),
        F.count("stars").alias("rated"),
    )


def daily_reviews_totals(parts: DataFrame) -> DataFrame:
    return _totals(parts, "business_id", "day", "review_id")


def daily_reviews(feed: DataFrame, out_dir: str, late_days: int = 7) -> DataFrame:
    """Reviews per business and day as they arrive, ignoring rows over ``late_days`` late.

    Lateness is judged row by row; deliveries of a review may come in any order.
    A delivery is remembered, to tell its repeats, for ``late_days`` and a day:
    so far files may lag behind the newest delivery; rows from farther back are
    ignored.
    """
    counted = (
        on_time(feed, late_days)
        .withWatermark("ingested_at", f"{late_days + 1} days")
        .select("review_id", "business_id", "date", F.when(~F.isnan("stars"), F.col("stars")).alias("stars"), "ingested_at")
        .dropDuplicates(["review_id", "ingested_at"])
    )
    with compact_state(feed.sparkSession):
        parts = _run_to_partials(counted, out_dir, daily_reviews_partial, daily_reviews_totals, _DAILY_PARTIAL)
    reviews = daily_reviews_totals(parts)
    daily = _totals(reviews.withColumn("reviews", F.lit(1)).drop("review_id"), "business_id", "day")
    return daily.select("business_id", "day", "deliveries", "reviews", _mean_stars())


def influencer_alerts(
    feed: DataFrame, influencer_ids: DataFrame, out_dir: str, threshold: int = 6
) -> DataFrame:
    """One alert per business when its ``threshold``-th distinct influencer review arrives.

    Of each business, at most ``threshold`` reviews are kept from a batch: where
    there are more, its alert has been raised.
    """
    arrival = Window.partitionBy("business_id").orderBy("ingested_at", "review_id")

    def first_reviews(deliveries: DataFrame) -> DataFrame:
        firsts = deliveries.groupBy("business_id", "review_id").agg(F.min("ingested_at").alias("ingested_at"))
        return firsts.withColumn("nth", F.row_number().over(arrival)).where(F.col("nth") <= threshold).drop("nth")

    def alerts(now: DataFrame, before: DataFrame) -> DataFrame:
        held = before.groupBy("business_id").agg(F.count(F.lit(1)).alias("held"))
        new = now.join(before.select("business_id", "review_id"), ["business_id", "review_id"], "left_anti")
        nth = F.row_number().over(arrival) + F.coalesce("held", F.lit(0))
        reached = new.join(held, "business_id", "left").withColumn("nth", nth).where(F.col("nth") == threshold)
        return reached.select("business_id", F.col("ingested_at").alias("alert_at"))

    def unchanged(alerts: DataFrame) -> DataFrame:
        return alerts

    memory = _Memory("business_id string, review_id string, ingested_at timestamp", first_reviews, "business_id", alerts)
    chosen = feed.join(influencer_ids.select("user_id").distinct(), "user_id").select("business_id", "review_id", "ingested_at")
    return _run_to_partials(chosen, out_dir, unchanged, unchanged, "business_id string, alert_at timestamp", memory)


_ARRIVALS = "window_start timestamp, business_id string, review_id string"


def trending_businesses(feed: DataFrame, out_dir: str, k: int = 3, ended: bool = False) -> DataFrame:
    """Per UTC day of arrival, the ``k`` businesses with most distinct reviews.

    A day is ranked once a delivery of a later day has come; ``ended`` says
    that no more will come, which closes the last day too.  Each day is ranked and
    stored once; a delivery in a later file counts if its day is still open.
    """
    day_start = F.timestamp_micros(F.floor(F.unix_micros("ingested_at") / _DAY_US) * _DAY_US)
    arrivals = feed.select(day_start.alias("window_start"), "business_id", "review_id")
    seen = _run_to_partials(arrivals, out_dir, DataFrame.distinct, DataFrame.distinct, _ARRIVALS)
    newest, ranked_to = seen.agg(F.unix_micros(F.max("window_start"))).first()[0], None
    rankings = f"{out_dir}/rankings"
    schema = "window_start timestamp, rank int, business_id string, reviews bigint"
    with suppress(AnalysisException):  # before the first day is closed
        ranked_to = seen.sparkSession.read.schema(schema).parquet(rankings).agg(F.unix_micros(F.max("window_start"))).first()[0]
    start = F.unix_micros("window_start")
    closed = seen.where((start <= F.lit(newest)) if ended else (start < F.lit(newest)))
    if ranked_to is not None:
        closed = closed.where(start > F.lit(ranked_to))
    counts = closed.distinct().groupBy("window_start", "business_id").agg(F.count(F.lit(1)).alias("reviews"))
    w = Window.partitionBy("window_start").orderBy(F.col("reviews").desc(), F.col("business_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    ranked.select("window_start", "rank", "business_id", "reviews").write.mode("append").parquet(rankings)
    return seen.sparkSession.read.schema(schema).parquet(rankings)


def read_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    """The change log or delivery table a job wrote under ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/log")

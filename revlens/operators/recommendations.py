"""Businesses that a reviewer's friends agree on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.ranking import top_k_per_group
from revlens.operators.graph import friend_edges
from revlens.session import stored


def recommended_businesses(
    users: DataFrame, businesses: DataFrame, current: DataFrame, k: int = 10, liked: float = 4.0, agreeing: int = 2
) -> DataFrame:
    """``(user_id, rank, business_id, friends)``: up to ``k`` businesses per reviewer, new to it.

    At least ``agreeing`` of its listed friends gave each one ``liked`` stars or
    more.  More such friends come first, then more reviews, then the smaller
    business_id.

    Only businesses that enough people like at all, and reviewers with enough
    friends who like something, are joined; the tables of friends and of likes
    are stored, so that the join can be split where a friend has many followers.

    Of ``agreeing`` friends who like a business, at least one is not among the
    reviewer's ``agreeing - 1`` friends with most likes.  So only the likes of
    the other friends are listed, and those busiest friends are merely asked
    about what is listed: a person with many likes and many followers doesn't
    give a row for each pair of the two.
    """
    current = stored(current.select("user_id", "business_id", "stars"))
    rated = current.where(F.col("user_id").isNotNull())
    likes = rated.where(F.col("stars") >= liked).select(F.col("user_id").alias("dst"), "business_id").distinct()
    agreed = likes.groupBy("business_id").agg(F.count("*").alias("likers")).where(F.col("likers") >= agreeing)
    known = agreed.join(businesses.select("business_id").distinct(), "business_id")
    likes = stored(likes.join(known.select("business_id"), "business_id", "left_semi"))
    edges = friend_edges(users).join(likes.select("dst").distinct(), "dst", "left_semi")
    enough = edges.groupBy("src").agg(F.count("*").alias("n")).where(F.col("n") >= agreeing)
    busiest_first = Window.partitionBy("src").orderBy(F.desc("liked"), "dst")
    edges = stored(
        edges.join(enough, "src", "left_semi")
        .join(likes.groupBy("dst").agg(F.count("*").alias("liked")), "dst")
        .select("src", "dst", F.row_number().over(busiest_first).alias("nth"))
    )

    visited = rated.select(F.col("user_id").alias("src"), "business_id").distinct()
    popular = stored(current.groupBy("business_id").agg(F.count("*").alias("reviews")))
    listed = edges.where(F.col("nth") >= agreeing).join(likes, "dst").groupBy("src", "business_id").agg(F.count("*").alias("listed"))
    busiest = edges.where(F.col("nth") < agreeing).select("src", "dst")
    candidates = (
        listed.join(busiest, "src", "left")
        .join(likes.withColumn("likes_it", F.lit(1)), ["dst", "business_id"], "left")
        .groupBy("src", "business_id")
        .agg((F.first("listed") + F.count("likes_it")).alias("friends"))
        .where(F.col("friends") >= agreeing)
        .join(visited, ["src", "business_id"], "left_anti")
        .join(popular, "business_id")
    )
    order = [F.desc("friends"), F.desc("reviews"), F.asc("business_id")]
    best = top_k_per_group(candidates, ["src"], order, k, "business_id")
    return best.select(F.col("src").alias("user_id"), "rank", "business_id", "friends")

"""Friendship circles: how closely knit they are, and the influencers nearest to each reviewer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.graph import known_edges, numbered_graph, vertices
from revlens.session import dealt, stored


def friend_clustering(users: DataFrame) -> DataFrame:
    """``(user_id, friends, triangles, clustering)`` for every distinct user_id.

    Two reviewers are friends if either lists the other; ``triangles`` counts
    the pairs of friends who are friends too, ``clustering`` is their share of
    all pairs, null with fewer than two friends.

    Every friendship points from the reviewer with fewer friends to the one with
    more.  Then nobody points to more than about the square root of twice the
    number of friendships, and each triangle is found once, from its least
    connected member.
    """
    listed = known_edges(users)
    pairs = stored(listed.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degrees = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("friends")))

    def end(column: str) -> DataFrame:
        return degrees.select(F.col("id").alias(column), F.struct("friends", "id").alias(f"{column}_end"))

    ends = pairs.join(end("a"), "a").join(end("b"), "b")
    toward = stored(ends.select(F.least("a_end", "b_end")["id"].alias("low"), F.greatest("a_end", "b_end").alias("high")))
    second = toward.select("low", F.col("high").alias("higher"))
    wedges = toward.join(second, "low").where(F.col("high") < F.col("higher"))
    closing = toward.select(F.col("low").alias("m"), F.col("high.id").alias("h"))
    triangles = wedges.select("low", F.col("high.id").alias("m"), F.col("higher.id").alias("h")).join(closing, ["m", "h"])
    closed = triangles.select(F.explode(F.array("low", "m", "h")).alias("id")).groupBy("id").agg(F.count("*").alias("triangles"))
    friends, found = (F.coalesce(c, F.lit(0)).cast("long") for c in ("friends", "triangles"))
    possible = friends * (friends - 1) / 2
    return (
        vertices(users)
        .join(degrees, "id", "left")
        .join(closed, "id", "left")
        .select(F.col("id").alias("user_id"), friends.alias("friends"), found.alias("triangles"), F.when(friends > 1, found / possible).alias("clustering"))
    )


def nearest_influencers(users: DataFrame, k: int = 3, threshold: int = 1000) -> DataFrame:
    """``(user_id, rank, influencer_id, hops)``: the ``k`` influencers fewest links away, ties to the smaller id.

    Influencers have a stored review count above ``threshold``; links lead from
    a reviewer to those it lists.

    All influencers are searched from at once, against the links.  A reviewer
    keeps at most ``k`` of them: whoever a friend would pass on beyond its own
    ``k`` has as many nearer ones before it.  Each round takes one more link and
    only follows what the last one added, until nothing is.

    Reviewers go by their numbers, which have the order of their ids, and the
    links stay where they are in all rounds.
    """
    numbered, edges = numbered_graph(users)
    links = dealt(edges, "dst")
    famous = users.where(F.col("review_count") > threshold).select(F.col("user_id").alias("id")).distinct()
    sources = numbered.join(famous, "id").select(F.col("pos").alias("user_id"))
    added = stored(sources.select("user_id", F.col("user_id").alias("influencer_id"), F.lit(0).alias("hops")))
    found = added
    first = Window.partitionBy("user_id").orderBy("influencer_id")
    while not added.isEmpty():
        # Those with k influencers already need no farther one.
        held = found.groupBy("user_id").agg(F.count("*").alias("held"))
        passed = added.select(F.col("user_id").alias("dst"), "influencer_id", (F.col("hops") + 1).alias("hops"))
        reached = (
            links.join(passed, "dst")
            .select(F.col("src").alias("user_id"), "influencer_id", "hops")
            .distinct()
            .join(found.select("user_id", "influencer_id"), ["user_id", "influencer_id"], "left_anti")
            .withColumn("nth", F.row_number().over(first))
            .where(F.col("nth") <= k)
        )
        added = stored(
            reached.join(held, "user_id", "left")
            .where(F.col("nth") + F.coalesce("held", F.lit(0)) <= k)
            .select("user_id", "influencer_id", "hops")
        )
        found = stored(found.unionByName(added))
    links.unpersist()
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("hops", "influencer_id"))
    ranked = found.select("user_id", rank.alias("rank"), "influencer_id", "hops")
    for column in ("user_id", "influencer_id"):
        ranked = ranked.withColumnRenamed(column, "pos").join(numbered.withColumnRenamed("id", column), "pos").drop("pos")
    return ranked.select("user_id", "rank", "influencer_id", "hops")

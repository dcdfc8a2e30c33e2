"""The reviewers' friendship graph: degrees, communities and PageRank.

Vertices are the distinct user_ids of the reviewers table; a reviewer's
friends lists (all its rows together) give directed edges u -> v.  Ids
absent from the table are not vertices.

The iterative algorithms keep one small row per vertex (a label or a
rank), join it with the edge list and aggregate per vertex, so a hub with
a huge friends list is handled by partial aggregation, not by one task.
After every round the vertex table is checkpointed to the session's
checkpoint folder, which cuts the lineage and lets a lost executor be
replaced without replaying earlier rounds.  Convergence is tested with a
one-row aggregate per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import components
from revlens.functions.ranking import with_positions
from revlens.session import checkpoint_root, dealt, stored


def vertices(users: DataFrame) -> DataFrame:
    """``(id)``: distinct user_ids."""
    return users.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()


def friend_edges(users: DataFrame) -> DataFrame:
    """``(src, dst)``: distinct listed friendships, self-links and nulls dropped."""
    return (
        users.select(F.col("user_id").alias("src"), F.explode("friends").alias("dst"))
        .where(F.col("dst").isNotNull() & F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def known_edges(users: DataFrame) -> DataFrame:
    """Friend edges whose target is also a vertex."""
    return friend_edges(users).join(
        vertices(users).withColumnRenamed("id", "dst"), "dst", "left_semi"
    )


def numbered_graph(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(id, pos)`` and ``(src, dst)``: vertices numbered in order of their ids, and the known edges by number.

    Numbers take a third of the room of ids where every round shuffles them.
    """
    numbered = stored(with_positions(vertices(users), "id"))
    edges = friend_edges(users)
    for end in ("src", "dst"):
        edges = edges.join(numbered.select(F.col("id").alias(end), F.col("pos").alias(f"{end}_pos")), end)
    return numbered, stored(edges.select(F.col("src_pos").alias("src"), F.col("dst_pos").alias("dst")))


def friend_degrees(users: DataFrame) -> DataFrame:
    """``(user_id, listed, listed_by, mutual, unknown)`` for every distinct user_id.

    ``listed``: friends it lists; ``listed_by``: vertices listing it;
    ``mutual``: friends that list it back; ``unknown``: listed ids that are
    not vertices.  Mutual pairs are found by aggregating each unordered
    pair's directions, not by joining the edge list to itself.
    """
    checkpoint_root(users.sparkSession)
    v = vertices(users).checkpoint(eager=True)
    edges = friend_edges(users).checkpoint(eager=True)
    flagged = edges.join(
        v.select(F.col("id").alias("dst"), F.lit(True).alias("known")), "dst", "left"
    )
    out_deg = flagged.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("known").isNull(), 1)).alias("unknown"),
    )
    in_deg = (
        flagged.where(F.col("known"))
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("listed_by"))
    )
    pairs = edges.groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).agg(F.count(F.lit(1)).alias("directions"))
    mutual = (
        pairs.where(F.col("directions") == 2)
        .select(F.explode(F.array("a", "b")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("mutual"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        v.join(out_deg, "id", "left")
        .join(in_deg, "id", "left")
        .join(mutual, "id", "left")
        .select(
            F.col("id").alias("user_id"),
            F.coalesce("listed", zero).alias("listed"),
            F.coalesce("listed_by", zero).alias("listed_by"),
            F.coalesce("mutual", zero).alias("mutual"),
            F.coalesce("unknown", zero).alias("unknown"),
        )
    )


def connected_components(users: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(user_id, component)``: the smallest user_id of each vertex's connected component.

    Edges are undirected here.
    """
    found = components.connected_components(vertices(users), known_edges(users), max_rounds)
    return found.select(F.col("id").alias("user_id"), "component")


def pagerank(
    users: DataFrame, damping: float = 0.85, tol: float = 1e-8, max_rounds: int = 500
) -> DataFrame:
    """``(user_id, rank)``: PageRank of the directed friendship graph.

    ``rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/outdeg(u) + D/N)``
    where D is the total rank of vertices without out-edges; ranks sum to
    one.  Rounds stop when no rank moves by more than ``tol`` relative to
    its value (the remaining error is within a small multiple of that).

    The edges stay where they are in all rounds; only ranks and what they pass on move.
    """
    spark = users.sparkSession
    numbered, edges = numbered_graph(users)
    n = numbered.count()
    if n == 0:
        return spark.createDataFrame([], "user_id string, rank double")
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = dealt(edges.join(outdeg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")), "src")
    has_out = outdeg.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = (
        numbered.select(F.col("pos").alias("id"))
        .join(has_out, "id", "left")
        .select("id", F.col("has_out").isNotNull().alias("has_out"), F.lit(1.0 / n).alias("rank"))
        .checkpoint(eager=True)
    )
    dangling = 1.0 / n * ranks.where(~F.col("has_out")).count()
    for _ in range(max_rounds):
        incoming = (
            weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inc"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new_ranks = (
            ranks.join(incoming, "id", "left")
            .select(
                "id",
                "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce("inc", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("old"),
            )
            .checkpoint(eager=True)
        )
        # One small aggregate per round: the largest relative move, and the
        # rank held by vertices without out-edges for the next round.
        worst, dangling = new_ranks.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)),
        ).first()
        ranks = new_ranks.drop("old")
        if worst is not None and worst <= tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    weighted.unpersist()
    return numbered.join(ranks.withColumnRenamed("id", "pos"), "pos").select(F.col("id").alias("user_id"), "rank")


def friend_overlap(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(user_id, friends, overlapping_friends, businesses, shared_businesses, overlap)``.

    For every reviewer with a business that a listed friend reviewed too: the
    friends and businesses it has, those in common, and the share of its
    businesses that friends reviewed.
    """
    edges = stored(friend_edges(users))
    visits = stored(reviews.select("user_id", "business_id").dropna().distinct())
    own = visits.select(F.col("user_id").alias("src"), "business_id")
    sizes = stored(visits.groupBy("user_id").agg(F.count("*").alias("n")))
    # Friends without reviews, and users without any, have nothing in common.
    pairs = edges
    for end in ("src", "dst"):
        pairs = pairs.join(sizes.select(F.col("user_id").alias(end), F.col("n").alias(f"{end}_n")), end)
    pairs = stored(pairs)

    def look_up(pairs: DataFrame, fewer: str, more: str) -> DataFrame:
        """Businesses of the one with fewer that the other reviewed too, so that a busy friend is never listed."""
        mine, theirs = (visits.withColumnRenamed("user_id", end) for end in (fewer, more))
        return pairs.join(mine, fewer).join(theirs, [more, "business_id"]).select("src", "dst", "business_id")

    fewer_own = F.col("src_n") <= F.col("dst_n")
    common = look_up(pairs.where(fewer_own), "src", "dst").unionByName(look_up(pairs.where(~fewer_own), "dst", "src"))
    shared = common.groupBy("src").agg(
        F.count_distinct("dst").alias("overlapping_friends"), F.count_distinct("business_id").alias("shared_businesses")
    )
    friends = edges.groupBy("src").agg(F.count("*").alias("friends"))
    businesses = own.groupBy("src").agg(F.count("*").alias("businesses"))
    return shared.join(friends, "src").join(businesses, "src").select(
        F.col("src").alias("user_id"),
        "friends",
        "overlapping_friends",
        "businesses",
        "shared_businesses",
        (F.col("shared_businesses") / F.col("businesses")).alias("overlap"),
    )

"""Similar pairs: businesses with overlapping audiences, near-duplicate review texts.

Neither operator pairs up every member of a group.

``similar_businesses`` is exact.  It uses prefix filtering: order all users
from rarest to most common; two audiences with at least ``o`` shared users
must share a user among the first ``|A| - o + 1`` of each audience in that
order.  Only (a superset of) those prefix users generate candidate pairs,
so a reviewer who reviewed nearly every business (the most common token)
never does, and every candidate is then verified by counting its shared
users exactly.

``near_duplicate_reviews`` is approximate in recall only.  Identical term
sequences are grouped first; each distinct text gets a MinHash signature of
its 5-term shingles, signatures are cut into bands, and texts sharing a
band become candidates.  Candidates are verified with the exact Jaccard of
their shingle sets, so no reported pair is below the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.minhash import minhash_signature
from revlens.functions.ranking import with_positions
from revlens.functions.components import connected_components
from revlens.session import checkpoint_root, stored
from revlens.operators.text import spaced_terms


def business_audiences(reviews: DataFrame) -> DataFrame:
    """``(business_id, user_id)``: distinct non-null reviewers of each business."""
    return (
        reviews.where(F.col("user_id").isNotNull())
        .select("business_id", "user_id")
        .distinct()
    )


def linked_audiences(prefix: DataFrame, min_common: int, min_jaccard: float) -> DataFrame:
    """``(business_a, business_b, na, nb)``: pairs that may be similar by the users their prefixes share.

    Shared users outside both prefixes were all left out of the audience that
    lost more buckets, so they are fewer than the overlap it needs.  Pairs that
    share too few users to make up for that are never verified: most pairs
    share a single one.
    """
    a = prefix.select(F.col("business_id").alias("business_a"), "user_id", F.col("n").alias("na"))
    b = prefix.select(F.col("business_id").alias("business_b"), "user_id", F.col("n").alias("nb"))
    left_out = F.greatest(F.lit(min_common), F.ceil(F.lit(min_jaccard) * F.greatest("na", "nb") - 1e-9)) - 1
    # A Jaccard of t needs t / (1 + t) of both sizes together.
    required = F.greatest(F.lit(min_common), F.lit(min_jaccard / (1 + min_jaccard)) * (F.col("na") + F.col("nb")) - 1e-6)
    return (
        a.join(b, "user_id")
        .where(F.col("business_a") < F.col("business_b"))
        # Length filter: a Jaccard of t needs t * |larger| <= |smaller|.
        .where(F.least("na", "nb") >= F.lit(min_jaccard) * F.greatest("na", "nb"))
        .groupBy("business_a", "business_b", "na", "nb")
        .agg(F.count(F.lit(1)).alias("linked"))
        .where(F.col("linked") + left_out >= required)
        .drop("linked")
    )


def similar_businesses(
    reviews: DataFrame, min_common: int = 5, min_jaccard: float = 0.2, buckets: int = 1024
) -> DataFrame:
    """``(business_a, business_b, common, jaccard)`` for strongly overlapping audiences.

    Pairs have ``business_a < business_b``, at least ``min_common`` shared
    users and Jaccard (shared / union) at least ``min_jaccard``.
    """
    checkpoint_root(reviews.sparkSession)
    aud = stored(business_audiences(reviews))
    # Stored too, so that the join on a business with a huge audience can be split.
    sizes = stored(aud.groupBy("business_id").agg(F.count(F.lit(1)).alias("n")))
    # A business with fewer than min_common users cannot qualify.  The
    # audiences are read four times below, so they are written once.
    aud = aud.join(sizes.where(F.col("n") >= min_common), "business_id").checkpoint(eager=True)
    # Order users from rarest to most common and number them 1..U across
    # range partitions (no single task sees all users).
    freq = aud.groupBy("user_id").agg(F.count(F.lit(1)).alias("f"))
    order = freq.select("user_id", F.struct("f", "user_id").alias("__ord"))
    ranked = with_positions(order, "__ord", "pos").select("user_id", "pos")
    users = ranked.count()
    # Smallest overlap any partner could need: partners have at least
    # min_jaccard * n users, so o >= ceil(min_jaccard * n) (and >= min_common).
    need = F.greatest(F.lit(min_common), F.ceil(F.lit(min_jaccard) * F.col("n") - 1e-9))
    # The exact prefix leaves out each audience's last need-1 users.  Rather
    # than sorting an audience (a business with most users would be one
    # task), users fall into rank buckets; whole buckets from the top are
    # left out while they hold at most need-1 of the business's users.  The
    # kept set contains the exact prefix, and candidates are verified below.
    bucket = F.floor((F.col("pos") - 1) * F.lit(buckets) / F.lit(max(users, 1))).cast("int")
    tokens = aud.join(ranked, "user_id").withColumn("bucket", bucket)
    per_bucket = tokens.groupBy("business_id", "n", "bucket").agg(F.count(F.lit(1)).alias("c"))
    from_top = Window.partitionBy("business_id").orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    dropped = (
        per_bucket.withColumn("suffix", F.sum("c").over(from_top))
        .where(F.col("suffix") <= need - 1)
        .select("business_id", "bucket")
    )
    prefix = (
        tokens.join(dropped, ["business_id", "bucket"], "left_anti")
        .select("business_id", "user_id", "n")
        .checkpoint(eager=True)
    )
    candidates = linked_audiences(prefix, min_common, min_jaccard)
    # Verify: expand the smaller audience of each candidate and probe the larger.
    small_is_a = F.col("na") <= F.col("nb")
    oriented = candidates.select(
        "business_a", "business_b", "na", "nb",
        F.when(small_is_a, F.col("business_a")).otherwise(F.col("business_b")).alias("small"),
        F.when(small_is_a, F.col("business_b")).otherwise(F.col("business_a")).alias("large"),
    )
    members = aud.select("business_id", "user_id")
    shared = (
        oriented.join(members.withColumnRenamed("business_id", "small"), "small")
        .join(members.withColumnRenamed("business_id", "large"), ["large", "user_id"], "left_semi")
        .groupBy("business_a", "business_b", "na", "nb")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    jaccard = F.col("common") / (F.col("na") + F.col("nb") - F.col("common"))
    return (
        shared.select("business_a", "business_b", "common", jaccard.alias("jaccard"))
        .where((F.col("common") >= min_common) & (F.col("jaccard") >= min_jaccard))
    )


def shingle_hashes(term_array, width: int = 5):
    """64-bit hashes of the distinct ``width``-term shingles of an array with at least as many terms."""
    starts = F.sequence(F.lit(1), F.size(term_array) - width + 1)
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(term_array, i, width), " "))))


def _signed_texts(current: DataFrame, width: int, bands: int, rows_per_band: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reviews with their text's keys; distinct texts with shingles; and the texts' band buckets.

    A distinct text also has a ``number``, ``id``, the smallest review_id posted with it, and the number of ``copies``.
    Shingles are kept as 64-bit hashes and signatures as one hash per band:
    written out, the shingles of a text are many times longer than the text.
    """
    checkpoint_root(current.sparkSession)
    words = current.where(F.col("text").isNotNull()).select("review_id", spaced_terms(F.col("text")).alias("words"))
    # Filtered once written, so that the terms are found once; with enough terms, something follows the first width - 1.
    texts = (
        words.select("*", F.xxhash64("words").alias("text_key"), F.hash("words").alias("text_key2"))
        .checkpoint(eager=True)
        .where(F.substring_index("words", " ", width - 1) != F.col("words"))
    )
    # One row per distinct term sequence; the review ids join back at the end.
    distinct = texts.groupBy("text_key", "text_key2").agg(
        F.first("words").alias("words"), F.min("review_id").alias("id"), F.count(F.lit(1)).alias("copies")
    )
    band_hashes = F.array(*[F.xxhash64(F.slice("sig", b * rows_per_band + 1, rows_per_band)) for b in range(bands)])
    signed = (
        distinct.withColumn("t", F.split("words", " "))
        .select("text_key", "text_key2", "id", "copies", shingle_hashes(F.col("t"), width).alias("sh"))
        .withColumn("sig", minhash_signature(F.col("sh"), num_hashes=bands * rows_per_band))
        .withColumn("bands", band_hashes)
        .drop("sig")
        .withColumn("number", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    buckets = signed.select("text_key", "text_key2", "number", F.posexplode("bands").alias("band", "bucket"))
    return texts.drop("words"), signed.drop("bands"), buckets


def near_duplicate_reviews(
    current: DataFrame,
    min_similarity: float = 0.8,
    width: int = 5,
    bands: int = 20,
    rows_per_band: int = 5,
) -> DataFrame:
    """``(review_a, review_b, similarity)``: distinct reviews with near-identical texts.

    Similarity is the exact Jaccard of the 5-term shingle sets; pairs below
    ``min_similarity`` never appear.  Signatures are computed per Arrow
    batch with numpy; everything else stays in the JVM.  With 20 bands of 5 rows a pair at 0.9
    similarity is a candidate with probability above 0.9999.
    """
    texts, with_shingles, buckets = _signed_texts(current, width, bands, rows_per_band)
    left = buckets.select(
        F.col("text_key").alias("ka"), F.col("text_key2").alias("ka2"), "band", "bucket"
    )
    right = buckets.select(
        F.col("text_key").alias("kb"), F.col("text_key2").alias("kb2"), "band", "bucket"
    )
    candidates = (
        left.join(right, ["band", "bucket"])
        .where(F.struct("ka", "ka2") < F.struct("kb", "kb2"))
        .select("ka", "ka2", "kb", "kb2")
        .distinct()
    )
    sh_a = with_shingles.select(F.col("text_key").alias("ka"), F.col("text_key2").alias("ka2"), F.col("sh").alias("sa"))
    sh_b = with_shingles.select(F.col("text_key").alias("kb"), F.col("text_key2").alias("kb2"), F.col("sh").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    verified = (
        candidates.join(sh_a, ["ka", "ka2"])
        .join(sh_b, ["kb", "kb2"])
        .select("ka", "ka2", "kb", "kb2", (inter / (F.size("sa") + F.size("sb") - inter)).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )
    ids = texts.select("review_id", "text_key", "text_key2")
    ids_a = ids.select(F.col("review_id").alias("ra"), F.col("text_key").alias("ka"), F.col("text_key2").alias("ka2"))
    ids_b = ids.select(F.col("review_id").alias("rb"), F.col("text_key").alias("kb"), F.col("text_key2").alias("kb2"))
    across = verified.join(ids_a, ["ka", "ka2"]).join(ids_b, ["kb", "kb2"]).select("ra", "rb", "similarity")
    # Reviews with identical term sequences are copies of each other: similarity 1.
    same = (
        ids_a.join(ids_b, (F.col("ka") == F.col("kb")) & (F.col("ka2") == F.col("kb2")))
        .where(F.col("ra") < F.col("rb"))
        .select("ra", "rb", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(same)
    return pairs.select(
        F.least("ra", "rb").alias("review_a"),
        F.greatest("ra", "rb").alias("review_b"),
        "similarity",
    )


def near_duplicate_groups(
    current: DataFrame,
    min_similarity: float = 0.75,
    width: int = 5,
    bands: int = 20,
    rows_per_band: int = 5,
) -> DataFrame:
    """``(group_id, review_id)``: reviews whose texts are nearly the same, named by their smallest id.

    In each bucket every text is compared with the bucket's first text only,
    so the work grows with the number of texts, not of pairs; groups are the
    connected components of the links whose exact similarity is high enough.
    """
    texts, distinct, buckets = _signed_texts(current, width, bands, rows_per_band)
    firsts = buckets.groupBy("band", "bucket").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    compared = buckets.join(stored(firsts), ["band", "bucket"]).where("number != first").select("number", "first").distinct()
    inter = F.size(F.array_intersect("sa", "sb"))
    links = (
        compared.join(distinct.select("number", F.col("sh").alias("sa")), "number")
        .join(distinct.select(F.col("number").alias("first"), F.col("sh").alias("sb")), "first")
        .where(inter >= min_similarity * (F.size("sa") + F.size("sb") - inter))
        .select(F.col("number").alias("src"), F.col("first").alias("dst"))
        .checkpoint()
    )
    linked = connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")).distinct(), links)
    linked = stored(distinct.select("number", "id").join(linked.withColumnRenamed("id", "number"), "number"))
    names = stored(linked.groupBy("component").agg(F.min("id").alias("group_id")))
    linked = linked.join(names, "component").select("number", "group_id")
    named = distinct.select("text_key", "text_key2", "number", "id", "copies").join(linked, "number", "left").where("copies > 1 OR group_id IS NOT NULL")
    return texts.join(
        stored(named.select("text_key", "text_key2", F.coalesce("group_id", "id").alias("group_id"))), ["text_key", "text_key2"]
    ).select("group_id", "review_id")

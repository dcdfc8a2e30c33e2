"""Orders in which many reviewers discover business categories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.business_stats import business_categories
from revlens.session import stored


def category_paths(businesses: DataFrame, current: DataFrame, min_share: float = 0.05) -> DataFrame:
    """``(path, reviewers, share)`` for each path that at least ``min_share`` of all discoverers follow.

    A reviewer discovers a category with its first review of a business that
    carries it, and follows a path if it discovered the path's categories one
    after the other, whatever came between.

    Paths grow by one category at a time.  Only paths that enough reviewers
    follow are extended, and only by categories that enough of them discovered
    after the path's last one, since a path is followed by no more reviewers than
    any part of it.
    """
    visits = current.where(F.col("user_id").isNotNull()).groupBy("business_id", "user_id").agg(F.min("date").alias("date"))
    found = stored(visits).join(stored(business_categories(businesses)), "business_id").groupBy("user_id", "category").agg(F.min("date").alias("date"))
    found = stored(found)
    reviewers = found.select("user_id").distinct().count()

    def frequent(paths: DataFrame) -> DataFrame:
        counts = paths.groupBy("path").agg(F.count("*").alias("reviewers"))
        return stored(counts.withColumn("share", F.col("reviewers") / reviewers).where(F.col("share") >= min_share))

    steps = found.select("user_id", F.array("category").alias("path"), "date")
    kept = [frequent(steps)]
    common = found.join(kept[0].select(F.col("path")[0].alias("category")), "category", "left_semi")
    later = stored(common.groupBy("user_id").agg(F.collect_list(F.struct("category", "date")).alias("found")))
    pairs = None
    while not kept[-1].isEmpty():
        followed = steps.join(kept[-1].select("path"), "path", "left_semi").join(later, "user_id")
        after = F.filter("found", lambda d: d["date"] > F.col("date"))
        longer = followed.select("user_id", "path", F.explode(after).alias("next"))
        if pairs is not None:
            last = F.array(F.element_at("path", -1), F.col("next.category"))
            longer = longer.withColumn("pair", last).join(pairs, "pair", "left_semi")
        steps = stored(longer.select("user_id", F.concat("path", F.array("next.category")).alias("path"), F.col("next.date").alias("date")))
        kept.append(frequent(steps))
        pairs = kept[1].select(F.col("path").alias("pair")) if pairs is None else pairs
    return reduce(DataFrame.unionByName, kept)

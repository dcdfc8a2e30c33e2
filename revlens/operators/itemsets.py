"""Genres that go together: pair counts, frequent genre sets and rules.

Frequent sets are mined with Spark MLlib's parallel FP-growth, which
shards the transactions by item, so a genre carried by most books does
not end up in one task.  The mined sets are re-checked against the exact
threshold ``support / N >= min_support`` so floating-point rounding in the
miner's integer cut-off cannot add or drop a set.  Rules are derived from
the mined sets with joins; no set is ever gathered on the driver.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def genre_cooccurrence(books: DataFrame) -> DataFrame:
    """``(genre_a, genre_b, books)``: books tagged with both genres, genre_a < genre_b.

    Pairs are built inside each book's (deduplicated) genre list and
    counted with a partial aggregation.
    """
    pairs = F.flatten(
        F.transform(
            "genres",
            lambda a: F.transform(
                F.filter("genres", lambda b: a < b),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    return (
        books.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("books"))
    )


def frequent_genre_sets(
    books: DataFrame, min_support: float = 0.02, max_size: int = 4
) -> DataFrame:
    """``(items, size, support)``: genre sets carried together by enough books.

    ``support`` is the number of books carrying every member; a set is kept
    when ``support / N >= min_support`` (N = number of books) and it has at
    most ``max_size`` members.  ``items`` is sorted ascending.
    """
    n_books = books.count()
    if n_books == 0:
        return books.sparkSession.createDataFrame([], "items array<string>, size int, support bigint")
    # Mine slightly below the threshold, then apply the exact test.
    miner = FPGrowth(itemsCol="genres", minSupport=max(min_support * (1 - 1e-9), 0.0))
    mined = miner.fit(books.select("genres")).freqItemsets
    return (
        mined.where((F.size("items") <= max_size) & (F.col("freq") / F.lit(n_books) >= min_support))
        .select(
            F.array_sort("items").alias("items"),
            F.size("items").cast("int").alias("size"),
            F.col("freq").cast("bigint").alias("support"),
        )
    )


def genre_rules(
    itemsets: DataFrame, n_books: int, min_confidence: float = 0.5
) -> DataFrame:
    """Association rules ``antecedent -> consequent`` from frequent genre sets.

    For each set S of two or more genres and each member g: antecedent is
    S without g, confidence = support(S) / support(antecedent), lift =
    confidence / (support({g}) / N).  Rules below ``min_confidence`` are
    dropped.  Every subset of a frequent set is frequent, so both lookups
    are equi-joins against the mined sets.
    """
    members = itemsets.where(F.col("size") >= 2).select(
        "items", "support", F.explode("items").alias("consequent")
    )
    rules = members.select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"),
        "consequent",
        F.col("support"),
    )
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("ante_support"))
    singles = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("cons_support")
    )
    confidence = F.col("support") / F.col("ante_support")
    return (
        rules.join(ante, "antecedent")
        .join(singles, "consequent")
        .select(
            "antecedent",
            "consequent",
            "support",
            confidence.alias("confidence"),
            (confidence / (F.col("cons_support") / F.lit(float(n_books)))).alias("lift"),
        )
        .where(F.col("confidence") >= min_confidence)
    )

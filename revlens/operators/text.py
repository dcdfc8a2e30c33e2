"""Review text analytics: terms and lengths, computed in the JVM.

A term is a maximal run of Unicode letters, lower-cased; digits,
punctuation, emoji and white space separate terms, and accented letters
stay inside words.  Text is taken as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LETTER_RUN = r"\p{L}+"


def terms(text: Column) -> Column:
    """The terms of a text, in order, as ``array<string>``."""
    return F.transform(F.regexp_extract_all(text, F.lit(_LETTER_RUN), 0), F.lower)


def spaced_terms(text: Column) -> Column:
    """The terms of a text, in order, joined by single spaces."""
    return F.lower(F.trim(F.regexp_replace(text, r"\P{L}+", " ")))


def trim_unicode(text: Column) -> Column:
    """Text without white space (any Unicode white space) at either end."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def review_text_terms(current: DataFrame) -> DataFrame:
    """``(term, reviews, occurrences)``: reviews using each term and its total count.

    The terms of a review are sorted, so that the first of each run of equal
    ones marks the review once, and one grouped count does both sums.
    """
    ordered = current.where(F.col("text").isNotNull()).select(F.array_sort(terms(F.col("text"))).alias("t"))
    marked = F.transform("t", lambda term, i: F.struct(term.alias("term"), (~term.eqNullSafe(F.get("t", i - 1))).alias("first")))
    return (
        ordered.select(F.inline(marked))
        .groupBy("term")
        .agg(F.count_if("first").alias("reviews"), F.count(F.lit(1)).alias("occurrences"))
    )


def review_length_by_stars(current: DataFrame) -> DataFrame:
    """``(stars, reviews, mean_length, max_length, empty)`` per star value (null stars too).

    Length counts code points after trimming white space; null texts are
    left out and empty texts have length 0.
    """
    length = F.length(trim_unicode(F.col("text")))
    return (
        current.where(F.col("text").isNotNull())
        .select("stars", length.alias("len"))
        .groupBy("stars")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("len").alias("mean_length"),
            F.max("len").cast("int").alias("max_length"),
            F.count(F.when(F.col("len") == 0, 1)).alias("empty"),
        )
    )

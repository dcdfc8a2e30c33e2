"""Catalogue statistics over parsed books: authors, formats, lengths, ratings.

All of these are keyed aggregations (partial then final hash aggregate) or
a per-group top-k with salted pre-ranking, so no single author, format or
genre is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.ranking import top_k_per_group
from revlens.operators.genres import normalize_label


def author_book_stats(books: DataFrame) -> DataFrame:
    """``(author, books, mean_rating)``: books naming each author, and their mean rating.

    An author named twice on one book counts once for it; names compare
    exactly; books without authors contribute nothing.
    """
    return (
        books.select(F.explode(F.array_distinct("book_authors")).alias("author"), "book_rating")
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("books"), F.avg("book_rating").alias("mean_rating"))
    )


def book_format_summary(books: DataFrame) -> DataFrame:
    """``(book_format, books, mean_pages, mean_rating)`` per exact format value.

    Page and rating means skip zeros (unknown values); null when none is known.
    """
    return books.groupBy("book_format").agg(
        F.count(F.lit(1)).alias("books"),
        F.avg(F.when(F.col("book_pages") > 0, F.col("book_pages"))).alias("mean_pages"),
        F.avg(F.when(F.col("book_rating") > 0, F.col("book_rating"))).alias("mean_rating"),
    )


def book_pages_histogram(books: DataFrame, width: int = 100) -> DataFrame:
    """``(bucket, low, high, books)``: book lengths in buckets of ``width`` pages.

    Unknown lengths (0 pages) form bucket -1 with bounds 0; otherwise
    ``bucket = floor((pages - 1) / width)``, so 1..width pages is bucket 0.
    """
    pages = F.col("book_pages")
    bucket = F.when(pages == 0, F.lit(-1)).otherwise(F.floor((pages - 1) / width)).cast("int")
    counted = books.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("books"))
    b = F.col("bucket")
    return counted.select(
        "bucket",
        F.when(b == -1, 0).otherwise(b * width + 1).cast("int").alias("low"),
        F.when(b == -1, 0).otherwise(b * width + width).cast("int").alias("high"),
        "books",
    )


def genre_rating_summary(books: DataFrame) -> DataFrame:
    """``(genre, books, mean_rating, weighted_rating, ratings)`` per genre.

    Books without ratings (rating count 0) are counted in ``books`` but left
    out of both means; ``weighted_rating`` weighs each rating by its count.
    """
    rated = F.col("book_rating_count") > 0
    return (
        books.select(F.explode("genres").alias("genre"), "book_rating", "book_rating_count")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("books"),
            F.avg(F.when(rated, F.col("book_rating"))).alias("mean_rating"),
            F.try_divide(
                F.sum(F.when(rated, F.col("book_rating") * F.col("book_rating_count"))),
                F.sum(F.when(rated, F.col("book_rating_count"))),
            ).alias("weighted_rating"),
            F.sum("book_rating_count").cast("bigint").alias("ratings"),
        )
    )


def top_books_per_genre(
    books_with_lines: DataFrame, k: int = 10, min_ratings: int = 50, line_col: str = "value"
) -> DataFrame:
    """The ``k`` best-rated books with at least ``min_ratings`` ratings in each genre.

    ``books_with_lines`` holds the parsed columns and the raw line; exact
    repeat lines count once.  Order: rating, rating count (both descending),
    then ISBN, title and raw line ascending, so ranks have no ties.
    Columns ``(genre, rank, book_isbn, book_title, book_rating, book_rating_count)``.
    """
    candidates = (
        books_with_lines.where(F.col("book_rating_count") >= min_ratings)
        .dropDuplicates([line_col])
        .select(
            F.explode("genres").alias("genre"),
            "book_isbn", "book_title", "book_rating", "book_rating_count", line_col,
        )
    )
    order = [
        F.col("book_rating").desc(),
        F.col("book_rating_count").desc(),
        F.col("book_isbn").asc(),
        F.col("book_title").asc(),
        F.col(line_col).asc(),
    ]
    ranked = top_k_per_group(candidates, ["genre"], order, k, salt_col=line_col)
    return ranked.select(
        "genre", F.col("rank").cast("int"), "book_isbn", "book_title", "book_rating", "book_rating_count"
    )


def duplicate_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``(value, copies)``: raw lines occurring two or more times, compared byte for byte."""
    return (
        lines.groupBy(F.col(line_col).alias("value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def book_works(books_with_lines: DataFrame, line_col: str = "value") -> DataFrame:
    """One row per work: the books that agree in title and first author.

    Case and outer white space of both don't matter; exact repeat lines count
    once.  ``(title, author, editions, formats, ratings, rating, main_isbn)``:
    the rating is weighted by rating counts, null without any, and the main
    ISBN is that of the most rated edition, ties to the smallest.
    """
    author = F.coalesce(F.get("book_authors", F.lit(0)), F.lit(""))
    most_rated = F.struct(-F.col("book_rating_count"), F.col("book_isbn"))
    ratings = F.sum("book_rating_count")
    return (
        books_with_lines.dropDuplicates([line_col])
        .groupBy(normalize_label(F.col("book_title")).alias("title"), normalize_label(author).alias("author"))
        .agg(
            F.count("*").alias("editions"),
            F.array_sort(F.collect_set(F.when(F.col("book_format") != "", F.col("book_format")))).alias("formats"),
            ratings.cast("long").alias("ratings"),
            F.when(ratings > 0, F.sum(F.col("book_rating") * F.col("book_rating_count")) / ratings).alias("rating"),
            F.min_by("book_isbn", most_rated).alias("main_isbn"),
        )
    )

"""Genre analytics over parsed books.

Every operator takes the books frame of ``revlens.sources.books`` (one row
per parsed line; repeated lines count again) and returns a lazy DataFrame.
Genres are already deduplicated per book, so counting occurrences of a
genre is counting the books that carry it.

Counting is always an explode followed by a keyed count, which Spark runs
as a partial (map-side) and a final hash aggregate: a genre carried by most
books costs one counter per task, never one big group.  Only the index
operators gather whole groups, because an index entry is by definition one
row per genre; ranking never goes through the index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.ranking import dense_rank_desc
from revlens.sources.books import BOOK_COLUMNS


def book_genres(books: DataFrame) -> DataFrame:
    """One row per (book, genre): the unnested genres of every book."""
    return books.select(F.explode("genres").alias("genre"))


def distinct_genres(books: DataFrame) -> DataFrame:
    """Every distinct genre on any book: ``(genre)``, unordered."""
    return book_genres(books).distinct()


def genre_book_count(books: DataFrame, genre: str = "Fiction") -> DataFrame:
    """One row ``(book_count)``: books whose genres contain ``genre`` exactly."""
    return books.where(F.array_contains("genres", genre)).agg(
        F.count(F.lit(1)).cast("bigint").alias("book_count")
    )


def genre_counts(books: DataFrame) -> DataFrame:
    """``(genre, book_count)`` for every genre on any book, unsorted."""
    return book_genres(books).groupBy("genre").agg(F.count(F.lit(1)).alias("book_count"))


def rank_listed(
    books: DataFrame,
    genres: Sequence[str] = ("Fiction", "fiction", "absent", "Fantasy", "Fiction"),
) -> DataFrame:
    """Rank a caller's genre list by book count, one row per list entry.

    Unknown genres count 0 and repeated entries repeat.  Ties come in
    reverse list order (a later entry first).  All counts come from one
    aggregation restricted to the listed genres; the result has as many
    rows as the list, so joining it back is a join with a bounded side.
    """
    spark = books.sparkSession
    wanted = spark.createDataFrame(list(enumerate(genres)), "pos int, genre string")
    names = sorted(set(genres))
    counts = (
        book_genres(books)
        .where(F.col("genre").isin(names))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The result has one row per list entry, so it is sorted in one partition
    # (no range-partition sampling pass over the books).
    return (
        wanted.join(F.broadcast(counts), "genre", "left")
        .select("pos", "genre", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("book_count"))
        .coalesce(1)
        .orderBy(F.col("book_count").desc(), F.col("pos").desc())
        .select("genre", "book_count")
    )


def genre_index(books: DataFrame, columns: Sequence[str] | None = None, part_books: int = 1000) -> DataFrame:
    """Inverted index ``(genre, part, books)``: each genre with the records of its books.

    ``books`` is an array of structs holding ``columns`` (all book columns
    by default).  A part covers a stretch of ``part_books`` rows of the
    catalogue, so no array holds more, however common its genre is.
    """
    cols = list(columns) if columns else BOOK_COLUMNS
    part = F.floor(F.monotonically_increasing_id() / part_books)
    return (
        books.select("genres", F.struct(*cols).alias("book"), part.alias("part"))
        .select(F.explode("genres").alias("genre"), "part", "book")
        .groupBy("genre", "part")
        .agg(F.collect_list("book").alias("books"))
    )


def genre_isbn_index(books: DataFrame) -> DataFrame:
    """Light inverted index ``(genre, isbns)``: sorted ISBNs, one per book row."""
    return (
        books.select(F.explode("genres").alias("genre"), "book_isbn")
        .groupBy("genre")
        .agg(F.sort_array(F.collect_list("book_isbn")).alias("isbns"))
    )


def rank_from_index(index: DataFrame, entries_col: str = "books") -> DataFrame:
    """``(genre, book_count)`` from an index, by count descending then genre."""
    return (
        index.groupBy("genre")
        .agg(F.sum(F.size(entries_col)).alias("book_count"))
        .orderBy(F.col("book_count").desc(), F.col("genre").asc())
    )


def rank_by_count(books: DataFrame) -> DataFrame:
    """``genre_counts`` ordered by count descending, then genre ascending."""
    return genre_counts(books).orderBy(F.col("book_count").desc(), F.col("genre").asc())


def genre_rank_dense(books: DataFrame) -> DataFrame:
    """``(genre, book_count, rank)``: dense popularity rank, 1 for the most books."""
    return dense_rank_desc(genre_counts(books), "book_count", "rank").select(
        "genre", "book_count", "rank"
    )


def normalize_label(label):
    """Trim Unicode white space at both ends and lower-case."""
    return F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))


def genre_case_variants(books: DataFrame) -> DataFrame:
    """Genre labels that differ only in case or surrounding white space.

    ``(normalized, variants, books)``: each normalised form (trimmed,
    lower-cased) with at least two distinct raw labels, the sorted labels,
    and the number of books carrying any of them (a book once per form).
    """
    variants = (
        book_genres(books)
        .distinct()
        .groupBy(normalize_label(F.col("genre")).alias("normalized"))
        .agg(F.array_sort(F.collect_list("genre")).alias("variants"))
        .where(F.size("variants") >= 2)
    )
    counts = (
        books.select(
            F.explode(F.array_distinct(F.transform("genres", normalize_label))).alias("normalized")
        )
        .groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("books"))
    )
    return variants.join(counts, "normalized").select("normalized", "variants", "books")

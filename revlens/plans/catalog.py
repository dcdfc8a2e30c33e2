"""Catalogue jobs: each reads the ``book_lines`` table of a data folder, ``books_parse`` that of ``catalogue_lines``.

Every function takes ``(spark, data_dir)`` plus optional parameters and
returns a DataFrame.  Books are the valid lines parsed by
``revlens.sources.books``; repeated lines count again unless stated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import book_stats, genres, itemsets
from revlens.session import scratch_path, stored
from revlens.sources import books as book_source
from revlens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def _books(spark: SparkSession, data_dir: str, keep_line: bool = False) -> DataFrame:
    return book_source.ingest_books(_lines(spark, data_dir), keep_line=keep_line)


def books_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the curated catalogue parsed strictly: the job fails on the first invalid line."""
    return book_source.parse_books(read_table(spark, data_dir, "catalogue_lines"), on_error="fail")


def books_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed books table: every valid line, invalid lines set aside."""
    return _books(spark, data_dir)


def book_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid line with the first rule it breaks: ``(value, reason)``."""
    return book_source.quarantine_lines(_lines(spark, data_dir))


def genres_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.distinct_genres(_books(spark, data_dir))


def genre_book_count(spark: SparkSession, data_dir: str, genre: str = "Fiction") -> DataFrame:
    return genres.genre_book_count(_books(spark, data_dir), genre)


def genre_rank_listed(
    spark: SparkSession,
    data_dir: str,
    wanted: Sequence[str] = ("Fiction", "fiction", "absent", "Fantasy", "Fiction"),
) -> DataFrame:
    return genres.rank_listed(_books(spark, data_dir), wanted)


def genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-record inverted index ``(genre, part, books)``."""
    return genres.genre_index(_books(spark, data_dir))


def genre_isbn_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_isbn_index(_books(spark, data_dir))


def genre_rank_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres ranked by the entry sizes of the whole-record index."""
    return genres.rank_from_index(genres.genre_index(_books(spark, data_dir)))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_counts(_books(spark, data_dir))


def genre_rank_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_rank_dense(_books(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.genre_cooccurrence(_books(spark, data_dir))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_stats.genre_rating_summary(_books(spark, data_dir))


def author_book_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_stats.author_book_stats(_books(spark, data_dir))


def top_books_per_genre(
    spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 50
) -> DataFrame:
    return book_stats.top_books_per_genre(_books(spark, data_dir, keep_line=True), k, min_ratings)


def book_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_stats.book_works(_books(spark, data_dir, keep_line=True))


def book_format_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_stats.book_format_summary(_books(spark, data_dir))


def book_pages_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_stats.book_pages_histogram(_books(spark, data_dir))


def genre_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_case_variants(_books(spark, data_dir))


def duplicate_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_stats.duplicate_lines(_lines(spark, data_dir))


def genre_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.02, max_size: int = 4
) -> DataFrame:
    return itemsets.frequent_genre_sets(_books(spark, data_dir), min_support, max_size)


def genre_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.02,
    min_confidence: float = 0.5,
    max_size: int = 4,
) -> DataFrame:
    books = stored(_books(spark, data_dir).select("genres"))
    sets = itemsets.frequent_genre_sets(books, min_support, max_size).checkpoint(eager=True)
    return itemsets.genre_rules(sets, books.count(), min_confidence)


def catalogue_report(books_lines: DataFrame, out_dir: str) -> DataFrame:
    """The catalogue job end to end, writing its tables under ``out_dir``.

    The lines are tokenised and validated once and written to
    ``out_dir/classified`` (partitioned by the rejection reason, null for
    valid books); every later step reads that table.  It writes the
    quarantine, the distinct genres, the genre ranking and the ISBN index,
    and returns the ranking ``(genre, book_count)`` ordered by count
    descending, then genre.  ``out_dir`` must not exist yet: nothing is
    overwritten.
    """
    spark = books_lines.sparkSession
    books = book_source.store_lines(books_lines, out_dir)
    genres.distinct_genres(books).write.parquet(f"{out_dir}/genres")
    genres.rank_by_count(books).write.parquet(f"{out_dir}/genre_ranking")
    genres.genre_index(books, ["book_isbn"]).write.parquet(f"{out_dir}/genre_index")
    return spark.read.parquet(f"{out_dir}/genre_ranking").orderBy(
        F.col("book_count").desc(), F.col("genre").asc()
    )


def book_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``catalogue_report`` into a fresh folder under the checkpoint folder."""
    return catalogue_report(_lines(spark, data_dir), scratch_path(spark, "catalogue-report"))

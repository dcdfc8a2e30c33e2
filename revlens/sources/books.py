"""The book catalogue: raw CSV lines to typed book rows.

A catalogue file has no header and one book per line.  Its format is loose
CSV and is parsed by these rules:

* A comma separates two fields only when an even number of double quotes
  follows it on the line.  Quotes are kept verbatim and doubled quotes are
  not unescaped, so ``"Long, ""odd"" tale"`` stays exactly that.  Fields past
  the twelfth are ignored, trailing empty fields count.
* Authors (field 0) and genres (field 10) are pipe-separated lists.  Trailing
  empty tokens are dropped, leading and interior ones kept, tokens are not
  trimmed, and an empty field is ``[]``.  Genres drop later repeats
  (case-sensitively); authors keep them.
* Pages is the text before the first space of field 5, trimmed, as int.
  Rating (6), rating count (7) and review count (8) are trimmed numbers.  An
  empty numeric field is 0; emptiness is tested before trimming.
* A line is invalid if it has fewer than 12 fields or a non-empty numeric
  field that does not parse (a lone or leading space, a fraction in an int
  field, a value beyond 32-bit range).  A header line is invalid too.

Tokenising runs in linear time: one pass of a regular expression that takes
either a run of plain characters or a whole quoted span, so a comma inside a
quoted span never ends a field (lines without quotes simply split on commas).  When the line holds an odd number of quotes,
"an even number follows" flips to "an odd number precedes"; prepending one
quote restores the even case, and that quote is removed from field 0 again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The twelve book columns, in file order.
BOOK_COLUMNS = [
    "book_authors",
    "book_desc",
    "book_edition",
    "book_format",
    "book_isbn",
    "book_pages",
    "book_rating",
    "book_rating_count",
    "book_review_count",
    "book_title",
    "genres",
    "image_url",
]

BOOK_SCHEMA = T.StructType(
    [
        T.StructField("book_authors", T.ArrayType(T.StringType(), False), False),
        T.StructField("book_desc", T.StringType(), False),
        T.StructField("book_edition", T.StringType(), False),
        T.StructField("book_format", T.StringType(), False),
        T.StructField("book_isbn", T.StringType(), False),
        T.StructField("book_pages", T.IntegerType(), False),
        T.StructField("book_rating", T.DoubleType(), False),
        T.StructField("book_rating_count", T.IntegerType(), False),
        T.StructField("book_review_count", T.IntegerType(), False),
        T.StructField("book_title", T.StringType(), False),
        T.StructField("genres", T.ArrayType(T.StringType(), False), False),
        T.StructField("image_url", T.StringType(), False),
    ]
)

FIELD_COUNT = 12

# One field followed by its separating comma: plain runs or whole quoted spans.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'

# Reasons a line is set aside, in the order they are checked.
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_PAGES = "bad_pages"
REASON_BAD_RATING = "bad_rating"
REASON_BAD_RATING_COUNT = "bad_rating_count"
REASON_BAD_REVIEW_COUNT = "bad_review_count"


def split_fields(line: Column) -> Column:
    """The comma-separated fields of a raw book line, as ``array<string>``.

    Lines without quotes split on every comma.  Lines with an even number
    of quotes take the tokenising pattern directly; the rare line with an
    odd number gets one quote prepended, which is cut from field 0 again.
    """
    quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    pattern = F.lit(_FIELD_PATTERN)
    even = F.regexp_extract_all(F.concat(line, F.lit(",")), pattern, 1)
    shifted = F.regexp_extract_all(F.concat(F.lit('"'), line, F.lit(",")), pattern, 1)
    odd = F.concat(
        F.array(F.substring(F.element_at(shifted, 1), 2, 1 << 30)), F.slice(shifted, 2, 1 << 30)
    )
    return (
        F.when(quotes == 0, F.split(line, ",", -1))
        .when(quotes % 2 == 0, even)
        .otherwise(odd)
    )


def pipe_list(field: Column) -> Column:
    """Split on '|', dropping trailing empty tokens; an empty field is []."""
    trimmed = F.regexp_replace(field, r"\|+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\|", -1)
    )


def _int_field(field: Column, first_token: bool = False) -> Column:
    text = F.substring_index(field, " ", 1) if first_token else field
    return F.when(field == "", F.lit(0)).otherwise(F.trim(text).try_cast("int"))


def _double_field(field: Column) -> Column:
    return F.when(field == "", F.lit(0.0)).otherwise(F.trim(field).try_cast("double"))


def _classify(lines: DataFrame, line_col: str) -> DataFrame:
    """Add the parsed book columns and ``__reason`` (null when valid) to lines.

    The tokenised array is produced by a generator (``explode`` of a
    one-element array) so that filters on parsed columns cannot be pushed
    below it and copy the tokeniser into every predicate.
    """
    f = F.col("__fields")
    tokenised = lines.select(
        "*", F.explode(F.array(split_fields(F.col(line_col)))).alias("__fields")
    )
    n = F.size(f)

    def get(i: int) -> Column:
        return F.get(f, i)

    pages = _int_field(get(5), first_token=True)
    rating = _double_field(get(6))
    rating_count = _int_field(get(7))
    review_count = _int_field(get(8))
    reason = (
        F.when(n < FIELD_COUNT, F.lit(REASON_TOO_FEW_FIELDS))
        .when(pages.isNull(), F.lit(REASON_BAD_PAGES))
        .when(rating.isNull(), F.lit(REASON_BAD_RATING))
        .when(rating_count.isNull(), F.lit(REASON_BAD_RATING_COUNT))
        .when(review_count.isNull(), F.lit(REASON_BAD_REVIEW_COUNT))
    )
    parsed = [
        pipe_list(get(0)).alias("book_authors"),
        get(1).alias("book_desc"),
        get(2).alias("book_edition"),
        get(3).alias("book_format"),
        get(4).alias("book_isbn"),
        pages.alias("book_pages"),
        rating.alias("book_rating"),
        rating_count.alias("book_rating_count"),
        review_count.alias("book_review_count"),
        get(9).alias("book_title"),
        F.array_distinct(pipe_list(get(10))).alias("genres"),
        get(11).alias("image_url"),
    ]
    return tokenised.select(*lines.columns, *parsed, reason.alias("__reason"))


def parse_books(
    lines: DataFrame, on_error: str = "fail", line_col: str = "value", keep_line: bool = False
) -> DataFrame:
    """Parse a frame of raw lines into the twelve typed book columns.

    ``on_error="fail"`` fails the job on the first invalid line, even when
    only some columns are selected later: validity is a filter that raises,
    so column pruning cannot skip it.  ``on_error="drop"`` keeps only valid
    lines, which also discards a header.  ``keep_line=True`` also keeps the
    raw line column, for callers that need it as a tie-breaker or key.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    classified = _classify(lines, line_col)
    reason = F.col("__reason")
    if on_error == "fail":
        check = F.when(reason.isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid book line ("), reason, F.lit("): "), F.col(line_col)))
        )
    else:
        check = reason.isNull()
    out = BOOK_COLUMNS + ([line_col] if keep_line else [])
    return classified.where(check).select(*out)


def ingest_books(lines: DataFrame, line_col: str = "value", keep_line: bool = False) -> DataFrame:
    """Valid lines as typed books; invalid lines are left out (see ``quarantine_lines``)."""
    return parse_books(lines, on_error="drop", line_col=line_col, keep_line=keep_line)


def quarantine_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Every invalid line with the first rule it breaks: ``(value, reason)``."""
    classified = _classify(lines, line_col)
    return classified.where(F.col("__reason").isNotNull()).select(
        F.col(line_col).alias("value"), F.col("__reason").alias("reason")
    )


def classify_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Every line once, parsed, with ``reason`` null for valid lines.

    Lets a caller write the books table and the quarantine from one
    tokenising pass (persist or write this frame, then split it).
    """
    return _classify(lines, line_col).withColumnRenamed("__reason", "reason")


def store_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Tokenise every line once and store it; returns the stored books.

    Writes ``out_dir/classified``, split into valid lines and one folder for
    each reason to reject a line, and ``out_dir/quarantine`` with ``(value,
    reason)``.  ``out_dir`` must not exist yet: nothing is overwritten.
    """
    classify_lines(lines).write.partitionBy("reason").parquet(f"{out_dir}/classified")
    stored = lines.sparkSession.read.parquet(f"{out_dir}/classified")
    stored.where(F.col("reason").isNotNull()).select("value", "reason").write.parquet(f"{out_dir}/quarantine")
    return stored.where(F.col("reason").isNull()).select(*BOOK_COLUMNS)


def read_book_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of a header-less book text file (or folder of files): ``value``."""
    return spark.read.text(path)


def load_books(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read a book text file and parse it (see ``parse_books``)."""
    return parse_books(read_book_lines(spark, path), on_error=on_error)

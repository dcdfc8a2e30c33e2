"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

#: A word: a maximal run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Places for hashed values in ``likely_among``: 8 MB of bits, however many values there are.
PLACES = 1 << 26

#: White space beyond ASCII, for use in a character class.
WIDE_SPACES = r"\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves ``fold`` modulo ``folds``.

    A null id counts as the empty text, so every row is in exactly one fold.
    """
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.crc32(text) % folds == fold


def word_count(text_col: str) -> Column:
    """The number of words of a text; null counts as no text."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def likely_among(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` has one of the ``values`` in the column of that name, and a few others.

    Tells them by one bit for the hash of each value, so that rows with large
    texts can be left out before they are shuffled for an exact join.
    """
    if rows.schema[column].dataType != values.schema[column].dataType:  # equal values may differ in hash
        return rows
    place = F.pmod(F.xxhash64(column), F.lit(PLACES))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    taken = values.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
    taken = taken.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return rows.join(F.broadcast(taken), (part == F.col("part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``(text, label)`` for all labelled rows; those with a null id, text or label take no part.

    Only texts that are likely to have a label are shuffled.  They are at any
    number of labels, so that the space this takes grows with the texts.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    return likely_among(texts, known, "id").join(known.hint("merge"), "id").select("text", "label")


def in_slices(batches: Iterator[pa.RecordBatch], rows: int | None) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that none has more than ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows or max(1, batch.num_rows)):
            yield batch.slice(start, rows)


def add_from_text(
    docs: DataFrame,
    text_col: str,
    added: dict[str, DataType],
    compute: Callable[[list[str | None]], Sequence],
    rows: int | None = None,
) -> DataFrame:
    """Add columns that ``compute`` finds for a list of texts, one sequence per column.

    Columns of ``docs`` that have a new name are replaced; all others stay.
    At most ``rows`` texts are given at a time, or as many as Spark sends.
    """
    at_text = docs.columns.index(text_col)
    kept = [i for i, c in enumerate(docs.columns) if c not in added]
    schema = StructType([docs.schema.fields[i] for i in kept] + [StructField(n, t) for n, t in added.items()])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, rows):
            made = [pa.array(x) for x in compute(batch.column(at_text).to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *made], names=names)

    return docs.mapInArrow(run, schema)


def text_blocks(texts: Sequence[str | None], length: int = 1 << 22) -> Iterator[Sequence[str | None]]:
    """Successive texts of about ``length`` characters together; a longer one ends its block."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= length:
            yield texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield texts[first:]

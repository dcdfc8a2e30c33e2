"""JSON Lines feeds of the review site: businesses, reviewers and reviews.

Each feed is one JSON object per line.  The loaders read with a declared
schema, so a field missing from a record is null, undeclared fields are
ignored, and no inference pass runs over the data; values are taken
unchanged (no trimming or case folding).  ``read_json_lines`` infers the
schema instead, for exploring an unknown feed.

``load_reviews`` also sets aside records that cannot serve as reviews: a
line that is not valid JSON, or a record without a review_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("categories", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

REVIEWER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("average_stars", T.DoubleType()),
        T.StructField("friends", T.ArrayType(T.StringType())),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

_CORRUPT = "_corrupt_record"


def _broken() -> Column:
    """Whether a record is no valid JSON; one with a badly typed value is only kept as text too."""
    return F.col(_CORRUPT).isNotNull() & F.try_parse_json(_CORRUPT).isNull()


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines; with no ``schema`` the schema is inferred from the data."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def load_businesses(spark: SparkSession, path: str) -> DataFrame:
    """Typed businesses: ``(business_id, name, stars, review_count, categories, city)``."""
    return read_json_lines(spark, path, BUSINESS_SCHEMA)


def load_reviewers(spark: SparkSession, path: str) -> DataFrame:
    """Typed reviewers: ``(user_id, name, review_count, average_stars, friends)``."""
    return read_json_lines(spark, path, REVIEWER_SCHEMA)


def _raw_reviews(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(REVIEW_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .json(path)
    )


def load_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Typed reviews with a review_id; a value of the wrong type is null."""
    raw = _raw_reviews(spark, path)
    return raw.where(F.col("review_id").isNotNull() & ~_broken()).select(*REVIEW_SCHEMA.names)


def quarantined_reviews(spark: SparkSession, path: str) -> DataFrame:
    """``(record, reason)`` for lines that are not valid JSON or carry no review_id."""
    raw = _raw_reviews(spark, path)
    return raw.where(F.col("review_id").isNull() | _broken()).select(
        F.coalesce(F.col(_CORRUPT), F.to_json(F.struct(*REVIEW_SCHEMA.names))).alias("record"),
        F.when(_broken(), F.lit("unparsable")).otherwise(F.lit("missing_review_id")).alias("reason"),
    )


def store_reviews(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Write ``out_dir/reviews`` and the records set aside, ``out_dir/quarantine``; returns the stored reviews."""
    write_table(quarantined_reviews(spark, path), f"{out_dir}/quarantine")
    return write_table(load_reviews(spark, path), f"{out_dir}/reviews")


def inferred_fields(spark: SparkSession, path: str) -> DataFrame:
    """``(field, type, present)``: the fields inferred from a feed, and how many records hold each."""
    feed = read_json_lines(spark, path)
    if not feed.schema.fields:
        return spark.createDataFrame([], "field string, type string, present bigint")
    rows = [
        F.struct(
            F.lit(f.name).alias("field"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.count(F.col(f"`{f.name}`")).alias("present"),
        )
        for f in feed.schema.fields
    ]
    return feed.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a loaded feed as a Parquet table and return the stored table."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

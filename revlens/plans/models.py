"""Model jobs over the review tables of a data folder: train, then score every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import models
from revlens.operators.current import current_reviews
from revlens.sources.tables import read_table


def stars_from_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars expected from the text of every review on either site, learned from the partner's rated ones."""
    partner, own = (current_reviews(read_table(spark, data_dir, t)) for t in ("partner_reviews", "reviews"))
    source = F.when(F.col("split") == "new", "reviews").otherwise("partner_reviews")
    return models.stars_from_text(partner, own).select(source.alias("source"), "review_id", "predicted", "split")


def rating_matrix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.rating_matrix(current_reviews(read_table(spark, data_dir, "reviews")))

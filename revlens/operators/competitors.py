"""Competitors of a business: others close by that share a category.

Positions become points in space, in cubes whose side is the radius.  Two
places within the radius lie in the same or in touching cubes, whatever their
latitude, so a join by cube and category finds every pair.  Businesses alike in
place, categories and stars compete with the same others: they are joined as
one row that carries their number, so a place that holds very many of them, such
as a default position, makes no pair for each two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.business_stats import business_categories
from revlens.session import stored

EARTH_KM = 6371.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The great-circle distance between two positions in degrees."""
    lat, lon, other_lat, other_lon = (F.radians(c) for c in (lat, lon, other_lat, other_lon))
    chord = F.sin((other_lat - lat) / 2) ** 2 + F.cos(lat) * F.cos(other_lat) * F.sin((other_lon - lon) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _cube(side: float) -> list[Column]:
    """The cube that holds a position, by the whole sides from the centre of the earth."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(c * EARTH_KM / side).alias(name) for c, name in zip(point, "xyz")]


def nearby_competitors(businesses: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """``(business_id, competitors, better_rated, mean_stars)`` for every business_id.

    A business stands at its smallest (latitude, longitude), has the categories
    of all its rows and its highest stars.  ``better_rated`` is null without own
    stars, ``mean_stars`` without any competitor's.
    """
    places = businesses.groupBy("business_id").agg(F.min(F.struct("latitude", "longitude")).alias("at"), F.max("stars").alias("stars"))
    categories = business_categories(businesses).groupBy("business_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    alike = ["latitude", "longitude", "categories", "stars"]
    single = places.join(categories, "business_id", "left").select("business_id", "at.*", "categories", "stars")
    # Stored once: the joins below are then shuffled alike and hot cubes can be split.
    single = stored(single.withColumn("kind", F.xxhash64(*alike)))
    kinds = stored(single.where(F.col("categories").isNotNull()).groupBy("kind", *alike).agg(F.count("*").alias("n")))
    # A little more than the radius, for rounding.
    cube = _cube(radius_km * 1.0001)
    theirs = kinds.select(
        *[F.col(c).alias(f"other_{c}") for c in ("kind", *alike, "n")], *cube, F.explode("categories").alias("category")
    )
    steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    own = kinds.select("*", *cube, F.explode("categories").alias("category"))
    for axis in "xyz":
        own = own.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    # Pairs with several shared categories meet in each; the first one counts.
    first_shared = F.array_min(F.array_intersect("categories", "other_categories"))
    close = distance_km(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude")) <= radius_km
    others = F.col("other_n") - F.when(F.col("kind") == F.col("other_kind"), 1).otherwise(0)
    rated = F.when(F.col("other_stars").isNotNull(), others)
    # Merged, not broadcast: Spark judges both sides by their size before a row was repeated for cubes and categories.
    counts = (
        own.hint("merge").join(theirs, ["x", "y", "z", "category"])
        .where((F.col("category") == first_shared) & close)
        .groupBy("kind")
        .agg(
            F.sum(others).alias("competitors"),
            F.sum(F.when(F.col("other_stars") > F.col("stars"), others).otherwise(0)).alias("better"),
            F.sum(rated).alias("rated"),
            F.sum(rated * F.col("other_stars")).alias("stars_sum"),
        )
    )
    zero = F.lit(0).cast("long")
    return single.join(counts, "kind", "left").select(
        "business_id",
        F.coalesce("competitors", zero).alias("competitors"),
        F.when(F.col("stars").isNotNull(), F.coalesce("better", zero)).alias("better_rated"),
        F.when(F.col("rated") > 0, F.col("stars_sum") / F.col("rated")).alias("mean_stars"),
    )

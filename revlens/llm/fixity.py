"""Merkle fixity audit of replicated web archives.

An archive is a set of files of records, each at an offset.  Every record is
hashed; ranges of successive offsets are hashed from their records, ranges of
ranges from those, and so on up to one root per file.  Two replicas with equal
roots are equal.  Where roots differ, only the differing branches are opened,
level by level, down to the records that are changed, missing or extra.

Ranges are cut by offset, not by row number, so one missing record changes its
own branch and no other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.session import checkpoint_root

#: A leaf range covers this many bytes; every range above covers FAN of those below.
LEAF_BYTES, FAN = 1 << 18, 16


def warc_records(pages: DataFrame, files: int, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Lay pages out as WARC resource records: ``(file, offset, length, record_id, record)``.

    Pages go to ``files`` archive files by a hash of id and address and stand
    there in order of id.  A null address or body is written as an empty one.
    """
    body = F.encode(F.coalesce(F.col(body_col), F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col(url_col), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    made = pages.select(
        F.pmod(F.xxhash64(id_col, url_col), F.lit(files)).cast("int").alias("file"),
        F.col(id_col).alias("record_id"),
        F.concat(F.encode(head, "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"),
    ).withColumn("length", F.length("record").cast("long"))
    order = Window.partitionBy("file").orderBy("record_id", F.sha2("record", 256)).rowsBetween(Window.unboundedPreceding, -1)
    return made.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)).cast("long")).select(
        "file", "offset", "length", "record_id", "record"
    )


def record_hashes(records: DataFrame) -> DataFrame:
    """``(file, offset, record_id, hash)``: SHA-256 over place, length and bytes of every record."""
    place = F.concat_ws(":", F.col("offset"), F.length("record"))
    content = F.coalesce(F.sha2("record", 256), F.lit("none"))
    return records.select("file", "offset", "record_id", F.sha2(F.concat_ws("|", place, content), 256).alias("hash"))


def _range(level: int, leaf_bytes: int) -> Column:
    return F.floor(F.col("offset") / (leaf_bytes * FAN**level)).cast("long")


def build_tree(hashes: DataFrame, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """``(file, level, place, hash)``: one row per range, levels from 0 (leaves) to the root.

    Every range is hashed from the ordered hashes below it: the records of
    ``leaf_bytes`` bytes for a leaf, at most ``FAN`` ranges above.  All files
    get the levels that the longest one needs.
    """
    last = hashes.agg(F.max("offset")).first()[0] or 0
    levels, span = 1, leaf_bytes
    while span <= last:
        levels, span = levels + 1, span * FAN
    below = hashes.select("file", F.col("offset"), "hash")
    tree = []
    for level in range(levels):
        below = (
            below.groupBy("file", _range(level, leaf_bytes).alias("place"))
            .agg(F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("offset", "hash"))), lambda x: x["hash"]), ""), 256).alias("hash"))
            .withColumn("offset", F.col("place") * (leaf_bytes * FAN**level))
        )
        tree.append(below.select("file", F.lit(level).alias("level"), "place", "hash"))
    return reduce(DataFrame.unionByName, tree)


def audit(original: DataFrame, replica: DataFrame, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """``(file, offset, record_id, finding)``: where two replicas of an archive differ.

    Takes ``(file, offset, record_id, record)`` on both sides; ``finding`` is
    ``changed``, ``missing`` (only in the original) or ``extra`` (only in the
    replica).  A null record counts as bytes of its own kind.  Rows without
    file or offset take no part.  Several records at one place are compared
    as a whole.  Equal or empty archives give no rows.
    """
    spark = original.sparkSession
    checkpoint_root(spark)
    sides = []
    for records in (original, replica):
        placed = records.where(F.col("file").isNotNull() & F.col("offset").isNotNull())
        at = record_hashes(placed).groupBy("file", "offset").agg(
            F.min("record_id").alias("record_id"), F.array_join(F.sort_array(F.collect_list("hash")), "").alias("hash")
        )
        sides.append(at.checkpoint())
    # Both trees need the same levels, so they are built together.
    both = sides[0].withColumn("side", F.lit(0)).unionByName(sides[1].withColumn("side", F.lit(1)))
    tree = build_tree(both.select(F.struct("side", "file").alias("file"), "offset", "hash"), leaf_bytes).checkpoint()
    trees = [tree.where(F.col("file.side") == s).select("file.file", "level", "place", "hash") for s in (0, 1)]
    open_ranges = None
    for level in range((tree.agg(F.max("level")).first()[0] or 0), -1, -1):
        a, b = (t.where(F.col("level") == level).drop("level") for t in trees)
        if open_ranges is not None:  # descend only below ranges that differ
            inside = open_ranges.withColumnRenamed("place", "parent")
            a, b = (
                t.withColumn("parent", F.floor(F.col("place") / FAN)).join(inside, ["file", "parent"], "left_semi").drop("parent")
                for t in (a, b)
            )
        open_ranges = (
            a.join(b.withColumnRenamed("hash", "other"), ["file", "place"], "full")
            .where(~F.col("hash").eqNullSafe(F.col("other")))
            .select("file", "place")
            .checkpoint()
        )
    a, b = (
        s.withColumn("place", _range(0, leaf_bytes)).join(open_ranges, ["file", "place"], "left_semi") for s in sides
    )
    b = b.select("file", "offset", F.col("record_id").alias("other_id"), F.col("hash").alias("other"))
    finding = F.when(F.col("other").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    return (
        a.join(b, ["file", "offset"], "full")
        .where(~F.col("hash").eqNullSafe(F.col("other")))
        .select("file", "offset", F.coalesce("record_id", "other_id").alias("record_id"), finding.alias("finding"))
    )

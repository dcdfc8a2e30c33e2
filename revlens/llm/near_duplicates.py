"""Group near-duplicate texts by a chosen-path set similarity join.

Texts are sets of five-word shingles; two are linked if they share at least
three quarters of their union, and groups are the connected components.

*Paths.*  For each of several independent trees, every distinct set moves to
the node named by its minwise token, the shingle that one hash function ranks
lowest.  Similar sets choose the same token with a chance equal to their
similarity.  Nodes that are still large branch again, each set following two
further tokens.  Small nodes are compared exhaustively, by sketches, and give
the edges of a forest that spans their similar sets, never all pairs.  With 16
trees, two sets at the threshold miss each other about once in 10**8.

*Links.*  The forests join similar sets into clusters, loosely: the sketch
threshold lies five standard deviations below the real one.  Only the texts in
clusters are read again, and the exact links are found inside each cluster on
full sets.  A cluster too large for one task is dealt into parts that share
one text; only if that leaves it in pieces are the texts outside its largest
piece compared with all others, part by part.

Exact copies are represented by one text throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.components import connected_components
from revlens.llm.shingles import shingle_sets
from revlens.session import checkpoint_root

TREES, BRANCHES, LEVELS = 16, 2, 6
#: Minwise tokens for paths, and their lowest bytes for estimates: unlike tokens agree once in 256 times.
TOKENS, SKETCH = 32, 128
LOOSE = 0.55
LEAF_SETS = 4096
PART_SETS, PART_SHINGLES = 1024, 2_000_000
#: A table with at most this many rows of two numbers is sent to every task; a larger one is shuffled.
SHIPPED_ROWS = 500_000
_FACTORS = np.random.default_rng(75).integers(1, 2**63, size=SKETCH, dtype=np.uint64) | np.uint64(1)


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of ``SKETCH`` hash functions."""
    lowest = np.full(SKETCH, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(shingles), 2048):
        hashed = (shingles[at : at + 2048, None] * _FACTORS) >> np.uint64(32)
        lowest = np.minimum(lowest, hashed.min(axis=0).astype(np.uint32))
    return lowest


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made: dict[str, list] = {"n": [], "set_key": [], "tokens": [], "sketch": []}
        for shingles in shingle_sets(batch.column(1).to_pylist()):
            low = minwise(shingles) if len(shingles) else None
            made["n"].append(len(shingles))
            made["set_key"].append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            made["tokens"].append(None if low is None else low[:TOKENS].tobytes())
            made["sketch"].append(None if low is None else low.astype(np.uint8).tobytes())
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(v, k) for v, k in zip(made.values(), kinds))], names=["id", *made]
        )


def groups_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with the same first column, whole, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def connected_rows(near: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric boolean matrix is connected to."""
    root = np.full(len(near), -1)
    for i in range(len(near)):
        if root[i] < 0:
            root[i], new = i, near[i] & (root < 0)
            while new.any():
                root[new] = i
                new = near[new].any(axis=0) & (root < 0)
    return root


def _alike(sketches: np.ndarray) -> np.ndarray:
    """Which pairs of sketches agree in at least the loose share of their places."""
    least = int(LOOSE * SKETCH)
    if len(sketches) <= 32:
        return (sketches[:, None] == sketches).sum(axis=2) >= least
    out = np.empty((len(sketches), len(sketches)), dtype=bool)
    across = np.ascontiguousarray(sketches.T)
    for at in range(0, len(sketches), 256):
        agree = np.zeros((len(sketches[at : at + 256]), len(sketches)), dtype=np.uint8)
        for column in across:
            agree += column[at : at + 256, None] == column
        out[at : at + 256] = agree >= least
    return out


def _edges(groups: Iterator[pa.Table], roots: Callable[[pa.Table], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """An edge from every row to the root of its component, where that is another row."""
    for group in groups:
        root = roots(group)
        at = np.flatnonzero(root != np.arange(len(root)))
        if len(at):
            ids = group.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(at)), ids.take(pa.array(root[at]))], names=["src", "dst"])


def _compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def roots(group: pa.Table) -> np.ndarray:
        raw = b"".join(group.column("sketch").to_pylist())
        return connected_rows(_alike(np.frombuffer(raw, dtype=np.uint8).reshape(-1, SKETCH)))

    yield from _edges(groups_in_order(batches), roots)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first set that each is linked to, by exact sizes of intersections and unions.

    Intersections are counted as products of 0-1 matrices, a block of shingles
    at a time; shingles of one set only are left out.
    """
    size = np.array([len(s) for s in sets], dtype=np.float64)
    if len(sets) == 2:
        shared = np.full((2, 2), float(len(np.intersect1d(*sets, assume_unique=True))))
    else:
        _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), size.astype(np.int64))
        common = held[column] > 1
        column, row = (np.cumsum(held > 1) - 1)[column[common]], row[common]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        shared = np.zeros((len(sets), len(sets)), dtype=np.float64)
        width = max(64, 4_000_000 // len(sets))
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            here = slice(*np.searchsorted(column, [low, low + width]))
            block = np.zeros((len(sets), width), dtype=np.float32)
            block[row[here], column[here] - low] = 1
            shared += block @ block.T
    return connected_rows(100 * shared >= percent * (size[:, None] + size - shared))


def _shipped(pairs: DataFrame) -> DataFrame:
    """``pairs``, read from a checkpoint, marked for broadcast if it is short."""
    return F.broadcast(pairs) if pairs.count() <= SHIPPED_ROWS else pairs


def _node(path: Column, number: Column | int) -> Column:
    """The child of ``path`` that a set reaches by its minwise token of this number."""
    number = F.lit(number) if isinstance(number, int) else number
    return F.xxhash64(path, number, F.expr("tokens").substr(number * 4 + 1, F.lit(4)))


def similar_edges(sets: DataFrame, leaf_sets: int = LEAF_SETS, trees: int = TREES) -> DataFrame:
    """``(src, dst)``: edges that join all similar sets of ``(id, tokens, sketch)``, and some others."""
    at_node = sets.select("id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")).select(
        "id", "tokens", _node(F.col("tree"), F.col("tree")).alias("path")
    )
    edges = None
    for level in range(1, LEVELS + 1):
        # Read from a checkpoint, so that a join on a crowded node can be split.
        nodes = at_node.groupBy("path").agg(F.count("*").alias("held"), F.min("id").alias("first")).where("held > 1").checkpoint()
        crowded = nodes.where(F.col("held") > leaf_sets).select("path", "first")
        leaves = at_node.select("id", "path").join(nodes.where(F.col("held") <= leaf_sets).select("path"), "path")
        compared = (
            leaves.join(sets.select("id", "sketch"), "id")
            .select("path", "id", "sketch")
            .repartition("path")
            .sortWithinPartitions("path", "id")
            .mapInArrow(_compare_leaves, "src long, dst long")
        )
        edges = compared if edges is None else edges.union(compared)
        if crowded.isEmpty():
            break
        # Without the mark, the tokens of all texts would be shuffled for a few nodes.
        within = at_node.join(_shipped(crowded), "path")
        if level == LEVELS:
            # Sets that agree on so many tokens are alike; the exact step will tell.
            edges = edges.union(within.where("id != first").select("id", "first"))
            break
        # Which tokens come next depends on the path, so that trees stay independent.
        numbers = [F.pmod(F.xxhash64("path", F.lit(b)), F.lit(TOKENS)).cast("int") for b in range(BRANCHES)]
        at_node = (
            within.select("id", "tokens", F.explode(F.array_distinct(F.array(*[_node(F.col("path"), n) for n in numbers]))).alias("path"))
            .checkpoint()
        )
    return edges.distinct()


def _member_filter(members: DataFrame) -> tuple[int, np.ndarray]:
    """A bitmap of hashed ids: no member is missed, and few others pass."""
    bits = 1 << min(28, max(15, (16 * members.count()).bit_length()))
    place = F.pmod(F.xxhash64("id"), F.lit(bits)) + 1  # SQL's bitmaps count from 1
    rows = (
        members.groupBy(F.bitmap_bucket_number(place).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()  # 4 KB for each 32,768 bits
    )
    out = np.zeros((bits // 32768, 4096), dtype=np.uint8)
    for r in rows:
        out[r["part"] - 1] = np.frombuffer(bytes(r["bits"]), dtype=np.uint8)
    return bits, out.ravel()


def _packed_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``(id, size, packed)``: compressed texts of ``(id, text)`` whose id is in ``members`` (and a few more).

    A packed text takes less than half the room of its shingle hashes.
    """
    bits, bitmap = _member_filter(members)
    held = docs.sparkSession.sparkContext.broadcast(bitmap)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            chosen = batch.filter(pa.array((held.value[place // 8] >> (place % 8)) & 1 == 1))
            raw = [text.encode("utf-8", "replace") if text else b"" for text in chosen.column(1).to_pylist()]
            packed = pa.array([pa.compress(r, codec="zstd", asbytes=True) for r in raw], pa.binary())
            yield pa.RecordBatch.from_arrays([chosen.column(0), pa.array(map(len, raw), pa.int64()), packed], names=["id", "size", "packed"])

    placed = docs.select("id", "text", F.pmod(F.xxhash64("id"), F.lit(bits)).alias("place"))
    return placed.mapInArrow(read, "id long, size long, packed binary")


def _unpacked(sizes: list[int], packed: list[bytes]) -> Iterator[str]:
    for size, data in zip(sizes, packed):
        yield pa.decompress(data, decompressed_size=size, codec="zstd", asbytes=True).decode() if size else ""


def _linked(cells: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)``: exact links that span the components of each cell of ``(cell, id)``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def roots(group: pa.Table) -> np.ndarray:
            return linked_sets(list(shingle_sets(_unpacked(group.column("size").to_pylist(), group.column("packed").to_pylist()))), percent)

        yield from _edges(groups_in_order(batches), roots)

    return (
        texts.join(_shipped(cells.checkpoint()), "id")
        .select("cell", "id", "size", "packed")
        .repartition("cell")
        .sortWithinPartitions("cell", "id")
        .mapInArrow(compare, "src long, dst long")
    )


def _parts(docs: Column, shingles: Column, part_sets: int) -> Column:
    return F.ceil(F.greatest(docs / part_sets, shingles / PART_SHINGLES)).cast("int")


def _exact_components(clusters: DataFrame, texts: DataFrame, percent: int, part_sets: int) -> DataFrame:
    """``(id, component)`` for ``(id, n, cluster)``: components of the exact links in each cluster."""
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles"))
    parts = sizes.select("cluster", _parts(F.col("docs"), F.col("shingles"), part_sets).alias("parts")).checkpoint()
    dealt = clusters.join(parts, "cluster").select("id", "n", "cluster", "parts").checkpoint()
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.array(F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    # The cluster's first text stands in all of its parts and ties them together.
    cells = dealt.select("id", "cluster", F.explode(F.when(F.col("id") == F.col("cluster"), every).otherwise(own)).alias("part"))
    links = _linked(cells.select(F.xxhash64("cluster", "part").alias("cell"), "id"), texts, percent).checkpoint()
    found = connected_components(dealt.select("id"), links)
    divided = dealt.where("parts > 1").join(found, "id").checkpoint()
    if divided.isEmpty():
        return found
    pieces = divided.groupBy("cluster", "component").agg(F.count("*").alias("docs"))
    largest = (
        pieces.groupBy("cluster")
        .agg(F.max_by("component", F.struct("docs", "component")).alias("main"), F.max("docs").alias("main_docs"), F.sum("docs").alias("docs"))
        .where(F.col("docs") > F.col("main_docs"))
        .checkpoint()
    )
    if largest.isEmpty():
        return found
    minor = F.col("component") != F.col("main")
    rest = divided.join(largest, "cluster")
    outside = (F.col("docs") - F.col("main_docs")) / F.col("docs")
    share = rest.select("id", "cluster", minor.alias("minor"), F.ceil(F.col("parts") * outside).cast("int").alias("a"), F.col("parts").alias("b"))
    i = F.pmod(F.xxhash64("id"), F.when(F.col("minor"), F.col("a")).otherwise(F.col("b"))).cast("int")
    among = F.transform(F.sequence(F.lit(0), F.col("a") - 1), lambda j: F.xxhash64("cluster", F.lit(0), F.least(i, j), F.greatest(i, j)))
    across_minor = F.transform(F.sequence(F.lit(0), F.col("b") - 1), lambda j: F.xxhash64("cluster", F.lit(1), i, j))
    across_main = F.transform(F.sequence(F.lit(0), F.col("a") - 1), lambda j: F.xxhash64("cluster", F.lit(1), j, i))
    cells = share.select(
        "id", F.explode(F.when(F.col("minor"), F.concat(among, across_minor)).otherwise(across_main)).alias("cell")
    )
    more = _linked(cells, texts, percent)
    return connected_components(dealt.select("id"), links.union(more))


def near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_sets: int = LEAF_SETS,
    part_sets: int = PART_SETS,
) -> DataFrame:
    """``(<id_col>, n_shingles, component_id, kept)``, one row per row of ``docs``.

    Texts are linked if ``100 * shared >= percent * union`` over their distinct
    shingles (``percent`` from 75 up); ``component_id`` is the smallest id that
    a text is linked to, directly or through others, and ``kept`` marks that
    text.  Null texts and texts without words have no shingles and stand alone.
    Ids are whole numbers; rows with a null id are left out.  Of repeated ids
    each row is listed, and a repeated id ties its texts together.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = texts.mapInArrow(_sketched, "id long, n long, set_key binary, tokens binary, sketch binary").checkpoint()
    copies = (
        sketches.where("n > 0")
        .groupBy("set_key")
        .agg(F.min(F.struct("id", "n", "tokens", "sketch")).alias("s"), F.count("*").alias("copies"))
        .select("set_key", "copies", "s.*")
        .checkpoint()
    )
    edges = similar_edges(copies, leaf_sets).checkpoint()
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    clusters = connected_components(ends, edges).withColumnRenamed("component", "cluster")
    members = clusters.join(copies.groupBy("id").agg(F.max("n").alias("n")), "id").select("id", "n", "cluster").checkpoint()
    packed = _packed_texts(texts, members).checkpoint()
    linked = _exact_components(members, packed, percent, part_sets)
    # Copies and near copies only: most texts need neither table.
    first = copies.where("copies > 1").select("set_key", F.col("id").alias("first")).checkpoint()
    placed = sketches.select("id", "n", "set_key").join(first, "set_key", "left").withColumn("first", F.coalesce("first", "id"))
    placed = placed.join(linked.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("component", "first")
    return placed.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )

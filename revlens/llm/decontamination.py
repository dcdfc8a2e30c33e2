"""Find short test items inside long documents by MinHash containment search.

Items and documents are sets of five-word shingles.  A document contains an
item if it holds at least ``threshold`` of the item's shingles.  Comparing the
MinHash of the two sets fails when one is far larger, so the search is
partitioned by set size instead: items are put in classes by size, and an item
is represented by its ``k`` smallest shingle hashes (a bottom-k MinHash), where
``k`` is one more than the number of shingles that a document may miss in an
item of that class.  A document that contains the item then holds at least one
of the k, however long it is, so no pair is lost.  Documents are looked up
only in classes small enough for them, and every candidate pair is verified by
counting the item's shingles in the document's whole set.

Items are the stated query set.  They are sent to the tasks in blocks of
bounded size; a larger set takes more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegralType, LongType, StructField, StructType

from revlens.llm.columns import word_count
from revlens.llm.shingles import WIDTH, blocks, shingle_hashes, shingle_sets, word_hashes

#: Shingles of items sent to every task at a time (8 bytes each, and their sketches).
BLOCK_SHINGLES = 2_000_000
_FILTER_BITS = 20


class ItemIndex:
    """Sketches of one block of items, by size class."""

    def __init__(self, items: list[tuple[object, int, np.ndarray]], threshold: float, least_words: int):
        self.ids = [i for i, _, _ in items]
        self.sets = [s for _, _, s in items]
        self.threshold = threshold
        words = np.array([n for _, n, _ in items], dtype=np.int64)
        #: Items of fewer words than a shingle, by their number of words: hashes in order, and whose they are.
        self.short = {}
        for n in range(least_words, WIDTH):
            members = np.flatnonzero(words == n)
            if len(members):
                hashes = np.array([self.sets[m][0] for m in members])
                order = np.argsort(hashes, kind="stable")
                self.short[n] = hashes[order], members[order]
        size = np.where(np.isin(words, list(self.short)), 0, [len(s) for s in self.sets])
        size_class = np.frexp(size)[1]  # sizes from 2**(c-1) up to 2**c - 1
        self.classes = []
        for c in np.unique(size_class[size > 0]):
            k = int((1 - threshold) * (2.0**c - 1) + 1e-9) + 1
            members = np.flatnonzero((size_class == c) & (size > 0))
            sketches = [self.sets[m][:k] for m in members]
            hashes = np.concatenate(sketches)
            owners = np.repeat(members, [len(s) for s in sketches])
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
            seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.classes.append((int(size[members].min()), hashes[order], owners[order], seen))

    def candidates(self, shingles: np.ndarray, docs: np.ndarray, sizes: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of (document, item) that share a sketch hash; ``sizes``: shingles per document."""
        pairs: set[tuple[int, int]] = set()
        for least, hashes, owners, seen in self.classes:
            at = np.flatnonzero(seen[shingles >> np.uint64(64 - _FILTER_BITS)])
            at = at[sizes[docs[at]] >= self.threshold * least]
            low = np.searchsorted(hashes, shingles[at], "left")
            high = np.searchsorted(hashes, shingles[at], "right")
            for i in np.flatnonzero(high > low):
                pairs.update((int(docs[at[i]]), int(o)) for o in owners[low[i] : high[i]])
        return pairs


    def short_matches(self, words: np.ndarray, owner: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of (document, item) for items of a few words that stand in a document."""
        pairs: set[tuple[int, int]] = set()
        for n, (hashes, owners) in self.short.items():
            if len(words) < n:
                continue
            runs = shingle_hashes(words, n)
            low, high = (np.searchsorted(hashes, runs, side) for side in ("left", "right"))
            # Runs across two texts don't count.
            for i in np.flatnonzero((high > low) & (owner[: len(runs)] == owner[n - 1 :])):
                pairs.update((int(owner[i]), int(o)) for o in owners[low[i] : high[i]])
        return pairs


def _item_blocks(items: DataFrame, id_col: str, text_col: str, threshold: float, least_words: int) -> Iterator[ItemIndex]:
    """Indexes over all items with at least one word, each of bounded size."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())], names=schema.names)

    schema = StructType([StructField("id", items.schema[id_col].dataType), StructField("words", LongType()), StructField("shingles", BinaryType())])
    hashed = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), word_count(text_col).alias("words")).mapInArrow(sets, schema)
    hashed = hashed.where(F.length("shingles") > 0)
    total = hashed.agg(F.sum(F.length("shingles"))).first()[0] or 0
    parts = -(-total // (8 * BLOCK_SHINGLES))
    for part in range(parts):
        rows = hashed.where(F.pmod(F.xxhash64("shingles"), F.lit(parts)) == part).collect()
        if rows:
            found = [(r["id"], r["words"], np.frombuffer(bytes(r["shingles"]), dtype=np.uint64)) for r in rows]
            yield ItemIndex(found, threshold, least_words)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_col: str = "text",
    least_words: int = 3,
) -> DataFrame:
    """``(<doc_id>, <item_id>, shared, containment)``: items found in each document.

    ``shared`` counts the item's distinct shingles in the document and
    ``containment`` is their share of the item.  Null and empty texts have no
    shingles and match nothing.  An item of one to four words is one shingle.  It
    is found wherever its words follow each other, but with fewer than
    ``least_words`` only in a document that is the same few words.
    Repeated items and repeated documents each give rows of their own.  Empty
    tables give no rows.
    """
    given_type = items.schema[item_id].dataType
    whole = isinstance(given_type, IntegralType)
    schema = StructType(
        [
            StructField(doc_id, docs.schema[doc_id].dataType),
            StructField(item_id, LongType() if whole else given_type),
            StructField("shared", LongType()),
            StructField("containment", DoubleType()),
        ]
    )
    spark = docs.sparkSession
    out = None
    for index in _item_blocks(items, item_id, text_col, threshold, least_words):
        held = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (at + doc, item, shared)
                    for at, block in blocks(batch.column(1).to_pylist())
                    for doc, item, shared in matches(held.value, block)
                ]
                if rows:
                    index = held.value
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array([r[0] for r in rows])),
                            pa.array([index.ids[r[1]] for r in rows], items_type),
                            pa.array([r[2] for r in rows], pa.int64()),
                            pa.array([r[2] / len(index.sets[r[1]]) for r in rows], pa.float64()),
                        ],
                        names=schema.names,
                    )

        items_type = pa.int64() if whole else None
        found = docs.select(doc_id, text_col).mapInArrow(search, schema)
        out = found if out is None else out.unionByName(found)
    out = spark.createDataFrame([], schema) if out is None else out
    return out.withColumn(item_id, F.col(item_id).cast(given_type))


def matches(index: ItemIndex, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """``(text, item, shared shingles)`` for every item contained in one of ``texts``."""
    words, begins = word_hashes(texts)
    counts = np.diff(begins)
    # Runs of words across two texts are hashed too; the check below drops them.
    shingles = shingle_hashes(words) if len(words) >= WIDTH else words[:0]
    owner = np.repeat(np.arange(len(texts)), counts)[: len(shingles)]
    short = np.flatnonzero((counts > 0) & (counts < WIDTH))
    if len(short):
        whole = [shingle_hashes(words[begins[i] : begins[i + 1]]) for i in short]
        shingles, owner = np.concatenate([shingles, *whole]), np.concatenate([owner, short])
    text_of = np.repeat(np.arange(len(texts)), counts)
    yield from ((doc, item, 1) for doc, item in sorted(index.short_matches(words, text_of)))
    sets: dict[int, np.ndarray] = {}
    for doc, item in sorted(index.candidates(shingles, owner, np.maximum(counts - WIDTH + 1, counts > 0))):
        if doc not in sets:
            sets[doc] = np.unique(shingle_hashes(words[begins[doc] : begins[doc + 1]]))
        wanted = index.sets[item]
        at = np.minimum(np.searchsorted(sets[doc], wanted), len(sets[doc]) - 1)
        shared = int((sets[doc][at] == wanted).sum())
        if shared >= index.threshold * len(wanted):
            yield doc, item, shared

"""Exact top-k search by inner product, computed as tiled matrix products.

Query vectors and candidate vectors are packed into blocks of rows.  Every
query block meets every shard of candidate blocks once; each such tile is one
matrix product in one task, from which only the k best candidates of each
query leave.  These short lists then merge in a tree: first within groups of
tiles, then per query.  Memory per task is one tile, whatever the table sizes;
the work is the number of queries times the number of candidates, as an exact
search over a stated query set needs.

Components x are turned into the integer ``floor(scale * x)``, so scores are
exact 64-bit integers and ties are real ties (won by the smaller id).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS, CANDIDATE_ROWS = 1024, 4096
_LOW, _HIGH = -(2**63), 2**63 - 1
_BLOCK = "dim int, ids binary, cells binary"


def _quantised(vectors: pa.Array, scale: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions of the usable vectors and their integer components."""
    kept, rows = [], []
    for i, v in enumerate(vectors):
        if not v.is_valid or v.values.null_count:
            continue
        x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if len(x) and np.isfinite(x).all():
            y = np.floor(x * scale)
            big = np.abs(y) >= 2.0**63
            z = np.where(big, 0, y).astype(np.int64)
            z[big] = np.where(y[big] > 0, _HIGH, _LOW)
            kept.append(i)
            rows.append(z)
    return np.array(kept, dtype=np.int64), rows


def _packed(df: DataFrame, id_col: str, vector_col: str, scale: float, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one length each, built where the rows already are."""

    def block(dim: int, held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        held.sort(key=lambda x: x[0])
        ids = np.array([i for i, _ in held], dtype=np.int64)
        cells = np.stack([v for _, v in held])
        return pa.RecordBatch.from_pydict(
            {"dim": pa.array([dim], pa.int32()), "ids": [ids.tobytes()], "cells": [cells.tobytes()]}
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            kept, vectors = _quantised(batch.column(1), scale)
            for i, v in zip(kept, vectors):
                group = held.setdefault(len(v), [])
                group.append((int(ids[i]), v))
                if len(group) == rows:
                    yield block(len(v), held.pop(len(v)))
        for dim, group in held.items():
            yield block(dim, group)

    narrow = df.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    return narrow.mapInArrow(pack, _BLOCK)


def products(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``q`` and ``c``, exact, held to the 64-bit range.

    Double-precision products are exact while every partial sum stays below
    2**53; only rows with larger components take the slow path through
    Python integers.
    """
    limit = int((2**53 / max(1, q.shape[1])) ** 0.5)
    # Not np.abs: it overflows for the smallest 64-bit integer.
    wide = [(x.max(axis=1) >= limit) | (x.min(axis=1) <= -limit) for x in (q, c)]
    safe = [np.where(w[:, None], 0, x).astype(np.float64) for w, x in zip(wide, (q, c))]
    out = (safe[0] @ safe[1].T).astype(np.int64)
    for i in np.flatnonzero(wide[0]):
        out[i] = np.clip(c.astype(object) @ q[i].astype(object), _LOW, _HIGH).astype(np.int64)
    for j in np.flatnonzero(wide[1]):
        out[:, j] = np.clip(q.astype(object) @ c[j].astype(object), _LOW, _HIGH).astype(np.int64)
    return out


def best_of_tile(scores: np.ndarray, q_ids: np.ndarray, c_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each query's k best candidates other than its own id.

    ``c_ids`` is ascending, so among equal scores earlier columns come first.
    """
    rows, cols = [], []
    for i, own in enumerate(q_ids):
        others = np.flatnonzero(c_ids != own)
        s = scores[i, others]
        if len(s) > k:
            least = np.partition(s, len(s) - k)[len(s) - k]
            near = np.flatnonzero(s >= least)
            others, s = others[near], s[near]
        order = np.lexsort((others, ~s))[:k]  # ~s reverses the order without overflow
        rows += [i] * len(order)
        cols += others[order].tolist()
    return np.array(rows, dtype=np.int64), np.array(cols, dtype=np.int64)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 256.0,
    shards: int | None = None,
) -> DataFrame:
    """``(query_id, rank, <id_col>, score)``: the k candidates of highest inner product per query.

    Vectors that are null, empty or hold null or non-finite components, and
    rows without an id, take no part.  Only vectors of equal length meet.  A
    candidate with the query's own id is never returned.  A query id given
    several times counts once, with its smallest vector; a repeated candidate
    row counts each time.  A query with fewer than k candidates returns them
    all; empty tables return no rows.
    """
    shards = shards or int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = (
        queries.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    q = _packed(once, "id", "vector", scale, QUERY_ROWS).select(
        "dim",
        F.col("ids").alias("q_ids"),
        F.col("cells").alias("q_cells"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
    )
    c = _packed(candidates, id_col, vector_col, scale, CANDIDATE_ROWS).withColumn(
        "shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, q_raw, q_cells, c_raw, c_cells, shard in zip(*(x.to_pylist() for x in batch.columns)):
                q_ids, c_ids = (np.frombuffer(x, dtype=np.int64) for x in (q_raw, c_raw))
                tile = products(*(np.frombuffer(x, dtype=np.int64).reshape(-1, dim) for x in (q_cells, c_cells)))
                rows, cols = best_of_tile(tile, q_ids, c_ids, k)
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_id": q_ids[rows],
                        "found_id": c_ids[cols],
                        "score": tile[rows, cols],
                        "shard": np.full(len(rows), shard, dtype=np.int32),
                    }
                )

    # Merged, not broadcast: Spark judges the query blocks by their size before they were repeated for every shard.
    lists = (
        q.hint("merge").join(c, ["dim", "shard"])
        .select("dim", "q_ids", "q_cells", "ids", "cells", "shard")
        .mapInArrow(search, "query_id long, found_id long, score long, shard int")
    )
    order = (F.col("score").desc(), F.col("found_id").asc())
    fan = max(2, round(shards**0.5))
    for keys in (["query_id", F.col("shard") % fan], ["query_id"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        lists = lists.withColumn("rank", place).where(F.col("rank") <= k)
    return lists.select("query_id", "rank", F.col("found_id").alias(id_col), "score")

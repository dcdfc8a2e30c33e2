"""Distributed ranking helpers against plain sorting, with a hot group, ties and nulls."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from revlens.functions.ranking import dense_rank_desc, top_k_per_group, with_positions


def test_top_k_per_group_with_a_hot_group(spark):
    rng = random.Random(1)
    rows = [("hot", f"u{i:05d}", rng.randint(0, 50)) for i in range(3000)]
    rows += [(f"g{j}", f"u{i:05d}", rng.randint(0, 5)) for j in range(20) for i in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "grp string, user string, score int")
    got = top_k_per_group(df, ["grp"], [F.col("score").desc(), F.col("user").asc()], 3, salt_col="user")
    got = sorted((r.grp, r.rank, r.user) for r in got.collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        members = sorted((-s, u) for gg, u, s in rows if gg == g)[:3]
        want += [(g, i + 1, u) for i, (_, u) in enumerate(members)]
    assert got == sorted(want)


def test_dense_rank_ties_and_nulls(spark):
    values = [5.0, 3.0, 5.0, None, 1.0, 3.0, None, 4.5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r.id: r.rank for r in dense_rank_desc(df, "v", partitions=3).collect()}
    order = sorted({v for v in values if v is not None}, reverse=True)
    want = {i: (order.index(v) + 1 if v is not None else len(order) + 1) for i, v in enumerate(values)}
    assert got == want


def test_positions_are_a_permutation_in_key_order(spark):
    keys = [f"k{random.Random(2).randint(0, 10**9):010d}-{i}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.key: r.pos for r in with_positions(df, "key", partitions=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}

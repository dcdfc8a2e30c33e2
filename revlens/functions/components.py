"""Connected components of a graph given as vertex and edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import checkpoint_root


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, component)``: the smallest id that each vertex is connected to.

    ``vertices`` has ``id``, unique; ``edges`` has ``src`` and ``dst``, both
    vertices, in any direction and number.  Every round each vertex takes the
    smallest label among itself and its neighbours, then the label of that
    label, which shortens long chains quickly.  Labels only decrease and name
    a vertex of the same component, so they end at the component's minimum.

    In late rounds most vertices may carry one label.  Both sides of the join
    on labels are therefore read from checkpoints, so that each is shuffled
    for the join and adaptive execution can split the hot label.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("src", "dst").union(edges.select("dst", "src")).distinct().checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint()
    for _ in range(max_rounds):
        near = both.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id"))
        stepped = (
            labels.join(near.agg(F.min("label").alias("near")), "id", "left")
            .select("id", F.col("label").alias("old"), F.least("label", "near").alias("m"))
            .checkpoint()
        )
        if stepped.where(F.col("m") != F.col("old")).isEmpty():
            return stepped.select("id", F.col("m").alias("component"))
        labels = (
            stepped.select("id", "m")
            .join(stepped.select(F.col("id").alias("m"), F.col("m").alias("further")), "m")
            .select("id", F.col("further").alias("label"))
            .checkpoint()
        )
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")

"""Connected components of a graph given as pairs, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.session import materialize


def _star(pairs: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to its smallest neighbour."""
    around = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root"))) \
        if large else pairs
    least = around.groupBy("node").agg(F.min("root").alias("least")) \
        .select(F.col("node").alias("centre"), F.least("node", "least").alias("least"))
    linked = around.join(least, F.col("node") == F.col("centre"))
    if large:
        return linked.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
    return (linked.where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionByName(linked.select("node", F.col("least").alias("root"))).distinct())


def connected_components(pairs: DataFrame) -> DataFrame:
    """Columns node and root of every linked node: root is its component's smallest node.

    ``pairs`` has two long columns of the same names, in any order and repeated at will.
    Large and small stars alternate until nothing changes, which takes few rounds even for
    long chains. Each round is written to the shared folder, so a lost executor costs one
    round at most; a node with very many neighbours is aggregated before it is joined.
    """
    pairs = materialize(pairs.where("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct(), "components")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs
        before = state
        pairs = materialize(_star(_star(pairs, True), False), "components")

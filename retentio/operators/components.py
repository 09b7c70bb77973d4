"""Connected components of a graph given as pairs, in a number of rounds that grows with the logarithm of its width.

Each round first hangs every node's larger neighbours under its least one, then does the same among the smaller
neighbours of each node. A chain shrinks by a factor in every round, so one of thousands of links needs about a dozen. All
steps are grouped minimums and joins, and each round is written to the checkpoint folder, so lineage stays short. A node that
holds a large share of all pairs is only joined on its larger neighbours, from materialized tables, where adaptive execution
can split it; on the other side a node meets its smaller neighbours, which soon are one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.shared import materialize


def _with_least(pairs: DataFrame) -> DataFrame:
    """Add to each pair (node, other) the least of the node and all its others."""
    return pairs.join(_least(pairs), "node")


def _least(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("node").agg(F.min("other").alias("_o")).select("node", F.least("node", "_o").alias("least"))


def connected_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that is linked to a smaller or larger one; component is the least node of its own.

    Rows with a null on either side, and pairs of a node with itself, link nothing.
    """
    links = materialize(pairs.filter(F.col(left) != F.col(right))
                             .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other")).distinct())
    state = None
    while True:
        turned = links.select(F.col("other").alias("node"), F.col("node").alias("other"))
        least = materialize(_least(links.unionByName(turned)))
        hung = materialize(turned.join(least, "node")
                           .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        known = _with_least(hung)
        links = materialize(known.select(F.col("other").alias("node"), F.col("least").alias("other"))
                                 .filter(F.col("node") != F.col("other"))
                                 .unionByName(known.select("node", F.col("least").alias("other"))).distinct())
        before, state = state, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        if before == state:
            return links.select("node", F.col("other").alias("component")).unionByName(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())

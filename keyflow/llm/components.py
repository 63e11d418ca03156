"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node of its component: ``(node, component)``.

    Each pass ties the larger neighbours of every node to its smallest
    neighbour, then ties the smaller ones together, until every component is a
    star around its smallest node. Passes grow with the logarithm of the
    longest path. A node's neighbours are never gathered: their minimum is a
    partial aggregate that is joined back. Every pass writes its edges to the
    shared folder, so a lost executor costs one pass at most. Nodes without an
    edge to another node have no row; null nodes are ignored.
    """
    pairs = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    pairs, state = _stored(pairs)
    while True:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(pairs.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("m", "node").alias("m"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("m").alias("low")).distinct()
        low = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(low, "high").select(
            F.explode(F.array(F.struct("high", F.col("m").alias("low")), F.struct(F.col("low").alias("high"), F.col("m").alias("low")))).alias("e")
        ).select("e.*").where("high > low").distinct()
        pairs, now = _stored(small)
        if now == state:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                pairs.select("low", "low").distinct()
            )
        state = now


def _stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """The pairs written to the shared folder, and counts that only stay the same once nothing changes."""
    stored = materialize(pairs)
    return stored, tuple(stored.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

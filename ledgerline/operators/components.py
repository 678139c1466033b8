"""Connected components of an edge list by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest neighbour and
then every node's smaller neighbours on the smallest of them. Components
shrink to stars around their smallest node in a number of rounds that grows with
the logarithm of the longest chain, not with its length, and the edge list
never grows. Rounds run until nothing changes; there is no limit on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang(edges: DataFrame, smaller: bool) -> DataFrame:
    """One contraction: neighbours of ``u`` on one side of it move to ``u``'s smallest neighbour."""
    if smaller:
        near = edges
    else:
        near = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    least = near.groupBy("u").agg(F.min("v").alias("least"))
    joined = near.join(least.withColumn("least", F.least("least", "u")), "u")
    if smaller:
        moved = joined.select(F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")),
                                               F.struct(F.col("u"), F.col("least").alias("v")))))
    else:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.where(F.col("u") > F.col("v")).distinct()


def component_stars(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that is not its component's smallest.

    ``edges`` links ``a`` with ``b`` in either order; repeats, self-links and
    null ends are ignored. The smallest node of a component, and nodes without
    a link, have no row: they are their own component. Every round is written
    to the session's checkpoint folder.
    """
    stars = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        stars = _hang(_hang(stars, smaller=False), smaller=True).checkpoint()

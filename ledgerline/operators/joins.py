"""Joins: many-to-many inner, broadcast lookup, semi join and semi-join reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.skew import join_in_blocks

# Largest table broadcast to every task after a size check.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Rows of one key that meet as many of the other side in one join group.
DEFAULT_ROWS_PER_BLOCK = 20_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unmarked, so the join falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def inner_join(left: DataFrame, right: DataFrame, on: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
               sizes: DataFrame | None = None) -> DataFrame:
    """Many-to-many inner equi-join; a key with m and n rows gives m * n rows.

    A key with more than ``rows_per_block`` rows on either side is cut into blocks
    on both, and each pair of blocks is a join group of its own: no task gets
    more than ``rows_per_block`` squared rows of one key to write at a time. Null
    keys never match. ``sizes`` (see ``join_in_blocks``) saves counting the keys
    where a cheaper count is at hand.
    """
    left, right = (side.where(F.col(on).isNotNull()) for side in (left, right))
    if sizes is None:
        sizes = (left.select(on, F.lit(1).alias("_left"), F.lit(0).alias("_right"))
                 .union(right.select(on, F.lit(0), F.lit(1)))
                 .groupBy(on).agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right")))
    return join_in_blocks(left, right, sizes, on, rows_per_block)


def lookup_join(fact: DataFrame, dim: DataFrame, on: str,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join of every fact row to a small table with one row per key.

    Exactly one output row per fact row; a miss leaves the dimension columns null.
    The dimension is broadcast when its checked size allows, else shuffled.
    """
    return fact.join(bounded_broadcast(dim, max_broadcast_rows), on, "left")


def semi_join(big: DataFrame, small: DataFrame, on: str,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose key occurs in ``small``, each kept once."""
    keys = small.select(on).where(F.col(on).isNotNull()).distinct()
    return big.join(bounded_broadcast(keys, max_broadcast_rows), on, "left_semi")


def anti_join(big: DataFrame, small: DataFrame, on: str,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose key does not occur in ``small`` (a null key never occurs).

    The distinct keys of ``small`` are broadcast when their checked count
    allows, so a hot key of ``big`` never needs a shuffle.
    """
    keys = small.select(on).where(F.col(on).isNotNull()).distinct()
    return big.join(bounded_broadcast(keys, max_broadcast_rows), on, "left_anti")


def semi_join_reduced(small: DataFrame, big: DataFrame, on: str,
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Inner join after cutting the big side down to the small side's keys.

    Only the small side's distinct keys are broadcast; the big side is filtered
    in the scan stage, before its shuffle, and the join itself is the blocked
    many-to-many inner join.
    """
    reduced = semi_join(big, small, on)
    return inner_join(small, reduced, on, rows_per_block)


def union_tagged(tables: dict[str, DataFrame], key: str, payload: dict[str, object]) -> DataFrame:
    """Stack tables into one ``(key, source, payload)`` shape, tagged by source."""
    parts = []
    for tag, df in tables.items():
        parts.append(df.select(F.col(key).alias(key), F.lit(tag).alias("source"),
                               payload[tag].alias("payload")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

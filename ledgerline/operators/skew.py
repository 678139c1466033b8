"""Hot-key handling shared by the joins and the pair expansion.

A key that holds a large share of the rows would otherwise put all of them,
and everything they produce, into one task. ``join_in_blocks`` finds every key above
a row count on either side of a join and cuts both sides' rows of that key into
blocks of about that many rows. Each left block then meets each right block in a
join group of its own, so one group never holds more than two blocks, however
large the key grows.

Both sides learn a key's blocks without bringing its rows together. The largest hot keys
are sent to every task. Keys beyond ``BROADCAST_KEYS`` hold a small share of the rows each;
they are looked up by shuffle in ``SLICES`` slices per key, whatever the key.

A row's block and slice come from a hash of the row and of its input partition,
never from a random number, so a retried task puts every row in the same block
again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hot keys whose block counts are sent to every task, and the slices in which the rows of others look theirs up.
BROADCAST_KEYS = 100_000
SLICES = 32

BLOCKS = ["_left_block", "_right_block"]


class HotKeys(NamedTuple):
    """``(key, _left_blocks, _right_blocks)`` of the keys that need splitting: the largest, and the rest if any."""

    largest: DataFrame
    others: DataFrame | None


def hot_keys(sizes: DataFrame, key: str, rows_per_block: int) -> HotKeys | None:
    """The keys to split, or None without any.

    ``sizes`` has one row per key with its rows on each side, ``_left`` and ``_right``.
    """
    def blocks(rows: str) -> Column:
        return F.greatest(F.ceil(F.col(rows) / F.lit(rows_per_block)), F.lit(1)).cast("int").alias(f"{rows}_blocks")

    hot = sizes.where(F.greatest("_left", "_right") > rows_per_block).select(key, blocks("_left"), blocks("_right"))
    first = hot.limit(BROADCAST_KEYS + 1).toArrow()
    if not first.num_rows:
        return None
    if first.num_rows <= BROADCAST_KEYS:
        return HotKeys(sizes.sparkSession.createDataFrame(first), None)
    stored = hot.checkpoint()
    by_size = [F.greatest("_left_blocks", "_right_blocks").desc(), F.col(key)]
    largest = stored.orderBy(*by_size).limit(BROADCAST_KEYS).checkpoint()
    return HotKeys(largest, stored.join(F.broadcast(largest), key, "left_anti"))


def in_blocks(left: DataFrame, right: DataFrame, hot: HotKeys, key: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with the ``BLOCKS`` columns to join on beside ``key``.

    Every row lies in one block of its own side and is copied to each block of the other.
    """
    counts = ["_left_blocks", "_right_blocks"]

    def placed(df: DataFrame, own: str, other: str) -> DataFrame:
        spot = F.xxhash64(*df.columns, F.spark_partition_id())
        known = df.withColumn("_spot", spot).join(F.broadcast(hot.largest), key, "left")
        if hot.others is not None:
            copies = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
            others = hot.others.select(key, *(F.col(c).alias(f"{c}_other") for c in counts), copies.alias("_slice"))
            # Another hash than the one that picks the block, so that each slice has rows of every block.
            known = (known.withColumn("_slice", F.pmod(F.xxhash64("_spot"), F.lit(SLICES)).cast("int"))
                     .join(others, [key, "_slice"], "left")
                     .withColumns({c: F.coalesce(c, f"{c}_other") for c in counts}))
        own_blocks, other_blocks = (F.coalesce(F.col(f"{side}_blocks"), F.lit(1)) for side in (own, other))
        return known.select(
            *df.columns, F.pmod("_spot", own_blocks).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias(f"{other}_block"))

    return placed(left, "_left", "_right"), placed(right, "_right", "_left")


def join_in_blocks(left: DataFrame, right: DataFrame, sizes: DataFrame, key: str, rows_per_block: int) -> DataFrame:
    """Inner join on ``key`` in which no join group holds more than about ``rows_per_block`` rows of a side.

    ``sizes`` has each key's rows on each side, ``_left`` and ``_right``, or more.
    """
    hot = hot_keys(sizes, key, rows_per_block)
    if hot is None:
        return left.join(right, key)
    left, right = in_blocks(left, right, hot, key)
    return left.join(right, [key, *BLOCKS]).drop(*BLOCKS)

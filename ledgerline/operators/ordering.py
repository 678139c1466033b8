"""Sorts, positions and top-k.

A global position needs a total order, but numbering rows with a window that
has no partition would move every row through one task. ``with_position``
instead lets the range-partitioned sort run in parallel, counts the rows of
each sorted partition, and adds each partition's offset: only one small row
per partition ever meets in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: list[Column], pos: str = "pos",
                  partitions: int | None = None) -> DataFrame:
    """Sort by ``order`` and add the 1-based position of every row in that order.

    Rows are range-partitioned into a fixed number of partitions (the
    session's shuffle partitions unless given) and sorted inside each, and the
    sorted rows are stored in the session's checkpoint folder. Both the rows
    per partition and each row's index inside its partition come from that one
    copy, so they always belong together. The counts become offsets on a table
    of one row per partition.

    A per-row id taken before the shuffle is the last sort key, so rows that
    tie on ``order`` (one very common key, or many copies of one row) can be
    split across partitions instead of landing in one task, and a recomputed
    partition numbers its rows the same way.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(order) + [F.asc("_tie")]
    ranged = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(n, *keys)
    ordered = ranged.sortWithinPartitions(*keys).withColumn("_mid", F.monotonically_increasing_id()).drop("_tie").checkpoint()
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _PARTITION_SHIFT))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range partition: small by construction, so broadcasting it is safe.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    out = ordered.join(F.broadcast(offsets), "_part").withColumn(
        pos, (F.col("_offset") + local + 1).cast("bigint"))
    return out.select(pos, *df.columns)


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Each task keeps its own best ``k`` rows before anything is shuffled, so at
    most ``k`` rows per task move; the ranking window then sees at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select(rank, *df.columns)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their rank.

    Spark limits each group within each task before the shuffle
    (a partial window group limit), so a huge group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .where(F.col(rank) <= k))


def top_n_distinct(df: DataFrame, col: str, n: int = 100, rank: str | None = None,
                   rows_per_task: int | None = None) -> DataFrame:
    """The ``n`` largest distinct values of a column, largest first.

    The ``rows_per_task`` largest rows (duplicates included; default
    ``10 * n``) are taken with an ordered limit, so each task sends at most
    that many rows. Those rows hold the largest distinct values in order; when
    there are at least ``n`` of them, their smallest value is a threshold
    that no answer lies below. The threshold is a scalar subquery, so the
    distinct runs only on rows at or above it -- or on every row when heavy
    duplication left fewer than ``n`` distinct values in the head.
    """
    m = rows_per_task or 10 * n
    values = df.select(col).where(F.col(col).isNotNull())
    head = values.orderBy(F.desc(col)).limit(m)
    threshold = head.agg(
        F.when(F.count_distinct(col) >= n, F.min(col)).alias("_t")).scalar()
    kept = values.where(F.col(col) >= F.coalesce(threshold, F.col(col))).distinct()
    if rank is None:
        return kept.orderBy(F.desc(col)).limit(n)
    return top_k(kept, [F.desc(col)], n, rank)


def secondary_sort(df: DataFrame, first: str, second: str) -> DataFrame:
    """Order by ``first`` then ``second``, duplicates kept."""
    return df.orderBy(F.asc(first), F.asc(second))


def text_pair_order(first: str, second: str, descending: bool = False) -> list[Column]:
    """Byte-wise order on two strings; a null second sorts after every string."""
    if descending:
        return [F.desc(first), F.desc_nulls_last(second)]
    return [F.asc(first), F.asc_nulls_last(second)]

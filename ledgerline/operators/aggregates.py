"""Aggregates. All of them combine partially in each task before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def agg_max(df: DataFrame, col: str, alias: str = "max_value") -> DataFrame:
    """Global maximum: one partial maximum per task, then one final row.

    The maximum of no rows is null.
    """
    return df.agg(F.max(col).alias(alias))


def term_counts(df: DataFrame, term: str = "term", n: str = "n") -> DataFrame:
    """Number of rows per distinct term (64-bit counts)."""
    return df.groupBy(term).agg(F.count(F.lit(1)).alias(n))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(key).distinct()


def last_value_per_key(df: DataFrame, key: str, order_by: str, values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``order_by``.

    ``max_by`` over a struct keeps the winning row's fields together and
    aggregates partially, so a key with very many rows never meets in one task.
    """
    payload = F.struct(*[F.col(v) for v in values], F.col(order_by).alias("_order"))
    won = df.groupBy(key).agg(F.max_by(payload, F.col(order_by)).alias("_won"))
    return won.select(key, *[F.col(f"_won.{v}").alias(v) for v in values],
                      F.col("_won._order").alias(order_by))


def group_sorted_values(df: DataFrame, first: str, second: str, values: str = "values",
                        n: str | None = None) -> DataFrame:
    """Group by ``first`` with every ``second`` in ascending order, duplicates kept."""
    cols: list[Column] = [F.sort_array(F.collect_list(second)).alias(values)]
    if n:
        cols.append(F.count(F.lit(1)).alias(n))
    return df.groupBy(first).agg(*cols)

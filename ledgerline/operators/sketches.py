"""Approximate aggregates built on Spark's mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog sketch size: 2^16 buckets, about 0.4% relative standard error.
DISTINCT_LG_K = 16

# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, col: str, alias: str) -> DataFrame:
    """One row: an estimate of the number of distinct non-null values.

    Each task builds a HyperLogLog sketch of fixed size; the sketches merge
    in a final step, so memory does not grow with the data.
    """
    sketch = F.hll_sketch_agg(F.col(col), DISTINCT_LG_K)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, col: str, probabilities: list[float]) -> DataFrame:
    """``(p, value)`` rows: values whose rank is within n / 10000 of p * n.

    No rows when the column has no values.
    """
    qs = df.agg(F.percentile_approx(col, probabilities, QUANTILE_ACCURACY).alias("_q"))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return (qs.where(F.col("_q").isNotNull())
            .select(F.inline(F.arrays_zip(ps.alias("p"), F.col("_q").alias("value"))))
            .select(F.col("p").cast("double"), F.col("value").cast("bigint")))


def frequent_items(df: DataFrame, col: str, min_share: float, count_alias: str = "n_estimate") -> DataFrame:
    """Values making up at least ``min_share`` of the rows, with their counts.

    The counts are exact: a grouped count combines inside every task before
    the shuffle, and the total row count is a scalar subquery, so no row ever
    meets another outside its group.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_alias))
    return counts.where(F.col(count_alias) >= F.lit(min_share) * total)

"""Writers: delimited text lines, sorted bucket files, quarantines and staged tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.keys import bucket_of
from ledgerline.sources import attempts


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def write_lines(df: DataFrame, cols: list[Column | str], path: str, sep: str = "\t",
                mode: str = "errorifexists", **options: str) -> None:
    """Write one text line per row: the columns joined by ``sep``; null prints as ``null``.

    ``options`` are those of Spark's text writer, such as ``compression``.

    ``mode`` is Spark's save mode; the default ``errorifexists`` fails before
    writing anything when the folder exists. Jobs that replace earlier output
    write a fresh attempt folder instead (see ``attempts``).
    """
    df.select(F.concat_ws(sep, *[_text(c) for c in cols]).alias("value")).write.mode(mode).options(**options).text(path)


def write_key_value(df: DataFrame, key: Column | str, value: Column | str, path: str,
                    mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines."""
    write_lines(df, [key, value], path, "\t", mode)


def write_values(df: DataFrame, value: Column | str, path: str, mode: str = "errorifexists") -> None:
    """Write the value alone, one per line."""
    write_lines(df, [value], path, "\t", mode)


def write_sorted_buckets(df: DataFrame, first: str, second: str, n: int, path: str,
                         mode: str = "errorifexists") -> None:
    """Write rows into ``bucket=<b>`` folders, one file per non-empty bucket.

    The bucket is ``|first * 127 (32-bit)| mod n``, so all rows of one first
    value share a file; each file is ordered by (first, second).
    """
    with_bucket = df.withColumn("bucket", bucket_of(first, n))
    (with_bucket.repartition(n, "bucket")
     .sortWithinPartitions("bucket", first, second)
     .select("bucket", F.concat_ws("\t", _text(first), _text(second)).alias("value"))
     .write.mode(mode).partitionBy("bucket").text(path))


def write_quarantine(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rejected rows, with their ids and raw text, as Parquet."""
    rows.write.mode(mode).parquet(path)


def stage_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Save an intermediate table below ``path`` and continue from the saved copy, which is kept.

    A completely written copy is reused as is, so a rerun after a stop skips
    the work that produced it; after a partial write a fresh attempt is written
    beside the partial one, which is ignored.
    """
    done = attempts.latest_complete(spark, path)
    if done is None:
        done = attempts.fresh_attempt(path)
        df.write.parquet(done)
    return spark.read.parquet(done)

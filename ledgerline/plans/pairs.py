"""Secondary sort, bucketed export and per-key views of ``pair_lines``.

A line holds two whitespace-separated 32-bit integers; a missing token is 0
(so a blank line is (0, 0)) and later tokens are ignored. Any present token
that is not a 32-bit integer text makes the line invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import bucket_of, compare_pairs
from ledgerline.operators.aggregates import group_sorted_values
from ledgerline.operators.joins import lookup_join
from ledgerline.operators.ordering import secondary_sort, top_k_per_group, with_position
from ledgerline.plans.sql_text import int_sql
from ledgerline.sources import attempts
from ledgerline.sources.parsers import parse_pair_lines as parse_lines
from ledgerline.sources.parsers import valid_pairs
from ledgerline.sources.sinks import write_lines, write_quarantine, write_sorted_buckets
from ledgerline.sources.tables import read_table
from ledgerline.sources.text_files import scan_int_pairs, scan_ordered_lines

# Line ids per chunk when comparing each line with the previous valid one.
ORDER_CHECK_CHUNK = 1_000_000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pair_lines")


def parse_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its pair (null when invalid) and a validity flag."""
    return parse_lines(_lines(spark, tables_dir)).select("line_id", "first", "second", "valid")


def secondary_sort_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pairs ordered by first, then second, with their 1-based position."""
    pairs = valid_pairs(_lines(spark, tables_dir))
    return with_position(pairs, [F.asc("first"), F.asc("second")])


def secondary_sort_job(lines: DataFrame, output_dir: str) -> None:
    """Write the sorted pairs as ``first<TAB>second`` lines (part files in
    order) and the quarantine of invalid lines."""
    parsed = parse_lines(lines)
    write_quarantine(parsed.where(~F.col("valid")).select("line_id", "raw"), f"{output_dir}/quarantine")
    ordered = secondary_sort(parsed.where(F.col("valid")).select("first", "second"), "first", "second")
    write_lines(ordered, ["first", "second"], f"{output_dir}/sorted")


def pair_bucket_export(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each valid pair with the file bucket its first value goes to."""
    pairs = valid_pairs(_lines(spark, tables_dir))
    return pairs.select(bucket_of("first", n).alias("bucket"), "first", "second")


def pair_bucket_job(lines: DataFrame, output: str, n: int = 3) -> None:
    """Write valid pairs into ``n`` bucket folders, each file ordered by (first, second)."""
    write_sorted_buckets(valid_pairs(lines), "first", "second", n, output)


def pair_bucket_text_job(spark: SparkSession, source: str, output_dir: str, n: int = 3) -> None:
    """Sort the integer pairs of text files into one file for each of ``n`` buckets that has any.

    The files lie in ``buckets/bucket=<b>`` folders, ordered by first, then second; all
    lines of one first number share a file. Lines that hold no pair go to ``quarantine``. An
    ``output_dir`` that exists is left alone and fails the job.
    """
    attempts.require_absent(spark, output_dir)
    pairs = scan_int_pairs(spark, source, on_bad="null")
    write_quarantine(pairs.where(~F.col("valid")).select("value"), f"{output_dir}/quarantine")
    write_sorted_buckets(pairs.where("valid"), "first", "second", n, f"{output_dir}/buckets")


def read_buckets(spark: SparkSession, output_dir: str) -> DataFrame:
    """``[bucket, pos, line]``: the lines that ``pair_bucket_text_job`` wrote, by their number in their file."""
    lines = scan_ordered_lines(spark, f"{output_dir}/buckets").withColumn(
        "bucket", F.regexp_extract("line_id.file", r"/bucket=(\d+)/", 1).cast("int"))
    numbered = with_position(lines, [F.asc("bucket"), F.asc("line_id")])
    first = numbered.groupBy("bucket").agg(F.min("pos").alias("_first"))
    return lookup_join(numbered, first, "bucket").select("bucket", (F.col("pos") - F.col("_first") + 1).alias("pos"), "line")


def pair_value_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first value: all second values ascending, duplicates kept, and their number."""
    pairs = valid_pairs(_lines(spark, tables_dir))
    return group_sorted_values(pairs, "first", "second", "seconds", "n")


def pair_top_3_per_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first value, its three largest second values (duplicates separate)."""
    pairs = valid_pairs(_lines(spark, tables_dir))
    return top_k_per_group(pairs, ["first"], [F.desc("second")], 3).select("first", "rank", "second")


def pair_order_check(spark: SparkSession, tables_dir: str,
                     chunk: int = ORDER_CHECK_CHUNK) -> DataFrame:
    """Compare each valid line with the previous valid line in line_id order.

    Lines are cut into chunks of ``chunk`` consecutive line ids. Inside a
    chunk the previous line comes from a window; the first line of a chunk
    takes the last line of the nearest earlier non-empty chunk, found on the
    small table of one row per chunk. No step sees the whole file in one task.
    """
    pairs = valid_pairs(_lines(spark, tables_dir), keep=("line_id",))
    pairs = pairs.withColumn("_chunk", F.floor(F.col("line_id") / F.lit(chunk)))
    w = Window.partitionBy("_chunk").orderBy("line_id")
    inner = pairs.select(
        "_chunk", "line_id", "first", "second",
        F.lag("line_id").over(w).alias("prev_line_id"),
        F.lag("first").over(w).alias("prev_first"),
        F.lag("second").over(w).alias("prev_second"))
    last = pairs.groupBy("_chunk").agg(
        F.max_by(F.struct("line_id", "first", "second"), "line_id").alias("_last"))
    carried = last.select(
        "_chunk", F.lag("_last").over(Window.orderBy("_chunk")).alias("_carry"))
    joined = inner.join(carried, "_chunk", "left")
    prev_id = F.coalesce("prev_line_id", F.col("_carry.line_id"))
    prev_first = F.when(F.col("prev_line_id").isNotNull(), F.col("prev_first")).otherwise(F.col("_carry.first"))
    prev_second = F.when(F.col("prev_line_id").isNotNull(), F.col("prev_second")).otherwise(F.col("_carry.second"))
    out = joined.select(
        "line_id", prev_id.alias("prev_line_id"),
        compare_pairs(["first", "second"], [prev_first, prev_second]).cast("int").alias("cmp"))
    return out.where(F.col("prev_line_id").isNotNull())


# ------------------------------------------------------------ DuckDB statements of the results

_PAIRS_CTE = f"""tok AS (SELECT line_id, line, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM pair_lines),
p AS (SELECT line_id, line, t[1] AS t1, t[2] AS t2,
             {int_sql('t[1]', 'INTEGER')} AS p1, {int_sql('t[2]', 'INTEGER')} AS p2 FROM tok),
v AS (SELECT line_id, coalesce(line IS NOT NULL AND (t1 IS NULL OR p1 IS NOT NULL)
                                AND (t2 IS NULL OR p2 IS NOT NULL), false) AS valid,
             coalesce(p1, 0) AS first, coalesce(p2, 0) AS second FROM p),
ok AS (SELECT line_id, first, second FROM v WHERE valid)"""

SECONDARY_SORT_PAIRS_SQL = f"""WITH {_PAIRS_CTE}
SELECT row_number() OVER (ORDER BY first, second) AS pos, first, second FROM ok"""

PAIR_BUCKET_EXPORT_SQL = f"""WITH {_PAIRS_CTE}
SELECT CAST(abs((((CAST(first AS BIGINT) * 127 + 2147483648) % 4294967296) + 4294967296) % 4294967296
                - 2147483648) % 3 AS INTEGER) AS bucket, first, second FROM ok"""

PAIR_VALUE_GROUPS_SQL = f"""WITH {_PAIRS_CTE}
SELECT first, list_sort(list(second)) AS seconds, count(*) AS n FROM ok GROUP BY first"""

PAIR_TOP_3_PER_FIRST_SQL = f"""WITH {_PAIRS_CTE},
r AS (SELECT first, second, row_number() OVER (PARTITION BY first ORDER BY second DESC) AS rn FROM ok)
SELECT first, CAST(rn AS INTEGER) AS rank, second FROM r WHERE rn <= 3"""

PAIR_ORDER_CHECK_SQL = f"""WITH {_PAIRS_CTE},
l AS (SELECT line_id, first, second,
             lag(line_id) OVER (ORDER BY line_id) AS prev_line_id,
             lag(first) OVER (ORDER BY line_id) AS pf, lag(second) OVER (ORDER BY line_id) AS ps FROM ok)
SELECT line_id, prev_line_id,
       CAST(CASE WHEN first < pf OR (first = pf AND second < ps) THEN -1
                 WHEN first = pf AND second = ps THEN 0 ELSE 1 END AS INTEGER) AS cmp
FROM l WHERE prev_line_id IS NOT NULL"""

PARSE_PAIR_LINES_SQL = f"""WITH {_PAIRS_CTE}
SELECT line_id, CASE WHEN valid THEN first END AS first, CASE WHEN valid THEN second END AS second, valid FROM v"""

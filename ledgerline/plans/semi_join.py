"""The semi-join-reduced join of a comma-separated folder (``csv_lines``).

Lines of files whose path contains ``a.txt`` form the small side
(``key, a1, a2``); else files containing ``b.txt`` form the big side
(``key, b1, b2``). Quotes are ordinary characters, nothing is trimmed, keys
match byte for byte, and a line is usable with at least three fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import field, split_fields
from ledgerline.operators.aggregates import distinct_keys
from ledgerline.operators.joins import bounded_broadcast, inner_join, semi_join
from ledgerline.plans.sql_text import split_sql
from ledgerline.sources import attempts
from ledgerline.sources.parsers import (leading_key, route_by_path, route_semi_join_lines, routed_key_sizes,
                                        SEMI_JOIN_RULES)
from ledgerline.sources.sinks import write_lines, write_quarantine
from ledgerline.sources.tables import read_table
from ledgerline.sources.text_files import scan_routed_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines")


def parse_semi_join_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each routed, non-empty line with its side, field count, key and next two fields."""
    return route_semi_join_lines(_lines(spark, tables_dir))


def _sides(csv_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = route_semi_join_lines(csv_lines)
    small = parsed.where(F.col("side") == "small")
    big = parsed.where(F.col("side") == "big")
    return small, big


def _usable_small(small: DataFrame) -> DataFrame:
    return small.where(F.col("n_fields") >= 3).select(
        F.col("key").alias("k"), F.col("f2").alias("a1"), F.col("f3").alias("a2"))


def reduced_join(csv_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, short_big_lines)``.

    ``rows`` is ``[k, a1, a2, b1, b2]``: big-side lines are first cut down to
    keys present on the usable small side (a broadcast of the checked key set,
    applied before any shuffle), then inner-joined many to many.
    ``short_big_lines`` are the big-side lines that passed the key filter but
    have fewer than three fields.
    """
    small, big = _sides(csv_lines)
    usable_small = _usable_small(small)
    keys = bounded_broadcast(usable_small.select("k").distinct())
    filtered = big.withColumnRenamed("key", "k").join(keys, "k", "left_semi")
    short = filtered.where(F.col("n_fields") < 3).select("path", "line_no", F.col("k").alias("key"))
    usable_big = filtered.where(F.col("n_fields") >= 3).select(
        "k", F.col("f2").alias("b1"), F.col("f3").alias("b2"), "path", "line_no")
    sizes = routed_key_sizes(csv_lines, ",", SEMI_JOIN_RULES, "k", "small", "big")
    rows = inner_join(usable_small, usable_big, "k", sizes=sizes).select("k", "a1", "a2", "b1", "b2")
    return rows, short


def semi_join_reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join of usable small and big lines on the key, after the key filter."""
    rows, _ = reduced_join(_lines(spark, tables_dir))
    return rows


def semi_join_job(csv_lines: DataFrame, output_dir: str) -> None:
    """Write ``k<TAB>a1<TAB>a2<TAB>b1<TAB>b2`` lines, and quarantine short lines of
    either side whose key is in the small side's key set."""
    rows, short_big = reduced_join(csv_lines)
    small, _ = _sides(csv_lines)
    keys = _usable_small(small).select(F.col("k").alias("key")).distinct()
    short_small = small.where(F.col("n_fields") < 3).join(keys, "key", "left_semi").select(
        "path", "line_no", "key")
    write_quarantine(short_big.unionByName(short_small), f"{output_dir}/quarantine")
    write_lines(rows, ["k", "a1", "a2", "b1", "b2"], f"{output_dir}/joined")


def semi_join_text_job(spark: SparkSession, source: str, output_dir: str) -> None:
    """``semi_join_job`` over a mixed folder of comma-separated text files, told apart by their paths.

    An ``output_dir`` that exists is left alone and fails the job.
    """
    attempts.require_absent(spark, output_dir)
    semi_join_job(scan_routed_lines(spark, source, SEMI_JOIN_RULES), output_dir)


def _keyed(csv_lines: DataFrame) -> DataFrame:
    """Non-empty routed lines with the text before their first comma as key,
    and fields 2 and 3 after dropping trailing empty fields."""
    side = route_by_path(F.col("path"), SEMI_JOIN_RULES)
    fields = split_fields(F.col("line"), ",")
    return (csv_lines.where(side.isNotNull() & (F.col("line") != ""))
            .select("path", "line_no", side.alias("side"),
                    leading_key(F.col("line"), ",").alias("key"),
                    field(fields, 2).alias("b1"), field(fields, 3).alias("b2")))


def small_side_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct first fields of the small side's lines; a line of commas only has none."""
    small, _ = _sides(_lines(spark, tables_dir))
    return distinct_keys(small.where(F.col("key").isNotNull()), "key")


def big_side_semi_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Big-side lines whose key occurs on the small side, each once, without a join product."""
    keyed = _keyed(_lines(spark, tables_dir))
    small = keyed.where(F.col("side") == "small")
    big = keyed.where(F.col("side") == "big")
    return semi_join(big, small, "key").select("path", "line_no", "key", "b1", "b2")


def unmatched_small_side_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable small-side keys that no usable big-side line shares, with their line counts."""
    small, big = _sides(_lines(spark, tables_dir))
    usable_small = small.where(F.col("n_fields") >= 3)
    usable_big_keys = big.where(F.col("n_fields") >= 3).select("key").distinct()
    missing = usable_small.join(usable_big_keys, "key", "left_anti")
    return missing.groupBy("key").agg(F.count(F.lit(1)).alias("small_lines"))


# ------------------------------------------------------------ DuckDB statements of the results

_SIDES_CTE = f"""s AS (SELECT path, line_no, line,
             CASE WHEN contains(path, 'a.txt') THEN 'small' WHEN contains(path, 'b.txt') THEN 'big' END AS side,
             {split_sql('line', 44)} AS f FROM csv_lines),
r AS (SELECT path, line_no, side, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS key, f[2] AS f2, f[3] AS f3,
             split_part(line, ',', 1) AS lead_key
      FROM s WHERE side IS NOT NULL AND line <> ''),
sm AS (SELECT key AS k, f2 AS a1, f3 AS a2 FROM r WHERE side = 'small' AND n_fields >= 3),
bg AS (SELECT key AS k, f2 AS b1, f3 AS b2 FROM r WHERE side = 'big' AND n_fields >= 3)"""

SEMI_JOIN_REDUCED_SQL = f"""WITH {_SIDES_CTE} SELECT k, a1, a2, b1, b2 FROM sm JOIN bg USING (k)"""

PARSE_SEMI_JOIN_LINES_SQL = f"""WITH {_SIDES_CTE} SELECT path, line_no, side, n_fields, key, f2, f3 FROM r"""

SMALL_SIDE_KEYS_SQL = f"""WITH {_SIDES_CTE} SELECT DISTINCT key FROM r WHERE side = 'small' AND n_fields > 0"""

BIG_SIDE_SEMI_FILTER_SQL = f"""WITH {_SIDES_CTE}
SELECT path, line_no, lead_key AS key, f2 AS b1, f3 AS b2 FROM r
WHERE side = 'big' AND lead_key IN (SELECT lead_key FROM r WHERE side = 'small')"""

UNMATCHED_SMALL_SIDE_KEYS_SQL = f"""WITH {_SIDES_CTE}
SELECT k AS key, count(*) AS small_lines FROM sm WHERE k NOT IN (SELECT k FROM bg) GROUP BY k"""

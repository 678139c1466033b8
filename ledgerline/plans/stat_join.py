"""The many-to-many join of a mixed folder of two tables (``stat_lines``).

Files whose path contains ``tb_b`` hold ``id, statyear, num`` lines; else
files whose path contains ``tb_a`` hold ``id, name`` lines; other files are
ignored. Empty and short lines are dropped, nothing is trimmed, and ids match
only when byte-equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import parse_integer, trim_control
from ledgerline.operators.joins import inner_join, union_tagged
from ledgerline.operators.ordering import top_k
from ledgerline.plans.sql_text import int_sql, split_sql, trim_sql
from ledgerline.sources import attempts
from ledgerline.sources.parsers import route_stat_lines, routed_key_sizes, STAT_RULES
from ledgerline.sources.sinks import write_lines
from ledgerline.sources.tables import read_table
from ledgerline.sources.text_files import scan_routed_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stat_lines")


def sides(stat_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The routed ``a`` (id, name) and ``b`` (id, statyear, num) tables."""
    routed = route_stat_lines(stat_lines)
    a = routed.where(F.col("side") == "a").select("id", "name")
    b = routed.where(F.col("side") == "b").select("id", "statyear", "num", "path", "line_no")
    return a, b


def joined(stat_lines: DataFrame) -> DataFrame:
    """``[id, name, statyear, num]``: one row per pair of an a line and a b line with equal id."""
    a, b = sides(stat_lines)
    sizes = routed_key_sizes(stat_lines, "\t", STAT_RULES, "id", "a", "b")
    return inner_join(a, b, "id", sizes=sizes).select("id", "name", "statyear", "num")


def route_stat_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept line with its side and parsed fields."""
    return route_stat_lines(_lines(spark, tables_dir))


def reduce_side_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The many-to-many inner join of the two tables on the text id."""
    return joined(_lines(spark, tables_dir))


def reduce_side_join_job(stat_lines: DataFrame, output: str) -> None:
    """Write ``id<TAB> name statyear num`` lines (the value starts with a space)."""
    rows = joined(stat_lines)
    value = F.concat(F.lit(" "), F.concat_ws(" ", "name", "statyear", "num"))
    write_lines(rows, ["id", value], output)


def reduce_side_join_text_job(spark: SparkSession, source: str, output: str) -> None:
    """``reduce_side_join_job`` over a mixed folder of text files, told apart by their paths.

    An ``output`` that exists is left alone and fails the job.
    """
    attempts.require_absent(spark, output)
    reduce_side_join_job(scan_routed_lines(spark, source, STAT_RULES), output)


def tagged_stat_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tables stacked as ``(id, source, payload)``; selecting a source recovers it."""
    routed = route_stat_lines(_lines(spark, tables_dir))
    a = routed.where(F.col("side") == "a")
    b = routed.where(F.col("side") == "b")
    return union_tagged({"a": a, "b": b}, "id", {
        "a": F.col("name"),
        "b": F.concat_ws(" ", "statyear", "num"),
    })


def yearly_totals_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the joined rows' integer numbers per (id, name, statyear).

    Equal to summing over the many-to-many join, but computed without it:
    side a is counted per (id, name), side b summed and counted per
    (id, statyear), and only those aggregates are joined, so a hot id's
    product is never built.
    """
    a, b = sides(_lines(spark, tables_dir))
    num = parse_integer(F.col("num"), "bigint")
    names = a.groupBy("id", "name").agg(F.count(F.lit(1)).alias("_a"))
    years = (b.where(num.isNotNull()).withColumn("_num", num).groupBy("id", "statyear")
             .agg(F.sum("_num").alias("_sum"), F.count(F.lit(1)).alias("_b")))
    return names.join(years, "id").select(
        "id", "name", "statyear",
        (F.col("_a") * F.col("_sum")).alias("total"), (F.col("_a") * F.col("_b")).alias("n_lines"))


def join_key_skew_report(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` ids producing the most joined rows, from per-side line counts.

    No join rows are built: each side is counted per id and the counts multiplied.
    """
    a, b = sides(_lines(spark, tables_dir))
    ca = a.groupBy("id").agg(F.count(F.lit(1)).alias("a_lines"))
    cb = b.groupBy("id").agg(F.count(F.lit(1)).alias("b_lines"))
    both = ca.join(cb, "id").withColumn("output_rows", F.col("a_lines") * F.col("b_lines"))
    return top_k(both, [F.desc("output_rows"), F.asc("id")], k).select(
        "rank", "id", "a_lines", "b_lines", "output_rows")


def file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, empty lines, blank (whitespace-only) lines and the largest line number."""
    lines = _lines(spark, tables_dir)
    blank = (F.col("line") != "") & (trim_control("line") == "")
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line") == "", 1)).alias("empty_lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.max("line_no").alias("max_line_no"))


# ------------------------------------------------------------ DuckDB statements of the results

_ROUTED_CTE = f"""s AS (SELECT path, line_no, line,
             CASE WHEN contains(path, 'tb_b') THEN 'b' WHEN contains(path, 'tb_a') THEN 'a' END AS side,
             {split_sql('line', 9)} AS f FROM stat_lines),
r AS (SELECT path, line_no, side, f[1] AS id,
             CASE WHEN side = 'a' THEN f[2] END AS name,
             CASE WHEN side = 'b' THEN f[2] END AS statyear,
             CASE WHEN side = 'b' THEN f[3] END AS num
      FROM s WHERE side IS NOT NULL AND line <> '' AND len(f) >= CASE WHEN side = 'a' THEN 2 ELSE 3 END),
a AS (SELECT id, name FROM r WHERE side = 'a'),
b AS (SELECT id, statyear, num FROM r WHERE side = 'b'),
j AS (SELECT a.id, a.name, b.statyear, b.num FROM a JOIN b USING (id))"""

REDUCE_SIDE_JOIN_SQL = f"""WITH {_ROUTED_CTE} SELECT id, name, statyear, num FROM j"""

ROUTE_STAT_FILES_SQL = f"""WITH {_ROUTED_CTE} SELECT path, line_no, side, id, name, statyear, num FROM r"""

TAGGED_STAT_UNION_SQL = f"""WITH {_ROUTED_CTE}
SELECT id, side AS source, CASE WHEN side = 'a' THEN name ELSE statyear || ' ' || num END AS payload FROM r"""

YEARLY_TOTALS_BY_NAME_SQL = f"""WITH {_ROUTED_CTE},
n AS (SELECT id, name, statyear, {int_sql('num', 'BIGINT')} AS v FROM j)
SELECT id, name, statyear, CAST(sum(v) AS BIGINT) AS total, count(*) AS n_lines
FROM n WHERE v IS NOT NULL GROUP BY id, name, statyear"""

JOIN_KEY_SKEW_REPORT_SQL = f"""WITH {_ROUTED_CTE},
ca AS (SELECT id, count(*) AS a_lines FROM a GROUP BY id),
cb AS (SELECT id, count(*) AS b_lines FROM b GROUP BY id),
c AS (SELECT id, a_lines, b_lines, a_lines * b_lines AS output_rows FROM ca JOIN cb USING (id))
SELECT CAST(row_number() OVER (ORDER BY output_rows DESC, id) AS INTEGER) AS rank, id, a_lines, b_lines, output_rows
FROM c ORDER BY output_rows DESC, id LIMIT 20"""

FILE_LINE_COUNTS_SQL = f"""SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND {trim_sql('line')} = '') AS blank_lines,
       max(line_no) AS max_line_no
FROM stat_lines GROUP BY path"""

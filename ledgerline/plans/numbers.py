"""Maximum, distinct top-N, profile and quantiles of ``number_lines``.

A line is valid when, after trimming U+0000..U+0020, it is an optional sign
and ASCII digits within the signed 64-bit range. Invalid lines are set aside,
never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import agg_max
from ledgerline.operators.ordering import top_n_distinct
from ledgerline.operators.sketches import approx_quantiles
from ledgerline.plans.sql_text import int_sql, trim_sql
from ledgerline.sources import attempts
from ledgerline.sources.parsers import parse_number_lines as parse_lines
from ledgerline.sources.parsers import valid_numbers
from ledgerline.sources.sinks import write_quarantine, write_values
from ledgerline.sources.tables import read_table
from ledgerline.sources.text_files import scan_longs

QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "number_lines")


def parse_number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its 64-bit value (null when invalid) and a validity flag."""
    return parse_lines(_lines(spark, tables_dir)).select("line_id", "value", "valid")


def max_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest valid value, or null when none is valid."""
    return agg_max(valid_numbers(_lines(spark, tables_dir)), "value", "max_value")


def top_100_distinct_values(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` largest distinct valid values, ranked from 1 (the largest)."""
    return top_n_distinct(valid_numbers(_lines(spark, tables_dir)), "value", n, rank="rank")


def number_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts, valid and invalid lines, distinct values and range, in one pass."""
    parsed = parse_lines(_lines(spark, tables_dir))
    return parsed.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_invalid"),
        F.count_distinct("value").alias("n_distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def approx_number_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the valid values."""
    return approx_quantiles(valid_numbers(_lines(spark, tables_dir)), "value", QUANTILE_PROBABILITIES)


def number_jobs(lines: DataFrame, output_dir: str, n: int = 100) -> None:
    """Write the maximum, the top ``n`` distinct values (one per line,
    largest first) and the quarantine of invalid lines under ``output_dir``."""
    parsed = parse_lines(lines)
    write_quarantine(parsed.where(~F.col("valid")).select("line_id", "raw"), f"{output_dir}/quarantine")
    valid = parsed.where(F.col("valid")).select("value")
    write_values(agg_max(valid, "value", "max_value").where(F.col("max_value").isNotNull()),
                 "max_value", f"{output_dir}/max")
    top = top_n_distinct(valid, "value", n, rank="rank").coalesce(1).sortWithinPartitions("rank")
    write_values(top, "value", f"{output_dir}/top")


def top_values_text_job(spark: SparkSession, source: str, output: str, n: int = 100, on_bad: str = "fail") -> None:
    """Write the ``n`` largest distinct numbers of text files to one text file, largest first.

    ``on_bad`` says what an unreadable line does: ``fail`` stops the job before it
    writes, ``drop`` and ``null`` leave the line out. An ``output`` that exists is
    left alone and fails the job.
    """
    attempts.require_absent(spark, output)
    # Stored first, so that every line has been read before anything is written.
    values = scan_longs(spark, source, on_bad).checkpoint()
    top = top_n_distinct(values, "value", n, rank="rank").coalesce(1).sortWithinPartitions("rank")
    write_values(top, "value", output)


# ------------------------------------------------------------ DuckDB statements of the results

_PARSED_CTE = f"""p AS (SELECT line_id, {int_sql(trim_sql('value'), 'BIGINT')} AS v FROM number_lines)"""

MAX_VALUE_SQL = f"""WITH {_PARSED_CTE} SELECT max(v) AS max_value FROM p"""

TOP_100_DISTINCT_VALUES_SQL = f"""WITH {_PARSED_CTE},
d AS (SELECT DISTINCT v AS value FROM p WHERE v IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS rank, value
FROM d ORDER BY value DESC LIMIT 100"""

PARSE_NUMBER_LINES_SQL = f"""WITH {_PARSED_CTE} SELECT line_id, v AS value, v IS NOT NULL AS valid FROM p"""

NUMBER_FILE_PROFILE_SQL = f"""WITH {_PARSED_CTE}
SELECT count(*) AS n_lines, count(v) AS n_valid, count(*) - count(v) AS n_invalid,
       count(DISTINCT v) AS n_distinct, min(v) AS min_value, max(v) AS max_value FROM p"""

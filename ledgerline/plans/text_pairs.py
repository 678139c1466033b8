"""Orderings of string pairs (``word_pairs``), by UTF-8 bytes.

No trimming, case folding or normalisation. Spark's default string order is
byte order of the UTF-8 encoding, so '10' < '9' < 'B' < 'a' and a
supplementary character sorts after U+FF5E.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ordering import text_pair_order, with_position
from ledgerline.sources.sinks import write_lines
from ledgerline.sources.tables import read_table


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_pairs").select("first", "second")


def text_pairs_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows by first, then second, ascending; a null second last."""
    return with_position(_pairs(spark, tables_dir), text_pair_order("first", "second"))


def text_pairs_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows by first, then second, descending; a null second last within its first."""
    return with_position(_pairs(spark, tables_dir), text_pair_order("first", "second", True))


def text_pairs_by_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows by first only; rows sharing a first are adjacent."""
    return with_position(_pairs(spark, tables_dir), [F.asc("first")])


def text_pairs_job(pairs: DataFrame, output: str, descending: bool = False) -> None:
    """Write ``first<TAB>second`` lines in order (part files in order)."""
    ordered = pairs.orderBy(*text_pair_order("first", "second", descending))
    write_lines(ordered, ["first", "second"], output)


# ------------------------------------------------------------ DuckDB statements of the results

TEXT_PAIRS_ASCENDING_SQL = """SELECT row_number() OVER (ORDER BY first, second NULLS LAST) AS pos, first, second
FROM word_pairs"""

TEXT_PAIRS_DESCENDING_SQL = """SELECT row_number() OVER (ORDER BY first DESC, second DESC NULLS LAST) AS pos, first, second
FROM word_pairs"""

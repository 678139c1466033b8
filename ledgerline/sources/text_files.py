"""Readers for plain text files: one row per line, parsed by position.

There is no header, quoting or schema inference. ``on_bad`` decides what a
reader does with a line it cannot parse: ``"fail"`` stops the job with an
error naming the line, ``"drop"`` skips it and ``"null"`` keeps it with null
fields and ``valid = false``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import field, parse_integer, split_fields, trim_control
from ledgerline.sources import parsers
from ledgerline.sources.parsers import route_by_path

_ON_BAD = ("fail", "drop", "null")


def _apply_on_bad(df: DataFrame, valid: Column, on_bad: str, what: str) -> DataFrame:
    if on_bad not in _ON_BAD:
        raise ValueError(f"on_bad must be one of {_ON_BAD}")
    if on_bad == "drop":
        return df.where(valid)
    if on_bad == "fail":
        checked = F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"unreadable {what}: "), F.coalesce(F.col("value"), F.lit("null")))))
        return df.where(checked)
    return df


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """``[value]``: every line of a file or folder, blank lines included."""
    return spark.read.text(path)


def scan_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``[line_id, line]``: every line with a ``line_id`` that sorts as the lines stand in the files.

    Files count in the order of their names. A long file is read in several pieces;
    ``line_id`` holds the file, where the piece starts and the row's number in it.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("row"))
    return spark.read.text(path).select(place.alias("line_id"), F.col("value").alias("line"))


def scan_delimited(spark: SparkSession, path: str, schema: list[tuple[str, str]], sep: str = "\t",
                   on_bad: str = "fail") -> DataFrame:
    """Split lines on ``sep`` (trailing empty fields dropped) into typed columns.

    ``schema`` lists ``(name, type)`` by position, with type ``string``,
    ``int`` or ``bigint``. A line with too few fields or a bad integer is bad.
    Extra fields are ignored.
    """
    lines = scan_lines(spark, path)
    fields = split_fields(F.col("value"), sep)
    cols, checks = [], [F.size(fields) >= len(schema)]
    for i, (name, dtype) in enumerate(schema, start=1):
        raw = field(fields, i)
        if dtype == "string":
            cols.append(raw.alias(name))
        else:
            parsed = parse_integer(raw, dtype)
            checks.append(parsed.isNotNull())
            cols.append(parsed.alias(name))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    valid = F.coalesce(valid, F.lit(False))
    typed = lines.select("value", valid.alias("valid"), *cols)
    typed = _apply_on_bad(typed, F.col("valid"), on_bad, "line")
    return typed.drop("value") if on_bad == "null" else typed.drop("value", "valid")


def scan_longs(spark: SparkSession, path: str, on_bad: str = "fail") -> DataFrame:
    """``[value: bigint]``: one trimmed signed 64-bit integer per line."""
    lines = scan_lines(spark, path)
    parsed = parse_integer(trim_control(F.col("value")), "bigint")
    typed = lines.select("value", parsed.alias("parsed"))
    typed = _apply_on_bad(typed, F.col("parsed").isNotNull(), on_bad, "number")
    return typed.select(F.col("parsed").alias("value"))


def scan_int_pairs(spark: SparkSession, path: str, on_bad: str = "fail") -> DataFrame:
    """``[first: int, second: int]``: two whitespace-separated integers; a missing token is 0.

    With ``on_bad="null"`` there are also ``valid`` and the whole line as ``value``.
    """
    lines = scan_lines(spark, path).withColumn("line_id", F.lit(None).cast("bigint"))
    parsed = parsers.parse_pair_lines(lines, "value", "line_id").withColumnRenamed("raw", "value")
    parsed = _apply_on_bad(parsed, F.col("valid"), on_bad, "pair")
    return parsed.select("first", "second", *(["valid", "value"] if on_bad == "null" else []))


def scan_tagged_files(spark: SparkSession, path: str, rules: list[tuple[str, str]]) -> DataFrame:
    """``[source, file_path, value]``: lines of a mixed folder, tagged by path substring.

    Files are found in every sub-folder. The first rule whose substring occurs
    anywhere in the file path wins; lines of files matching no rule are dropped.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select("value", F.col("_metadata.file_path").alias("file_path")))
    tagged = lines.select(route_by_path(F.col("file_path"), rules).alias("source"), "file_path", "value")
    return tagged.where(F.col("source").isNotNull())


def scan_routed_lines(spark: SparkSession, path: str, rules: list[tuple[str, str]]) -> DataFrame:
    """``[path, line_no, line]``: the lines of a mixed folder that ``rules`` route, as the line parsers take them.

    ``line_no`` orders the lines of one file as they stand there; it isn't their number.
    """
    return scan_tagged_files(spark, path, rules).select(
        F.col("file_path").alias("path"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))

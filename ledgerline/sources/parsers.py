"""Parsers that turn raw text lines into typed rows.

Every parser keeps one output row per input row and adds a ``valid`` flag,
so that the same pass feeds both the job (valid rows) and its quarantine
(invalid rows with their raw text). Nothing here raises on bad data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import (
    field,
    parse_integer,
    split_fields,
    trim_control,
    whitespace_tokens,
)


def keep_parsed(df: DataFrame, value: Column, parse, keep, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose parsed value passes ``keep``, with the parsed struct's fields as columns.

    ``value`` is the expensive part of parsing (a token or field array, a
    trimmed text); ``parse`` maps it to a struct and ``keep`` maps that struct
    to a condition. Lambda bodies are evaluated without common-subexpression
    elimination, so they should only do cheap work on the bound value. A filter over a parsing projection would be rewritten by the
    optimizer to parse every line once for the filter and again for the
    projection; binding the value in a lambda and expanding the kept element
    parses each line exactly once.
    """
    kept = F.filter(F.transform(F.array(value), parse), keep)
    return df.select(*carry, F.inline(kept))


# ---------------------------------------------------------------- numbers

def parse_number_lines(lines: DataFrame, value: str = "value", line_id: str = "line_id") -> DataFrame:
    """One signed 64-bit integer per line, surrounding U+0000..U+0020 trimmed.

    Output: line_id, raw, value (null when invalid), valid.
    """
    parsed = parse_integer(trim_control(F.col(value)), "bigint")
    return lines.select(
        F.col(line_id).alias("line_id"),
        F.col(value).alias("raw"),
        parsed.alias("value"),
        parsed.isNotNull().alias("valid"),
    )


def valid_numbers(lines: DataFrame, value: str = "value") -> DataFrame:
    """Only the valid values of a number file, as one ``value`` column."""
    return keep_parsed(
        lines, trim_control(F.col(value)),
        lambda v: F.struct(parse_integer(v, "bigint").alias("value")),
        lambda s: s["value"].isNotNull())


# ---------------------------------------------------------------- integer pairs

def _pair_columns(line: Column) -> tuple[Column, Column, Column]:
    tokens = whitespace_tokens(line)
    t1, t2 = F.get(tokens, 0), F.get(tokens, 1)
    p1, p2 = parse_integer(t1, "int"), parse_integer(t2, "int")
    valid = (
        line.isNotNull()
        & (t1.isNull() | p1.isNotNull())
        & (t2.isNull() | p2.isNotNull())
    )
    first = F.when(valid, F.coalesce(p1, F.lit(0)))
    second = F.when(valid, F.coalesce(p2, F.lit(0)))
    return first, second, valid


def parse_pair_lines(lines: DataFrame, line: str = "line", line_id: str = "line_id") -> DataFrame:
    """Two whitespace-separated 32-bit integers per line; a missing token is 0.

    Later tokens are ignored. Output: line_id, raw, first, second, valid.
    """
    first, second, valid = _pair_columns(F.col(line))
    return lines.select(
        F.col(line_id).alias("line_id"),
        F.col(line).alias("raw"),
        first.cast("int").alias("first"),
        second.cast("int").alias("second"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def valid_pairs(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """The valid (first, second) pairs of a pair file, plus any ``keep`` columns."""
    def parse(tokens: Column) -> Column:
        t1, t2 = F.get(tokens, 0), F.get(tokens, 1)
        p1, p2 = parse_integer(t1, "int"), parse_integer(t2, "int")
        ok = (t1.isNull() | p1.isNotNull()) & (t2.isNull() | p2.isNotNull())
        return F.struct(F.coalesce(p1, F.lit(0)).alias("first"), F.coalesce(p2, F.lit(0)).alias("second"),
                        ok.alias("_valid"))

    present = lines.where(F.col(line).isNotNull())
    return keep_parsed(present, whitespace_tokens(F.col(line)), parse, lambda s: s["_valid"], keep).drop("_valid")


# ---------------------------------------------------------------- departments and employees

def parse_dept_lines(lines: DataFrame, line: str = "line", line_id: str = "line_id") -> DataFrame:
    """``dep_no<TAB>dep_name`` lines. Valid with 2+ fields and a 32-bit number.

    Output: line_id, raw, dep_no, dep_name (field 2 unchanged), valid.
    """
    fields = split_fields(F.col(line), "\t")
    dep_no = parse_integer(field(fields, 1), "int")
    valid = (F.size(fields) >= 2) & dep_no.isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    return lines.select(
        F.col(line_id).alias("line_id"),
        F.col(line).alias("raw"),
        F.when(valid, dep_no).alias("dep_no"),
        F.when(valid, field(fields, 2)).alias("dep_name"),
        valid.alias("valid"),
    )


def valid_dept_lines(lines: DataFrame, line: str = "line", line_id: str = "line_id") -> DataFrame:
    """``[line_id, dep_no, dep_name]`` of the valid department lines, each parsed once."""
    def parse(fields: Column) -> Column:
        return F.struct(parse_integer(field(fields, 1), "int").alias("dep_no"),
                        field(fields, 2).alias("dep_name"), F.size(fields).alias("_n"))

    rows = keep_parsed(lines.withColumnRenamed(line_id, "line_id"), split_fields(F.col(line), "\t"), parse,
                       lambda s: (s["_n"] >= 2) & s["dep_no"].isNotNull(), ("line_id",))
    return rows.select("line_id", "dep_no", "dep_name")


def valid_emp_lines(lines: DataFrame, line: str = "line", line_id: str = "line_id") -> DataFrame:
    """``[line_id, name, sex, age, dep_no]`` of the valid employee lines, each parsed once."""
    def parse(fields: Column) -> Column:
        return F.struct(field(fields, 1).alias("name"), field(fields, 2).alias("sex"),
                        parse_integer(field(fields, 3), "int").alias("age"),
                        parse_integer(field(fields, 4), "int").alias("dep_no"),
                        F.size(fields).alias("_n"))

    rows = keep_parsed(lines.withColumnRenamed(line_id, "line_id"), split_fields(F.col(line), "\t"), parse,
                       lambda s: (s["_n"] >= 4) & s["age"].isNotNull() & s["dep_no"].isNotNull(),
                       ("line_id",))
    return rows.select("line_id", "name", "sex", "age", "dep_no")


def parse_emp_lines(lines: DataFrame, line: str = "line", line_id: str = "line_id") -> DataFrame:
    """``name<TAB>sex<TAB>age<TAB>dep_no`` lines; extra fields are ignored.

    Valid with 4+ fields and 32-bit integer age and dep_no.
    Output: line_id, raw, name, sex, age, dep_no, valid (typed fields null when invalid).
    """
    fields = split_fields(F.col(line), "\t")
    age = parse_integer(field(fields, 3), "int")
    dep_no = parse_integer(field(fields, 4), "int")
    valid = F.coalesce((F.size(fields) >= 4) & age.isNotNull() & dep_no.isNotNull(), F.lit(False))
    return lines.select(
        F.col(line_id).alias("line_id"),
        F.col(line).alias("raw"),
        F.when(valid, field(fields, 1)).alias("name"),
        F.when(valid, field(fields, 2)).alias("sex"),
        F.when(valid, age).alias("age"),
        F.when(valid, dep_no).alias("dep_no"),
        valid.alias("valid"),
    )


# ---------------------------------------------------------------- routed folders

def route_by_path(path: Column, rules: list[tuple[str, str]]) -> Column:
    """The tag of the first rule whose substring occurs in the path, else null."""
    tag = F.lit(None).cast("string")
    for needle, name in reversed(rules):
        tag = F.when(path.contains(needle), F.lit(name)).otherwise(tag)
    return tag


# Routing of the two-table statistics folder: 'tb_b' is tested before 'tb_a'.
STAT_RULES = [("tb_b", "b"), ("tb_a", "a")]

# Routing of the semi-join folder: 'a.txt' is tested before 'b.txt'.
SEMI_JOIN_RULES = [("a.txt", "small"), ("b.txt", "big")]


def route_stat_lines(lines: DataFrame, path: str = "path", line_no: str = "line_no",
                     line: str = "line") -> DataFrame:
    """Route a mixed folder's lines to side a (id, name) or b (id, statyear, num).

    Empty lines, unrelated files and short lines are dropped; nothing is trimmed.
    Output: path, line_no, side, id, name, statyear, num.
    """
    side = route_by_path(F.col(path), STAT_RULES)
    routed = (lines.where(side.isNotNull() & (F.col(line) != ""))
              .select(F.col(path).alias("path"), F.col(line_no).alias("line_no"), side.alias("side"),
                      F.col(line).alias("_line")))

    def parse(fields: Column) -> Column:
        return F.struct(F.size(fields).alias("_n"), field(fields, 1).alias("id"),
                        field(fields, 2).alias("_f2"), field(fields, 3).alias("_f3"))

    kept = keep_parsed(routed, split_fields(F.col("_line"), "\t"), parse, lambda s: s["_n"] >= 2, ("path", "line_no", "side"))
    return kept.where(F.col("_n") >= F.when(F.col("side") == "a", 2).otherwise(3)).select(
        "path", "line_no", "side", "id",
        F.when(F.col("side") == "a", F.col("_f2")).alias("name"),
        F.when(F.col("side") == "b", F.col("_f2")).alias("statyear"),
        F.when(F.col("side") == "b", F.col("_f3")).alias("num"),
    )


def route_semi_join_lines(lines: DataFrame, path: str = "path", line_no: str = "line_no",
                          line: str = "line") -> DataFrame:
    """Route a comma-separated folder's lines to the small or big side.

    Quotes are ordinary characters and nothing is trimmed. Empty lines and
    other files are left out. Output: path, line_no, side, n_fields, key, f2, f3.
    """
    side = route_by_path(F.col(path), SEMI_JOIN_RULES)
    fields = split_fields(F.col(line), ",")
    return (
        lines.where(side.isNotNull() & (F.col(line) != ""))
        .select(
            F.col(path).alias("path"), F.col(line_no).alias("line_no"), side.alias("side"),
            fields.alias("_f"),
        )
        .select(
            "path", "line_no", "side",
            F.size("_f").alias("n_fields"),
            field("_f", 1).alias("key"),
            field("_f", 2).alias("f2"),
            field("_f", 3).alias("f3"),
        )
    )


def leading_key(line: Column, sep: str) -> Column:
    """The text before the first separator, or the whole line if there is none."""
    return F.substring_index(line, sep, 1)


def routed_key_sizes(lines: DataFrame, sep: str, rules: list[tuple[str, str]], key: str, left: str, right: str) -> DataFrame:
    """``(key, _left, _right)``: the lines on each of two sides by the text before the first separator.

    Counts every line of a side, short ones included, without splitting any into fields.
    """
    side = route_by_path(F.col("path"), rules)
    return (lines.where(side.isNotNull()).groupBy(leading_key(F.col("line"), sep).alias(key))
            .agg(F.count_if(side == left).alias("_left"), F.count_if(side == right).alias("_right")))


# ---------------------------------------------------------------- search terms

def term_of(value: Column | str) -> Column:
    """A search term: the whole line with U+0000..U+0020 trimmed from both ends."""
    return trim_control(value)

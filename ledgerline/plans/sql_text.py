"""SQL fragments shared by the DuckDB statements that state what queries return.

They mirror the parsing rules of ``ledgerline.functions.text`` in DuckDB's
dialect and are used to build the ``*_SQL`` constants beside each query.
"""

from __future__ import annotations


def trim_sql(x: str) -> str:
    """Strip U+0000..U+0020 from both ends."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def int_sql(x: str, dtype: str) -> str:
    """Strict integer text to ``dtype``, null when malformed or out of range."""
    return f"TRY_CAST(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN {x} END AS {dtype})"


def split_sql(x: str, sep_chr: int) -> str:
    """Split on a one-character separator, dropping trailing empty fields."""
    stripped = f"regexp_replace({x}, '(\\x{{{sep_chr:02x}}})+$', '')"
    return (f"(CASE WHEN {x} = '' THEN [''] WHEN {stripped} = '' THEN CAST([] AS VARCHAR[]) "
            f"ELSE string_split({stripped}, chr({sep_chr})) END)")


def utc_day_sql(x: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(floor(epoch_us({x}) / 86400000000) AS INTEGER) AS DATE)"


ADJ_CTE = """used AS (SELECT src, dst FROM friend_links WHERE src IS NOT NULL AND dst IS NOT NULL),
adj AS (SELECT src AS person, dst AS friend FROM used UNION SELECT dst, src FROM used)"""

PAIRS_CTE = ADJ_CTE + """,
pairs AS (SELECT x.person AS via, x.friend AS person, y.friend AS candidate
          FROM adj x JOIN adj y ON x.person = y.person AND x.friend <> y.friend)"""

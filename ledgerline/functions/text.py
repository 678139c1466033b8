"""Text-line expressions: trimming, splitting, tokenising and integer parsing.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters stripped from both ends of a line: U+0000 through U+0020
# (NUL, the other control characters, and the space).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x00, 0x21))

# An integer text: an optional sign and ASCII digits only, nothing around them.
# \A and \z anchor the whole string (Java's $ would also match before a final newline).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Characters that separate whitespace tokens: space, tab, LF, CR and FF.
TOKEN = r"[^ \t\n\r\f]+"

_INT_TYPES = {"int": "int", "integer": "int", "long": "bigint", "bigint": "bigint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip leading and trailing characters U+0000..U+0020; inner ones stay."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional + or - followed by ASCII digits only."""
    return _col(c).rlike(INTEGER_TEXT)


def parse_integer(c: Column | str, dtype: str = "bigint") -> Column:
    """Strict integer parse: null unless the text is an integer text in range.

    Spark's own cast trims spaces and accepts decimals outside ANSI mode, so the
    text is checked first; ``try_cast`` then turns overflow into null.
    """
    target = _INT_TYPES[dtype]
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast(target))


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a literal one-character separator and drop trailing empty fields.

    An empty line is one empty field; a line made only of separators has no
    fields; inner empty fields are kept. A null line gives a null array.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    c = _col(c)
    stripped = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def field(fields: Column | str, position: int) -> Column:
    """The 1-based field of a split line, or null when the line is shorter."""
    return F.get(_col(fields), position - 1)


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN), 0)


def render_record(label: str, parts: dict[str, Column | str]) -> Column:
    """Render ``Label [Name=value, ...]``; a null value prints as ``null``."""
    pieces = [F.lit(f"{label} [")]
    for i, (name, value) in enumerate(parts.items()):
        prefix = f"{name}=" if i == 0 else f", {name}="
        pieces.append(F.lit(prefix))
        pieces.append(F.coalesce(_col(value).cast("string"), F.lit("null")))
    pieces.append(F.lit("]"))
    return F.concat(*pieces)

"""Row filters and projections over parsed text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import field


def project_fields(df: DataFrame, fields: str, positions: dict[str, int]) -> DataFrame:
    """Pick, name and order fields of a split line by 1-based position,
    for example ``{"n": 2, "term": 1}`` turns ``(term, n)`` into ``(n, term)``."""
    return df.select(*[field(fields, pos).alias(name) for name, pos in positions.items()])


def filter_blank_lines(df: DataFrame, col: str) -> DataFrame:
    """Drop null and empty lines; a line of spaces is kept."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != ""))


def filter_short_records(df: DataFrame, fields: str, min_fields: int) -> DataFrame:
    """Keep records with at least ``min_fields`` fields (after trailing empties are dropped)."""
    return df.where(F.size(fields) >= min_fields)


def concat_columns(cols: list[Column | str], sep: str) -> Column:
    """Join columns into one delimited string, integers rendered as text and null as ``null``."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null")) for c in cols]
    return F.concat_ws(sep, *parts)

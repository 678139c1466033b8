"""Rows that the corpus operators must cope with."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls, empty and long texts, repeated rows and spare columns."""
    prose = "the quick brown fox jumps over the lazy dog while seven old men watch from the river bank at noon "
    rows = [
        (1, prose * 3, "en", "a", 1), (1, prose * 3, "en", "a", 1), (2, None, "en", "a", None), (3, "", None, None, 0),
        (4, " \n\t ", "de", "b", 4), (5, "12 34 !!", None, "b", 8), (None, prose, None, None, None), (None, None, None, None, None),
        (6, prose + "é漢字🙂 Ünï", "en", None, 7), (7, "wort und satz über den fluss " * 4000, "de", "b", 1), (8, prose * 3, "en", "c", 1),
    ]
    spare = "bucket int, part int, queue int, size int, slice int, ids int, name int, rows int, counts int, score int"
    df = spark.createDataFrame([(*row, *range(10)) for row in rows], f"{COLUMNS}, {spare}")
    return df


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)

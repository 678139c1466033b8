"""Completions, related words and core numbers against brute force, on given tables and small made-up ones."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from compare import data_root
from ledgerline.operators.graph import adjacency
from ledgerline.plans import friends, search_box

CONTROL = "".join(chr(c) for c in range(0x21))
FOLDERS = ["sf0.001", "odd"]


def table(folder, name):
    return pq.read_table(os.path.join(data_root(), folder, f"{name}.parquet")).to_pylist()


def normal_forms(folder):
    forms = Counter()
    for row in table(folder, "term_lines"):
        if row["value"] is not None:
            text = re.sub("[\x00-\x20]+", " ", row["value"].strip(CONTROL))
            forms[unicodedata.normalize("NFKC", text).lower()] += 1
    del forms[""]
    return forms


def expected_completions(counts, k=10):
    starting = defaultdict(list)
    for term in counts:
        for length in range(1, len(term) + 1):
            starting[term[:length]].append(term)
    return {(typed, rank, term, counts[term])
            for typed, terms in starting.items() if len(typed) == 1 or len(starting[typed[:-1]]) > 1
            for rank, term in enumerate(sorted(terms, key=lambda t: (-counts[t], t.encode()))[:k], 1)}


def expected_related(counts, k=10):
    lines, both = Counter(), defaultdict(Counter)
    for term, n in counts.items():
        words = {w for w in term.split(" ") if w}
        for a in words:
            lines[a] += n
            for b in words - {a}:
                both[a][b] += n
    want = set()
    for a, partners in both.items():
        overlap = {b: Fraction(n, lines[a] + lines[b] - n) for b, n in partners.items()}
        for rank, b in enumerate(sorted(partners, key=lambda b: (-overlap[b], b.encode()))[:k], 1):
            want.add((a, rank, b, partners[b], float(overlap[b])))
    return want


def expected_cores(links):
    near = defaultdict(set)
    for a, b in links:
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    core, left, k = {}, dict(near), 0
    while left:
        weak = [p for p in left if len(near[p] & left.keys()) <= k]
        for p in weak:
            core[p] = k
            del left[p]
        k += not weak
    return core


@pytest.mark.parametrize("folder", FOLDERS)
def test_completions_of_the_search_log(spark, folder):
    got = search_box.term_autocomplete(spark, os.path.join(data_root(), folder)).collect()
    want = expected_completions(normal_forms(folder))
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_completions_across_chunks_and_beyond_the_basic_plane(spark):
    terms = {"a": 3, "ab": 3, "abc": 1, "b": 2, "\U0001f600x": 1, "\U0001f600y": 4, "\U0001f601": 1, "é": 1, " ": 2}
    terms |= {"long" * 500 + end: 1 for end in ("", "x", "y")} | {f"t{i:02}": i % 3 + 1 for i in range(40)}
    counts = spark.createDataFrame(list(terms.items()), "term string, n bigint")
    for chunk in (1, 2, 7, 1000):
        got = search_box.completions(counts, terms_per_chunk=chunk).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == expected_completions(terms)
    assert search_box.completions(counts.limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_related_words_of_the_search_log(spark, folder):
    got = search_box.related_search_words(spark, os.path.join(data_root(), folder)).collect()
    want = expected_related(normal_forms(folder))
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_related_words_with_long_lines_cut_into_blocks(spark):
    lines = {" ".join(f"u{i}" for i in range(300)): 2, " ".join(f"w{i}" for i in range(40)): 1, "alone": 5, " ": 1}
    lines |= {f"w{i} w{i * 7 % 40} hot": i % 4 + 1 for i in range(40)} | {f"hot  x{i}": 1 for i in range(60)}
    counts = spark.createDataFrame(list(lines.items()), "term string, n bigint")
    for rows in (10, 5000):
        got = search_box.related_words(counts, rows_per_block=rows).collect()
        want = expected_related(lines)
        assert len(got) == len(want) and set(map(tuple, got)) == want
    assert search_box.related_words(counts.limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_core_numbers_match_peeling(spark, folder):
    links = [(r["src"], r["dst"]) for r in table(folder, "friend_links") if None not in (r["src"], r["dst"])]
    got = friends.friend_core_numbers(spark, os.path.join(data_root(), folder))
    assert got.dtypes == [("person", "string"), ("core", "int")]
    rows = got.collect()
    assert len(rows) == len({r.person for r in rows}) and {r.person: r.core for r in rows} == expected_cores(links)

"""Queries whose result SQL cannot state exactly, checked against brute force
in Python or against their accuracy promises, on the smallest tables."""

from __future__ import annotations

import bisect
import os
import unicodedata
from collections import Counter, defaultdict, deque

import pyarrow.parquet as pq
import pytest

from compare import data_root
from ledgerline.plans import friends, numbers, terms, text_pairs

CONTROL = "".join(chr(c) for c in range(0x21))


def tables():
    return os.path.join(data_root(), "sf0.001")


def table(name):
    return pq.read_table(os.path.join(tables(), f"{name}.parquet")).to_pylist()


def graph():
    nbrs = defaultdict(set)
    for r in table("friend_links"):
        if r["src"] is not None and r["dst"] is not None:
            nbrs[r["src"]].add(r["dst"])
            nbrs[r["dst"]].add(r["src"])
    return nbrs


def test_components_match_union_find(spark):
    nbrs = graph()
    parent = {p: p for p in nbrs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, fs in nbrs.items():
        for f in fs:
            a, b = find(p), find(f)
            if a != b:
                parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    groups = defaultdict(list)
    for p in nbrs:
        groups[find(p)].append(p)
    want = {p: min(ms, key=lambda s: s.encode()) for ms in groups.values() for p in ms}
    got = {r.person: r.component for r in friends.friend_components(spark, tables()).collect()}
    assert got == want


def test_hops_match_breadth_first_search(spark):
    nbrs = graph()
    source = min(nbrs, key=lambda s: s.encode())
    dist, queue = {source: 0}, deque([source])
    while queue:
        x = queue.popleft()
        for f in nbrs[x]:
            if f not in dist:
                dist[f] = dist[x] + 1
                queue.append(f)
    got = {r.person: r.hops for r in friends.hops_from_person(spark, tables(), source).collect()}
    assert got == dist
    assert friends.hops_from_person(spark, tables(), "no such person").count() == 0


def _terms():
    return [r["value"].strip(CONTROL) for r in table("term_lines") if r["value"] is not None]


def test_approx_distinct_terms_within_two_percent(spark):
    exact = len(set(_terms()))
    est = terms.approx_distinct_terms(spark, tables()).first().distinct_terms
    assert abs(est - exact) <= 0.02 * exact


def test_approx_distinct_people_within_two_percent(spark):
    ids = {v for r in table("friend_links") for v in (r["src"], r["dst"]) if v is not None}
    est = friends.approx_distinct_people(spark, tables()).first().distinct_people
    assert abs(est - len(ids)) <= 0.02 * len(ids)


def test_approx_frequent_terms_meet_their_bounds(spark):
    all_terms = _terms()
    total, counts = len(all_terms), Counter(all_terms)
    got = {r.term: r.n_estimate for r in terms.approx_frequent_terms(spark, tables()).collect()}
    for term, n in counts.items():
        if n >= 0.01 * total:
            assert term in got
    for term, n in got.items():
        assert counts[term] >= 0.009 * total
        assert abs(n - counts[term]) <= 0.001 * total


def test_approx_quantiles_rank_bounds(spark):
    import re

    values = []
    for r in table("number_lines"):
        t = r["value"].strip(CONTROL) if r["value"] is not None else None
        if t is not None and re.fullmatch(r"[+-]?[0-9]+", t) and -2**63 <= int(t) < 2**63:
            values.append(int(t))
    values.sort()
    n = len(values)
    got = numbers.approx_number_quantiles(spark, tables()).collect()
    assert sorted(r.p for r in got) == pytest.approx([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])
    for r in got:
        lo = bisect.bisect_left(values, r.value) + 1
        hi = bisect.bisect_right(values, r.value)
        assert hi >= (r.p - 0.01) * n and lo <= (r.p + 0.01) * n + 1


def test_normalized_top_terms_match_python(spark):
    import re

    forms = Counter()
    for r in table("term_lines"):
        if r["value"] is None:
            continue
        t = re.sub("[\x00-\x20]+", " ", r["value"].strip(CONTROL))
        t = unicodedata.normalize("NFKC", t).lower()
        if t != "":
            forms[t] += 1
    want = sorted(forms.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = [(r.term, r.n) for r in terms.top_10_terms_normalized(spark, tables()).orderBy("rank").collect()]
    assert got == want


def test_text_pairs_by_first_keeps_equal_firsts_together(spark):
    rows = table("word_pairs")
    got = text_pairs.text_pairs_by_first(spark, tables()).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    assert [r.first for r in got] == sorted((r["first"] for r in rows), key=lambda s: s.encode())
    assert Counter((r.first, r.second) for r in got) == Counter((r["first"], r["second"]) for r in rows)

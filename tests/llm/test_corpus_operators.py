"""Corpus operators against plain versions of what they compute, on small and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import bpe, language, licenses, mixing, neighbours, quality, simhash, suffix_dedup, token_totals, urls
from ledgerline.operators.components import component_stars

SPACE = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return lambda name: spark.read.parquet(f"{folder}/{name}.parquet")


def texts(docs):
    return [(row["doc_id"], row["text"]) for row in docs.select("doc_id", "text").collect()]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_long_texts_are_read_in_sections(spark):
    """Long texts give what the plain versions do."""
    rng = random.Random(8)
    vocabulary = [rng.choice(("é", "x", "Yz")) * rng.randint(1, 5) + str(i) for i in range(40_000)]
    long = " ".join(rng.choices(vocabulary, k=400_000)) + "\nsame line\nsame line\n# under the MIT license"
    docs = spark.createDataFrame([(1, long), (2, long[3_000_000:3_000_400] + "!")], "doc_id long, text string").repartition(2)
    assert {r.doc_id: r.fingerprint % 2**64 for r in simhash.fingerprints(docs).collect()} == {i: plain_fingerprint(t) for i, t in texts(docs)}
    counts = docs.where("doc_id = 1").select(quality.text_counts().alias("c")).first().c
    words = re.findall(SPACE, long)
    assert (counts.n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines) == (len(words), sum(map(len, words)), 1, 1)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert found[1].n_base == 1 and found[1].first_word == found[1].n_words - 4
    removed = {r.doc_id: r.n_removed for r in suffix_dedup.repeated_passage_digests(docs).collect()}
    assert removed == {1: 0, 2: len(long[3_000_000:3_000_400].encode())}


# SimHash

def plain_fingerprint(text, n=4):
    words = re.findall(SPACE, (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 4 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_near_duplicate_groups_equal_all_pairs(tables):
    docs = tables("documents")
    got = simhash.near_duplicate_groups(docs).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in texts(docs)]
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == dict(prints)
    assert {r.doc_id: r.component_id for r in got} == plain_components(prints)


@pytest.mark.parametrize("block_rows", [3, 1024])
def test_close_fingerprints_stay_linked_across_blocks(spark, block_rows):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(200):  # chains of close fingerprints
        near = rng.choice(sorted(prints))
        for _ in range(rng.randint(1, 5)):
            near ^= 1 << rng.randrange(64)
        prints.add(near)
    signed = [(p - (p >> 63 << 64),) for p in sorted(prints)]
    links = simhash.close_links(spark.createDataFrame(signed, "fingerprint long"), block_rows=block_rows)
    found = {r.node % 2**64: r.component % 2**64 for r in component_stars(links).collect()}
    want = plain_components([(p, p) for p in prints])
    groups = lambda label: {frozenset(p for p in prints if label(p) == root) for root in map(label, prints)}
    assert groups(lambda p: found.get(p, p)) == groups(want.get)


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    # Rows without an id link others, but never stand for a group that has one.
    keyed = [(10**6 + n if i is None else i, plain_fingerprint(t)) for n, (i, t) in enumerate(texts(odd_docs))]
    groups = plain_components(keyed)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(i for i in set(groups.values()) if i < 10**6)
    assert kept.where("doc_id is null").count() == 2
    assert simhash.keep_one_of_each_group(no_docs).count() == 0


def test_different_texts_with_one_id_are_kept_apart(spark):
    # Made-up texts: far apart unless they begin with the same letter.
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(400)) for letter in "abcd")
    assert 0 < (plain_fingerprint(d) ^ plain_fingerprint(d + " d")).bit_count() <= 4
    made = [(1, a), (5, a), (5, b), (5, c), (5, c), (7, b), (9, d), (9, d + " d")]
    kept = rows_of(simhash.keep_one_of_each_group(spark.createDataFrame(made, "doc_id long, text string")))
    assert kept[:3] == [(1, a), (5, b), (5, c)] and len(kept) == 4 and kept[3] in made[6:]


# Byte-level BPE

@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_chunks_encode_like_whole_texts(spark, ranks):
    rng = random.Random(1)
    parts = ["'s", "'", "r", "e", " ", "  ", "\n", "ab", "é", "12", "!!", "漢", "🙂"]
    made = ["", None, "a" * 5000, " " * 700, "it's 're\n\n  x\n\nfoo 12'll" * 40]
    made += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 900))) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(made), (None, made[4]), (4, made[4])], "doc_id long, text string")
    whole = bpe._encoding(ranks)
    tokens = bpe.encode_documents(docs, ranks, chunk_chars=100, overlap_chars=20)
    assert rows_of(tokens) == sorted(((i, whole.encode_ordinary(t or "")) for i, t in texts(docs)), key=repr)
    assert rows_of(bpe.decode_documents(tokens, ranks)) == sorted(((i, bytearray((t or "").encode())) for i, t in texts(docs)), key=repr)


def test_token_digests(odd_docs, no_docs, ranks):
    whole, want = bpe._encoding(ranks), []
    for doc_id, text in texts(odd_docs):
        ids = whole.encode_ordinary(text or "")
        want.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert rows_of(bpe.token_digests(bpe.encode_documents(odd_docs, ranks), ranks)) == sorted(want, key=repr)
    assert bpe.token_digests(bpe.encode_documents(no_docs, ranks), ranks).count() == 0


# Repeated passages

def plain_passages(docs):
    seen, want = {}, []
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            seen[data[i:i + 50]] = min(seen.get(data[i:i + 50], 2**63), 2**63 if doc_id is None else doc_id)
    for doc_id, text in docs:
        data = (text or "").encode()
        keep = np.ones(len(data), bool)
        for i in range(len(data) - 49):
            if seen[data[i:i + 50]] < (2**63 if doc_id is None else doc_id):
                keep[i:i + 50] = False
        spans = int((np.diff(keep.view(np.int8), prepend=1) < 0).sum())
        want.append((doc_id, len(data), int((~keep).sum()), spans,
                     hashlib.sha256(np.frombuffer(data, np.uint8)[keep].tobytes()).hexdigest()))
    return sorted(want, key=repr)


def test_repeated_passages_equal_all_substrings(tables, odd_docs, no_docs):
    for docs in (tables("documents"), odd_docs, odd_docs.repartition(7)):
        assert rows_of(suffix_dedup.repeated_passage_digests(docs)) == plain_passages(texts(docs))
    assert suffix_dedup.repeated_passage_digests(no_docs).count() == 0


def test_slices_of_a_common_passage_find_the_same_repeats(spark, monkeypatch):
    # Made-up texts around one passage that all of them share.
    rows = [(i, f"{i * 7919 % 1000:>40} " + "a passage that every one of these documents has in common, word for word" + f" {i % 5:>60}")
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    want = plain_passages(texts(docs))
    monkeypatch.setattr(suffix_dedup, "SLICE_STRETCHES", 50)
    assert rows_of(suffix_dedup.repeated_passage_digests(docs)) == want


def test_suffix_levels_merge_and_keep_the_smallest_id():
    rng, index, want = np.random.default_rng(3), suffix_dedup.SuffixLevels(), {}
    for batch in range(40):
        names = np.sort(rng.integers(0, 5000, 100).astype(np.uint64))
        ids = rng.integers(0, 1000, 100)
        index.add(names, ids)
        for name, doc in zip(names.tolist(), ids.tolist()):
            want[name] = min(want.get(name, doc), doc)
    assert len(index.levels) <= 6
    asked = np.arange(5000, dtype=np.uint64)
    assert [want.get(i, suffix_dedup._NO_ID) for i in range(5000)] == index.earliest(asked).tolist()


def test_cut_documents_keep_columns_and_characters(odd_docs):
    cut = suffix_dedup.without_repeated_passages(odd_docs)
    assert cut.schema == odd_docs.schema
    left = {r.doc_id: r.text for r in cut.where("doc_id is not null").collect()}
    assert 8 not in left and left[3] == "" and left[2] is None
    assert left[6].endswith("é漢字🙂 Ünï")


# Source mixture

def test_mixture_meets_its_targets(tables):
    got = mixing.mixture(tables("documents")).toPandas()
    assert got["taken"].le(2 * got["size"]).all()
    assert got["taken"].sum() <= 1.5 * got["size"].sum()
    by_source = got.groupby(["source_size", "target"]).agg(taken=("taken", "sum"), largest=("size", "max")).reset_index()
    assert (abs(by_source["taken"] - by_source["target"]) <= 2 * by_source["largest"]).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * got["size"].sum())


def test_targets_are_shared_by_weight(spark):
    # Sizes 10, 100, 100 and a source without a name: the first fills up at 20.
    rows = [("=a", 10), ("=b", 100), ("=c", 100), ("", 100)]
    got = {r.queue: r.target for r in mixing.source_targets(spark.createDataFrame(rows, "queue string, size long")).collect()}
    left, weights = 1.5 * 310 - 20, {"=b": 2, "=c": 1, "": 5}
    assert got["=a"] == 20 and got[""] == 200
    left -= 200
    assert got["=b"] == pytest.approx(left * 2 / 3) and got["=c"] == pytest.approx(left / 3)


def test_mixed_documents_repeat_as_often_as_taken(odd_docs, no_docs):
    taken = sum(r.taken for r in mixing.mixture(odd_docs).collect())
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert sum(len(re.findall(SPACE, text)) for _, text in texts(mixed)) == taken > 0
    assert mixing.mixture(no_docs).count() == mixing.mixed_documents(no_docs).count() == 0


# Languages

def test_held_out_languages_are_found(tables):
    docs = tables("documents")
    found = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(found) > 20 and np.mean([r.lang == r.lang_pred for r in found]) >= 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_are_undetermined(odd_docs, no_docs):
    found = language.identify_languages(odd_docs)
    assert found.count() == odd_docs.count()
    assert {r.lang_pred for r in found.where("doc_id in (2, 3, 4, 5)").collect()} == {"und"}
    kept = language.documents_with_language(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id in (2, 3, 4, 5)").count() == 0
    assert language.identify_languages(no_docs).count() == 0


def test_documents_stay_when_no_language_can_be_learned(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert rows_of(language.documents_with_language(docs)) == [(1, "some text", None)]


def test_phrases_are_longest_matches():
    counts = language.phrase_counts(language.pa.array(["abcabc", "xxx", "", None]), (b"zabcz",))
    assert counts[:, 0].tolist() == [2, 4, 0, 0]


# Quality

def plain_counts(text):
    words = re.findall(SPACE, text or "")
    windows, covered = [tuple(words[i:i + 8]) for i in range(len(words) - 7)], set()
    for i, window in enumerate(windows):
        if windows.count(window) > 1:
            covered |= set(range(i, i + 8))
    lines = [line for line in (text or "").split("\n") if re.search(SPACE, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdicts(tables, spark):
    docs, labels = tables("documents").where("n_chars < 4000"), tables("labels")
    got = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    for doc_id, text in texts(docs):
        counts = plain_counts(text)
        assert tuple(got[doc_id])[1:6] == counts
        assert got[doc_id].base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (got[doc_id].base_failed and got[doc_id].kept)
    judged = [(r.quality, got[r.doc_id].kept) for r in labels.collect() if r.doc_id in got and not got[r.doc_id].base_failed]
    assert np.mean([bool(good) == kept for good, kept in judged]) > 0.95


def test_quality_of_odd_rows_without_labels(odd_docs, no_docs, tables):
    none = tables("labels").limit(0)
    got = quality.judge_quality(odd_docs, none).collect()
    assert len(got) == odd_docs.count() and all(r.kept != r.base_failed and r.score is None for r in got)
    assert quality.judge_quality(no_docs, tables("labels")).count() == 0


def test_trees_keep_to_their_signs():
    rng = np.random.default_rng(2)
    features = rng.random((3000, 2))
    good = (features[:, 0] + 0.3 * np.sin(9 * features[:, 0]) + rng.normal(0, 0.2, 3000) < 0.6).astype(float)
    trees = quality.fit_trees(features, good, [-1, 0])
    line = np.column_stack((np.linspace(0, 1, 500), np.full(500, 0.5)))
    assert (np.diff(trees.score(line)) <= 1e-12).all()
    assert np.mean((trees.score(features) > 0.5) == good) > 0.8


def test_trees_learn_from_every_labelled_document(spark):
    """Documents made up for the test: one in 7 is bad, and only those have symbols."""
    counted = spark.range(40_000).selectExpr(
        "id AS doc_id", "100L AS n_words", "500L AS word_chars", "if(id % 7 = 0, 90L, 0L) AS n_symbols", "0L AS n_dup_lines",
        "0L AS n_repeat_words", "id % 11 AS n_capitals", "0L AS n_marks", "id % 5 AS n_digits")
    labels = counted.selectExpr("doc_id", "if(n_symbols > 0, 0, 1) AS quality")
    trees, least = quality.learn_quality(counted, labels)
    bad = len(range(0, 40_000, 7))
    assert trees.bias == pytest.approx(np.log((40_000 - bad) / bad), rel=1e-9) and 0 < least <= 0.5


# Licences

def test_licence_phrases_and_notices(tables, spark, odd_docs, no_docs):
    made = [(1, "Under the MIT license; under THE-mit license"), (2, "under the mit"), (3, "CC BY-NC"), (4, None),
            (5, "x This work is licensed under the GNU General Public License, version 3."), (6, "xcc by nc cc by ncx")]
    got = {r.doc_id: tuple(r)[1:7] for r in licenses.scan_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert got[1] == (8, 2, 0, 4, "mit", "mit") and got[2] == (3, 0, None, None, "", "") and got[4] == (0, 0, None, None, "", "")
    assert got[3] == (3, 1, 0, 0, "cc-by-nc", "cc-by-nc") and got[5][4:] == ("", "gpl-3") and got[6][1] == 0
    docs = tables("documents")
    for row, text in ((r, dict(texts(docs))[r.doc_id]) for r in licenses.scan_licenses(docs).collect()):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = [i for phrase in licenses.PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count() and licenses.scan_licenses(no_docs).count() == 0


def test_notices_do_not_push_each_other_out(spark):
    # Files made up of several notices, alone and within a long text that has all their words.
    every = [notice for _, notice, _ in licenses.NOTICES]
    words = " ".join(sorted({word for notice in every for word in notice.split()}))
    made = [" x ".join(every), f"{words} x {' x '.join(reversed(every))} x {words}", words]
    made += [f"{a} x {b}" for a in every for b in every]
    got = dict(licenses.scan_licenses(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
               .select("doc_id", "labels").collect())
    for i, text in enumerate(made):
        stated = {label for label, _, key in licenses.NOTICES if f" {key} " in f" {text} "}
        stated |= {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in f" {text} "}
        assert got[i] == ",".join(sorted(stated))


def test_gpl_file_headers(spark):
    header = """/*
 * This program is free software{0} you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation{1}{2}
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */"""
    later = " either version {} of the License, or\n * (at your option) any later version."
    made = [header.format(";", ";", later.format(2)), header.format(":", ",", later.format(3)),
            header.format(";", ";", " version 2 of the License."), header.format(":", ",", " version 3 of the License."),
            header.format(":", ",", later.format(3)).replace("GNU General", "GNU Affero General")]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    assert rows_of(found.select("doc_id", "labels", "score")) == [
        (0, "gpl-2", 1.0), (1, "gpl-3", 1.0), (2, "gpl-2", 1.0), (3, "gpl-3", 1.0), (4, "", 0.0)]


def test_every_version_and_variant_has_its_own_label(spark):
    lesser = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
              "Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    commons = "This work is licensed under a Creative Commons Attribution{} License."
    made = {
        lesser.format("2.1"): "lgpl-2.1", lesser.format("3"): "lgpl-3",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License)": "mpl-1.1",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        commons.format(" 4.0 International"): "cc-by", commons.format("-NonCommercial 3.0 Unported"): "cc-by-nc",
        commons.format("-NonCommercial-NoDerivatives 4.0 International"): "cc-by-nc-nd",
        commons.format("-NonCommercial-ShareAlike 4.0 International"): "cc-by-nc-sa",
        commons.format("-NoDerivatives 4.0 International"): "cc-by-nd", commons.format("-ShareAlike 3.0 Unported"): "cc-by-sa"}
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == list(made.values())


# URLs

def test_urls_differ_by_their_query_alone(spark):
    # Made-up addresses: what a rule allowed has short queries, what one blocked has long ones.
    rows = [f"http://a{i}.com/?page={i}" for i in range(300)] + [f"http://a{i}.net/es/?session=QQ{i}QQ" for i in range(300)]
    rows += ["http://b.org/?page=77", "http://b.org/?session=QQ77QQ"]
    got = urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")).where("page_id >= 600")
    assert [r.verdict for r in got.orderBy("page_id").collect()] == ["allow", "block"]


def test_url_models_learn_from_every_url(spark):
    # Made-up addresses: more than 40,000 of them, and the models count the characters of each.
    made = spark.range(90_000).select(F.col("id").alias("page_id"), F.concat(
        F.lit("http://a"), F.col("id"), F.when(F.col("id") % 2 == 0, ".com/").otherwise(".net/es/")).alias("url"))
    host, path = urls.split_url()
    ruled = made.select(urls.spelling().alias("spelled"), urls.matching_rule(host, path).alias("ruled"))
    judge, _ = urls.learn_judge(ruled)
    learned = ruled.agg(F.sum(F.length("spelled"))).first()[0]
    assert judge.accepted.counts[0, 0].sum() + judge.rejected.counts[0, 0].sum() == learned


def test_url_rules_and_spelling(spark, tables):
    made = [(1, "http://COM/"), (2, None), (3, "x://a.example.com/en/x?y"), (4, "http://www.example.com/en/"), (5, "foo"),
            (6, "a://b://c/d"), (7, "http://x.com?q#"), (8, "http://telecom/")]
    got = {r.page_id: tuple(r)[1:5] for r in urls.judge_urls(spark.createDataFrame(made, "page_id long, url string")).collect()}
    assert got[1] == ("com", "/", "com/", "allow") and got[2][:3] == got[5][:3] == ("", "", None)
    assert got[3] == ("a.example.com", "/en/x", "example.com/en/", "block") and got[4][2:] == ("www.example.com/en/", "allow")
    assert got[6][:2] == ("b:", "//c/d") and got[7][:3] == ("x.com", "", None) and got[8][2] is None
    judged = urls.judge_urls(tables("pages")).where("rule is not null and score is not null").collect()
    assert np.mean([(r.score > 0) == (r.verdict == "allow") for r in judged]) > 0.8
    assert urls.judge_urls(tables("pages").limit(0)).count() == 0


# Neighbours

def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 16)) * rng.random((600, 1)))]
    vectors += [(i, vectors[3][1]) for i in range(600, 640)]  # copies tie
    odd = [(700, None), (701, [0.0] * 16), (702, [None] * 16), (703, [float("nan")] * 16), (None, vectors[0][1]), vectors[5], (704, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0 or vec_id >= 700")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    matrix = np.array([v for _, v in vectors])
    hits = []
    for i in range(0, 640, 20):
        scores = np.round(matrix @ matrix[i], 10)
        scores[i] = -np.inf
        hits.append(np.mean(np.isin(np.lexsort((np.arange(640), -scores))[:20], got[i])))
    assert set(got) == set(range(0, 640, 20)) and np.mean(hits) >= 0.95
    repeated = spark.createDataFrame(vectors[:100] + [vectors[7]] * 25, "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(repeated, repeated.where("vec_id = 0")).count() == 20
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


# Token totals

def test_totals_follow_inserts_revisions_and_deletes(spark, scratch):
    kinds = "doc_id long, source string, lang string, tokenizer string, tokens long"
    first = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", None, "v1", 5), (None, None, None, "v1", 7), (3, "a", "en", "v1", None)], kinds)
    second = spark.createDataFrame([(1, "b", "en", "v1", 12), (1, "b", "en", "v2", 9)], kinds)
    gone = spark.createDataFrame([(2, "v1"), (9, "v1")], "doc_id long, tokenizer string")
    assert token_totals.token_totals(spark, scratch).count() == 0
    assert token_totals.commit_batch(scratch, "day/1", first)
    assert token_totals.commit_batch(scratch, "day/2", second, gone)
    want = [("a", "en", "v1", 1, 0), ("b", "en", "v1", 1, 12), ("b", "en", "v2", 1, 9), (None, None, "v1", 1, 7)]
    assert rows_of(token_totals.token_totals(spark, scratch)) == sorted(want, key=repr)
    assert not token_totals.commit_batch(scratch, "day/1", first)  # sent again
    assert rows_of(token_totals.token_totals(spark, scratch)) == sorted(want, key=repr)


def test_token_counts_keep_rows(odd_docs, ranks):
    counted = token_totals.count_tokens(odd_docs, ranks, "v1").collect()
    whole = bpe._encoding(ranks)
    assert sorted((r.tokens or 0) for r in counted) == sorted(len(whole.encode_ordinary(t or "")) for _, t in texts(odd_docs))

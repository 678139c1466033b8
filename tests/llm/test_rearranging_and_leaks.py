"""Period search, fill-in-the-middle forms and test-item leaks against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from ledgerline.llm import contamination, fill_middle, packed, periodic

SPACE = r"[^\x20\x09-\x0D]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return lambda name: spark.read.parquet(f"{folder}/{name}.parquet")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("overlap", [0, 1, 3])
def test_sections_hold_every_word_once_and_the_words_before(overlap):
    text = b"a bb  ccc dddddddddddd e f  g hh i " * 5
    data, seen = np.frombuffer(text, np.uint8), []
    for begin, fresh, end in packed.sections(data, packed.SPACES, overlap, 7):
        assert text[begin:fresh].split() == (seen[-overlap:] if overlap else [])
        seen += text[fresh:end].split()
    assert seen == text.split()


# Periodic runs

def plain_runs(words):
    found = set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(24, 3 * period):
                run = words[start:start + length]
                if not any(run[q:] == run[:-q] for q in range(1, period)):
                    found.add((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_texts():
    rng = random.Random(3)
    texts = [None, "", " \n ", "a " * 23, "a " * 24, "a\tb\n" * 12 + "a", "é 漢 " * 20]
    for size in (2, 3, 30):
        for _ in range(60):
            words = [rng.choice("abcdefghijklmnopqrstuvwxyzABCDEF"[:size]) for _ in range(rng.randint(0, 40))]
            for _ in range(rng.randint(0, 4)):
                unit = [rng.choice("abcdefghijklmnopqrstuvwxyzABCDEF"[:size]) for _ in range(rng.randint(1, 25))]
                words += (unit * 9)[:rng.randint(1, 6 * len(unit))]
            texts.append(" ".join(words))
    nested = ["x", "y"] * 14 + ["z"]
    return [*texts, " ".join(nested * 4), " ".join(nested * 3 + nested[:20])]


def test_periodic_runs_equal_all_lags(spark):
    texts = repetitive_texts()
    found = 0
    for row in periodic.periodic_runs(made(spark, texts)).collect():
        words = re.findall(SPACE, texts[row.doc_id] or "")
        runs = plain_runs(words)
        assert [tuple(run) for run in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        found += len(runs)
    assert found > 100


def test_long_repetitive_text_is_read_in_sections(spark, monkeypatch):
    text = "intro " + "one two three four five six seven " * 100_000 + "end"
    (row,) = periodic.periodic_runs(made(spark, [text])).collect()
    assert [tuple(run) for run in row.runs] == [(1, 700_000, 7)]
    assert row.collapsed == "intro one two three four five six seven end"


def test_run_digests_name_the_run_with_most_periods(spark):
    texts = ["a b c " * 8 + "x " * 30, "nothing here", None]
    first, second, third = periodic.run_digests(made(spark, texts)).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 24, 30, 1, 30_000)
    assert first.runs_sha256 == sha("0,24,3\n24,30,1\n") and first.collapsed_sha256 == sha("a b c x")
    assert (second.n_runs, second.start, second.runs_sha256, second.collapsed_sha256) == (0, None, sha(""), sha(texts[1]))
    assert third.collapsed_sha256 == sha("")


# Fill in the middle

def test_boundary_index_gives_back_every_offset():
    rng = np.random.Generator(np.random.PCG64(1))
    steps = np.concatenate([rng.integers(1, 9, 9000), [5_000_000], np.ones(5000, int), rng.integers(1, 4000, 3000)])
    offsets, index = np.cumsum(steps), fill_middle.BoundaryIndex()
    for part in np.array_split(offsets, [1, 1, 700, 9001]):
        index.add(part)
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()


def plain_form(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = sha(f"1:{doc_id}")
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_forms_equal_a_plain_version_and_restore_the_text(spark, tables):
    rng = random.Random(2)
    texts = ["", "a", "é", "漢字🙂 <P> x", "<S", "a<M>"] + ["".join(rng.choices("ab cZ\n1é🙂<>P", k=rng.randint(0, 60))) for _ in range(300)]
    texts += [r.text or "" for r in tables("documents").select("text").collect()] + ["wörd and 漢 " * 200_000]
    forms = fill_middle.fill_in_middle(made(spark, texts)).withColumn("restored", fill_middle.restored_text())
    seen = set()
    for row in forms.toLocalIterator():
        text = texts[row.doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == plain_form(row.doc_id, text)
        assert row.restored == text
        seen.add(row.form)
    assert seen == {"plain", "psm", "spm"}


# Test items in training text

def plain_leaks(text, items):
    words = re.findall(WORD, text.translate(LOWER))
    hit, found = set(), set()
    for item, item_text in items:
        own = re.findall(WORD, (item_text or "").translate(LOWER))
        windows = {tuple(own[i:i + 10]) for i in range(max(len(own) - 9, 1))} if own else set()
        for window in windows:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
    return len(words), len(hit), len(found - {None}), sha(",".join(sorted(found - {None}))), bool(hit)


def leaky_rows():
    """Items and texts made up of few words, so that many windows overlap."""
    rng = random.Random(4)
    draw = lambda words, size: " ".join(rng.choices(words, k=size))
    items = [(f"i{n}", draw("abcd", rng.randint(8, 40))) for n in range(12)]
    items += [("short", "E-f, é"), ("one", "Hapax"), ("same", items[0][1]), (None, draw("xy", 12)), ("none", None), ("blank", " .! ")]
    texts = [None, "", "hapax", "e F é e f é", "a hapax!", items[0][1].upper(), f"x{items[1][1]}"]
    for _ in range(150):
        one = rng.choice(items)[1] or ""
        cut = rng.randint(0, len(one))
        texts.append(" ".join([draw("abcdxyef", rng.randint(0, 15)), one[cut:cut + 50], draw("abcdz", rng.randint(0, 15))]))
    return items, texts


@pytest.mark.parametrize("automaton_words", [60, 200_000])
def test_leaks_equal_a_search_for_every_window(spark, automaton_words):
    items, texts = leaky_rows()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = contamination.contamination(made(spark, texts), benchmark, automaton_words=automaton_words).collect()
    assert {tuple(r) for r in got} == {(i, *plain_leaks(t or "", items)) for i, t in enumerate(texts)}


def test_leaks_in_long_texts_and_long_items(spark, monkeypatch):
    filler = "some words that no item has in this order nor in any other " * 50_000
    leak = " ".join(f"w{i}" for i in range(20_000))
    items = spark.createDataFrame([("long", leak)], "item_id string, text string")
    (row,) = contamination.benchmark_matches(made(spark, [filler + leak + " " + filler]), items).collect()
    first = len(filler.split())
    assert [tuple(span)[:2] for span in row.spans] == [(first, first + 19_999)] and row["items"] == ["long"]
    assert row.document.text.encode()[row.spans[0].begin:row.spans[0].end].decode() == leak


def test_leaks_are_cut_and_mostly_leaked_documents_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Füür {item.upper()}, and so it went on for quite a while after that", 7), (2, f"just {item}", 7), (3, None, 7), (4, "", 7), (5, "clean text", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    kept = contamination.without_benchmark_passages(docs, items)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [
        (1, "Füür , and so it went on for quite a while after that", 7), (3, None, 7), (4, "", 7), (5, "clean text", 7)]


@pytest.mark.parametrize("work", [
    periodic.run_digests, fill_middle.rearrangement_digests,
    lambda docs: contamination.contamination(docs, docs.selectExpr("doc_id as item_id", "text"))], ids=["runs", "forms", "leaks"])
def test_odd_rows_are_kept_one_for_one(odd_docs, no_docs, work):
    key = lambda rows: sorted(str(row.doc_id) for row in rows)
    assert key(work(odd_docs).collect()) == key(odd_docs.select("doc_id").collect())
    assert work(no_docs).collect() == []


def test_no_items_leave_documents_alone(spark, odd_docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert contamination.without_benchmark_passages(odd_docs, none).count() == odd_docs.count()

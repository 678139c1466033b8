"""Taking test items out of training text with a suffix automaton of their words.

The automaton holds every string of words that occurs in a test item. A document's words
stream through it while it tracks how many of the last words some item has in the same order.
Where that reaches ``WINDOW_WORDS``, or all words of a shorter item, the passage is a leak:
it is cut out, and a document that consists of leaks for a large part goes as a whole.

Most text never enters the automaton. A passage can only match where each pair of
neighbouring words occurs in some item, which a small table of hashed pairs tells for
all words of a part at once; the automaton then compares the words themselves.

Items are dealt to automata of bounded size, and documents pass through one after another,
so a benchmark of any size costs more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.llm.packed import MARKS, flat_bytes, sections, span_hashes, text_parts, word_spans
from ledgerline.sources.tables import read_table

WINDOW_WORDS = 10
# The largest share of a document's words that may be cut; documents with more go.
MAX_SHARE = 0.5
# Words of test items in one automaton, on average, and bytes of an item that are dealt as one piece.
AUTOMATON_WORDS = 200_000
PIECE_BYTES = 1 << 16
# Slots of the tables of hashed words and word pairs.
SLOTS = 1 << 22

_FOUND = "n_words long, spans array<struct<first:long,last:long,begin:long,end:long>>, items array<string>"


def _folded(data: np.ndarray) -> bytes:
    return data.tobytes().lower()  # of bytes, this lower-cases A-Z only


class ItemAutomaton:
    """The word strings of test items, and which items each window comes from."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW_WORDS) -> None:
        self.window = window
        self.moves: list[dict[bytes, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.words, self.pairs = np.zeros(SLOTS, bool), np.zeros(SLOTS, bool)
        self.shortest = window
        ends: list[tuple[str | None, list[int]]] = []
        for item, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            starts, stops, _ = word_spans(data, np.array([0, len(data)]), MARKS)
            hashes = span_hashes(data, starts, stops, fold_case=True)
            self.words[_slot(hashes)] = True
            self.pairs[_slot(_pair_hashes(hashes))] = True
            whole, state, states = _folded(data), 0, []
            for a, b in zip(starts.tolist(), stops.tolist()):
                state = self._append(state, whole[a:b])
                states.append(state)
            if states:
                self.shortest = min(self.shortest, len(states))
                ends.append((item, states[window - 1:] or states[-1:]))
        order = sorted(range(1, len(self.moves)), key=self.length.__getitem__)
        # The state of the last ``window`` words of what a state has read.
        self.top = list(range(len(self.moves)))
        for state in order:
            if self.length[self.link[state]] >= window:
                self.top[state] = self.top[self.link[state]]
        self.items: dict[int, set[str]] = {}
        for item, states in ends:
            for state in states:
                self.items.setdefault(self.top[state], set()).update([] if item is None else [item])
        # The nearest state, on the way to shorter strings, that is a whole item of under ``window`` words.
        self.whole = [0] * len(self.moves)
        for state in order:
            is_item = state in self.items and self.length[state] < window
            self.whole[state] = state if is_item else self.whole[self.link[state]]

    def _state(self, moves: dict[bytes, int], length: int, link: int) -> int:
        self.moves.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.moves) - 1

    def _append(self, last: int, word: bytes) -> int:
        """The state for the string of ``last`` with one more word."""
        known = self.moves[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._state({}, self.length[last] + 1, 0), last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.moves[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Part the strings that ``state`` and ``word`` lead to from the longer ones of ``target``."""
        part = self._state(dict(self.moves[target]), self.length[state] + 1, self.link[target])
        self.link[target] = part
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = part
            state = self.link[state]
        return part

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """``(first, last, items)`` for every place where a window stands, by its last word."""
        state = length = 0
        for place, word in enumerate(words):
            while state and word not in self.moves[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.moves[state]:
                continue
            state = self.moves[state][word]
            length += 1
            if length >= self.window:
                yield place - self.window + 1, place, self.items[self.top[state]]
            item = self.whole[state]
            if self.length[item] > length:
                item = self.whole[self.link[item]]
            while item:
                yield place - self.length[item] + 1, place, self.items[item]
                item = self.whole[self.link[item]]

    def stretches(self, hashes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(first, stop)`` of the words that could match: known ones whose neighbours also follow each other in an item."""
        known = self.words[_slot(hashes)]
        joined = np.zeros(len(hashes) + 1, bool)
        joined[1:-1] = self.pairs[_slot(_pair_hashes(hashes))] & known[1:] & known[:-1]
        joined[np.cumsum(counts)] = False  # texts end here
        first = np.flatnonzero(known & ~joined[:-1])
        stop = np.flatnonzero(known & ~joined[1:]) + 1
        enough = stop - first >= self.shortest
        yield from zip(first[enough].tolist(), stop[enough].tolist())


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(42)).astype(np.int64) % SLOTS


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]


def _merged(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Spans that touch or overlap, as one each."""
    out: list[tuple[int, int, int, int]] = []
    for first, last, begin, end in sorted(spans):
        if out and first <= out[-1][1] + 1:
            if last > out[-1][1]:
                out[-1] = (out[-1][0], last, out[-1][2], end)
        else:
            out.append((first, last, begin, end))
    return out


def _scan(automaton: ItemAutomaton, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, dict[int, list], dict[int, set[str]]]:
    """The words of each text, and by text the spans and items found in it."""
    starts, ends, counts = word_spans(data, at, MARKS)
    spans: dict[int, list] = {}
    items: dict[int, set[str]] = {}
    begins = np.cumsum(counts) - counts
    for first, stop in automaton.stretches(span_hashes(data, starts, ends, fold_case=True), counts):
        text = int(np.searchsorted(begins, first, side="right")) - 1
        words = [_folded(data[a:b]) for a, b in zip(starts[first:stop].tolist(), ends[first:stop].tolist())]
        for low, high, found in automaton.matches(words):
            low, high = low + first, high + first
            spans.setdefault(text, []).append((low - int(begins[text]), high - int(begins[text]),
                                               int(starts[low] - at[text]), int(ends[high] - at[text])))
            items.setdefault(text, set()).update(found)
    return counts, spans, items


def _scan_long(automaton: ItemAutomaton, data: np.ndarray) -> tuple[np.ndarray, dict[int, list], dict[int, set[str]]]:
    """The same for one long text, a section at a time."""
    total, spans, items = 0, [], set()
    for begin, fresh, end in sections(data, MARKS, automaton.window - 1):
        repeated = int(word_spans(data[begin:fresh], np.array([0, fresh - begin]), MARKS)[2][0])
        counts, found, names = _scan(automaton, data[begin:end], np.array([0, end - begin]))
        before = total - repeated
        spans = _merged(spans + [(a + before, b + before, c + begin, d + begin) for a, b, c, d in found.get(0, ())])
        items |= names.get(0, set())
        total = before + int(counts[0])
    return np.array([total]), {0: spans}, {0: items}


def _item_pieces(items: DataFrame, window: int) -> DataFrame:
    """``(item, text, n_words)``: the different items, long ones in pieces that share ``window - 1`` words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            data, at = flat_bytes(part.column("text"))
            rows = []
            for item, a, b in zip(part.column("item").to_pylist(), at.tolist(), at[1:].tolist()):
                for begin, _, end in sections(data[a:b], MARKS, window - 1, PIECE_BYTES):
                    piece = data[a + begin:a + end]
                    words = int(word_spans(piece, np.array([0, len(piece)]), MARKS)[2][0])
                    if words >= window or words and not begin:
                        rows.append((item, piece.tobytes().decode(), words))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) if i else pa.array(column, pa.string())
                                                  for i, column in enumerate(zip(*rows))], ["item", "text", "n_words"])

    return (items.select(F.col("item_id").cast("string").alias("item"), "text").where(F.col("text").isNotNull()).distinct()
            .mapInArrow(cut, "item string, text string, n_words long"))


def _automata(items: DataFrame, window: int, automaton_words: int) -> Iterator[ItemAutomaton]:
    """Automata of about ``automaton_words`` words each; one is in memory at a time."""
    pieces = _item_pieces(items, window).checkpoint()
    count = (pieces.agg(F.sum("n_words")).first()[0] or 0) // automaton_words + 1
    for number in range(count):
        own = pieces.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == number).toArrow()
        yield ItemAutomaton(list(zip(own["item"].to_pylist(), own["text"].to_pylist())), window)


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                      automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``(document, n_words, spans, items)``: every row of ``docs`` as a struct, with what it has of test items.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased.
    ``spans`` are the passages that consist of windows: ``window`` successive words of
    an item, or all of a shorter item. They don't touch each other and hold the number of
    their first and last word and the UTF-8 bytes from ``begin`` to ``end``. ``items`` are the
    ids, as distinct strings in no order, of the items whose windows occur; items without
    an id leave marks but no name. Null and empty texts and items match nothing. Rows are kept one for one.
    """
    schema = StructType(docs.select(F.struct("*").alias("document")).schema.fields + StructType.fromDDL(_FOUND).fields)
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.lit(0).cast("long").alias("n_words"),
                        *(F.array().cast(schema[c].dataType).alias(c) for c in ("spans", "items")))
    for number, automaton in enumerate(_automata(items, window, automaton_words)):
        if number:
            found = found.checkpoint()  # so that a task holds one automaton at a time
        found = found.mapInArrow(_reader(docs.sparkSession.sparkContext.broadcast(automaton)), schema)
    return found


def _reader(shared):
    """The pass of documents through one automaton."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            texts = pa.compute.struct_field(batch.column("document"), "text")
            wide = pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])
            for part in text_parts([wide], "text"):
                data, at = flat_bytes(part.column("text"))
                long = part.num_rows == 1 and len(data) > 0
                counts, spans, items = _scan_long(automaton, data) if long else _scan(automaton, data, at)
                old = [part.column(c).to_pylist() if len(part) else [] for c in ("spans", "items")]
                for row, own in spans.items():
                    old[0][row] = [dict(zip(("first", "last", "begin", "end"), span)) for span in
                                   _merged(own + [tuple(span.values()) for span in old[0][row]])]
                for row, own in items.items():
                    old[1][row] = sorted(own.union(old[1][row]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), pa.array(counts, pa.int64()),
                     *(pa.array(values, part.schema.field(c).type) for c, values in zip(("spans", "items"), old))],
                    schema=batch.schema)

    return read


def words_hit() -> Column:
    """The words in all ``spans`` of a row of ``benchmark_matches``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"] + 1)


def without_benchmark_passages(docs: DataFrame, items: DataFrame, max_share: float = MAX_SHARE, **matching) -> DataFrame:
    """The documents with passages of test items cut out of ``text``; all columns kept.

    Documents of which more than ``max_share`` of the words would go are left out.
    """
    spans, text = F.col("spans"), F.col("document.text").cast("binary")

    def between(number: Column) -> Column:
        begin = F.when(number == 0, F.lit(0)).otherwise(F.get(spans, number - 1)["end"])
        end = F.coalesce(F.get(spans, number)["begin"], F.octet_length("document.text"))
        return F.substring(text, (begin + 1).cast("int"), (end - begin).cast("int")).cast("string")

    cut = F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), between), "")
    kept = benchmark_matches(docs, items, **matching).where(words_hit() <= max_share * F.col("n_words"))
    return kept.select(F.col("document").withField(
        "text", F.when(F.size(spans) > 0, cut).otherwise(F.col("document.text"))).alias("document")).select("document.*")


def contamination(docs: DataFrame, items: DataFrame, **matching) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` for every document.

    ``n_hit`` counts the words in passages of test items; the digest is over the sorted
    ids of the items found, joined by commas.
    """
    return benchmark_matches(docs.select(F.col("doc_id").cast("long"), "text"), items, **matching).select(
        "document.doc_id", "n_words", words_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table's items in every text of the ``documents`` table."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

"""Language identification by cross-parsing against suffix automata.

For every language a suffix automaton holds all substrings of some labelled
text. A text is read against each of them as a sequence of phrases, every
phrase the longest match from where the last one ended. Text in an automaton's
own language needs few, long phrases; the language whose normalised phrase count is
lowest wins.

Parsing steps through many stretches of text at a time: the automata are
tables from state and symbol to state, in which a missing transition leads
on from the start state and counts one phrase.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.packed import PART_BYTES, flat_bytes
from ledgerline.operators.ordering import top_k_per_group
from ledgerline.sources.tables import read_table

# The bounded sample that a language is learned from: at most so many labelled documents with so many bytes in all.
SAMPLE_ROWS = 64
SAMPLE_BYTES = 1 << 14
# Labelled documents with this remainder of CRC-32 of their id are held out from learning.
FOLDS, HELD_OUT_FOLD = 5, 0
# A text is parsed in stretches of this many bytes at the same time. Phrases end at their borders,
# which adds at most one phrase to the hundreds of a stretch.
STRETCH_BYTES = 4096
UNDETERMINED = "und"


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document takes no part in learning; one without an id doesn't."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(True))


def labelled_samples(docs: DataFrame, rows: int = SAMPLE_ROWS, max_bytes: int = SAMPLE_BYTES) -> dict[str, bytes]:
    """For every ``lang``, the whole texts of some of its documents that aren't held out.

    Documents are drawn by a hash until ``rows`` or ``max_bytes`` are reached; longer
    ones than ``max_bytes`` are not drawn. That much per language reaches the driver at most.
    """
    size = F.octet_length("text")
    labelled = docs.where(~is_held_out() & F.col("lang").isNotNull() & (size > 0) & (size <= max_bytes)).select(
        F.col("lang").cast("string"), F.xxhash64("doc_id", "text").alias("lot"), "text")
    drawn = top_k_per_group(labelled, ["lang"], [F.col("lot"), F.col("text")], rows)
    upto = F.sum(size).over(Window.partitionBy("lang").orderBy("rank"))
    samples: dict[str, list[str]] = {}
    for row in drawn.withColumn("upto", upto).where(F.col("upto") <= max_bytes).collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(sorted(samples[lang])).encode() for lang in sorted(samples)}


def _suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring; state 0 is its start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return moves


@lru_cache(maxsize=2)
def _automata(samples: tuple[bytes, ...]) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    """``(symbol_of_byte, padding, steps, starts)`` of all languages in one table.

    Letters A-Z count as lower-case, other ASCII characters as one gap symbol.
    ``steps[row + symbol]`` is twice the next state's row, plus one if a phrase
    ended; the symbol ``padding`` changes nothing.
    """
    fold = np.zeros(256, np.int64)
    for low in range(ord("a"), ord("z") + 1):
        fold[low] = fold[low - 32] = low
    fold[128:] = np.arange(128, 256)
    used = np.unique(np.concatenate([fold[np.frombuffer(s, np.uint8)] for s in samples] + [fold[:1]]))
    symbol_of = np.where(np.isin(fold, used), np.searchsorted(used, fold), len(used))
    width = len(used) + 2  # one symbol for bytes that no sample has, one for padding
    tables, starts, row = [], [], 0
    for sample in samples:
        moves = _suffix_automaton(symbol_of[np.frombuffer(sample, np.uint8)].tolist())
        start = np.full(width, 2 * row + 1)
        for symbol, state in moves[0].items():
            start[symbol] = 2 * (row + state * width) + 1
        table = np.tile(start.astype(np.int32), (len(moves), 1))
        table[:, -1] = 2 * (row + np.arange(len(moves)) * width)
        for state, known in enumerate(moves):
            table[state, list(known)] = [2 * (row + target * width) for target in known.values()]
        tables.append(table.ravel())
        starts.append(row)
        row += table.size
    return symbol_of.astype(np.int32), width - 1, np.concatenate(tables), np.array(starts, np.int32)


def phrase_counts(texts: pa.Array, samples: tuple[bytes, ...]) -> np.ndarray:
    """Phrases that each text (row) needs against each sample (column)."""
    symbol_of, padding, steps, starts = _automata(samples)
    data, at = flat_bytes(texts)
    sizes = np.diff(at)
    cuts = -(-sizes // STRETCH_BYTES)
    owner = np.repeat(np.arange(len(sizes)), cuts)
    begin = at[owner] + STRETCH_BYTES * (np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts))
    end = np.minimum(begin + STRETCH_BYTES, at[owner + 1])
    symbols = np.append(symbol_of[data], symbol_of.dtype.type(padding))
    state = np.repeat(starts[:, None], len(owner), axis=1)
    phrases = np.ones(state.shape, np.int32)
    for offset in range(min(STRETCH_BYTES, int(sizes.max(initial=0)))):
        place = begin + offset
        step = steps.take(state + symbols[np.where(place < end, place, len(data))])
        phrases += step & 1
        state = step >> 1
    return np.stack([np.bincount(owner, own, len(sizes)) for own in phrases], axis=1)


def language_of(samples: dict[str, bytes], text: str = "text") -> Column:
    """A struct ``(lang_pred, score)`` for a text column.

    ``lang_pred`` is the language in which the whole text needs the fewest
    phrases, each weighed by the logarithm of the sample's size; ``und`` if the
    text is null or has no letter, or nothing was learned. ``score`` is 0 if the
    runner-up needs as few and nears 1 the more it needs; 1 if there is none.
    """
    names, learned = np.array([*samples, UNDETERMINED], object), tuple(samples.values())
    weights = np.log2([len(s) + 1 for s in learned])

    def judge(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        best, score = np.full(len(texts), len(learned)), np.zeros(len(texts))
        known = np.flatnonzero(lettered.fill_null(False).to_numpy(zero_copy_only=False))
        part = flat_bytes(texts)[1][known] // PART_BYTES
        for some in np.split(known, np.flatnonzero(np.diff(part)) + 1) if learned and len(known) else ():
            cost = phrase_counts(texts.take(pa.array(some)), learned) * weights
            order = np.argsort(cost, axis=1, kind="stable")
            best[some] = order[:, 0]
            least = cost[np.arange(len(some)), order[:, 0]]
            score[some] = 1 - least / cost[np.arange(len(some)), order[:, 1]] if len(learned) > 1 else 1
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    # Declared non-deterministic, or a filter on the result would have every text judged twice.
    judged = F.arrow_udf(judge, "lang_pred string, score double").asNondeterministic()
    return judged(F.col(text), F.col(text).rlike(r"\p{L}"))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)``, learned from the same table's labelled documents.

    Predictions depend on the text alone. Rows are kept one for one.
    """
    return (docs.select("doc_id", is_held_out().alias("held_out"), language_of(labelled_samples(docs)).alias("judged"))
            .select("doc_id", "held_out", "judged.*"))


def documents_with_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with ``lang`` set to it; all columns kept.

    Without a labelled document to learn from no language can be told: then all
    documents with a letter stay, ``lang`` as it is.
    """
    samples = labelled_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = docs.withColumn("lang", language_of(samples)["lang_pred"])
    return named.where(F.col("lang") != UNDETERMINED)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of the ``documents`` table."""
    return identify_languages(read_table(spark, tables_dir, "documents"))

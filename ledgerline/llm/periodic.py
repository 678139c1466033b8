"""Finding text that repeats itself with a fixed period, such as one sentence over and over.

A run is a stretch of words that equal those a fixed number of words later. Every word of
one occurs in it at least ``MIN_REPEATS`` times. So a text is split at the words
that its current segment has less often, and the pieces are split again by their own
counts, until nothing changes. Only the segments that are left are scanned for lags.

The scan doubles lags and window lengths together. Among windows at least as long as the
period, the next window equal to the first one of a run lies exactly one period on, so sorting
the windows of one length finds all runs of the periods up to it, whole and only once.
Windows that occur once drop out before the next length. The work on a text
of ``n`` words therefore grows with ``n log(n) ** 2`` at most, not with all pairs of places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.packed import SPACES, flat_bytes, sections, text_parts

MIN_WORDS = 24
MIN_REPEATS = 3
# Text that is searched at a time, unless a single text is longer.
PART_BYTES = 1 << 19

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _numbered(text: np.ndarray, first: int) -> np.ndarray:
    """The text's words as numbers from ``first`` on, equal ones alike."""
    number = defaultdict(count(first).__next__)
    return np.concatenate([np.fromiter(map(number.__getitem__, text[fresh:end].tobytes().split()), np.int32)
                           for _, fresh, end in sections(text, SPACES)])


def frequent_segments(words: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS,
                      min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """The places of words that each segment around them has at least ``min_repeats`` times.

    ``words`` are numbers from 0 on; ``text`` says which text each belongs to, in order.
    """
    place, segment, settled = np.arange(len(words)), text, []
    while len(place):
        edge = (np.diff(place, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)
        segment = np.cumsum(edge) - 1
        long = np.bincount(segment)[segment] >= min_words
        place, segment, words = place[long], segment[long], words[long]
        if not len(place):
            break
        _, within = np.unique(segment * (int(words.max()) + 1) + words, return_inverse=True)
        frequent = np.bincount(within)[within] >= min_repeats
        stable = (np.bincount(segment, ~frequent) == 0)[segment]
        settled.append(place[stable])
        left = frequent & ~stable
        place, segment, words = place[left], segment[left], words[left]
    return np.sort(np.concatenate(settled)) if settled else place


def runs_within(words: np.ndarray, place: np.ndarray, min_words: int = MIN_WORDS,
                min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in ``words`` that lie in the sorted places ``place``."""
    name = np.full(len(words), -1, np.int64)  # of the window that begins at each place; -1 where it can't be in a run
    name[place] = words[place]
    lag, found = 1, [np.zeros((0, 3), np.int64)]
    while len(place):
        place = place[:np.searchsorted(place, len(words) - lag)]
        place = place[name[place + lag] >= 0]
        window = name[place] * (len(words) + 1) + name[place + lag]
        order = np.argsort(window, kind="stable")
        window, at = window[order], place[order]
        same = window[1:] == window[:-1]
        ahead = (at[1:] - at[:-1])[same]
        near = (ahead >= lag) & (ahead < 2 * lag)
        start, period = at[:-1][same][near], ahead[near]
        order = np.argsort(start)
        start, period = start[order], period[order]
        edge = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        last = np.append(edge[1:], len(start))[:len(edge)] - 1
        length = start[last] - start[edge] + 2 * lag + period[edge]
        runs = np.stack([start[edge], length, period[edge]], axis=1)
        found.append(runs[length >= np.maximum(min_words, min_repeats * period[edge])])
        again = np.append(same, False) | np.append(False, same) if len(at) else np.zeros(0, bool)
        number = np.cumsum(np.append(True, ~same)) if len(at) else at
        name[:] = -1
        name[at[again]] = number[again]
        place, lag = np.sort(at[again]), 2 * lag
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_words(text: np.ndarray, runs: np.ndarray) -> bytes:
    """The text's words joined by one space, without what repeats a run's first period."""
    edges = np.concatenate([runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1]])
    order = np.argsort(edges, kind="stable")
    edges, depth = edges[order], np.cumsum(np.repeat([1, -1], len(runs))[order])
    pieces, word, dropping, at = [], 0, False, 0
    for _, fresh, end in sections(text, SPACES):
        words = text[fresh:end].tobytes().split()
        begin = 0
        while at < len(edges) and edges[at] <= word + len(words):
            stop = int(edges[at]) - word
            if not dropping:
                pieces += words[begin:stop]
            begin, dropping, at = stop, bool(depth[at]), at + 1
        if not dropping:
            pieces += words[begin:]
        word += len(words)
    return b" ".join(pieces)


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every document.

    Words lie between ASCII white space. ``runs`` holds ``start`` (word number), ``length``
    and ``period`` of each stretch in which words ``period`` apart are equal and no smaller
    period fits, that no further word continues and that has at least ``min_words`` words and
    ``min_repeats`` periods, by start and then period. ``collapsed`` is the text with each run cut
    down to its first period and words joined by one space. A null or empty text
    has no runs and collapses to an empty one. Rows are kept one for one.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text", PART_BYTES):
            data, at = flat_bytes(part.column("text"))
            texts, numbered, first = [data[a:b] for a, b in zip(at.tolist(), at[1:].tolist())], [], 0
            for text in texts:
                numbered.append(_numbered(text, first))
                first = max(first, int(numbered[-1].max(initial=-1)) + 1)
            words, counts = np.concatenate(numbered), np.array(list(map(len, numbered)))
            owner, begins = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
            runs = runs_within(words, frequent_segments(words, owner, min_words, min_repeats), min_words, min_repeats)
            edges = np.searchsorted(runs[:, 0], np.append(begins, len(words)))
            own = [runs[a:b] - [begin, 0, 0] for a, b, begin in zip(edges, edges[1:], begins)]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array([[dict(zip(("start", "length", "period"), run)) for run in some.tolist()] for some in own], _RUNS),
                pa.array([_kept_words(text, some).decode() for text, some in zip(texts, own)], pa.string())],
                ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        per_task, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256)``.

    The four numbers describe the run with the most periods (the first and shortest of equal
    ones; null without a run), ``exponent_milli`` its periods in thousandths. The
    digests are over a line ``start,length,period`` for each run and over the collapsed text.
    """
    most = F.array_max(F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("exponent"), (-run["start"]).alias("start"), (-run["period"]).alias("period"),
        run["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return periodic_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"), (-F.col("most.period")).alias("period"),
        F.floor(1000 * F.col("most.length") / -F.col("most.period")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))

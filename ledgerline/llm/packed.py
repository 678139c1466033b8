"""Text columns as flat byte arrays, for vectorised work inside a task.

Arrow hands a task its rows in batches whose size depends on row counts, while
memory depends on bytes. ``text_parts`` cuts batches into parts of bounded
text size (a single longer text is a part of its own) and ``flat_bytes``
exposes a text column of a part as one byte array with offsets.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PART_BYTES = 2 << 20
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks and wait beside those of the next stage, each
    with up to 90 MB that its arrays no longer need.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


def then_release(batches: Iterable) -> Iterator:
    """The same batches; freed memory goes back after the last."""
    yield from batches
    release_memory()


def text_parts(batches: Iterable[pa.RecordBatch], column: str,
               max_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, in parts of at most ``max_bytes`` of text or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = flat_bytes(batch.column(column))[1][1:]
        start, before = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start, before = stop, int(ends[stop - 1])
    release_memory()


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)``: the UTF-8 bytes of all texts end to end; a null is empty.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.
    """
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[at[0]:at[-1]], at - at[0]


def sections(data: np.ndarray, gaps: np.ndarray, overlap: int = 0,
             max_bytes: int = PART_BYTES) -> Iterator[tuple[int, int, int]]:
    """``(begin, fresh, end)``: one text in sections of about ``max_bytes`` that end between words.

    After the first, a section begins with the last ``overlap`` words of those before it;
    what is new in it starts at ``fresh``. An empty text is one empty section.
    """
    begin = fresh = 0
    while True:
        end = _next_gap(data, gaps, fresh + max_bytes)
        yield begin, fresh, end
        if end == len(data):
            return
        begin, fresh = _words_before(data, gaps, end, overlap), end


def _next_gap(data: np.ndarray, gaps: np.ndarray, place: int, step: int = 1 << 12) -> int:
    while place < len(data):
        found = np.flatnonzero(gaps[data[place:place + step]])
        if len(found):
            return place + int(found[0])
        place, step = place + step, 2 * step
    return len(data)


def _words_before(data: np.ndarray, gaps: np.ndarray, end: int, words: int, step: int = 1 << 12) -> int:
    """Where the last ``words`` words before ``end`` begin."""
    while words:
        begin = max(end - step, 0)
        inside = ~gaps[data[begin:end]]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if len(starts) >= words:
            return begin + int(starts[-words])
        if not begin:
            return 0
        step *= 2
    return end


#: For each byte, whether it is ASCII white space.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: For each byte, whether it is neither an ASCII letter or digit nor part of a non-ASCII character.
MARKS = ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, 256, np.uint64)


def word_spans(data: np.ndarray, at: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, counts)``: the words of all texts in order, and how many each text has.

    ``gaps[byte]`` tells which bytes separate words; a word also ends with its text.
    """
    inside = ~gaps[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = at[:-1][np.diff(at) > 0]
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(first, at))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes, wherever it stands; A-Z count as a-z with ``fold_case``."""
    codes = _CODES
    if fold_case:
        codes = _CODES.copy()
        codes[65:91] = codes[97:123]
    upto = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers(_BASE, len(data)), out=upto[1:])
    mixed = (upto[ends] - upto[starts]) * _powers(_BASE_INVERSE, len(data))[starts]
    return mixed ^ (mixed >> np.uint64(32))


def word_hashes(data: np.ndarray, at: np.ndarray, gaps: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, counts)``: hashes of all texts' words in order, and how many each text has.

    Memory beyond the text itself is 8 bytes for each word: one long text is hashed in sections.
    """
    if len(at) != 2:
        starts, ends, counts = word_spans(data, at, gaps)
        return span_hashes(data, starts, ends, fold_case), counts
    found = []
    for _, fresh, end in sections(data, gaps):
        starts, ends, _ = word_spans(data[fresh:end], np.array([0, end - fresh]), gaps)
        found.append(span_hashes(data[fresh:end], starts, ends, fold_case))
    return np.concatenate(found), np.array([sum(map(len, found))])


def count_bytes(data: np.ndarray, at: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """For each text, how many of its bytes ``kind[byte]`` marks."""
    if len(at) == 2:
        return np.array([sum(np.count_nonzero(kind[data[i:i + PART_BYTES]]) for i in range(0, len(data), PART_BYTES))])
    return np.diff(np.append(0, np.cumsum(kind[data]))[at])


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    known = _POWERS.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, PART_BYTES), base)
        known[0] = 1
        _POWERS[int(base)] = known = np.multiply.accumulate(known)
    return known[:count]

"""Rearranging documents for fill-in-the-middle training, with a learned index of their cuts.

A document is cut at two of its unit boundaries into prefix, middle and suffix, and the middle
moves to the end. Where the cuts fall depends on the number of units, known only when the
text was read; a second pass or a list of all boundaries would follow. A learned index
keeps one byte for each boundary instead: line segments predict where a unit begins
from its number, each fitted so that no prediction is off by more than ``MAX_ERROR``
bytes, and the stored error corrects the prediction exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.packed import flat_bytes, text_parts
from ledgerline.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
# Of 100 documents, those that are rearranged, and of 100 of these, those whose suffix comes first.
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
# The largest error that a byte can store, units in a segment at most, and bytes of text read at a time.
MAX_ERROR = 127
SEGMENT_UNITS = 4096
READ_BYTES = 1 << 20

_BYTES = np.arange(256)
_LETTERS = np.isin(_BYTES | 0x20, np.arange(ord("a"), ord("z") + 1)) & (_BYTES < 0x80)
_BEGINS_CHARACTER = _BYTES & 0xC0 != 0x80


class BoundaryIndex:
    """Ascending offsets by their number, as line segments and one byte of error for each."""

    def __init__(self) -> None:
        self.size = 0
        self._parts: list[np.ndarray] = []  # rows (first number, offset there, slope)
        self._errors: list[np.ndarray] = []

    def add(self, offsets: np.ndarray) -> None:
        """Append offsets; segments that would err too far are halved until none does."""
        errors = np.zeros(len(offsets), np.int8)
        begin = np.arange(0, len(offsets), SEGMENT_UNITS)
        end = np.minimum(begin + SEGMENT_UNITS, len(offsets))
        while len(begin):
            sizes = end - begin
            slope = (offsets[end - 1] - offsets[begin]) / np.maximum(sizes - 1, 1)
            edges = np.cumsum(sizes) - sizes
            step = np.arange(sizes.sum()) - np.repeat(edges, sizes)
            place = np.repeat(begin, sizes) + step
            error = offsets[place] - self._line(np.repeat(offsets[begin], sizes), np.repeat(slope, sizes), step)
            fits = np.maximum.reduceat(np.abs(error), edges) <= MAX_ERROR
            settled = np.repeat(fits, sizes)
            errors[place[settled]] = error[settled]
            self._parts.append(np.stack([begin[fits] + self.size, offsets[begin[fits]], slope[fits]], axis=1))
            middle = (begin[~fits] + end[~fits]) // 2
            begin, end = np.concatenate([begin[~fits], middle]), np.concatenate([middle, end[~fits]])
        self._errors.append(errors)
        self.size += len(offsets)

    @staticmethod
    def _line(offset: np.ndarray, slope: np.ndarray, step: np.ndarray) -> np.ndarray:
        return np.floor(offset + slope * step).astype(np.int64)

    def offsets(self, numbers: np.ndarray) -> np.ndarray:
        """The offsets with these numbers, exactly."""
        if len(self._errors) != 1 or len(self._parts) != 1:
            parts = np.concatenate(self._parts)
            self._parts, self._errors = [parts[np.argsort(parts[:, 0])]], [np.concatenate(self._errors)]
        segments = self._parts[0]
        first, offset, slope = segments[np.searchsorted(segments[:, 0], numbers, side="right") - 1].T
        return self._line(offset, slope, numbers - first) + self._errors[0][numbers]


def unit_index(data: np.ndarray, at: np.ndarray) -> tuple[BoundaryIndex, np.ndarray]:
    """An index of where all units of some texts begin, and the number of each text's first unit.

    A unit is a run of letters A-Z or any other single character. The end of the last
    text counts as one more beginning.
    """
    index, numbers = BoundaryIndex(), np.zeros(len(at), np.int64)
    for begin in range(0, len(data), READ_BYTES):
        piece = data[begin:begin + READ_BYTES]
        letter = _LETTERS[piece]
        begins = _BEGINS_CHARACTER[piece]
        begins[1:] &= ~(letter[1:] & letter[:-1])
        begins[0] &= not (begin and letter[0] and _LETTERS[data[begin - 1]])
        low, high = np.searchsorted(at, [begin, begin + len(piece)])
        begins[at[low:high] - begin] = True
        offsets = np.flatnonzero(begins) + begin
        numbers[low:high] = index.size + np.searchsorted(offsets, at[low:high])
        index.add(offsets)
    numbers[np.searchsorted(at, len(data)):] = index.size
    index.add(np.array([len(data)]))
    return index, numbers


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2 ** 32 that depend on the seed and id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged_percent: int = REARRANGED_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every document.

    ``n`` counts units: runs of letters A-Z and other single characters. Cuts and forms follow
    from the id and ``seed``, so reruns agree and repeated ids are treated alike; rows
    without an id share one draw. The form is ``psm`` (prefix, suffix, middle, each
    behind its marker), ``spm`` (suffix, prefix, middle) or ``plain``, the unchanged text, which
    empty texts and those that contain a marker always keep. A null text is empty.
    The two lengths are characters, null for plain texts.
    """
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearranged(text: bytes, cuts: tuple[int, int], suffix_first: bool) -> tuple[str, int, int, str]:
        prefix, middle, suffix = (piece.decode() for piece in (text[:cuts[0]], text[cuts[0]:cuts[1]], text[cuts[1]:]))
        front = f"{SUFFIX}{suffix}{PREFIX}{prefix}" if suffix_first else f"{PREFIX}{prefix}{SUFFIX}{suffix}"
        return SUFFIX_FIRST if suffix_first else PREFIX_FIRST, len(prefix), len(middle), f"{front}{MIDDLE}{middle}"

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            data, at = flat_bytes(part.column("text"))
            index, numbers = unit_index(data, at)
            units = np.diff(numbers)
            draws = np.array([_draws(doc_id, seed) for doc_id in part.column("doc_id").to_pylist()])
            ranks = np.sort(draws[:, :2] % (units[:, None] + 1), axis=1) + numbers[:-1, None]
            cuts = index.offsets(ranks.ravel()).reshape(-1, 2) - at[:-1, None]
            rows = []
            for a, b, cut, draw in zip(at.tolist(), at[1:].tolist(), cuts.tolist(), draws.tolist()):
                text = data[a:b].tobytes()
                if not text or draw[2] % 100 >= rearranged_percent or any(marker in text for marker in markers):
                    rows.append((PLAIN, None, None, text.decode()))
                else:
                    rows.append(rearranged(text, cut, draw[3] % 100 < suffix_first_percent))
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(units), *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        per_task, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that a row of ``fill_in_middle`` was made from."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = F.when(F.col(form) == SUFFIX_FIRST, F.concat(pieces[2], pieces[3], pieces[1])).otherwise(
        F.concat(pieces[1], pieces[3], pieces[2]))
    return F.when(F.col(form) == PLAIN, F.col(output)).otherwise(in_order)


def rearrangement_digests(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256)``.

    The second digest is over the text rebuilt from output and form alone.
    """
    return fill_in_middle(docs, **options).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text().cast("binary"), 256).alias("restored_sha256"))


def document_rearrangements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of every text of the ``documents`` table."""
    return rearrangement_digests(read_table(spark, tables_dir, "documents"))

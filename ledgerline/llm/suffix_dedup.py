"""Removing passages that an earlier document already has, with levelled suffix arrays.

A passage is a string of ``LENGTH`` bytes. Suffixes only matter up to that
length here, so a suffix array is the sorted list of its suffixes' fingerprints
over ``LENGTH`` bytes. Batches of text get a suffix array each; arrays of about
equal size merge into the next level, so an index over ``n`` suffixes has about
``log n`` levels and every suffix moves only as often. Texts are then scanned
against the levels for suffixes that start in an earlier document.

Few suffixes need an index. Every passage is named by the smallest hash among
its shorter substrings, and equal passages have equal names. A first exchange of
names alone finds those that occur in more than one document; only text around
such names is exchanged for the suffix arrays. Texts stay in compressed parts of
bounded size, which the results are brought back to.

A very common passage would fill its bucket with the text around all its places.
Such a bucket is cut into slices with levels of their own. Only the first document
with each suffix in a slice is still open then, and the slices compare those.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.packed import flat_bytes, release_memory, text_parts, then_release
from ledgerline.sources.tables import read_table

LENGTH = 50
# Bytes of the substrings whose smallest hash names a passage.
NAME_BYTES = 24
# Text bytes whose hashes are in memory at a time.
HASH_BYTES = 1 << 18
# Text bytes for each of the buckets that names are dealt to.
BUCKET_BYTES = 4 << 20
# Stretches of text that a slice of a bucket gets; most buckets hold fewer.
SLICE_STRETCHES = 1 << 19
# Suffixes that are gathered before they get a suffix array.
BATCH_SUFFIXES = 1 << 18

_NO_ID = np.iinfo(np.int64).max
_BYTE_CODES = np.random.Generator(np.random.PCG64(50)).integers(0, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _pack(*arrays: np.ndarray) -> list[bytes]:
    press = zstandard.ZstdCompressor(level=1)
    return [press.compress(np.ascontiguousarray(a).tobytes()) for a in arrays]


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), kind)


def _joined(packed: list[bytes] | None, kind: type) -> np.ndarray:
    return np.concatenate([_unpack(p, kind) for p in packed or ()] or [np.zeros(0, kind)])


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from every position (shorter ones at the end differ)."""
    piece, span, base = _BYTE_CODES[data], 1, _BASE
    total, done = np.zeros(len(data), np.uint64), 0
    while True:
        if length & span:
            total *= np.uint64(base)
            total[:len(data) - done] += piece[done:]
            done += span
        if done == length:
            break
        longer = piece * np.uint64(base)
        longer[:-span or None] += piece[span:]
        piece, span, base = longer, 2 * span, base * base % 2**64
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    total ^= total >> np.uint64(29)
    return total


def _stretches(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first, last, names)``: neighbouring passages of one document with the same name, by where they start."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for begin in range(0, len(data) - LENGTH + 1, HASH_BYTES):
        low = np.searchsorted(at, begin, side="right") - 1
        high = np.searchsorted(at, begin + HASH_BYTES)
        end = min(begin + HASH_BYTES + LENGTH - 1, len(data))
        starts, names = _passage_names(data[begin:end], at[low:high + 1] - begin)
        new = np.flatnonzero((np.diff(names, prepend=names[:1] + np.uint64(1)) != 0) | (np.diff(starts, prepend=-2) != 1))
        if len(new):
            found.append((starts[new] + begin, starts[np.append(new[1:], len(starts)) - 1] + begin, names[new]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _passage_names(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, names)`` of all passages that lie in ``data`` and in one document.

    Documents may begin before ``data`` and end after it.
    """
    at = np.clip(at, 0, len(data))
    sizes = np.maximum(np.diff(at) - LENGTH + 1, 0)
    if not sizes.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, span, window = _hashes(data, NAME_BYTES), 1, LENGTH - NAME_BYTES + 1
    while span < window:
        step = min(span, window - span)
        least[:-step] = np.minimum(least[:-step], least[step:])
        span += step
    inside = np.zeros(len(data) + 1, np.int8)
    full = sizes > 0
    inside[at[:-1][full]] += 1
    inside[(at[:-1] + sizes)[full]] -= 1
    starts = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    # The smallest of many hashes is small: mixed again, all values are as likely.
    names = least[starts] * np.uint64(_BASE)
    return starts, names ^ (names >> np.uint64(31))


def _bucket_of(names: np.ndarray, buckets: int) -> np.ndarray:
    return ((names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket of a sorted array with its slice."""
    edges = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        yield int(buckets[a]), slice(a, b)


def text_blocks(docs: DataFrame) -> DataFrame:
    """``(part, n_bytes, rows)``: the rows in parts of bounded text size, as compressed Arrow streams."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(text_parts(batches, "text")):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            size = int(flat_bytes(part.column("text"))[1][-1])
            yield pa.RecordBatch.from_pydict({"part": [first + number], "n_bytes": [size], "rows": [sink.getvalue().to_pybytes()]})

    return docs.mapInArrow(per_task, "part long, n_bytes long, rows binary")


def _rows(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def _each_row(batch: pa.RecordBatch, *columns: str) -> Iterator[list]:
    """The values of some columns row by row, so that only one row's text is copied at a time."""
    for row in range(batch.num_rows):
        yield [batch.column(column)[row].as_py() for column in columns]


def _names_by_bucket(blocks: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, part, names, stretches)``: the different names of each part's passages, as sorted
    32-bit values, and how many stretches of text have them."""
    schema = pa.schema([("bucket", pa.int32()), ("part", pa.int64()), ("names", pa.binary()), ("stretches", pa.int64())])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in then_release(batches):
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("rows")):
                names, times = np.unique(_stretches(*flat_bytes(_rows(packed.as_py()).column("text")))[2], return_counts=True)
                found = [(b, part, np.unique(names[s].astype(np.uint32)).tobytes(), int(times[s].sum()))
                         for b, s in _by_bucket(_bucket_of(names, buckets))]
                if found:
                    yield _batch(found, schema)

    return blocks.select("part", "rows").mapInArrow(per_task, "bucket int, part long, names binary, stretches long")


def _names_in_other_parts(named: DataFrame) -> DataFrame:
    """``(bucket, part, shared, slices)``: those of a part's names that another part has too,
    and how many slices their bucket is cut into."""
    def per_bucket(group: pa.Table) -> pa.Table:
        release_memory()  # of the bucket before
        lists = [np.frombuffer(x.as_py(), np.uint32) for x in group.column("names")]
        names = np.sort(np.concatenate(lists))
        twice = np.unique(names[1:][names[1:] == names[:-1]])
        found = [own[_contains(twice, own)] for own in lists]
        slices = sum(group.column("stretches").to_pylist()) // SLICE_STRETCHES + 1
        return pa.table({"bucket": group.column("bucket"), "part": group.column("part"),
                         "shared": pa.array([x.tobytes() for x in found], pa.binary()),
                         "slices": pa.array([slices] * len(found), pa.int32())})

    return named.groupBy("bucket").applyInArrow(per_bucket, "bucket int, part long, shared binary, slices int")


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    place = np.searchsorted(ordered, values)
    return ordered[np.minimum(place, len(ordered) - 1)] == values


def _doc_ids(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()


def _shared_text(blocks: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, slice, part, text, sizes, starts, ids)``: stretches whose passages share a name with another document.

    A stretch is the text of neighbouring passages with the same name;
    ``starts`` are places in the part's text, ``ids`` the documents. ``slice`` is
    -1 where all text with these names is in one group.
    """
    schema = pa.schema([("bucket", pa.int32()), ("slice", pa.int32()), ("part", pa.int64()),
                        *((name, pa.binary()) for name in ("text", "sizes", "starts", "ids"))])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in then_release(batches):
            for part, packed, shared in _each_row(batch, "part", "rows", "shared"):
                rows = _rows(packed)
                data, at = flat_bytes(rows.column("text"))
                begin, last, names = _stretches(data, at)
                if not len(begin):
                    continue
                owner, end = np.searchsorted(at, begin, side="right") - 1, last + LENGTH
                order = np.argsort(names, kind="stable")
                apart = (names[order][1:] == names[order][:-1]) & (owner[order][1:] != owner[order][:-1])
                here = np.unique(names[order][1:][apart])  # in several documents of this part
                keep = np.zeros(len(names), bool)
                bucket, slices = _bucket_of(names, buckets), {}
                for one in shared or ():
                    if one["slices"] > 1:
                        slices[one["bucket"]] = ((part >> 32) + 7919 * (part & 0xFFFFFFFF)) % one["slices"]
                    values = np.frombuffer(one["shared"], np.uint32)
                    mine = slice(*np.searchsorted(bucket[order], [one["bucket"], one["bucket"] + 1]))
                    keep[order[mine]] = _contains(values, names[order[mine]].astype(np.uint32))
                keep |= _contains(here, names)
                chosen = order[keep[order]]
                sizes, ids = end[chosen] - begin[chosen], _doc_ids(rows)[owner[chosen]]
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                text = data[np.repeat(begin[chosen] - offsets[:-1], sizes) + np.arange(offsets[-1])]
                found = [(b, slices.get(b, -1), part, *_pack(text[offsets[s.start]:offsets[s.stop]], sizes[s].astype(np.int32), begin[chosen][s], ids[s]))
                         for b, s in _by_bucket(bucket[chosen])]
                if found:
                    yield _batch(found, schema)

    return blocks.mapInArrow(per_task, "bucket int, slice int, part long, text binary, sizes binary, starts binary, ids binary")


class SuffixLevels:
    """Suffix arrays of growing size: for every suffix fingerprint the smallest document id."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    @staticmethod
    def _array(suffixes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.append(True, suffixes[1:] != suffixes[:-1]))
        return suffixes[first], np.minimum.reduceat(ids, first)

    def add(self, suffixes: np.ndarray, ids: np.ndarray) -> None:
        """Add a batch in suffix order, then merge levels until each is over twice the next."""
        if len(suffixes):
            self.levels.append(self._array(suffixes, ids))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            suffixes, ids = (np.concatenate(x) for x in zip(self.levels.pop(), self.levels.pop()))
            order = np.argsort(suffixes, kind="stable")  # merges the two ordered halves
            self.levels.append(self._array(suffixes[order], ids[order]))

    def earliest(self, suffixes: np.ndarray) -> np.ndarray:
        """The smallest id of a document with each suffix; suffixes in order are found fastest."""
        least = np.full(len(suffixes), _NO_ID)
        for known, ids in self.levels:
            place = np.minimum(np.searchsorted(known, suffixes), len(known) - 1)
            least = np.where(known[place] == suffixes, np.minimum(least, ids[place]), least)
        return least


# In a bucket, a suffix's place is its row's number above these bits and its place in the part below.
_PLACE_BITS = 40


def _suffixes(number: int, row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(fingerprints, document ids, places)`` of the suffixes in one row's stretches."""
    sizes = _unpack(row["sizes"], np.int32).astype(np.int64)
    counts = sizes - LENGTH + 1
    steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return (_hashes(_unpack(row["text"], np.uint8), LENGTH)[np.repeat(np.cumsum(sizes) - sizes, counts) + steps],
            np.repeat(_unpack(row["ids"], np.int64), counts),
            np.repeat(_unpack(row["starts"], np.int64) + (number << _PLACE_BITS), counts) + steps)


def _suffix_batches(group: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The suffixes of a bucket in batches, each in the order of its fingerprints."""
    waiting, size = [], 0
    for number in range(group.num_rows):
        waiting.append(_suffixes(number, group.slice(number, 1).to_pylist()[0]))
        size += len(waiting[-1][0])
        if size >= BATCH_SUFFIXES or number == group.num_rows - 1:
            columns = [np.concatenate(x) for x in zip(*waiting)]
            order = np.argsort(columns[0])
            yield tuple(column[order] for column in columns)
            waiting, size = [], 0


def _repeated_passages(shared: DataFrame) -> DataFrame:
    """``(part, first, last, place)``: where passages start that an earlier document has.

    That is, ranges of places, and single places where slices had to be compared.
    """
    schema = pa.schema([("part", pa.int64()), ("first", pa.binary()), ("last", pa.binary()),
                        ("place", pa.int64()), ("suffix", pa.int64()), ("id", pa.int64())])
    below = (1 << _PLACE_BITS) - 1

    def per_slice(group: pa.Table) -> pa.Table:
        release_memory()  # of the slice before
        index, batches = SuffixLevels(), []
        for batch in _suffix_batches(group):
            index.add(*batch[:2])
            batches.append(batch)
        parts, found, out = group.column("part").to_numpy(), [], []
        for names, ids, where in batches:
            repeated = index.earliest(names) < ids
            found.append(where[repeated])
            if group.column("slice")[0].as_py() >= 0:
                where, nothing = where[~repeated], pa.nulls(np.count_nonzero(~repeated), pa.binary())
                out.append(pa.RecordBatch.from_arrays(
                    [pa.array(parts[where >> _PLACE_BITS]), nothing, nothing, pa.array(where & below),
                     pa.array(names[~repeated].view(np.int64)), pa.array(ids[~repeated])], schema=schema))
        places = np.sort(np.concatenate(found))
        breaks = np.flatnonzero(np.diff(places, prepend=-2, append=-2) != 1)
        first, last = places[breaks[:-1]], places[breaks[1:] - 1]
        ranges = [(int(parts[number]), *_pack(first[own] & below, last[own] & below), None, None, None)
                  for number, own in _by_bucket(first >> _PLACE_BITS)]
        return pa.Table.from_batches(out + ([_batch(ranges, schema)] if ranges else []), schema)

    found = shared.groupBy("bucket", "slice").applyInArrow(
        per_slice, "part long, first binary, last binary, place long, suffix long, id long")
    # Ranges are settled: they have no suffix and only pass through, spread by their part.
    same = Window.partitionBy(F.coalesce("suffix", F.xxhash64("part", "first")))
    return (found.withColumn("least", F.min("id").over(same))
            .where(F.col("suffix").isNull() | (F.col("least") < F.col("id")))
            .select("part", "first", "last", "place"))


def _marked_blocks(docs: DataFrame) -> DataFrame:
    """``(rows, found)``: text blocks with the ranges in which repeated passages start."""
    blocks = text_blocks(docs).checkpoint()
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    shared = (_names_in_other_parts(_names_by_bucket(blocks, buckets)).where(F.length("shared") > 0)
              .groupBy("part").agg(F.collect_list(F.struct("bucket", "shared", "slices")).alias("shared")))
    candidates = _shared_text(blocks.select("part", "rows").join(shared, "part", "left"), buckets)
    found = _repeated_passages(candidates).groupBy("part").agg(F.collect_list(F.struct("first", "last", "place")).alias("found"))
    return blocks.join(found, "part", "left").select("rows", "found")


def _kept(packed: bytes, found: list[dict] | None) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """A part's rows, its text's bytes and offsets, and which bytes stay."""
    rows = _rows(packed)
    data, at = flat_bytes(rows.column("text"))
    ranges = [(np.array([one["place"]]),) * 2 if one["place"] is not None
              else (_unpack(one["first"], np.int64), _unpack(one["last"], np.int64)) for one in found or ()]
    keep = np.ones(len(data), bool)
    if ranges:
        first, last = (np.concatenate(x) for x in zip(*ranges))
        order = np.argsort(first)
        first, upto = first[order], np.maximum.accumulate(last[order]) + LENGTH
        apart = np.flatnonzero(first[1:] > upto[:-1])
        for a, b in zip(first[np.append(0, apart + 1)].tolist(), upto[np.append(apart, len(upto) - 1)].tolist()):
            keep[a:b] = False
    return rows, data, at, keep


def repeated_passage_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every document.

    Texts are UTF-8 bytes, a null text is empty. A byte is removed if it lies in a
    string of ``LENGTH`` bytes that also starts in a document with a smaller id;
    ``n_spans`` counts the removed runs and the digest is over what stays. Rows
    with equal ids leave each other alone, and a null id comes after all others.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in then_release(batches):
            for packed, found in _each_row(batch, "rows", "found"):
                rows, data, at, keep = _kept(packed, found)
                out = []
                for a, b in zip(at, at[1:]):
                    stay = keep[a:b]
                    spans = np.count_nonzero(np.diff(stay.view(np.int8), prepend=1) < 0)
                    out.append((int(b - a), int(b - a - np.count_nonzero(stay)), spans,
                                hashlib.sha256(data[a:b][stay]).hexdigest()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(x) for x in zip(*out))],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _marked_blocks(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        per_task, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; all columns kept.

    Documents of which nothing is left go, as do characters that a cut splits.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in then_release(batches):
            for packed, found in _each_row(batch, "rows", "found"):
                rows, data, at, keep = _kept(packed, found)
                texts = [None if null else data[a:b][keep[a:b]].tobytes().decode(errors="ignore")
                         for null, a, b in zip(rows.column("text").is_null().to_pylist(), at, at[1:])]
                place = rows.schema.get_field_index("text")
                done = rows.set_column(place, rows.schema.field(place), pa.array(texts, rows.schema.field(place).type))
                yield done.filter(pa.array([bool(t) or a == b for t, a, b in zip(texts, at, at[1:])]))

    return _marked_blocks(docs).mapInArrow(per_task, docs.schema)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each text of the ``documents`` table."""
    return repeated_passage_digests(read_table(spark, tables_dir, "documents"))

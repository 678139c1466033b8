"""Near-duplicate groups by SimHash fingerprints and pigeonhole blocks.

A document's fingerprint sums up its word shingles in 64 bits. Two
fingerprints that differ in at most ``max_bits`` of them, cut into more blocks
than that, agree on all remaining blocks; so fingerprints are compared only
with those that agree on some such choice of blocks, and every close pair is
still found. Groups of any size are split into bounded blocks that are compared
pair by pair, and a block sends on only enough links to connect what it
connected, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.packed import SPACES, flat_bytes, sections, text_parts, then_release
from ledgerline.operators.components import component_stars
from ledgerline.operators.joins import inner_join
from ledgerline.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Text whose shingle hashes are in memory at a time.
PART_BYTES = 1 << 19
# Fingerprints of one bucket that are compared in one task at a time.
BLOCK_ROWS = 1024
# Unrelated fingerprints that may share a bucket on average before more blocks are used.
BUCKET_ROWS = 16


def _shingle_hashes(words: list[bytes], n: int) -> list[int]:
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[n - 1:] if len(words) >= n else ends[-1:]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last.tolist())]


def _ones(hashes: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """How many hashes of each list have each of the 64 bits, and the size of each list."""
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    ones = np.zeros((len(hashes), 64), np.int64)
    full = np.flatnonzero(sizes)
    if len(full):
        flat = np.fromiter((h for one in hashes for h in one), np.uint64, int(sizes.sum()))
        bits = np.unpackbits(flat.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones[full] = np.add.reduceat(bits, (np.cumsum(sizes) - sizes)[full], axis=0, dtype=np.int64)
    return ones, sizes


def _long_text_ones(text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for the shingles of one text, a section at a time."""
    ones, size = np.zeros((1, 64), np.int64), np.zeros(1, np.int64)
    for begin, _, end in sections(text, SPACES, n - 1, PART_BYTES):
        words = text[begin:end].tobytes().lower().split()
        if len(words) >= n or end - begin == len(text):
            more, count = _ones([_shingle_hashes(words, n)])
            ones, size = ones + more, size + count
    return ones, size


def _majority_bits(texts: pa.Array, n: int) -> np.ndarray:
    """The 64-bit majority vote of each text's shingles; none give zero."""
    data, at = flat_bytes(texts)
    if len(texts) == 1:
        ones, sizes = _long_text_ones(data, n)
    else:
        whole = data.tobytes().lower()
        ones, sizes = _ones([_shingle_hashes(whole[a:b].split(), n) for a, b in zip(at.tolist(), at[1:].tolist())])
    return np.packbits(2 * ones > sizes[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _with_fingerprints(rows: DataFrame, shingle_words: int) -> DataFrame:
    """``rows`` with the ``fingerprint`` of their ``text`` in its place; it must be the last column."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text", PART_BYTES):
            votes = _majority_bits(part.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(votes.view(np.int64))], [*part.schema.names[:-1], "fingerprint"])

    return rows.mapInArrow(per_task, StructType([*rows.schema.fields[:-1], StructField("fingerprint", LongType())]))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint's 64 bits in a signed long.

    Letters A-Z are lower-cased and words are runs without ASCII white space.
    Each shingle of ``shingle_words`` words (the whole text if shorter), repeats
    included, votes with its XXH64 hash; a bit is set if over half the votes
    have it. A null text or one without words has fingerprint zero. Rows are
    kept one for one, repeated rows and null ids included.
    """
    return _with_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words)


def _masks(max_bits: int, blocks: int) -> list[int]:
    """For every choice of ``blocks - max_bits`` blocks, the bits they cover (as signed longs)."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def blocks_needed(rows: int, max_bits: int) -> int:
    """The fewest blocks whose shared bits keep chance company in a bucket low at this row count."""
    blocks = max_bits + 2
    while blocks < 32 and rows > BUCKET_ROWS * 2 ** (64 * (blocks - max_bits) // blocks):
        blocks += 1
    return blocks


def _spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(smallest, other)`` that connect what pairs within ``max_bits`` connect."""
    prints = np.unique(prints)
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    near = np.flatnonzero(close.sum(axis=1) > 1)
    close, label = close[np.ix_(near, near)], np.arange(len(near))
    todo = np.ones(len(near), bool)
    for root in range(len(near)):
        if todo[root]:
            front = close[root]
            group = front.copy()
            while front.any():
                front = close[front].any(axis=0) & ~group
                group |= front
            label[group] = root
            todo &= ~group
    moved = label != np.arange(len(near))
    return prints[near[label[moved]]], prints[near[moved]]


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int | None = None,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct fingerprints in ``fingerprint``. A link joins two
    fingerprints that a chain of close pairs connects; the links of all buckets
    together connect exactly what all close pairs would.
    """
    if blocks is None:
        blocks = blocks_needed(prints.count(), max_bits)
    agreed = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                       for i, m in enumerate(_masks(max_bits, blocks))])
    keyed = prints.select("fingerprint", F.inline(agreed))
    large = (keyed.groupBy("choice", "shared").agg(F.count(F.lit(1)).alias("rows"))
             .where(F.col("rows") > block_rows)
             .select("choice", "shared", F.ceil(F.col("rows") / block_rows).cast("int").alias("cuts")))
    cut = keyed.join(large, ["choice", "shared"], "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cuts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    blocked = (cut.select("choice", "shared", "fingerprint", own.alias("own"), other.alias("other"))
               .groupBy("choice", "shared", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
               .agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1).select("prints"))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in then_release(batches):
            lists = batch.column("prints")
            values, at = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            links = [_spanning_links(values[a:b].view(np.uint64), max_bits) for a, b in zip(at, at[1:])]
            for i in range(0, len(links), 1000):
                some = links[i:i + 1000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([x[side] for x in some]).view(np.int64)) for side in (0, 1)], ["a", "b"])

    return blocked.mapInArrow(per_task, "a long, b long").distinct()


def _rooted(marked: DataFrame, row: Column, max_bits: int) -> DataFrame:
    """``(fingerprint, first, root)``: the smallest ``row`` of each fingerprint, and the root of its group."""
    prints = marked.groupBy("fingerprint").agg(F.min(row).alias("first")).checkpoint()
    stars = component_stars(close_links(prints.select("fingerprint"), max_bits))
    return prints.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: each document's group of near copies.

    ``component_id`` is the smallest ``doc_id`` reached over fingerprints that
    differ in at most ``max_bits`` bits, the document's own included. Documents
    without words share fingerprint zero. Rows with a null ``doc_id`` get a
    group too; it has a null id if it holds no other rows.
    """
    marked = fingerprints(docs, shingle_words).checkpoint()
    rooted = _rooted(marked, F.col("doc_id"), max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # A large group shares one root, and many copies one fingerprint.
    known = inner_join(rooted.select("fingerprint", "root"), smallest, "root").select("fingerprint", "component_id")
    return inner_join(marked, known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest id of each near-duplicate group, all columns kept.

    Different texts that share a ``doc_id`` are documents of their own; of rows that
    repeat both id and text one stays. Rows without an id cannot be told apart and all stay.
    """
    text_hash = "text_hash".ljust(1 + max(map(len, docs.columns)), "_")  # longer than any column's name, so none has it
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    marked = _with_fingerprints(hashed.select(F.col("doc_id").cast("long"), text_hash, "text"), shingle_words)
    known = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", text_hash))
    first = (_rooted(marked, known, max_bits).groupBy("root").agg(F.min("first").alias("first"))
             .where(F.col("first").isNotNull()).select("first.*"))
    kept = hashed.join(first, ["doc_id", text_hash], "left_semi").dropDuplicates(["doc_id", text_hash])
    return kept.select(docs.columns).union(docs.where(F.col("doc_id").isNull()))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, fingerprints as 16 hex digits."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

"""Byte-level BPE encoding and decoding of whole documents.

The split pattern decides a pre-token from where the last one ended, so two
scans that once end a pre-token at the same place agree from there on. Long
documents are therefore cut into overlapping chunks that many tasks encode at
the same time; neighbouring chunks are joined where the ends of their
pre-tokens meet in the overlap. Chunks that never meet there (one pre-token
longer than the overlap) are decoded, which gives back their exact bytes, and
the document is encoded in one piece. Results equal encoding each text alone.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.packed import text_parts, then_release
from ledgerline.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
# Text whose ids are in memory as Python numbers at a time.
PART_BYTES = 1 << 19
# Characters past its end that can change where a pre-token ends ("'r" may become "'re").
LOOKAHEAD = 2

_IDS = pa.list_(pa.int32())


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A rank file of the tokenizer folder (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _ranks(file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file.splitlines() if line)}


@lru_cache(maxsize=2)
def _encoding(file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(file), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(file: bytes) -> list[bytes]:
    ranks = _ranks(file)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def encode_chunk(encoding: tiktoken.Encoding, text: str, chunk: int, overlap: int) -> tuple[list[int], list, list]:
    """A chunk's ids, and the pre-token ends in the overlaps with its neighbours.

    Ends are pairs (character in the overlap, ids before it). The chunk's
    first ``overlap`` characters are shared with the chunk before, those from
    ``chunk`` on with the one after.
    """
    ids: list[int] = []
    head, tail, done, at = [(0, 0)], [], 0, 0
    for match in regex.finditer(SPLIT_PATTERN, text):
        end = match.end()
        # The middle holds no shared ends and is encoded in one go. It stops behind
        # a character that isn't white space: white-space pre-tokens at the end of
        # a piece would merge.
        if overlap <= at and (end <= chunk - overlap or at > done and text[end - 1].isspace()):
            at = end
            continue
        if at > done:
            ids += encoding.encode_ordinary(text[done:end])
        else:
            ids += encoding.encode_ordinary(match.group())
        done = at = end
        if end <= overlap:
            head.append((end, len(ids)))
        if end >= chunk and end + LOOKAHEAD < len(text):
            tail.append((end - chunk, len(ids)))
    if at > done:
        ids += encoding.encode_ordinary(text[done:])
    return ids, head, tail


def stitch(chunks: list[tuple[list[int], list, list]]) -> list[int] | None:
    """The ids of the whole text, or None if two neighbours never end a pre-token together."""
    out, start = [], 0
    for (ids, _, tail), (_, head, _) in zip(chunks, chunks[1:]):
        counts = dict(map(tuple, head))
        meet = next(((before, counts[at]) for at, before in map(tuple, tail) if at in counts), None)
        if meet is None:
            return None
        out += ids[start:meet[0]]
        start = meet[1]
    return out + list(chunks[-1][0][start:])


def _encode_long(long: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text", PART_BYTES):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                name = hashlib.sha256(text.encode()).digest()
                for number, start in enumerate(range(0, len(text), chunk)):
                    yield pa.RecordBatch.from_pylist([{
                        "doc_id": doc_id, "name": name, "number": number, "text": text[start:start + chunk + overlap]}],
                        pa.schema([("doc_id", pa.int64()), ("name", pa.binary()), ("number", pa.int32()), ("text", pa.string())]))

    pairs = pa.list_(pa.list_(pa.int32()))
    encoded = pa.schema([("doc_id", pa.int64()), ("name", pa.binary()), ("number", pa.int32()),
                         ("ids", _IDS), ("head", pairs), ("tail", pairs)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for part in text_parts(batches, "text", PART_BYTES):
            done = [encode_chunk(encoding, text, chunk, overlap) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "name", "number")),
                 pa.array([x[0] for x in done], _IDS), *(pa.array([x[i] for x in done], pairs) for i in (1, 2))],
                schema=encoded)

    def join(group: pa.Table) -> pa.Table:
        rows = group.sort_by("number").to_pylist()
        copies = sum(row["number"] == 0 for row in rows)
        chunks = [(row["ids"], row["head"], row["tail"]) for row in rows[::copies]]
        ids = stitch(chunks)
        if ids is None:
            table = _token_bytes(ranks)
            texts = [b"".join(map(table.__getitem__, one[0])).decode() for one in chunks]
            ids = _encoding(ranks).encode_ordinary("".join(text[:chunk] for text in texts))
        return pa.table({"doc_id": pa.array([rows[0]["doc_id"]] * copies, pa.int64()), "ids": pa.array([ids] * copies, _IDS)})

    pieces = long.mapInArrow(cut, "doc_id long, name binary, number int, text string")
    return (pieces.repartition("doc_id", "name", "number")
            .mapInArrow(encode, "doc_id long, name binary, number int, ids array<int>, "
                                "head array<array<int>>, tail array<array<int>>")
            .groupBy("doc_id", "name").applyInArrow(join, "doc_id long, ids array<int>"))


def encode_documents(docs: DataFrame, ranks: bytes, chunk_chars: int = CHUNK_CHARS,
                     overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text, without special tokens.

    A null or empty text has no ids. Rows are kept one for one, repeated rows
    and null ids included. Texts longer than ``chunk_chars`` are encoded in chunks
    by many tasks.
    """
    if overlap_chars * 2 >= chunk_chars:
        raise ValueError("chunk_chars must be more than twice overlap_chars")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.char_length("text") > chunk_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for part in text_parts(batches, "text", PART_BYTES):
            ids = [encoding.encode_ordinary(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, _IDS)], ["doc_id", "ids"])

    short = rows.where(~is_long).mapInArrow(encode, "doc_id long, ids array<int>")
    return short.union(_encode_long(rows.where(is_long), ranks, chunk_chars, overlap_chars))


def token_count(ranks: bytes, text: str = "text") -> Column:
    """The number of tokens in a text column, null for a null text."""
    def count(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        return pa.array([None if text is None else len(encoding.encode_ordinary(text)) for text in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, "long")(F.col(text))


def decode_documents(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, text)``: the bytes that each row's ``ids`` stand for, end to end.

    Bytes, not text: any slice of ids can be decoded, also one that cuts a character.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(ranks)
        for batch in then_release(batches):
            texts = [b"".join([table[i] for i in ids or ()]) for ids in _id_lists(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text binary")


def _id_lists(batch: pa.RecordBatch) -> Iterator[list[int]]:
    """The batch's id lists one by one, so that only one is held as Python numbers."""
    lists = batch.column("ids")
    values = lists.flatten().to_numpy()
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
        yield values[start:end].tolist()


def token_digests(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of encoded documents.

    The digests are over the decimal ids joined by commas and over the decoded bytes.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(ranks)
        decimal = [str(i) for i in range(len(table))]
        for batch in then_release(batches):
            counts, names, texts = [], [], []
            for ids in _id_lists(batch):
                counts.append(len(ids))
                names.append(hashlib.sha256(",".join([decimal[i] for i in ids]).encode()).hexdigest())
                texts.append(hashlib.sha256(b"".join([table[i] for i in ids])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(names, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return tokens.select("doc_id", "ids").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the ``documents`` table; counts and digests for comparing runs."""
    ranks = read_ranks()
    return token_digests(encode_documents(read_table(spark, tables_dir, "documents"), ranks), ranks)

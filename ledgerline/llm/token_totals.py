"""Token totals by source, language and tokenizer version, kept current by signed changes.

A store is a folder of committed batches. A batch changes the totals by signed sums: new
documents count up, deleted ones down, and a revised document takes back what the store
has for it before it counts anew. Sums are additive, so the totals add up one small table
per batch and never look at documents again. Beside its sums a batch keeps its signed
document rows, which only later revisions and deletes of the same documents read.
A batch that is sent again changes nothing.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import token_count
from ledgerline.sources.attempts import fresh_attempt, latest_complete, subfolders

GROUP = ["source", "lang", "tokenizer"]
_SUMS = "source string, lang string, tokenizer string, docs long, tokens long"


def _committed(spark: SparkSession, store: str) -> list[str]:
    """The folder of sums of every committed batch."""
    folders = [latest_complete(spark, f"{store}/sums/{name}") for name in subfolders(spark, f"{store}/sums", "batch=")]
    return [folder for folder in folders if folder]


def _documents_of(sums: str) -> str:
    """Where a batch keeps the document rows that its sums were made from."""
    before, _, batch = sums.rpartition("/sums/")
    return f"{before}/documents/{batch}"


def _read(spark: SparkSession, schema: str, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))


def commit_batch(store: str, batch: str, counted: DataFrame, deleted: DataFrame | None = None) -> bool:
    """Add a batch to a store; False if it was committed before.

    ``counted`` has ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens`` of new and
    revised documents, ``deleted`` the ``doc_id`` and ``tokenizer`` of those to take out. What
    the store has for these documents is taken back first. Rows that repeat an id within a
    batch all count; rows without an id can be added but not revised. Null tokens count
    as none. The sums are written last; with them the batch is committed. A store takes one batch at a time.
    """
    spark, folder = counted.sparkSession, f"{store}/sums/batch={quote(batch, safe='')}"
    if latest_complete(spark, folder):
        return False
    new = counted.select(F.col("doc_id").cast("long"), *GROUP, F.lit(1).cast("long").alias("docs"),
                         F.coalesce(F.col("tokens").cast("long"), F.lit(0).cast("long")).alias("tokens"))
    touched = new.select("doc_id", "tokenizer")
    if deleted is not None:
        touched = touched.union(deleted.select(F.col("doc_id").cast("long"), "tokenizer"))
    entry = f"doc_id long, {_SUMS}"
    known = _read(spark, entry, [_documents_of(sums) for sums in _committed(spark, store)])
    before = (_summed(known.join(touched.distinct(), ["doc_id", "tokenizer"], "left_semi"), ["doc_id", *GROUP])
              .where(F.col("docs") != 0).withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")}))
    sums = fresh_attempt(folder)
    new.unionByName(before).write.parquet(_documents_of(sums))
    _summed(_read(spark, entry, [_documents_of(sums)]), GROUP).write.parquet(sums)
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``(source, lang, tokenizer, docs, tokens)`` over everything committed so far."""
    return _summed(_read(spark, _SUMS, _committed(spark, store)), GROUP).where(F.col("docs") != 0)


def count_tokens(docs: DataFrame, ranks: bytes, tokenizer: str) -> DataFrame:
    """The documents with their ``tokens`` under a tokenizer version, ready to commit.

    A null text has no tokens. Rows are kept one for one.
    """
    return docs.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), token_count(ranks).alias("tokens"))

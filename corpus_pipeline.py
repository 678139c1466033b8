"""From raw documents to training tokens, in stages.

Each stage takes the documents that the one before it kept and applies one
operator's decisions to them. ``run`` writes every stage's result as Parquet in
the cluster's shared checkpoint folder, so that a lost executor costs no more
than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, language, mixing, simhash, suffix_dedup
from ledgerline.session import run_folder
from ledgerline.sources.tables import read_table


ROWS_AT_A_TIME = "spark.sql.execution.arrow.maxRecordsPerBatch"


def pass_fewer_rows(spark: SparkSession) -> None:
    """Let tasks pass 1,000 documents at a time to Python, unless the session already differs from Spark's 10,000.

    Whole documents are large rows, and a task holds what it passes several times over.
    """
    if int(spark.conf.get(ROWS_AT_A_TIME)) == 10_000:
        spark.conf.set(ROWS_AT_A_TIME, "1000")


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents without one go."""
    pass_fewer_rows(spark)
    return language.documents_with_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    pass_fewer_rows(spark)
    return simhash.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and count the characters anew."""
    pass_fewer_rows(spark)
    return suffix_dedup.without_repeated_passages(docs).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the mix; one row of token counts and digests for each document in it."""
    pass_fewer_rows(spark)
    ranks = bpe.read_ranks()
    return bpe.token_digests(bpe.encode_documents(docs, ranks), ranks)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result.

    Documents with a null or empty text, or one without a letter, go in the first stage, and
    repeated rows in the second; an empty table gives no rows. Without any ``lang`` to learn
    from, all texts with a letter stay.
    """
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""The whole pipeline on normal, odd, empty and unlabelled documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import language


@pytest.fixture()
def run(spark, scratch):
    def run(docs):
        docs.write.parquet(f"{scratch}/documents.parquet")
        return corpus_pipeline.run(spark, scratch)

    return run


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).limit(300)


def test_most_documents_reach_the_end_as_tokens(run, documents):
    done = run(documents)
    assert done.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert done.select("doc_id").distinct().count() > 100 and done.where("n_tokens < 1").count() == 0


def test_unlabelled_documents_are_not_dropped(run, documents):
    done = run(documents.withColumn("lang", F.lit(None).cast("string")))
    assert done.select("doc_id").distinct().count() > 100


def test_odd_and_empty_tables_pass_through(run, odd_docs):
    assert {r.doc_id for r in run(odd_docs).collect()} <= {1, 6, 7, 8, None}


def test_an_empty_table_gives_no_rows(run, no_docs):
    assert run(no_docs).count() == 0


def test_each_text_is_judged_once(documents):
    plan = language.documents_with_language(documents)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 1

"""Each file-writing job, run on the smallest tables: its text lines read back
equal the rows of the matching query, in order where the job promises one."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import data_root
from ledgerline.plans import friends, numbers, pairs, semi_join, text_pairs
from ledgerline.sources.tables import read_table


def tables():
    return os.path.join(data_root(), "sf0.001")


def read_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out.extend(fh.read().split("\n")[:-1])
    return out


def test_number_jobs(spark, scratch):
    out = os.path.join(scratch, "numbers")
    numbers.number_jobs(read_table(spark, tables(), "number_lines"), out)
    assert read_lines(os.path.join(out, "max")) == [str(numbers.max_value(spark, tables()).first().max_value)]
    top = [str(r.value) for r in numbers.top_100_distinct_values(spark, tables()).orderBy("rank").collect()]
    assert read_lines(os.path.join(out, "top")) == top
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    parsed = numbers.parse_number_lines(spark, tables())
    assert bad.count() == parsed.where(~F.col("valid")).count()


def test_secondary_sort_job(spark, scratch):
    out = os.path.join(scratch, "pairs")
    pairs.secondary_sort_job(read_table(spark, tables(), "pair_lines"), out)
    want = [f"{r.first}\t{r.second}" for r in pairs.secondary_sort_pairs(spark, tables()).orderBy("pos").collect()]
    assert read_lines(os.path.join(out, "sorted")) == want


def test_semi_join_job(spark, scratch):
    out = os.path.join(scratch, "semi")
    semi_join.semi_join_job(read_table(spark, tables(), "csv_lines"), out)
    want = sorted("\t".join(r) for r in semi_join.semi_join_reduced(spark, tables()).collect())
    assert sorted(read_lines(os.path.join(out, "joined"))) == want
    spark.read.parquet(os.path.join(out, "quarantine")).collect()


def test_text_pairs_job(spark, scratch):
    out = os.path.join(scratch, "text")
    word_pairs = read_table(spark, tables(), "word_pairs")
    text_pairs.text_pairs_job(word_pairs, out, descending=True)
    want = [f"{r.first}\t{'null' if r.second is None else r.second}"
            for r in text_pairs.text_pairs_descending(spark, tables()).orderBy("pos").collect()]
    assert read_lines(out) == want


def test_friend_suggestions_job(spark, scratch):
    out = os.path.join(scratch, "suggest")
    friends.friend_suggestions_job(read_table(spark, tables(), "friend_links"), out)
    want = [f"{r.person}\t{r.candidate}" for r in
            friends.friend_suggestions_top_10(spark, tables()).orderBy("person", "rank").collect()]
    assert read_lines(out) == want

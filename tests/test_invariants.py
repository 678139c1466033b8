"""Laws that hold between queries, on the smallest and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import data_root, rows_of_spark
from ledgerline.operators.ordering import top_n_distinct
from ledgerline.plans import departments, friends, numbers, pairs, semi_join, stat_join, terms
from ledgerline.sources.parsers import valid_numbers
from ledgerline.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request):
    return os.path.join(data_root(), request.param)


def test_semi_join_reduction_equals_plain_inner_join(spark, tables):
    got = semi_join.semi_join_reduced(spark, tables)
    parsed = semi_join.route_semi_join_lines(read_table(spark, tables, "csv_lines"))
    small = parsed.where("side = 'small' and n_fields >= 3").select(
        F.col("key").alias("k"), F.col("f2").alias("a1"), F.col("f3").alias("a2"))
    big = parsed.where("side = 'big' and n_fields >= 3").select(
        F.col("key").alias("k"), F.col("f2").alias("b1"), F.col("f3").alias("b2"))
    assert rows_of_spark(got) == rows_of_spark(small.join(big, "k").select("k", "a1", "a2", "b1", "b2"))


def test_lookup_keeps_one_row_per_valid_employee_line(spark, tables):
    got = departments.employee_department_lookup(spark, tables)
    valid = departments.parse_employee_lines(spark, tables).where("valid")
    assert got.count() == valid.count()
    assert got.select("line_id").distinct().count() == got.count()
    missing = departments.employees_without_department(spark, tables)
    assert rows_of_spark(missing) == rows_of_spark(
        got.where(F.col("dep_name").isNull()).select("line_id", "name", "dep_no"))


def test_recommendations_are_symmetric_and_sized_by_degrees(spark, tables):
    rec = friends.friend_recommendation(spark, tables)
    assert rows_of_spark(rec) == rows_of_spark(rec.select(
        F.col("candidate").alias("person"), F.col("person").alias("candidate")))
    summary = friends.friend_graph_summary(spark, tables).first()
    assert rec.count() == summary.candidate_rows
    counts = friends.mutual_friend_counts(spark, tables)
    assert counts.agg(F.sum("n_common")).first()[0] == summary.candidate_rows


def test_top_one_distinct_is_the_maximum(spark, tables):
    values = valid_numbers(read_table(spark, tables, "number_lines"))
    top = top_n_distinct(values, "value", 1).first()
    assert top.value == numbers.max_value(spark, tables).first().max_value
    assert numbers.top_100_distinct_values(spark, tables).where("rank = 1").first().value == top.value


def test_term_table_agrees_with_top_terms(spark, tables):
    table = terms.term_frequency_table(spark, tables).where("rank <= 10")
    assert rows_of_spark(table.select(F.col("rank").cast("int"), "term", "n")) == \
        rows_of_spark(terms.top_10_terms(spark, tables))
    n_lines = read_table(spark, tables, "term_lines").where("value is not null").count()
    assert terms.term_frequency_table(spark, tables).agg(F.sum("n")).first()[0] == n_lines


def test_skew_report_sums_to_the_join(spark, tables):
    total = stat_join.join_key_skew_report(spark, tables, k=1_000_000).agg(F.sum("output_rows")).first()[0]
    assert (total or 0) == stat_join.reduce_side_join(spark, tables).count()


def test_results_do_not_depend_on_partition_count(spark, tables):
    queries = [friends.mutual_friend_counts, pairs.secondary_sort_pairs, stat_join.reduce_side_join,
               terms.term_frequency_table, friends.friend_suggestions_top_10]
    before = [rows_of_spark(q(spark, tables)) for q in queries]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = [rows_of_spark(q(spark, tables)) for q in queries]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after

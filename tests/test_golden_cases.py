"""Small hand-derived cases for each job; all rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.graph import adjacency, common_friend_pairs
from ledgerline.operators.joins import inner_join
from ledgerline.operators.ordering import top_k, top_n_distinct, with_position
from ledgerline.plans import departments, friends, pairs, semi_join, stat_join, terms
from ledgerline.sources import text_files
from ledgerline.sources.parsers import valid_pairs


def lines_df(spark, lines, col="line"):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], f"line_id bigint, {col} string")


def folder_df(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def read_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_friend_recommendation_golden(spark):
    links = spark.createDataFrame(
        [tuple(x.split("\t")) for x in ["a\tb", "a\tc", "b\tc", "b\td", "c\td", "b\ta", "x\ty", "p\tp", "p\tq"]],
        "src string, dst string")
    got = sorted(tuple(r) for r in friends.recommend(links).collect())
    want = sorted(tuple(x.split("\t")) for x in [
        "a\tb", "b\ta", "a\tc", "c\ta", "b\td", "d\tb", "c\td", "d\tc", "p\tq", "q\tp",
        "a\td", "a\td", "d\ta", "d\ta", "b\tc", "b\tc", "c\tb", "c\tb"])
    assert got == want


def test_reduce_side_join_golden(spark, scratch):
    stat = folder_df(spark, {
        "/in/tb_a/part-0": ["1\tNorth", "1\tNorte", "2\tSouth", "", "3", "4\tEast"],
        "/in/tb_b/part-0": ["1\t2010\t5", "1\t2011\t7\textra", "2\t2010\t", "04\t2010\t9", "5\t2010\t1"],
        "/in/other/part-0": ["1\tignored\t0"],
    })
    out = os.path.join(scratch, "joined")
    stat_join.reduce_side_join_job(stat, out)
    assert sorted(read_lines(out)) == sorted(
        ["1\t North 2010 5", "1\t North 2011 7", "1\t Norte 2010 5", "1\t Norte 2011 7"])


def test_employee_lookup_golden(spark, scratch):
    emp = lines_df(spark, ["Ann\tF\t30\t1", "Bo\tM\t41\t02", "Cy\tM\t25\t9"])
    dep = lines_df(spark, ["1\tSales", "2\tOps", "1\tRetail"])
    out = os.path.join(scratch, "emp")
    departments.employee_lookup_job(emp, dep, out)
    assert read_lines(os.path.join(out, "joined")) == [
        "EmpJoinDep [Name=Ann, Sex=F, Age=30, DepName=Retail]",
        "EmpJoinDep [Name=Bo, Sex=M, Age=41, DepName=Ops]",
        "EmpJoinDep [Name=Cy, Sex=M, Age=25, DepName=null]"]


def test_semi_join_golden(spark, scratch):
    csv = folder_df(spark, {"/in/a.txt": ["1,ann,x", "1,amy,y", "2,bo,z"],
                            "/in/b.txt": ["1,p,10", "1,q,20", "3,r,30", "9"]})
    rows, short = semi_join.reduced_join(csv)
    assert sorted(tuple(r) for r in rows.collect()) == sorted(
        [("1", "ann", "x", "p", "10"), ("1", "ann", "x", "q", "20"),
         ("1", "amy", "y", "p", "10"), ("1", "amy", "y", "q", "20")])
    assert short.count() == 0


def test_numbers_golden(spark, scratch):
    path = os.path.join(scratch, "numbers.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(["5", " 9 ", "9", "-3", "\t+7", "9223372036854775807"]) + "\n")
    values = text_files.scan_longs(spark, path)
    assert [r.value for r in top_n_distinct(values, "value", 3).collect()] == [9223372036854775807, 9, 7]
    bad = os.path.join(scratch, "bad.txt")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("5\n1.5\n")
    with pytest.raises(Exception):
        text_files.scan_longs(spark, bad).collect()
    assert [r.value for r in text_files.scan_longs(spark, bad, on_bad="drop").collect()] == [5]


def test_top_terms_golden(spark):
    lines = lines_df(spark, ["b", "a", " a\t", "c", "B", "b", "new york", "a", "new york"], col="value")
    got = [(r.term, r.n) for r in top_k(terms.counts(lines), terms.by_count(), 4).orderBy("rank").collect()]
    assert got == [("a", 3), ("b", 2), ("new york", 2), ("B", 1)]


def test_secondary_sort_and_buckets_golden(spark, scratch):
    lines = lines_df(spark, ["20 21", "3\t10", "3 2 99", "", "7", "-1 5", "3  2"])
    sorted_rows = with_position(valid_pairs(lines), [F.asc("first"), F.asc("second")])
    got = [(r.pos, r.first, r.second) for r in sorted_rows.orderBy("pos").collect()]
    assert got == [(1, -1, 5), (2, 0, 0), (3, 3, 2), (4, 3, 2), (5, 3, 10), (6, 7, 0), (7, 20, 21)]
    out = os.path.join(scratch, "buckets")
    pairs.pair_bucket_job(lines, out, 3)
    assert read_lines(os.path.join(out, "bucket=0")) == ["0\t0", "3\t2", "3\t2", "3\t10"]
    assert read_lines(os.path.join(out, "bucket=1")) == ["-1\t5", "7\t0"]
    assert read_lines(os.path.join(out, "bucket=2")) == ["20\t21"]


def test_text_pairs_golden(spark):
    rows = [tuple(x.split("\t")) for x in ["a\tz", "😀\tx", "9\tx", "ab\ta", "B\tx", "～\tx", "10\tx", "a\tb"]]
    df = spark.createDataFrame(rows, "first string, second string").repartition(3)
    got = [f"{r.first}\t{r.second}" for r in with_position(df, [F.asc("first"), F.asc("second")]).orderBy("pos").collect()]
    assert got == ["10\tx", "9\tx", "B\tx", "a\tb", "a\tz", "ab\ta", "～\tx", "😀\tx"]


def test_no_clobber_refuses_existing_output(spark, scratch):
    links = spark.createDataFrame([("a", "b"), ("a", "c")], "src string, dst string")
    out = os.path.join(scratch, "rec")
    first = friends.recommend_friends_job(links, out, replace=False)
    assert sorted(read_lines(first)) == ["b\tc", "c\tb"]
    more = spark.createDataFrame([("a", "d")], "src string, dst string").unionByName(links)
    with pytest.raises(FileExistsError):
        friends.recommend_friends_job(more, out, replace=False)
    assert os.listdir(out) == [os.path.basename(first)]
    second = friends.recommend_friends_job(more, out, replace=True)
    assert friends.recommendations_folder(spark, out) == second
    assert len(read_lines(second)) == 6
    assert sorted(read_lines(first)) == ["b\tc", "c\tb"]


def test_resume_reuses_complete_count_table_and_rebuilds_partial(spark, scratch):
    from ledgerline.sources import attempts

    lines = lines_df(spark, ["x", "y", "x", " z "], col="value")
    work = os.path.join(scratch, "resume")
    # A stop during the first stage: a count attempt without its commit marker.
    partial = os.path.join(work, "counts", "attempt=00000000000000000001-partial")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.parquet"), "wb") as fh:
        fh.write(b"not a finished file")
    first = [tuple(r) for r in terms.top_terms_job(spark, lines, work, 2).orderBy("rank").collect()]
    assert first == [(1, "x", 2), (2, "y", 1)]
    # A rerun after completion reuses the saved counts even if the input changed.
    again = [tuple(r) for r in terms.top_terms_job(spark, lines.limit(1), work, 2).orderBy("rank").collect()]
    assert again == first
    assert read_lines(attempts.latest_complete(spark, os.path.join(work, "top"))) == ["x\t2", "y\t1"]
    assert sorted(read_lines(attempts.latest_complete(spark, os.path.join(work, "counts_tsv")))) == \
        ["x\t2", "y\t1", "z\t1"]


def test_split_join_equals_plain_join(spark):
    left = spark.createDataFrame([("h", f"n{i}") for i in range(3)] + [("c", "m")], "id string, name string")
    right = spark.createDataFrame([("h", str(i)) for i in range(50)] + [("c", "z"), ("q", "w")],
                                  "id string, v string")
    split = inner_join(left, right, "id", rows_per_block=4)
    plain = left.join(right, "id")
    assert sorted(map(tuple, split.select("id", "name", "v").collect())) == \
        sorted(map(tuple, plain.select("id", "name", "v").collect()))


def test_split_pairs_equal_unsplit(spark):
    rows = [("hub", f"p{i}") for i in range(40)] + [("p1", "p2"), ("p2", "p3"), ("p3", "p3")]
    adj = adjacency(spark.createDataFrame(rows, "src string, dst string"))
    split = common_friend_pairs(adj, rows_per_block=3)
    plain = common_friend_pairs(adj, rows_per_block=10_000)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    assert split.count() == sum(d * (d - 1) for d in [r.degree for r in
                                                       adj.groupBy("person").agg(F.count("*").alias("degree")).collect()])


def test_position_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    data = [(rnd.randint(0, 20), rnd.choice("abc")) for _ in range(500)]
    df = spark.createDataFrame(data, "k int, s string").repartition(7)
    got = [(r.pos, r.k, r.s) for r in with_position(df, [F.asc("k"), F.asc("s")]).orderBy("pos").collect()]
    want = [(i + 1, k, s) for i, (k, s) in enumerate(sorted(data))]
    assert got == want


def test_top_n_distinct_with_heavy_duplicates_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    data = [(9,)] * 400 + [(rnd.randint(-50, 50),) for _ in range(300)] + [(None,)]
    df = spark.createDataFrame(data, "v long").repartition(5)
    want = sorted({v for (v,) in data if v is not None}, reverse=True)[:20]
    got = [r.v for r in top_n_distinct(df, "v", 20).collect()]
    assert got == want
    few = [r.v for r in top_n_distinct(df, "v", 20, rows_per_task=30).collect()]
    assert few == want


def test_line_filters_and_projection(spark):
    from ledgerline.functions.text import split_fields
    from ledgerline.operators.columns import concat_columns, filter_blank_lines, filter_short_records, project_fields

    df = spark.createDataFrame([("a\t2",), ("",), ("  ",), (None,), ("b\t\t",), ("c\t3\tx",)], "line string")
    kept = filter_blank_lines(df, "line")
    assert [r.line for r in kept.collect()] == ["a\t2", "  ", "b\t\t", "c\t3\tx"]
    fields = kept.select(split_fields("line", "\t").alias("f"))
    long_enough = filter_short_records(fields, "f", 2)
    swapped = project_fields(long_enough, "f", {"n": 2, "term": 1})
    assert [tuple(r) for r in swapped.collect()] == [("2", "a"), ("3", "c")]
    line = swapped.select(concat_columns(["term", F.lit(None), F.lit(5)], "\t").alias("v"))
    assert [r.v for r in line.collect()] == ["a\tnull\t5", "c\tnull\t5"]


def test_lookup_and_semi_joins_fall_back_to_shuffle_beyond_the_size_check(spark):
    from ledgerline.operators.joins import lookup_join, semi_join

    fact = spark.createDataFrame([(i, i % 4) for i in range(40)], "id int, k int")
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k int, name string")
    small = lookup_join(fact, dim, "k")
    shuffled = lookup_join(fact, dim, "k", max_broadcast_rows=1)
    assert "BroadcastExchange" not in shuffled._jdf.queryExecution().sparkPlan().toString()
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, shuffled.collect()))
    assert shuffled.count() == fact.count()
    assert sorted(r.id for r in semi_join(fact, dim, "k", max_broadcast_rows=1).collect()) == \
        sorted(i for i in range(40) if i % 4 != 3)


def test_split_join_spreads_copies_of_one_hot_row(spark):
    # A third of the right side is copies of one row with the hot key.
    right = spark.createDataFrame([("h", "x")] * 60 + [(f"k{i}", "y") for i in range(120)], "id string, v string")
    left = spark.createDataFrame([("h", "n1"), ("h", "n2"), ("k1", "m")], "id string, name string")
    split = inner_join(left, right.repartition(6), "id", rows_per_block=10)
    assert split.count() == 2 * 60 + 1

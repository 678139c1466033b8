"""Readers and writers of plain text files, end to end through real files.
All file contents are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import friends, stat_join
from ledgerline.sources import text_files
from ledgerline.sources.parsers import STAT_RULES
from ledgerline.sources.sinks import write_key_value, write_values


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def read_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_tagged_folder_routes_by_path_and_joins(spark, scratch):
    root = os.path.join(scratch, "stat")
    write(os.path.join(root, "tb_a", "part-0.txt"), ["1\tNorth", "1\tNorte", "2\tSouth", "", "3"])
    write(os.path.join(root, "tb_b", "2010", "part-0.txt"), ["1\t2010\t5", "2\t2010\t", "2\t2011\t8"])
    write(os.path.join(root, "notes", "readme.txt"), ["1\tignored\t0"])
    tagged = text_files.scan_tagged_files(spark, root, STAT_RULES)
    assert {r.source for r in tagged.collect()} == {"a", "b"}
    stat = tagged.select(F.col("file_path").alias("path"), F.lit(0).cast("bigint").alias("line_no"),
                         F.col("value").alias("line"))
    out = os.path.join(scratch, "joined")
    stat_join.reduce_side_join_job(stat, out)
    assert sorted(read_lines(out)) == sorted(["1\t North 2010 5", "1\t Norte 2010 5", "2\t South 2011 8"])


def test_delimited_reader_modes(spark, scratch):
    path = os.path.join(scratch, "emp.tsv")
    write(path, ["Ann\tF\t30\t1", "Bo\tM\tx\t2", "Cy\tM\t25", "Di\tF\t041\t+3\textra"])
    schema = [("name", "string"), ("sex", "string"), ("age", "int"), ("dep_no", "int")]
    dropped = text_files.scan_delimited(spark, path, schema, "\t", on_bad="drop")
    assert [tuple(r) for r in dropped.collect()] == [("Ann", "F", 30, 1), ("Di", "F", 41, 3)]
    kept = text_files.scan_delimited(spark, path, schema, "\t", on_bad="null")
    assert [r.valid for r in kept.collect()] == [True, False, False, True]
    with pytest.raises(Exception):
        text_files.scan_delimited(spark, path, schema, "\t").collect()


def test_int_pair_reader_and_sinks(spark, scratch):
    path = os.path.join(scratch, "pairs.txt")
    write(path, ["20 21", "3\t10", "", "7", "-1 5"])
    got = sorted(tuple(r) for r in text_files.scan_int_pairs(spark, path).collect())
    assert got == [(-1, 5), (0, 0), (3, 10), (7, 0), (20, 21)]
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    kv = os.path.join(scratch, "kv")
    write_key_value(df.coalesce(1), "k", "v", kv)
    assert read_lines(kv) == ["a\t1", "b\tnull"]
    vals = os.path.join(scratch, "vals")
    write_values(df.coalesce(1), "k", vals)
    assert read_lines(vals) == ["a", "b"]
    with pytest.raises(Exception):
        write_values(df, "k", vals)


def test_recommendations_from_a_text_file(spark, scratch):
    path = os.path.join(scratch, "friends.tsv")
    write(path, ["a\tb", "a\tc", "b\ta"])
    links = text_files.scan_delimited(spark, path, [("src", "string"), ("dst", "string")])
    out = os.path.join(scratch, "rec")
    folder = friends.recommend_friends_job(links, out)
    assert sorted(read_lines(folder)) == ["b\tc", "c\tb"]

"""Jobs from text file to text file, folded count tables and spelling suggestions."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import departments, friends, numbers, pairs, semi_join, stat_join, terms
from ledgerline.sources.text_files import scan_ordered_lines


def write(folder, name, text):
    os.makedirs(f"{folder}/{name}")
    with open(f"{folder}/{name}/lines.txt", "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return f"{folder}/{name}"


def lines(spark, folder):
    return sorted(r.value for r in spark.read.text(folder).collect())


def test_lines_keep_their_order_when_a_file_is_read_in_pieces(spark, scratch):
    source = write(scratch, "in", "".join(f"{i}\n" for i in range(2000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        read = scan_ordered_lines(spark, source)
        assert read.rdd.getNumPartitions() > 2
        assert [r.line for r in read.orderBy("line_id").collect()] == [str(i) for i in range(2000)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_friends_from_text_to_text(spark, scratch):
    source = write(scratch, "in", "a\tb\tlater\r\nb\tc\rb\ta\nalone\n\tb\n")
    friends.recommend_friends_text_job(spark, source, f"{scratch}/out")
    friends.recommend_friends_text_job(spark, source, f"{scratch}/out", replace=True)
    newest = friends.recommendations_folder(spark, f"{scratch}/out")
    assert lines(spark, newest) == ["\ta", "\tc", "a\t", "a\tc", "c\t", "c\ta"]
    with pytest.raises(FileExistsError):
        friends.recommend_friends_text_job(spark, source, f"{scratch}/out")
    assert friends.recommendations_folder(spark, f"{scratch}/out") == newest


def test_recommending_reads_the_links_once(spark, scratch):
    read, kept = spark.sparkContext.accumulator(0), len(spark.sparkContext._jsc.getPersistentRDDs())

    def counted(link):
        read.add(1)
        return link

    links = spark.sparkContext.parallelize([("a", "b"), ("b", "c"), ("b", "a"), ("c", "c"), ("d", None)], 2).map(counted)
    folder = friends.recommend_friends_job(spark.createDataFrame(links, "src string, dst string"), f"{scratch}/out")
    assert lines(spark, folder) == ["a\tc", "b\tc", "c\ta", "c\tb"]
    assert read.value == 5
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == kept


def test_recommendations_take_far_less_space_than_their_text(spark, scratch):
    source = write(scratch, "in", "".join(f"hub\t{1_000_000 + 37 * i}\n" for i in range(300)))
    folder = friends.recommend_friends_text_job(spark, source, f"{scratch}/out")
    written = lines(spark, folder)
    assert len(written) == 300 * 299
    assert sum(os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder)) < sum(len(line) + 1 for line in written) / 3
    plain = friends.recommend_friends_text_job(spark, source, f"{scratch}/plain", compression="none")
    assert lines(spark, plain) == written


def test_largest_numbers_from_text_to_text(spark, scratch):
    source = write(scratch, "in", " 007\n+7\n-3\nseven\n\n12\n")
    for on_bad in ("drop", "null"):
        numbers.top_values_text_job(spark, source, f"{scratch}/{on_bad}", n=2, on_bad=on_bad)
        assert lines(spark, f"{scratch}/{on_bad}") == ["12", "7"]
    with pytest.raises(Exception, match="unreadable number"):
        numbers.top_values_text_job(spark, source, f"{scratch}/fail")
    assert not os.path.exists(f"{scratch}/fail")
    with pytest.raises(FileExistsError):
        numbers.top_values_text_job(spark, source, f"{scratch}/drop", on_bad="drop")


def test_last_department_line_names_the_employees(spark, scratch):
    staff = write(scratch, "staff", "Ann\tF\t030\t7\nBo\tM\t41\t8\nshort\n")
    units = write(scratch, "units", "7\tOld\n007\tNew\nx\tBad\n")
    departments.employee_lookup_text_job(spark, staff, units, f"{scratch}/out")
    assert lines(spark, f"{scratch}/out/joined") == [
        "EmpJoinDep [Name=Ann, Sex=F, Age=30, DepName=New]", "EmpJoinDep [Name=Bo, Sex=M, Age=41, DepName=null]"]
    assert sorted(r.raw for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == ["short", "x\tBad"]
    with pytest.raises(FileExistsError):
        departments.employee_lookup_text_job(spark, staff, units, f"{scratch}/out")


def test_mixed_folder_joins_from_text_to_text(spark, scratch):
    os.makedirs(f"{scratch}/in")
    write(f"{scratch}/in", "tb_a", "1\tNorth\r\n1\tNorte\n\n2\n3\tWest\n")
    write(f"{scratch}/in", "tb_b/2010", "1\t2010\t5\textra\r1\t2010\t5\n2\t2010\t\n 1\t2010\t7\n")
    write(f"{scratch}/in", "notes", "1\t2010\t9\n")
    stat_join.reduce_side_join_text_job(spark, f"{scratch}/in", f"{scratch}/out")
    assert lines(spark, f"{scratch}/out") == ["1\t Norte 2010 5"] * 2 + ["1\t North 2010 5"] * 2
    with pytest.raises(FileExistsError):
        stat_join.reduce_side_join_text_job(spark, f"{scratch}/in", f"{scratch}/out")


def test_comma_folder_joins_from_text_to_text(spark, scratch):
    os.makedirs(f"{scratch}/in")
    write(f"{scratch}/in", "a.txt.d", "k1,Ann,\"gold\"\r\nk1,Al\nk2,Bo,tin\n\n k3,Cy,tin\n")
    write(f"{scratch}/in", "b.txt.d", "k1,7,open,more\nk1,8\nk3,9,open\nk9\n")
    write(f"{scratch}/in", "other", "k1,7,open\n")
    semi_join.semi_join_text_job(spark, f"{scratch}/in", f"{scratch}/out")
    assert lines(spark, f"{scratch}/out/joined") == ["k1\tAnn\t\"gold\"\t7\topen"]
    short = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted((os.path.basename(os.path.dirname(r.path)), r.key) for r in short) == [("a.txt.d", "k1"), ("b.txt.d", "k1")]
    with pytest.raises(FileExistsError):
        semi_join.semi_join_text_job(spark, f"{scratch}/in", f"{scratch}/out")


def test_pairs_go_to_one_ordered_file_per_bucket(spark, scratch):
    source = write(scratch, "in", "".join(f"{i % 7 - 3}\t{-i}\r\n" for i in range(60)) + "\n  \n5 x\n9999999999\n4\n4 4 four\n")
    pairs.pair_bucket_text_job(spark, source, f"{scratch}/out")
    kept = [(i % 7 - 3, -i) for i in range(60)] + [(0, 0), (0, 0), (4, 0), (4, 4)]
    want = {b: [f"{a}\t{c}" for a, c in sorted(kept) if abs(a * 127) % 3 == b] for b in range(3)}
    got = {}
    for row in pairs.read_buckets(spark, f"{scratch}/out").orderBy("bucket", "pos").collect():
        got.setdefault(row.bucket, []).append(row.line)
        assert row.pos == len(got[row.bucket])
    assert got == want
    for bucket in want:
        files = os.listdir(f"{scratch}/out/buckets/bucket={bucket}")
        assert sum(name.startswith("part-") for name in files) == 1
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == ["5 x", "9999999999"]
    with pytest.raises(FileExistsError):
        pairs.pair_bucket_text_job(spark, source, f"{scratch}/out")


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_suggestions_equal_brute_force(spark):
    words = [a + b + c for a in ("", "a", "b", "é") for b in ("", "a", "𝒳") for c in ("", "b", "a", "ab")]
    counts = {word: 1 + sum(map(ord, word)) % 5 for word in words if word}
    want = set()
    for word, n in counts.items():
        better = [(-m, other.encode(), other) for other, m in counts.items() if m > n and one_edit_apart(word, other)]
        if better:
            want.add((word, n, min(better)[2], -min(better)[0]))
    got = terms.spelling_suggestions(spark.createDataFrame(list(counts.items()), "term string, n bigint"))
    assert {tuple(r) for r in got.collect()} == want and want

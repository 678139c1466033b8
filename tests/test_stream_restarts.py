"""Streams go on after a stop: rows of a batch that failed after it was written count once, later rows are added."""

from __future__ import annotations

import pytest

from ledgerline.streaming import jobs

TERMS = [[("tea",), ("milk",)], [("tea",), ("rice",)], [("tea",), (None,)]]
NUMBERS = [[(1, "5"), (2, "x")], [(3, "9"), (4, "y")], [(5, "7"), (6, "8")]]
LINKS = [[("a", "b"), ("b", "a")], [("a", "b"), ("a", "c")], [("c", "a"), ("d", "a")]]
EMPLOYEES = [[(1, "Ann\tF\t30\t7"), (2, "short")], [(3, "Bo\tM\t40\t8"), (4, "")], [(5, "Cy\tM\t50\t007"), (6, "?")]]
COUNTED = [("milk", 1), ("rice", 1), ("tea", 3)]


def employee_stream(lines, out, checkpoint):
    departments = lines.sparkSession.createDataFrame([(1, "7\tSales")], "line_id bigint, line string")
    return jobs.employee_lookup_stream(lines, departments, out, f"{out}-rejected", checkpoint)


def max_stream(lines, out, checkpoint):
    return jobs.max_value_stream(lines, out, f"{out}-rejected", checkpoint)


CASES = {
    "term counts": ("value string", TERMS, jobs.term_counts_stream, jobs.term_counts_state, COUNTED),
    "top terms": ("value string", TERMS, jobs.top_terms_stream, jobs.top_terms_state,
                  [(1, "tea", 3), (2, "milk", 1), (3, "rice", 1)]),
    "maximum": ("line_id bigint, value string", NUMBERS, max_stream, jobs.max_value_state, [(9,)]),
    "friend degrees": ("src string, dst string", LINKS, jobs.friend_degrees_stream, jobs.friend_degrees_state,
                       [("a", 3), ("b", 1), ("c", 1), ("d", 1)]),
    "friendships": ("src string, dst string", LINKS, jobs.friendship_dedup_stream, jobs.friendship_dedup_state,
                    [("a", "b"), ("a", "c"), ("a", "d")]),
    "employees": ("line_id bigint, line string", EMPLOYEES, employee_stream, jobs.employee_lookup_state,
                  [(1, "Ann", "F", 30, 7, "Sales"), (3, "Bo", "M", 40, 8, None), (5, "Cy", "M", 50, 7, "Sales")]),
}


@pytest.mark.parametrize("name", CASES)
def test_a_restarted_stream_loses_and_repeats_nothing(spark, scratch, monkeypatch, name):
    schema, batches, stream, state, want = CASES[name]
    out, write = f"{scratch}/out", jobs.write_batch

    def run():
        stream(spark.readStream.schema(schema).parquet(f"{scratch}/in"), out, f"{scratch}/state").awaitTermination()

    def write_and_fail(df, output, batch_id):
        write(df, output, batch_id)
        if output == out:
            raise RuntimeError("stopped after writing")

    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if number == 1:
            monkeypatch.setattr(jobs, "write_batch", write_and_fail)
            with pytest.raises(Exception, match="stopped after writing"):
                run()
            monkeypatch.setattr(jobs, "write_batch", write)
        run()
    assert sorted(map(tuple, state(spark, out).collect()), key=str) == sorted(want, key=str)

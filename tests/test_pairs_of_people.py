"""Counts per pair of people: the same however the work is cut, in tasks that grow in number and not in size."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.graph import adjacency, mutual_friend_counts, pair_jaccard, per_pair
from ledgerline.plans import friends
from ledgerline.plans.friends import suggestions

# Ids made up for the test; some hold the characters that packed lists use themselves.
ODD = ["", "a\nb", "a\x1b", "a\x1b1b", "a\x1b2", "\n", "7", "71", " 7", "é"]
LINKS = ([("hub", f"p{i}") for i in range(40)] + [(f"p{i}", f"p{i * 7 % 40}") for i in range(40)]
         + [("hub", name) for name in ODD] + [(name, "p3") for name in ODD[::2]] + [("p1", "p1"), ("p1", None)])


def friend_sets() -> dict[str, set[str]]:
    found = defaultdict(set)
    for a, b in LINKS:
        if b is not None:
            found[a].add(b)
            found[b].add(a)
    return found


@pytest.mark.parametrize("cut", [{}, {"rows_per_block": 6, "pairs_per_task": 50}])
def test_pairs_are_the_same_in_any_cut(spark, cut):
    adj, sets = adjacency(spark.createDataFrame(LINKS, "src string, dst string")), friend_sets()
    common = {(a, b): sets[a] & sets[b] for a, b in permutations(sets, 2) if sets[a] & sets[b]}
    rows = mutual_friend_counts(adj, **cut).collect()
    assert len(rows) == len(common) and {(r.person, r.candidate): r.n_common for r in rows} == {k: len(v) for k, v in common.items()}
    for r in pair_jaccard(adj, **cut).collect():
        assert r.jaccard == len(common[r.person, r.candidate]) / len(sets[r.person] | sets[r.candidate])
    fresh = per_pair(adj, F.sort_array(F.collect_list("via")).alias("common"), ordered=False, new_only=True, **cut).collect()
    assert {(r.person, r.candidate): r.common for r in fresh} == {
        (a, b): sorted(v) for (a, b), v in common.items() if a < b and b not in sets[a]}


def test_suggestions_leave_out_friends(spark):
    sets = friend_sets()
    got = suggestions(adjacency(spark.createDataFrame(LINKS, "src string, dst string")), 3).collect()
    for person in sets:
        others = [(-len(sets[person] & sets[c]), c.encode(), c) for c in sets if c != person and c not in sets[person] and sets[person] & sets[c]]
        assert [r.candidate for r in sorted(got, key=lambda r: r.rank) if r.person == person] == [c for *_, c in sorted(others)[:3]]


def test_friends_are_turned_round_after_the_shuffle(spark):
    links = spark.createDataFrame([*LINKS, *LINKS[:30], *((b, a) for a, b in LINKS), (None, None)], "src string, dst string")
    adj = adjacency(links)
    assert sorted(map(tuple, adj.collect())) == sorted((a, b) for a, found in friend_sets().items() for b in found)
    plan = adjacency(spark.range(9).selectExpr("string(id) AS src", "string(id % 3) AS dst"))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Exchange") and "Generate" not in plan[plan.index("Exchange"):]


def test_suggestions_that_came_true_in_either_direction(spark):
    # Made up: b and c share a; so do b and d, and c and d. Later b meets d three times and c meets no one new.
    rows = [("a", "b", 1), ("c", "a", 1), ("a", "d", 1), ("d", "b", 9), ("b", "d", 9), ("d", "b", 9), ("c", "c", 9), ("c", None, 9), ("b", "c", None)]
    links = spark.createDataFrame(rows, "src string, dst string, day int").selectExpr("src", "dst", "timestamp(make_date(2026, 3, day)) AS added_at")
    found = friends.suggestion_backtest(links, "2026-03-05 00:00:00").orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 3, 1, 1 / 3), (2, 3, 1, 1 / 3)]


def test_friend_lists_are_handed_out_without_a_join(spark, capsys):
    adj = adjacency(spark.createDataFrame(LINKS, "src string, dst string"))
    per_pair(adj, F.count(F.lit(1)).alias("n_common"), new_only=True).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Join" not in plan and "Union" not in plan


def test_more_pairs_mean_more_tasks(spark):
    adj = adjacency(spark.createDataFrame(LINKS, "src string, dst string"))
    few, many = (mutual_friend_counts(adj, pairs_per_task=n).rdd.getNumPartitions() for n in (10_000, 20))
    assert many > 2 * few


def test_a_task_counts_half_a_million_pairs_at_most(spark):
    people = 3200
    adj = adjacency(spark.range(people).select(F.lit("hub").alias("src"), F.col("id").cast("string").alias("dst")))
    assert mutual_friend_counts(adj).rdd.getNumPartitions() >= people ** 2 / 2 / 500_000


def test_link_model_learns_from_every_pair_in_few_rows(spark):
    days = [(a, b, f"2026-03-{1 + i % 20:02d} 12:00:00") for i, (a, b) in enumerate(LINKS) if b is not None]
    links = spark.createDataFrame(days, "src string, dst string, at string").select("src", "dst", F.col("at").cast("timestamp").alias("added_at"))
    inner_at = F.lit("2026-03-15 00:00:00").cast("timestamp")
    pairs = friends.pair_features(links.where(F.col("added_at") < inner_at)).count()
    rows = friends._training_rows(links, inner_at).collect()
    assert sum(r.pairs for r in rows) == pairs and len(rows) < pairs


def test_capped_recommendation_reads_no_links_before_it_runs(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(link):
        read.add(1)
        return link

    links = spark.sparkContext.parallelize([*LINKS, *LINKS[:9], (None, "p1")], 2).map(counted)
    capped = friends.recommend(spark.createDataFrame(links, "src string, dst string"), cap=6)
    assert read.value == 0
    few = [found for found in friend_sets().values() if len(found) <= 6]
    assert sorted(map(tuple, capped.collect())) == sorted(pair for found in few for pair in permutations(found, 2))

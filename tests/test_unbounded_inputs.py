"""Nothing is dropped or cut short however late, long, common or repeated it is."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import graph, skew
from ledgerline.operators.joins import inner_join, semi_join_reduced
from ledgerline.plans import friends, text_pairs
from ledgerline.streaming import jobs


def test_positions_by_first_string_are_complete_and_in_order(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = text_pairs.text_pairs_by_first(spark, folder).orderBy("pos").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    firsts = [r["first"].encode() for r in rows]
    assert firsts == sorted(firsts)


def test_a_long_chain_is_one_component_and_every_hop_counts(spark):
    chain = spark.createDataFrame([(f"{i:04}", f"{i + 1:04}") for i in range(150)], "src string, dst string")
    adj = graph.adjacency(chain)
    assert [r[0] for r in graph.connected_components(adj).select("component").distinct().collect()] == ["0000"]
    hops = {r.person: r.hops for r in graph.hops_from(graph.adjacency(chain.limit(60)), "0000").collect()}
    assert hops == {f"{i:04}": i for i in range(61)}


def test_a_row_nine_days_late_counts_in_its_hour(spark, scratch):
    day = dt.datetime(2026, 3, 20, 12)
    for number, at in enumerate([day - dt.timedelta(days=9), day, day - dt.timedelta(days=9)]):
        spark.createDataFrame([("tea", at)], "value string, logged_at timestamp").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        lines = spark.readStream.schema("value string, logged_at timestamp").parquet(f"{scratch}/in")
        # Each round is a restart of the stream from its checkpoint.
        jobs.hourly_term_counts_stream(lines, f"{scratch}/out", f"{scratch}/state").awaitTermination()
    got = {r.window_start: r.n for r in jobs.hourly_term_counts_state(spark, f"{scratch}/out").collect()}
    assert got == {day - dt.timedelta(days=9): 2, day: 1}


def test_every_hot_key_is_split(spark):
    rows = spark.range(3000).select((F.col("id") % 30).alias("k"), F.col("id").alias("v"))
    assert inner_join(rows, rows.withColumnRenamed("v", "w"), "k", rows_per_block=10).count() == 30 * 100 * 100


def test_no_join_group_grows_with_a_hot_key(spark):
    for size in (2_000, 8_000):
        left = spark.range(size).select(F.lit("hub").alias("k"), "id")
        sizes = left.groupBy("k").agg(F.count("id").alias("_left")).withColumn("_right", F.col("_left"))
        for side in skew.in_blocks(left, left, skew.hot_keys(sizes, "k", 500), "k"):
            assert side.groupBy("k", *skew.BLOCKS).count().agg(F.max("count")).first()[0] < 700


@pytest.fixture()
def long_plan(spark, monkeypatch):
    """Look up every hot key by shuffle, without merging the small partitions of a test."""
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_long_plan_brings_no_hot_key_together(spark, long_plan):
    rows = spark.range(8_000).select((F.col("id") % 2).alias("k"), "id")
    sizes = rows.groupBy("k").agg(F.count("id").alias("_left")).withColumn("_right", F.col("_left"))
    for side in skew.in_blocks(rows, rows, skew.hot_keys(sizes, "k", 1_000), "k"):
        # The lookup leaves each row where its slice was read.
        per_task = side.where("_left_block = _right_block").groupBy("k", F.spark_partition_id()).count()
        assert per_task.agg(F.max("count")).first()[0] < 2_000
        assert side.groupBy("k", *skew.BLOCKS).count().agg(F.max("count")).first()[0] < 1_300


def test_results_stay_the_same_with_a_long_plan(spark, long_plan):
    rows = spark.range(900).select((F.col("id") % 3).alias("k"), "id")
    others = rows.withColumnRenamed("id", "other")
    plain = sorted(map(tuple, rows.join(others, "k").collect()))
    assert sorted(map(tuple, inner_join(rows, others, "k", rows_per_block=50).collect())) == plain
    assert sorted(map(tuple, semi_join_reduced(rows, others, "k", rows_per_block=50).collect())) == plain
    links = spark.createDataFrame([(f"{i % 7}", f"{i % 31}") for i in range(300)], "src string, dst string")
    adj = graph.adjacency(links)
    few, many = (sorted(map(tuple, graph.friend_pairs(adj, rows_per_block=n).collect())) for n in (3, 5_000))
    assert few == many and few


def test_pairs_are_scored_by_shared_friends_when_no_one_was_linked_in_the_week_before(spark):
    at = dt.datetime(2026, 3, 1)
    links = spark.createDataFrame([(a, b, at) for a, b in ("ab", "bc", "cd", "da", "de", "ef")],
                                  "src string, dst string, added_at timestamp")
    scores = {(r.person, r.candidate): r.score for r in friends.link_scores(links).collect()}
    assert scores["a", "c"] > scores["a", "e"] > 0


def test_links_are_scored_without_anything_to_learn_from(spark):
    at = dt.datetime(2026, 3, 20)
    links = spark.createDataFrame([("a", "b", at), ("b", "c", at)], "src string, dst string, added_at timestamp")
    assert {(r.person, r.candidate) for r in friends.link_scores(links).collect()} == {("a", "c"), ("c", "a")}

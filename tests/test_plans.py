"""Physical plans: no cartesian products or row-at-a-time Python, filters at the scan."""

from __future__ import annotations

import os

from compare import data_root
from ledgerline.plans import friends, numbers, semi_join, stat_join, terms


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tables():
    return os.path.join(data_root(), "sf0.001")


def test_friend_recommendation_has_no_cartesian_or_python(spark):
    plan = plan_of(friends.friend_recommendation(spark, tables()))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_semi_join_filters_big_side_by_key_set(spark):
    plan = plan_of(semi_join.semi_join_reduced(spark, tables()))
    assert "LeftSemi" in plan


def test_friend_scan_prunes_columns_and_pushes_null_filters(spark):
    df = friends.friend_recommendation(spark, tables())
    plan = plan_of(df)
    assert "ReadSchema: struct<src:string,dst:string>" in plan
    assert "IsNotNull(src)" in plan


def test_max_is_partial_then_final(spark):
    plan = plan_of(numbers.max_value(spark, tables()))
    assert "partial_max" in plan


def test_top_terms_takes_ordered_limit(spark):
    plan = plan_of(terms.top_10_terms(spark, tables()))
    assert "TakeOrderedAndProject" in plan


def test_stat_join_reads_only_needed_columns(spark):
    plan = plan_of(stat_join.reduce_side_join(spark, tables()))
    assert "ReadSchema: struct<path:string,line:string>" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark):
    from ledgerline.plans import pairs

    plan = plan_of(pairs.pair_top_3_per_first(spark, tables()))
    before_exchange = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_exchange and "Partial" in before_exchange


def test_yearly_totals_joins_aggregates_not_lines(spark):
    plan = plan_of(stat_join.yearly_totals_by_name(spark, tables()))
    assert plan.count("HashAggregate") >= 4

"""Each query that has a DuckDB statement of its result must return exactly
that result, on the smallest table folder and on the folder of odd rows
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from compare import data_root, duckdb_over, rows_of_duckdb, rows_of_spark
from ledgerline.plans import departments, friends, numbers, pairs, semi_join, stat_join, terms, text_pairs

CASES = {
    "friend_recommendation": (friends.friend_recommendation, friends.FRIEND_RECOMMENDATION_SQL),
    "friend_recommendation_hub_capped": (friends.friend_recommendation_hub_capped,
                                         friends.FRIEND_RECOMMENDATION_HUB_CAPPED_SQL),
    "mutual_friend_counts": (friends.mutual_friend_counts, friends.MUTUAL_FRIEND_COUNTS_SQL),
    "shared_friend_lists": (friends.shared_friend_lists, friends.SHARED_FRIEND_LISTS_SQL),
    "friend_suggestions_top_10": (friends.friend_suggestions_top_10, friends.FRIEND_SUGGESTIONS_TOP_10_SQL),
    "similar_people_top_10": (friends.similar_people_top_10, friends.SIMILAR_PEOPLE_TOP_10_SQL),
    "approx_friend_similarity": (friends.approx_friend_similarity, friends.APPROX_FRIEND_SIMILARITY_SQL),
    "friend_adjacency_sets": (friends.friend_adjacency_sets, friends.FRIEND_ADJACENCY_SETS_SQL),
    "people_with_two_plus_friends": (friends.people_with_two_plus_friends,
                                     friends.PEOPLE_WITH_TWO_PLUS_FRIENDS_SQL),
    "friend_degree_distribution": (friends.friend_degree_distribution, friends.FRIEND_DEGREE_DISTRIBUTION_SQL),
    "top_100_connected_people": (friends.top_100_connected_people, friends.TOP_100_CONNECTED_PEOPLE_SQL),
    "friend_graph_summary": (friends.friend_graph_summary, friends.FRIEND_GRAPH_SUMMARY_SQL),
    "undirected_link_list": (friends.undirected_link_list, friends.UNDIRECTED_LINK_LIST_SQL),
    "friend_triangle_counts": (friends.friend_triangle_counts, friends.FRIEND_TRIANGLE_COUNTS_SQL),
    "friend_link_quarantine": (friends.friend_link_quarantine, friends.FRIEND_LINK_QUARANTINE_SQL),
    "new_friendships_per_day": (friends.new_friendships_per_day, friends.NEW_FRIENDSHIPS_PER_DAY_SQL),
    "friend_suggestion_backtest": (friends.friend_suggestion_backtest, friends.FRIEND_SUGGESTION_BACKTEST_SQL),
    "daily_rising_terms": (terms.daily_rising_terms, terms.DAILY_RISING_TERMS_SQL),
    "top_10_terms": (terms.top_10_terms, terms.TOP_10_TERMS_SQL),
    "term_frequency_table": (terms.term_frequency_table, terms.TERM_FREQUENCY_TABLE_SQL),
    "bottom_10_terms": (terms.bottom_10_terms, terms.BOTTOM_10_TERMS_SQL),
    "trimmed_terms": (terms.trimmed_terms, terms.TRIMMED_TERMS_SQL),
    "daily_top_5_terms": (terms.daily_top_5_terms, terms.DAILY_TOP_5_TERMS_SQL),
    "max_value": (numbers.max_value, numbers.MAX_VALUE_SQL),
    "top_100_distinct_values": (numbers.top_100_distinct_values, numbers.TOP_100_DISTINCT_VALUES_SQL),
    "parse_number_lines": (numbers.parse_number_lines, numbers.PARSE_NUMBER_LINES_SQL),
    "number_file_profile": (numbers.number_file_profile, numbers.NUMBER_FILE_PROFILE_SQL),
    "secondary_sort_pairs": (pairs.secondary_sort_pairs, pairs.SECONDARY_SORT_PAIRS_SQL),
    "pair_bucket_export": (pairs.pair_bucket_export, pairs.PAIR_BUCKET_EXPORT_SQL),
    "pair_value_groups": (pairs.pair_value_groups, pairs.PAIR_VALUE_GROUPS_SQL),
    "pair_top_3_per_first": (pairs.pair_top_3_per_first, pairs.PAIR_TOP_3_PER_FIRST_SQL),
    "pair_order_check": (pairs.pair_order_check, pairs.PAIR_ORDER_CHECK_SQL),
    "parse_pair_lines": (pairs.parse_pair_lines, pairs.PARSE_PAIR_LINES_SQL),
    "employee_department_lookup": (departments.employee_department_lookup,
                                   departments.EMPLOYEE_DEPARTMENT_LOOKUP_SQL),
    "current_department_names": (departments.current_department_names, departments.CURRENT_DEPARTMENT_NAMES_SQL),
    "department_headcount": (departments.department_headcount, departments.DEPARTMENT_HEADCOUNT_SQL),
    "employees_without_department": (departments.employees_without_department,
                                     departments.EMPLOYEES_WITHOUT_DEPARTMENT_SQL),
    "department_key_conflicts": (departments.department_key_conflicts, departments.DEPARTMENT_KEY_CONFLICTS_SQL),
    "parse_employee_lines": (departments.parse_employee_lines, departments.PARSE_EMPLOYEE_LINES_SQL),
    "reduce_side_join": (stat_join.reduce_side_join, stat_join.REDUCE_SIDE_JOIN_SQL),
    "route_stat_files": (stat_join.route_stat_files, stat_join.ROUTE_STAT_FILES_SQL),
    "tagged_stat_union": (stat_join.tagged_stat_union, stat_join.TAGGED_STAT_UNION_SQL),
    "yearly_totals_by_name": (stat_join.yearly_totals_by_name, stat_join.YEARLY_TOTALS_BY_NAME_SQL),
    "join_key_skew_report": (stat_join.join_key_skew_report, stat_join.JOIN_KEY_SKEW_REPORT_SQL),
    "file_line_counts": (stat_join.file_line_counts, stat_join.FILE_LINE_COUNTS_SQL),
    "semi_join_reduced": (semi_join.semi_join_reduced, semi_join.SEMI_JOIN_REDUCED_SQL),
    "parse_semi_join_lines": (semi_join.parse_semi_join_lines, semi_join.PARSE_SEMI_JOIN_LINES_SQL),
    "small_side_keys": (semi_join.small_side_keys, semi_join.SMALL_SIDE_KEYS_SQL),
    "big_side_semi_filter": (semi_join.big_side_semi_filter, semi_join.BIG_SIDE_SEMI_FILTER_SQL),
    "unmatched_small_side_keys": (semi_join.unmatched_small_side_keys, semi_join.UNMATCHED_SMALL_SIDE_KEYS_SQL),
    "text_pairs_ascending": (text_pairs.text_pairs_ascending, text_pairs.TEXT_PAIRS_ASCENDING_SQL),
    "text_pairs_descending": (text_pairs.text_pairs_descending, text_pairs.TEXT_PAIRS_DESCENDING_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    got = fn(spark, tables)
    cols, want = rows_of_duckdb(duckdb_over(tables), sql)
    assert got.columns == cols
    assert rows_of_spark(got) == want

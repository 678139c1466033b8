"""Link prediction: the scored pairs are exactly the not-yet-linked pairs
sharing a friend in the training graph, and the learned score ranks future
links at least as well as the plain shared-friend count."""

from __future__ import annotations

import os

from compare import data_root, duckdb_over
from ledgerline.plans import friends

PAIRS_SQL = """WITH used AS (SELECT src, dst FROM friend_links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND added_at IS NOT NULL
    AND added_at < TIMESTAMPTZ '2026-03-22 00:00:00+00'),
adj AS (SELECT src AS person, dst AS friend FROM used UNION SELECT dst, src FROM used)
SELECT DISTINCT x.friend AS person, y.friend AS candidate
FROM adj x JOIN adj y ON x.person = y.person AND x.friend <> y.friend
WHERE NOT EXISTS (SELECT 1 FROM adj a WHERE a.person = x.friend AND a.friend = y.friend)"""


def test_scored_pairs_are_the_candidate_pairs(spark):
    tables = os.path.join(data_root(), "sf0.001")
    got = friends.friend_link_prediction(spark, tables)
    assert got.columns == ["person", "candidate", "score"]
    want = sorted(duckdb_over(tables).sql(PAIRS_SQL).fetchall())
    assert sorted((r.person, r.candidate) for r in got.collect()) == want


def test_learned_score_beats_shared_friend_count(spark):
    tables = os.path.join(data_root(), "sf0.001")
    row = friends.link_prediction_auc(spark, tables).first()
    assert row.model_auc >= row.shared_friend_auc

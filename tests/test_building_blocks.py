"""Single-operation jobs against the SQL of their results."""

from __future__ import annotations

import pytest

from touchline.plans import building_blocks as bb
from tests.oracle import assert_same

CASES = {
    "project_columns": (bb.project_columns_job, bb.PROJECT_COLUMNS_SQL, False),
    "cast_to_int": (bb.cast_to_int_job, bb.CAST_TO_INT_SQL, False),
    "rename_column": (bb.rename_column_job, bb.RENAME_COLUMN_SQL, False),
    "join_appearances_players": (bb.join_appearances_players_job, bb.JOIN_APPEARANCES_PLAYERS_SQL, False),
    "join_club_games_clubs": (bb.join_club_games_clubs_job, bb.JOIN_CLUB_GAMES_CLUBS_SQL, False),
    "group_sum": (bb.group_sum_job, bb.GROUP_SUM_SQL, False),
    "group_count": (bb.group_count_job, bb.GROUP_COUNT_SQL, False),
    "sort_desc": (bb.sort_desc_job, bb.SORT_DESC_SQL, True),
    "top_k": (bb.top_k_job, bb.TOP_K_SQL, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql, ordered = CASES[name]
    assert_same(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_root, name):
    job, sql, ordered = CASES[name]
    assert_same(job(spark, odd_root), odd_root, sql, ordered=ordered)

"""Jobs whose result SQL can state exactly, compared with DuckDB on two data sets."""

from __future__ import annotations

import pytest

from touchline.plans import boards, history, partnerships, quality, totals
from tests.oracle import assert_same

CASES = {
    "all_player_leaderboards": (boards.all_player_leaderboards_job, boards.ALL_PLAYER_LEADERBOARDS_SQL),
    "all_club_leaderboards": (boards.all_club_leaderboards_job, boards.ALL_CLUB_LEADERBOARDS_SQL),
    "top_scorers_by_competition": (boards.top_scorers_by_competition_job, boards.TOP_SCORERS_BY_COMPETITION_SQL),
    "top_scorers_by_season": (boards.top_scorers_by_season_job, boards.TOP_SCORERS_BY_SEASON_SQL),
    "top_scorers_by_player_id": (boards.top_scorers_by_player_id_job, boards.TOP_SCORERS_BY_PLAYER_ID_SQL),
    "top_scorers_clean": (boards.top_scorers_clean_job, boards.TOP_SCORERS_CLEAN_SQL),
    "club_goal_difference": (boards.club_goal_difference_job, boards.CLUB_GOAL_DIFFERENCE_SQL),
    "biggest_wins": (boards.biggest_wins_job, boards.BIGGEST_WINS_SQL),
    "club_discipline": (totals.club_discipline_job, totals.CLUB_DISCIPLINE_SQL),
    "competition_scoring_rates": (totals.competition_scoring_rates_job, totals.COMPETITION_SCORING_RATES_SQL),
    "dedupe_appearances": (totals.dedupe_appearances_job, totals.DEDUPE_APPEARANCES_SQL),
    "player_career_totals": (totals.player_career_totals_job, totals.PLAYER_CAREER_TOTALS_SQL),
    "player_season_totals": (totals.player_season_totals_job, totals.PLAYER_SEASON_TOTALS_SQL),
    "player_club_history": (totals.player_club_history_job, totals.PLAYER_CLUB_HISTORY_SQL),
    "club_records": (totals.club_records_job, totals.CLUB_RECORDS_SQL),
    "club_home_away_split": (totals.club_home_away_split_job, totals.CLUB_HOME_AWAY_SPLIT_SQL),
    "head_to_head_records": (totals.head_to_head_records_job, totals.HEAD_TO_HEAD_RECORDS_SQL),
    "club_squad_values": (totals.club_squad_values_job, totals.CLUB_SQUAD_VALUES_SQL),
    "competition_summary": (totals.competition_summary_job, totals.COMPETITION_SUMMARY_SQL),
    "season_standings": (totals.season_standings_job, totals.SEASON_STANDINGS_SQL),
    "appearance_history": (history.appearance_history_job, history.APPEARANCE_HISTORY_SQL),
    "teammate_partnerships": (partnerships.teammate_partnerships_job, partnerships.TEAMMATE_PARTNERSHIPS_SQL),
    "namesake_players": (quality.namesake_players_job, quality.NAMESAKE_PLAYERS_SQL),
    "orphan_appearances": (quality.orphan_appearances_job, quality.ORPHAN_APPEARANCES_SQL),
    "orphan_club_games": (quality.orphan_club_games_job, quality.ORPHAN_CLUB_GAMES_SQL),
    "invalid_heights": (quality.invalid_heights_job, quality.INVALID_HEIGHTS_SQL),
    "validate_appearances": (quality.validate_appearances_job, quality.VALIDATE_APPEARANCES_SQL),
    "goal_reconciliation": (quality.goal_reconciliation_job, quality.GOAL_RECONCILIATION_SQL),
}

ORDERED = {"club_goal_difference"}
# Data sets where the report is legitimately empty at this scale.
MAY_BE_EMPTY = {"namesake_players"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = assert_same(job(spark, sf001), sf001, sql, ordered=name in ORDERED)
    assert got or name in MAY_BE_EMPTY, f"{name} returned no rows"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_root, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_root), odd_root, sql, ordered=name in ORDERED)

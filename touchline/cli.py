"""Command line: load raw feeds, run a job over a tables folder, or publish the reports.

    python -m touchline.cli list
    python -m touchline.cli ingest --feeds /data/raw --out /data/football
    python -m touchline.cli run top_scorers --tables /data/football [--out /data/results/top_scorers]
    python -m touchline.cli publish --tables /data/football --jdbc-url jdbc:mysql://db/football \
        --jdbc-user analyst --jdbc-password-env FOOTBALL_DB_PASSWORD --jdbc-driver com.mysql.cj.jdbc.Driver

A tables folder holds Parquet tables or the raw CSV feeds themselves; loading the
feeds once with ``ingest`` spares every later job the parsing. ``run`` prints up to 20 result rows, or writes the whole result as Parquet
with ``--out``. The session comes from ``spark-submit`` / the environment;
the command only adds an application name.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from touchline.plans import (
    approx, boards, building_blocks, distinct, forecast, form, history, model, names as player_names, partnerships, plus_minus, profile,
    publish, quality, ratings, reports, scouting, totals,
)
from touchline.plans.ingest import ingest_tables
from touchline.sources.tables import TABLE_NAMES

JOBS = {
    **{name: getattr(reports, f"{name}_job") for name in reports.REPORT_TABLES},
    "all_player_leaderboards": boards.all_player_leaderboards_job,
    "all_club_leaderboards": boards.all_club_leaderboards_job,
    "top_scorers_by_competition": boards.top_scorers_by_competition_job,
    "top_scorers_by_season": boards.top_scorers_by_season_job,
    "top_scorers_by_player_id": boards.top_scorers_by_player_id_job,
    "top_scorers_clean": boards.top_scorers_clean_job,
    "club_goal_difference": boards.club_goal_difference_job,
    "biggest_wins": boards.biggest_wins_job,
    "club_discipline": totals.club_discipline_job,
    "competition_scoring_rates": totals.competition_scoring_rates_job,
    "player_rolling_form": totals.player_rolling_form_job,
    "dedupe_appearances": totals.dedupe_appearances_job,
    "player_career_totals": totals.player_career_totals_job,
    "player_season_totals": totals.player_season_totals_job,
    "player_club_history": totals.player_club_history_job,
    "club_records": totals.club_records_job,
    "club_home_away_split": totals.club_home_away_split_job,
    "head_to_head_records": totals.head_to_head_records_job,
    "club_squad_values": totals.club_squad_values_job,
    "competition_summary": totals.competition_summary_job,
    "season_standings": totals.season_standings_job,
    "namesake_players": quality.namesake_players_job,
    "orphan_appearances": quality.orphan_appearances_job,
    "orphan_club_games": quality.orphan_club_games_job,
    "invalid_heights": quality.invalid_heights_job,
    "validate_appearances": quality.validate_appearances_job,
    "goal_reconciliation": quality.goal_reconciliation_job,
    "approx_distinct_players_by_competition": approx.approx_distinct_players_by_competition_job,
    "approx_market_value_quantiles": approx.approx_market_value_quantiles_job,
    "approx_top_birth_cities": approx.approx_top_birth_cities_job,
    "distinct_players_by_any_mix": distinct.distinct_players_by_any_mix_job,
    "club_colley_ratings": ratings.club_colley_ratings_job,
    "club_win_rank": ratings.club_win_rank_job,
    "market_value_model": model.market_value_model_job,
    "appearance_history": history.appearance_history_job,
    "teammate_partnerships": partnerships.teammate_partnerships_job,
    "profile_tables": profile.profile_tables_job,
    "report_places": publish.report_places,
    "player_plus_minus": plus_minus.player_plus_minus_job,
    "similar_players": scouting.similar_players_job,
    "player_goal_forecasts": forecast.player_goal_forecasts_job,
    "match_player_names": player_names.match_player_names_job,
    "form_before_appearances": form.form_before_appearances_job,
    "club_unbeaten_runs": form.club_unbeaten_runs_job,
    "project_columns": building_blocks.project_columns_job,
    "cast_to_int": building_blocks.cast_to_int_job,
    "rename_column": building_blocks.rename_column_job,
    "join_appearances_players": building_blocks.join_appearances_players_job,
    "join_club_games_clubs": building_blocks.join_club_games_clubs_job,
    "group_sum": building_blocks.group_sum_job,
    "group_count": building_blocks.group_count_job,
    "sort_desc": building_blocks.sort_desc_job,
    "top_k": building_blocks.top_k_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="touchline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets or CSV feeds")
    run.add_argument("--out", help="write the whole result here as Parquet instead of printing")
    load = sub.add_parser("ingest", help="load CSV feeds into typed Parquet tables")
    load.add_argument("--feeds", required=True, help="folder holding <table>.csv or <table>, files or folders")
    load.add_argument("--out", required=True, help="folder for the typed tables")
    load.add_argument("--only", help="comma-separated subset of the five tables")
    pub = sub.add_parser("publish", help="replace one database table per report")
    pub.add_argument("--tables", required=True)
    pub.add_argument("--jdbc-url", required=True)
    pub.add_argument("--jdbc-user")
    pub.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")
    pub.add_argument("--jdbc-driver", required=True)
    pub.add_argument("--reports", help="comma-separated subset of the ten reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"touchline-{args.command}").getOrCreate()
    if args.command == "ingest":
        names = tuple(args.only.split(",")) if args.only else TABLE_NAMES
        ingest_tables(spark, args.feeds, args.out, names).show(truncate=False)
        return 0
    if args.command == "run":
        result = JOBS[args.job](spark, args.tables)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            publish.preview(result, truncate=False)
        return 0
    props = {"driver": args.jdbc_driver}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    names = args.reports.split(",") if args.reports else publish.ALL_REPORTS
    publish.publish_reports(spark, args.tables, args.jdbc_url, props, names, show=True).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Pairs of team-mates: games together, wins and the goals both scored in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.dedupe import current_appearances, one_row_per_key
from touchline.sources.tables import read_table


def teammate_partnerships(appearances: DataFrame, club_games: DataFrame) -> DataFrame:
    """Per pair of players of one club in one game: player_a < player_b, games, wins and goals.

    Line-ups are joined with themselves per game and club, which makes about a
    hundred pairs of a line-up; pairs are counted before they are shuffled. A
    game without a row in ``club_games`` counts as played, not as won.
    """
    team = ["game_id", "player_club_id"]
    rows = current_appearances(appearances).where(F.col("player_id").isNotNull())
    lineups = rows.groupBy(*team, "player_id").agg(F.coalesce(F.sum("goals"), F.lit(0)).alias("goals"))
    wins = one_row_per_key(club_games.select("game_id", F.col("club_id").alias("player_club_id"), "is_win"), team)
    first = lineups.withColumnsRenamed({"player_id": "player_a", "goals": "goals_a"}).join(wins, team, "left")
    second = lineups.withColumnsRenamed({"player_id": "player_b", "goals": "goals_b"})
    return first.join(second, team).where("player_a < player_b").groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("is_win") == 1).alias("wins"),
        F.sum(F.col("goals_a") + F.col("goals_b")).alias("goals"),
    )


def teammate_partnerships_job(spark: SparkSession, root: str) -> DataFrame:
    columns = ["appearance_id", "game_id", "player_id", "player_club_id", "goals", "ingested_at"]
    return teammate_partnerships(
        read_table(spark, root, "appearances", columns), read_table(spark, root, "club_games", ["game_id", "club_id", "is_win"])
    )


TEAMMATE_PARTNERSHIPS_SQL = """
WITH current_rows AS (
    SELECT * FROM appearances
    QUALIFY row_number() OVER (PARTITION BY appearance_id ORDER BY ingested_at DESC) = 1
), lineups AS (
    SELECT game_id, player_club_id AS club_id, player_id, coalesce(sum(goals), 0) AS goals
    FROM current_rows WHERE player_id IS NOT NULL GROUP BY ALL
), results AS (
    SELECT game_id, club_id, max(is_win) AS is_win FROM club_games GROUP BY ALL
)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS games,
       count(*) FILTER (is_win = 1) AS wins, CAST(sum(a.goals + b.goals) AS BIGINT) AS goals
FROM lineups a JOIN lineups b USING (game_id, club_id) LEFT JOIN results USING (game_id, club_id)
WHERE a.player_id < b.player_id
GROUP BY ALL
"""

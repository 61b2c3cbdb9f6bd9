"""Jobs that exercise one operation each on the football tables.

They document and test each step of the reports in isolation: projection, the
lenient height cast, renaming an aggregate, the two joins, grouped sums and
counts, and ordering with and without a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import basic
from touchline.sources.tables import read_table


def project_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Each player row reduced to name and market value."""
    return basic.project(read_table(spark, root, "players"), ["name", "market_value_in_eur"])


def cast_to_int_job(spark: SparkSession, root: str) -> DataFrame:
    """Each player row's height text as whole centimetres."""
    players = read_table(spark, root, "players", ["player_id", "height_in_cm"])
    return basic.cast_to_int(players, "height_in_cm")


def rename_column_job(spark: SparkSession, root: str) -> DataFrame:
    """Goals scored per club id, the sum renamed from its generated name."""
    club_games = read_table(spark, root, "club_games", ["club_id", "own_goals"])
    summed = club_games.groupBy("club_id").sum("own_goals")
    return basic.rename(summed, "sum(own_goals)", "own_goals").select(
        "club_id", F.col("own_goals").cast("bigint").alias("own_goals")
    )


def join_appearances_players_job(spark: SparkSession, root: str) -> DataFrame:
    """Every appearance with its player's name (one row per matching pair)."""
    appearances = read_table(spark, root, "appearances", ["player_id", "goals"])
    players = read_table(spark, root, "players", ["player_id", "name"])
    return basic.equi_join(appearances, players, "player_id").select("player_id", "name", "goals")


def join_club_games_clubs_job(spark: SparkSession, root: str) -> DataFrame:
    """Every club game row with its club's name (one row per matching pair)."""
    club_games = read_table(spark, root, "club_games", ["club_id", "own_goals"])
    clubs = read_table(spark, root, "clubs", ["club_id", "name"])
    return basic.equi_join(club_games, clubs, "club_id").select("club_id", "name", "own_goals")


def group_sum_job(spark: SparkSession, root: str) -> DataFrame:
    """Minutes played per player id over every appearance row."""
    appearances = read_table(spark, root, "appearances", ["player_id", "minutes_played"])
    return basic.group_sum(appearances, "player_id", "minutes_played", "total_minutes")


def group_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Player rows per birth city."""
    return basic.group_count(read_table(spark, root, "players", ["city_of_birth"]), "city_of_birth")


def sort_desc_job(spark: SparkSession, root: str) -> DataFrame:
    """All player rows from highest to lowest market value."""
    players = read_table(spark, root, "players", ["name", "market_value_in_eur"])
    return basic.sort_desc(players, "market_value_in_eur", "name")


def top_k_job(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """The k player rows with the highest market value, ties broken by player id."""
    players = read_table(spark, root, "players", ["player_id", "market_value_in_eur"])
    return basic.top_k(players, "market_value_in_eur", "player_id", k)


PROJECT_COLUMNS_SQL = "SELECT name, market_value_in_eur FROM players"
CAST_TO_INT_SQL = (
    "SELECT player_id, CASE WHEN regexp_full_match(trim(height_in_cm), "
    "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trunc(TRY_CAST(trim(height_in_cm) AS DOUBLE)) AS INTEGER) END AS height_in_cm "
    "FROM players"
)
RENAME_COLUMN_SQL = "SELECT club_id, CAST(SUM(own_goals) AS BIGINT) AS own_goals FROM club_games GROUP BY club_id"
JOIN_APPEARANCES_PLAYERS_SQL = "SELECT player_id, name, goals FROM appearances JOIN players USING (player_id)"
JOIN_CLUB_GAMES_CLUBS_SQL = "SELECT club_id, name, own_goals FROM club_games JOIN clubs USING (club_id)"
GROUP_SUM_SQL = (
    "SELECT player_id, CAST(SUM(minutes_played) AS BIGINT) AS total_minutes "
    "FROM appearances GROUP BY player_id"
)
GROUP_COUNT_SQL = "SELECT city_of_birth, COUNT(*) AS count FROM players GROUP BY city_of_birth"
SORT_DESC_SQL = (
    "SELECT name, market_value_in_eur FROM players "
    "ORDER BY market_value_in_eur DESC NULLS LAST, name ASC NULLS LAST"
)
TOP_K_SQL = (
    "SELECT player_id, market_value_in_eur FROM players "
    "ORDER BY market_value_in_eur DESC NULLS LAST, player_id ASC LIMIT 25"
)

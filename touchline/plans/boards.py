"""Leaderboards beyond the single reports.

* all four player boards, or all three club boards, from one read of each input;
* top scorers within each competition or season;
* top scorers per player id (namesakes kept apart);
* top scorers over cleaned inputs (re-sent rows removed, corrections applied);
* goal difference per club name.

Boards computed together share one pre-aggregation per join key and one join,
so each input is read once; the totals are then unpivoted into
(board, name, total) rows and each board is cut with a per-board top-k, which
Spark limits on the map side. A board without a limit (club wins) is numbered
over the whole, range-partitioned board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.calendar import season_of
from touchline.operators.dedupe import current_appearances
from touchline.operators.ranking import (
    board_order,
    sums_by_label,
    top_k_per_group,
    top_rows,
    with_positions,
)
from touchline.plans.reports import CLUB_BOARDS, PLAYER_BOARDS, Board
from touchline.session import checkpoint_root
from touchline.sources.tables import read_table

BOARD_COLUMNS = ["board", "position", "name", "total"]


def _boards_together(facts: DataFrame, dims: DataFrame, key: str, boards: dict[str, Board]) -> DataFrame:
    measures = {name: b.measure for name, b in boards.items()}
    totals = sums_by_label(facts, dims, key, "name", measures)
    stacked = totals.unpivot(["name"], list(boards), "board", "total").select(
        "board", "name", F.col("total").cast("bigint").alias("total")
    )
    order = board_order("total", "name")
    limited = [n for n, b in boards.items() if b.limit is not None]
    if len(limited) < len(boards):
        # A board without a limit is numbered in a separate pass; materialise the
        # totals once (reliable checkpoint) so the inputs are still read only once.
        checkpoint_root(stacked.sparkSession)
        stacked = stacked.checkpoint(eager=True)
    parts = []
    if limited:
        k_of = F.create_map(*[x for n in limited for x in (F.lit(n), F.lit(boards[n].limit))])
        max_k = max(boards[n].limit for n in limited)
        top = top_k_per_group(stacked.where(F.col("board").isin(limited)), ["board"], order, max_k)
        parts.append(top.where(F.col("position") <= k_of[F.col("board")]))
    for n, b in boards.items():
        if b.limit is None:
            parts.append(with_positions(stacked.where(F.col("board") == n), order))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*BOARD_COLUMNS)


def all_player_leaderboards(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """The four player boards as (board, position, name, total) rows."""
    return _boards_together(appearances, players, "player_id", PLAYER_BOARDS)


def all_club_leaderboards(club_games: DataFrame, clubs: DataFrame) -> DataFrame:
    """The three club boards as (board, position, name, total) rows; wins keeps every name."""
    return _boards_together(club_games, clubs, "club_id", CLUB_BOARDS)


def top_scorers_within(appearances: DataFrame, players: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Top-k scorer names within each value of an appearance column ``group``."""
    totals = sums_by_label(appearances, players, "player_id", "name", {"total_goals": "goals"}, [group])
    top = top_k_per_group(totals, [group], board_order("total_goals", "name"), k)
    return top.select(group, "position", "name", "total_goals")


def top_scorers_by_competition(appearances: DataFrame, players: DataFrame) -> DataFrame:
    return top_scorers_within(appearances, players, "competition_id")


def top_scorers_by_season(appearances: DataFrame, players: DataFrame) -> DataFrame:
    seasons = appearances.withColumn("season", season_of(F.col("date")))
    return top_scorers_within(seasons, players, "season")


def top_scorers_by_player_id(appearances: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """Top-k scorers per player id, so namesakes stay apart."""
    per_id = appearances.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.sum("goals").alias("total_goals")
    )
    joined = per_id.join(players.select("player_id", "name"), "player_id")
    totals = joined.groupBy("player_id").agg(
        F.first("name").alias("name"), F.sum("total_goals").alias("total_goals")
    )
    order = [F.col("total_goals").desc_nulls_last(), F.col("player_id").asc()]
    return top_rows(totals, order, k).select("player_id", "name", "total_goals")


def top_scorers_clean(appearances: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """Top scorer names after removing re-sent rows, applying corrections and
    counting each player row once."""
    current = current_appearances(appearances).select("player_id", "goals")
    distinct_players = players.select("player_id", "name").dropDuplicates(["player_id"])
    totals = sums_by_label(current, distinct_players, "player_id", "name", {"total_goals": "goals"})
    return top_rows(totals, board_order("total_goals", "name"), k)


def club_goal_difference(club_games: DataFrame, clubs: DataFrame) -> DataFrame:
    """Goals for, against and their difference per club name, best difference first."""
    totals = sums_by_label(
        club_games, clubs, "club_id", "name", {"goals_for": "own_goals", "goals_against": "opponent_goals"}
    )
    diff = totals.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    return top_rows(diff, board_order("goal_difference", "name"), None).select(
        "name", "goals_for", "goals_against", "goal_difference"
    )


# ---- jobs ----------------------------------------------------------------------------

def _players(spark, root):
    return read_table(spark, root, "players", ["player_id", "name"])


def all_player_leaderboards_job(spark: SparkSession, root: str) -> DataFrame:
    measures = [b.measure for b in PLAYER_BOARDS.values()]
    appearances = read_table(spark, root, "appearances", ["player_id", *measures])
    return all_player_leaderboards(appearances, _players(spark, root))


def all_club_leaderboards_job(spark: SparkSession, root: str) -> DataFrame:
    measures = [b.measure for b in CLUB_BOARDS.values()]
    club_games = read_table(spark, root, "club_games", ["club_id", *measures])
    clubs = read_table(spark, root, "clubs", ["club_id", "name"])
    return all_club_leaderboards(club_games, clubs)


def top_scorers_by_competition_job(spark: SparkSession, root: str) -> DataFrame:
    appearances = read_table(spark, root, "appearances", ["player_id", "competition_id", "goals"])
    return top_scorers_by_competition(appearances, _players(spark, root))


def top_scorers_by_season_job(spark: SparkSession, root: str) -> DataFrame:
    appearances = read_table(spark, root, "appearances", ["player_id", "date", "goals"])
    return top_scorers_by_season(appearances, _players(spark, root))


def top_scorers_by_player_id_job(spark: SparkSession, root: str) -> DataFrame:
    appearances = read_table(spark, root, "appearances", ["player_id", "goals"])
    return top_scorers_by_player_id(appearances, _players(spark, root))


def top_scorers_clean_job(spark: SparkSession, root: str) -> DataFrame:
    appearances = read_table(spark, root, "appearances", ["appearance_id", "ingested_at", "player_id", "goals"])
    return top_scorers_clean(appearances, _players(spark, root))


def club_goal_difference_job(spark: SparkSession, root: str) -> DataFrame:
    club_games = read_table(spark, root, "club_games", ["club_id", "own_goals", "opponent_goals"])
    clubs = read_table(spark, root, "clubs", ["club_id", "name"])
    return club_goal_difference(club_games, clubs)


# ---- SQL of each result (DuckDB) ------------------------------------------------------------

ALL_PLAYER_LEADERBOARDS_SQL = """
WITH t AS (
  SELECT name, SUM(goals) AS g, SUM(assists) AS a, SUM(minutes_played) AS m, SUM(red_cards) AS r
  FROM appearances JOIN players USING (player_id) GROUP BY name),
u AS (
  SELECT 'top_scorers' AS board, name, g AS total FROM t
  UNION ALL SELECT 'top_assisters', name, a FROM t
  UNION ALL SELECT 'top_players_by_minutes', name, m FROM t
  UNION ALL SELECT 'top_players_by_red_cards', name, r FROM t),
p AS (SELECT board, row_number() OVER (PARTITION BY board ORDER BY total DESC NULLS LAST, name ASC NULLS LAST) AS position,
             name, total FROM u)
SELECT board, CAST(position AS INTEGER) AS position, name, CAST(total AS BIGINT) AS total FROM p WHERE position <= 10
"""

ALL_CLUB_LEADERBOARDS_SQL = """
WITH t AS (
  SELECT name, SUM(own_goals) AS f, SUM(opponent_goals) AS a, SUM(is_win) AS w
  FROM club_games JOIN clubs USING (club_id) GROUP BY name),
u AS (
  SELECT 'club_goals_scored' AS board, name, f AS total FROM t
  UNION ALL SELECT 'club_goals_conceded', name, a FROM t
  UNION ALL SELECT 'club_wins', name, w FROM t),
p AS (SELECT board, row_number() OVER (PARTITION BY board ORDER BY total DESC NULLS LAST, name ASC NULLS LAST) AS position,
             name, total FROM u)
SELECT board, CAST(position AS INTEGER) AS position, name, CAST(total AS BIGINT) AS total FROM p
WHERE board = 'club_wins' OR position <= 11
"""

TOP_SCORERS_BY_COMPETITION_SQL = """
WITH t AS (SELECT competition_id, name, SUM(goals) AS total_goals
           FROM appearances JOIN players USING (player_id) GROUP BY competition_id, name),
p AS (SELECT competition_id, row_number() OVER (PARTITION BY competition_id
             ORDER BY total_goals DESC NULLS LAST, name ASC NULLS LAST) AS position, name, total_goals FROM t)
SELECT competition_id, CAST(position AS INTEGER) AS position, name, CAST(total_goals AS BIGINT) AS total_goals
FROM p WHERE position <= 10
"""

SEASON_SQL = "CAST(year(date) - CASE WHEN month(date) < 7 THEN 1 ELSE 0 END AS INTEGER)"

TOP_SCORERS_BY_SEASON_SQL = f"""
WITH t AS (SELECT {SEASON_SQL} AS season, name, SUM(goals) AS total_goals
           FROM appearances JOIN players USING (player_id) GROUP BY 1, 2),
p AS (SELECT season, row_number() OVER (PARTITION BY season
             ORDER BY total_goals DESC NULLS LAST, name ASC NULLS LAST) AS position, name, total_goals FROM t)
SELECT season, CAST(position AS INTEGER) AS position, name, CAST(total_goals AS BIGINT) AS total_goals
FROM p WHERE position <= 10
"""

TOP_SCORERS_BY_PLAYER_ID_SQL = """
SELECT player_id, any_value(name) AS name, CAST(SUM(goals) AS BIGINT) AS total_goals
FROM appearances JOIN players USING (player_id) GROUP BY player_id
ORDER BY total_goals DESC NULLS LAST, player_id ASC LIMIT 10
"""

CURRENT_APPEARANCES_SQL = (
    "SELECT * FROM appearances "
    "QUALIFY row_number() OVER (PARTITION BY appearance_id ORDER BY ingested_at DESC) = 1"
)

TOP_SCORERS_CLEAN_SQL = f"""
WITH cur AS ({CURRENT_APPEARANCES_SQL}),
pl AS (SELECT DISTINCT player_id, name FROM players)
SELECT name, CAST(SUM(goals) AS BIGINT) AS total_goals FROM cur JOIN pl USING (player_id)
GROUP BY name ORDER BY total_goals DESC NULLS LAST, name ASC NULLS LAST LIMIT 10
"""

CLUB_GOAL_DIFFERENCE_SQL = """
SELECT name, CAST(SUM(own_goals) AS BIGINT) AS goals_for, CAST(SUM(opponent_goals) AS BIGINT) AS goals_against,
       CAST(SUM(own_goals) - SUM(opponent_goals) AS BIGINT) AS goal_difference
FROM club_games JOIN clubs USING (club_id) GROUP BY name
ORDER BY goal_difference DESC NULLS LAST, name ASC NULLS LAST
"""


# ---- biggest wins ----------------------------------------------------------------------

def biggest_wins(club_games: DataFrame, clubs: DataFrame, k: int = 10) -> DataFrame:
    """The k games won by the widest margin, seen from the winner.

    Club game rows count once per (game_id, club_id); rows with unknown goals
    are left out. Ties in margin go to more goals scored, then game id, then
    club id. The winner's name comes from clubs (NULL when the id is unknown).
    """
    rows = club_games.select("game_id", "club_id", "opponent_id", "own_goals", "opponent_goals").dropDuplicates(
        ["game_id", "club_id"]
    )
    wins = rows.where(F.col("own_goals") > F.col("opponent_goals")).withColumn(
        "margin", F.col("own_goals") - F.col("opponent_goals")
    )
    order = [F.col("margin").desc(), F.col("own_goals").desc(), F.col("game_id"), F.col("club_id")]
    top = top_rows(wins, order, k)
    names = clubs.select("club_id", "name").dropDuplicates(["club_id"])
    return top.join(names, "club_id", "left").select(
        "game_id", "club_id", "name", "opponent_id", "own_goals", "opponent_goals", "margin"
    )


def biggest_wins_job(spark: SparkSession, root: str) -> DataFrame:
    club_games = read_table(spark, root, "club_games", ["game_id", "club_id", "opponent_id", "own_goals", "opponent_goals"])
    return biggest_wins(club_games, read_table(spark, root, "clubs", ["club_id", "name"]))


BIGGEST_WINS_SQL = """
WITH r AS (SELECT DISTINCT game_id, club_id, opponent_id, own_goals, opponent_goals FROM club_games
           WHERE own_goals > opponent_goals),
t AS (SELECT *, own_goals - opponent_goals AS margin FROM r
      ORDER BY margin DESC, own_goals DESC, game_id, club_id LIMIT 10),
c AS (SELECT DISTINCT club_id, name FROM clubs)
SELECT t.game_id, t.club_id, c.name, t.opponent_id, t.own_goals, t.opponent_goals, t.margin
FROM t LEFT JOIN c USING (club_id)
"""

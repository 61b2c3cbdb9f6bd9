"""Per-player, per-club and per-competition totals.

Player figures are taken over *current* appearances: for each appearance_id the
row that arrived last (re-sent copies collapse, corrections replace). Club game
rows are identified by (game_id, club_id); copies of one row count once.
Aggregations are partial on the map side, so a hot player, club or
competition is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.calendar import season_of
from touchline.operators.dedupe import current_appearances, one_row_per_key
from touchline.operators.rolling import rolling
from touchline.sources.tables import read_table

STAT_COLUMNS = ["goals", "assists", "minutes_played", "yellow_cards", "red_cards"]
APPEARANCE_COLUMNS = [
    "appearance_id", "game_id", "player_id", "player_club_id", "player_current_club_id", "date",
    "player_name", "competition_id", "yellow_cards", "red_cards", "goals", "assists",
    "minutes_played", "ingested_at",
]


def _stat_sums():
    return [F.sum(c).alias(c) for c in ("goals", "assists", "minutes_played", "yellow_cards", "red_cards")]


def dedupe_appearances(appearances: DataFrame) -> DataFrame:
    """One current row per appearance_id, all columns unchanged."""
    return current_appearances(appearances).select(*APPEARANCE_COLUMNS)


def player_career_totals(appearances: DataFrame) -> DataFrame:
    """Appearances and stat sums per player id over current appearance rows."""
    current = current_appearances(appearances).where(F.col("player_id").isNotNull())
    return current.groupBy("player_id").agg(F.count(F.lit(1)).alias("appearances"), *_stat_sums())


def player_season_totals(appearances: DataFrame) -> DataFrame:
    """Appearances and stat sums per player id and season (July to June)."""
    current = current_appearances(appearances).where(F.col("player_id").isNotNull())
    return current.groupBy("player_id", season_of(F.col("date")).alias("season")).agg(
        F.count(F.lit(1)).alias("appearances"), *_stat_sums()
    )


def player_club_history(appearances: DataFrame) -> DataFrame:
    """Clubs played for (ascending, distinct) and first and last match day per player id."""
    current = current_appearances(appearances).where(F.col("player_id").isNotNull())
    return current.groupBy("player_id").agg(
        F.array_sort(F.collect_set("player_club_id")).alias("clubs"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _club_game_rows(club_games: DataFrame) -> DataFrame:
    return one_row_per_key(club_games, ["game_id", "club_id"])


def club_records(club_games: DataFrame) -> DataFrame:
    """Games, wins, draws, losses and goals for and against per club id (orphans included)."""
    rows = _club_game_rows(club_games)
    own, opp = F.col("own_goals"), F.col("opponent_goals")
    return rows.groupBy("club_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("is_win").cast("bigint").alias("wins"),
        F.count(F.when(own == opp, 1)).alias("draws"),
        F.count(F.when(own < opp, 1)).alias("losses"),
        F.sum(own).alias("goals_for"),
        F.sum(opp).alias("goals_against"),
    )


def club_home_away_split(club_games: DataFrame) -> DataFrame:
    """Games, wins and goals per club id, at home and away separately."""
    rows = _club_game_rows(club_games)
    return rows.groupBy("club_id", "hosting").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("is_win").cast("bigint").alias("wins"),
        F.sum("own_goals").alias("goals_for"),
        F.sum("opponent_goals").alias("goals_against"),
    )


def head_to_head_records(club_games: DataFrame) -> DataFrame:
    """Games, wins of each side and draws for every pair of clubs that met.

    Each game is counted once, from its row with club_id below opponent_id.
    """
    rows = _club_game_rows(club_games).where(
        F.col("own_goals").isNotNull()
        & F.col("opponent_goals").isNotNull()
        & (F.col("club_id") < F.col("opponent_id"))
    )
    own, opp = F.col("own_goals"), F.col("opponent_goals")
    return rows.groupBy(F.col("club_id").alias("club_a"), F.col("opponent_id").alias("club_b")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(own > opp, 1)).alias("a_wins"),
        F.count(F.when(own < opp, 1)).alias("b_wins"),
        F.count(F.when(own == opp, 1)).alias("draws"),
    )


def club_squad_values(players: DataFrame, clubs: DataFrame) -> DataFrame:
    """Players and summed market value of each club's current squad."""
    squad = one_row_per_key(players.select("player_id", "current_club_id", "market_value_in_eur"), ["player_id"])
    per_club = squad.where(F.col("current_club_id").isNotNull()).groupBy(
        F.col("current_club_id").alias("club_id")
    ).agg(F.count(F.lit(1)).alias("players"), F.sum("market_value_in_eur").alias("squad_value"))
    names = one_row_per_key(clubs.select("club_id", "name"), ["club_id"])
    return per_club.join(names, "club_id").select("club_id", "name", "players", "squad_value")


def competition_summary(appearances: DataFrame, competitions: DataFrame) -> DataFrame:
    """Appearance rows, distinct players and goals per competition, with its name and country."""
    per_comp = appearances.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.countDistinct("player_id").alias("players"),
        F.sum("goals").alias("goals"),
    )
    comps = competitions.select("competition_id", "name", "country_name")
    return per_comp.join(comps, "competition_id").select(
        "competition_id", "name", "country_name", "appearances", "players", "goals"
    )


def game_competitions(appearances: DataFrame) -> DataFrame:
    """Competition and match day of each game, as recorded on its appearance rows."""
    return appearances.groupBy("game_id").agg(
        F.min("competition_id").alias("competition_id"), F.min("date").alias("date")
    )


def season_standings(club_games: DataFrame, appearances: DataFrame, competitions: DataFrame) -> DataFrame:
    """League tables: per domestic league and season, every club's record, points and rank.

    A game's competition and match day come from its appearance rows. Win 3
    points, draw 1. Rank by points, then goal difference, then goals scored,
    then club id. Rows with unknown goals are left out.
    """
    leagues = competitions.where(F.col("type") == "domestic_league").select("competition_id", "name")
    games = game_competitions(appearances).join(leagues, "competition_id")
    rows = _club_game_rows(club_games).where(
        F.col("own_goals").isNotNull() & F.col("opponent_goals").isNotNull()
    )
    own, opp = F.col("own_goals"), F.col("opponent_goals")
    table = (
        rows.join(games, "game_id")
        .groupBy("competition_id", "name", season_of(F.col("date")).alias("season"), "club_id")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count(F.when(own > opp, 1)).alias("wins"),
            F.count(F.when(own == opp, 1)).alias("draws"),
            F.count(F.when(own < opp, 1)).alias("losses"),
            F.sum(own).alias("goals_for"),
            F.sum(opp).alias("goals_against"),
        )
        .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
        .withColumn("points", F.col("wins") * 3 + F.col("draws"))
    )
    w = Window.partitionBy("competition_id", "season").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("club_id")
    )
    return table.withColumn("rank", F.row_number().over(w)).select(
        F.col("competition_id"), F.col("name").alias("competition_name"), "season", "rank", "club_id",
        "games", "wins", "draws", "losses", "goals_for", "goals_against", "goal_difference", "points",
    )


# ---- jobs ----------------------------------------------------------------------------

def _appearances(spark, root, columns=None):
    return read_table(spark, root, "appearances", columns)


def dedupe_appearances_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_appearances(_appearances(spark, root, APPEARANCE_COLUMNS))


def player_career_totals_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["appearance_id", "ingested_at", "player_id", *STAT_COLUMNS]
    return player_career_totals(_appearances(spark, root, cols))


def player_season_totals_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["appearance_id", "ingested_at", "player_id", "date", *STAT_COLUMNS]
    return player_season_totals(_appearances(spark, root, cols))


def player_club_history_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["appearance_id", "ingested_at", "player_id", "player_club_id", "date"]
    return player_club_history(_appearances(spark, root, cols))


def club_records_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["game_id", "club_id", "own_goals", "opponent_goals", "is_win"]
    return club_records(read_table(spark, root, "club_games", cols))


def club_home_away_split_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["game_id", "club_id", "hosting", "own_goals", "opponent_goals", "is_win"]
    return club_home_away_split(read_table(spark, root, "club_games", cols))


def head_to_head_records_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["game_id", "club_id", "opponent_id", "own_goals", "opponent_goals"]
    return head_to_head_records(read_table(spark, root, "club_games", cols))


def club_squad_values_job(spark: SparkSession, root: str) -> DataFrame:
    return club_squad_values(read_table(spark, root, "players"), read_table(spark, root, "clubs"))


def competition_summary_job(spark: SparkSession, root: str) -> DataFrame:
    appearances = _appearances(spark, root, ["competition_id", "player_id", "goals"])
    return competition_summary(appearances, read_table(spark, root, "competitions"))


def season_standings_job(spark: SparkSession, root: str) -> DataFrame:
    club_games = read_table(spark, root, "club_games", ["game_id", "club_id", "own_goals", "opponent_goals"])
    appearances = _appearances(spark, root, ["game_id", "competition_id", "date"])
    return season_standings(club_games, appearances, read_table(spark, root, "competitions"))


# ---- SQL of each result (DuckDB) ------------------------------------------------------------

_CURRENT = (
    "SELECT * FROM appearances "
    "QUALIFY row_number() OVER (PARTITION BY appearance_id ORDER BY ingested_at DESC) = 1"
)
_STAT_SUMS_SQL = ", ".join(f"CAST(SUM({c}) AS BIGINT) AS {c}" for c in STAT_COLUMNS)
_SEASON = "CAST(year(date) - CASE WHEN month(date) < 7 THEN 1 ELSE 0 END AS INTEGER)"

DEDUPE_APPEARANCES_SQL = f"SELECT {', '.join(APPEARANCE_COLUMNS)} FROM ({_CURRENT})"
PLAYER_CAREER_TOTALS_SQL = (
    f"SELECT player_id, COUNT(*) AS appearances, {_STAT_SUMS_SQL} FROM ({_CURRENT}) "
    "WHERE player_id IS NOT NULL GROUP BY player_id"
)
PLAYER_SEASON_TOTALS_SQL = (
    f"SELECT player_id, {_SEASON} AS season, COUNT(*) AS appearances, {_STAT_SUMS_SQL} FROM ({_CURRENT}) "
    "WHERE player_id IS NOT NULL GROUP BY 1, 2"
)
PLAYER_CLUB_HISTORY_SQL = (
    "SELECT player_id, list_sort(list_distinct(list(player_club_id))) AS clubs, "
    f"min(date) AS first_date, max(date) AS last_date FROM ({_CURRENT}) "
    "WHERE player_id IS NOT NULL GROUP BY player_id"
)
CLUB_RECORDS_SQL = """
SELECT club_id, COUNT(*) AS games, CAST(SUM(is_win) AS BIGINT) AS wins,
       COUNT(*) FILTER (WHERE own_goals = opponent_goals) AS draws,
       COUNT(*) FILTER (WHERE own_goals < opponent_goals) AS losses,
       CAST(SUM(own_goals) AS BIGINT) AS goals_for, CAST(SUM(opponent_goals) AS BIGINT) AS goals_against
FROM (SELECT DISTINCT * FROM club_games) GROUP BY club_id
"""
CLUB_HOME_AWAY_SPLIT_SQL = """
SELECT club_id, hosting, COUNT(*) AS games, CAST(SUM(is_win) AS BIGINT) AS wins,
       CAST(SUM(own_goals) AS BIGINT) AS goals_for, CAST(SUM(opponent_goals) AS BIGINT) AS goals_against
FROM (SELECT DISTINCT * FROM club_games) GROUP BY club_id, hosting
"""
HEAD_TO_HEAD_RECORDS_SQL = """
SELECT club_id AS club_a, opponent_id AS club_b, COUNT(*) AS games,
       COUNT(*) FILTER (WHERE own_goals > opponent_goals) AS a_wins,
       COUNT(*) FILTER (WHERE own_goals < opponent_goals) AS b_wins,
       COUNT(*) FILTER (WHERE own_goals = opponent_goals) AS draws
FROM (SELECT DISTINCT * FROM club_games)
WHERE own_goals IS NOT NULL AND opponent_goals IS NOT NULL AND club_id < opponent_id
GROUP BY club_id, opponent_id
"""
CLUB_SQUAD_VALUES_SQL = """
WITH p AS (SELECT DISTINCT player_id, current_club_id, market_value_in_eur FROM players),
     c AS (SELECT DISTINCT club_id, name FROM clubs)
SELECT c.club_id, c.name, COUNT(DISTINCT p.player_id) AS players, SUM(p.market_value_in_eur) AS squad_value
FROM p JOIN c ON p.current_club_id = c.club_id GROUP BY c.club_id, c.name
"""
COMPETITION_SUMMARY_SQL = """
SELECT a.competition_id, c.name, c.country_name, COUNT(*) AS appearances,
       COUNT(DISTINCT a.player_id) AS players, CAST(SUM(a.goals) AS BIGINT) AS goals
FROM appearances a JOIN competitions c ON a.competition_id = c.competition_id
GROUP BY a.competition_id, c.name, c.country_name
"""
SEASON_STANDINGS_SQL = f"""
WITH g AS (SELECT game_id, min(competition_id) AS competition_id, min(date) AS date FROM appearances GROUP BY game_id),
l AS (SELECT competition_id, name FROM competitions WHERE type = 'domestic_league'),
r AS (SELECT DISTINCT game_id, club_id, own_goals, opponent_goals FROM club_games
      WHERE own_goals IS NOT NULL AND opponent_goals IS NOT NULL),
t AS (SELECT g.competition_id, l.name, {_SEASON.replace('date', 'g.date')} AS season, r.club_id,
             COUNT(*) AS games,
             COUNT(*) FILTER (WHERE own_goals > opponent_goals) AS wins,
             COUNT(*) FILTER (WHERE own_goals = opponent_goals) AS draws,
             COUNT(*) FILTER (WHERE own_goals < opponent_goals) AS losses,
             CAST(SUM(own_goals) AS BIGINT) AS goals_for, CAST(SUM(opponent_goals) AS BIGINT) AS goals_against
      FROM r JOIN g USING (game_id) JOIN l USING (competition_id) GROUP BY 1, 2, 3, 4)
SELECT competition_id, name AS competition_name, season,
       CAST(row_number() OVER (PARTITION BY competition_id, season
            ORDER BY wins * 3 + draws DESC, goals_for - goals_against DESC, goals_for DESC, club_id) AS INTEGER) AS rank,
       club_id, games, wins, draws, losses, goals_for, goals_against,
       goals_for - goals_against AS goal_difference, wins * 3 + draws AS points
FROM t
"""


# ---- discipline ------------------------------------------------------------------------

def club_discipline(appearances: DataFrame) -> DataFrame:
    """Cards per club and season over current appearance rows.

    club_id is the club the player played for. games counts distinct games;
    yellow_cards and red_cards are sums (NULL when all values are NULL);
    cards_per_game is (yellow + red) / games with NULL cards counted as 0.
    """
    current = current_appearances(appearances)
    per_club = current.groupBy(
        F.col("player_club_id").alias("club_id"), season_of(F.col("date")).alias("season")
    ).agg(
        F.countDistinct("game_id").alias("games"),
        F.sum("yellow_cards").alias("yellow_cards"),
        F.sum("red_cards").alias("red_cards"),
    )
    cards = F.coalesce(F.col("yellow_cards"), F.lit(0)) + F.coalesce(F.col("red_cards"), F.lit(0))
    return per_club.withColumn("cards_per_game", cards / F.col("games"))


def club_discipline_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["appearance_id", "ingested_at", "game_id", "player_club_id", "date", "yellow_cards", "red_cards"]
    return club_discipline(_appearances(spark, root, cols))


CLUB_DISCIPLINE_SQL = f"""
SELECT player_club_id AS club_id, {_SEASON} AS season, COUNT(DISTINCT game_id) AS games,
       CAST(SUM(yellow_cards) AS BIGINT) AS yellow_cards, CAST(SUM(red_cards) AS BIGINT) AS red_cards,
       (coalesce(SUM(yellow_cards), 0) + coalesce(SUM(red_cards), 0)) / COUNT(DISTINCT game_id) AS cards_per_game
FROM ({_CURRENT}) GROUP BY 1, 2
"""


# ---- scoring rates ---------------------------------------------------------------------

def competition_scoring_rates(club_games: DataFrame, appearances: DataFrame) -> DataFrame:
    """Goals per game and results by venue, per competition and season.

    Club game rows count once per (game_id, club_id) and need both goals; a
    game's competition and match day come from its appearance rows. goals sums
    each side's own goals from its own row; games counts distinct games;
    home_wins, away_wins and draws are counted from the home side's row.
    """
    rows = _club_game_rows(club_games).where(
        F.col("own_goals").isNotNull() & F.col("opponent_goals").isNotNull()
    )
    games = game_competitions(appearances)
    home = F.col("hosting") == "Home"
    own, opp = F.col("own_goals"), F.col("opponent_goals")
    rates = rows.join(games, "game_id").groupBy("competition_id", season_of(F.col("date")).alias("season")).agg(
        F.countDistinct("game_id").alias("games"),
        F.sum(own).alias("goals"),
        F.count(F.when(home & (own > opp), 1)).alias("home_wins"),
        F.count(F.when(home & (own < opp), 1)).alias("away_wins"),
        F.count(F.when(home & (own == opp), 1)).alias("draws"),
    )
    return rates.withColumn("goals_per_game", F.col("goals") / F.col("games")).select(
        "competition_id", "season", "games", "goals", "goals_per_game", "home_wins", "away_wins", "draws"
    )


def competition_scoring_rates_job(spark: SparkSession, root: str) -> DataFrame:
    club_games = read_table(
        spark, root, "club_games", ["game_id", "club_id", "own_goals", "opponent_goals", "hosting"]
    )
    appearances = _appearances(spark, root, ["game_id", "competition_id", "date"])
    return competition_scoring_rates(club_games, appearances)


COMPETITION_SCORING_RATES_SQL = f"""
WITH g AS (SELECT game_id, min(competition_id) AS competition_id, min(date) AS date FROM appearances GROUP BY game_id),
r AS (SELECT DISTINCT game_id, club_id, own_goals, opponent_goals, hosting FROM club_games
      WHERE own_goals IS NOT NULL AND opponent_goals IS NOT NULL)
SELECT g.competition_id, {_SEASON.replace('date', 'g.date')} AS season, COUNT(DISTINCT r.game_id) AS games,
       CAST(SUM(own_goals) AS BIGINT) AS goals, SUM(own_goals) / COUNT(DISTINCT r.game_id) AS goals_per_game,
       COUNT(*) FILTER (WHERE hosting = 'Home' AND own_goals > opponent_goals) AS home_wins,
       COUNT(*) FILTER (WHERE hosting = 'Home' AND own_goals < opponent_goals) AS away_wins,
       COUNT(*) FILTER (WHERE hosting = 'Home' AND own_goals = opponent_goals) AS draws
FROM r JOIN g USING (game_id) GROUP BY 1, 2
"""


# ---- form -----------------------------------------------------------------------------

FORM_GAMES = 5


def player_rolling_form(appearances: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Goals and minutes over each player's last ``games`` current appearances.

    One row per current appearance with a player: the sums cover that
    appearance and the player's ``games - 1`` appearances before it, ordered by
    match day and then appearance id. Sums skip NULLs (NULL when all are NULL);
    ``window_games`` is how many appearances the window holds.
    """
    current = current_appearances(appearances).where(F.col("player_id").isNotNull()).select(
        "player_id", "date", "appearance_id", "goals", "minutes_played"
    )
    return rolling(
        current,
        "player_id",
        ["date", "appearance_id"],
        games,
        {
            "goals_last_games": F.sum("goals"),
            "minutes_last_games": F.sum("minutes_played"),
            "window_games": F.count(F.lit(1)),
        },
    ).select("player_id", "appearance_id", "date", "goals_last_games", "minutes_last_games", "window_games")


def player_rolling_form_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["appearance_id", "ingested_at", "player_id", "date", "goals", "minutes_played"]
    return player_rolling_form(_appearances(spark, root, cols))


PLAYER_ROLLING_FORM_SQL = f"""
SELECT player_id, appearance_id, date,
       CAST(SUM(goals) OVER w AS BIGINT) AS goals_last_games,
       CAST(SUM(minutes_played) OVER w AS BIGINT) AS minutes_last_games,
       COUNT(*) OVER w AS window_games
FROM ({_CURRENT}) WHERE player_id IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY date, appearance_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

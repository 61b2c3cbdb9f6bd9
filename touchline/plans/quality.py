"""Data-quality reports: what the name-based leaderboards silently merge or drop.

* namesakes: names shared by several player ids (merged by the boards);
* orphans: fact rows whose player or club id matches no dimension row (dropped
  by the inner joins);
* unreadable heights (read as NULL by the height report);
* appearance validation: each stored row classified on its own, with the first
  failing rule as the reason;
* goal reconciliation: club game rows whose goals differ from the goals
  credited to that club's players in that game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.numbers import is_readable_number
from touchline.operators.dedupe import current_appearances, one_row_per_key
from touchline.session import work_dir
from touchline.sources.tables import read_table


def namesake_players(players: DataFrame) -> DataFrame:
    """Names held by two or more distinct player ids, with the number of ids."""
    pairs = players.where(F.col("name").isNotNull()).select("name", "player_id").distinct()
    return pairs.groupBy("name").agg(F.count(F.lit(1)).alias("player_ids")).where(F.col("player_ids") > 1)


def orphan_keys(facts: DataFrame, dims: DataFrame, key: str) -> DataFrame:
    """Non-null fact keys that match no dimension key, with their fact row counts.

    Facts are counted per key first (map-side combined), so only one row per
    key and task meets the anti-join.
    """
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(dims.select(key), key, "left_anti")


def orphan_appearances(appearances: DataFrame, players: DataFrame) -> DataFrame:
    return orphan_keys(appearances, players, "player_id")


def orphan_club_games(club_games: DataFrame, clubs: DataFrame) -> DataFrame:
    return orphan_keys(club_games, clubs, "club_id")


def invalid_heights(players: DataFrame) -> DataFrame:
    """Player rows whose height text is present but not a finite decimal number."""
    readable = is_readable_number(F.col("height_in_cm"), players.schema["height_in_cm"].dataType)
    return players.where(F.col("height_in_cm").isNotNull() & ~readable).select("player_id", "height_in_cm")


# Validation rules in priority order; the first that matches names the reason.
MINUTES_RANGE = (0, 130)
MAX_YELLOW_CARDS = 2
MAX_RED_CARDS = 1


def classify_appearances(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """Every appearance row with a ``reason`` column: NULL for valid rows."""
    known = one_row_per_key(players.select("player_id"), ["player_id"]).withColumn("_known", F.lit(True))
    tagged = appearances.join(known, "player_id", "left")
    minutes = F.col("minutes_played")
    negative = (
        (F.col("goals") < 0) | (F.col("assists") < 0) | (F.col("yellow_cards") < 0) | (F.col("red_cards") < 0)
    )
    bad_count = negative | (F.col("yellow_cards") > MAX_YELLOW_CARDS) | (F.col("red_cards") > MAX_RED_CARDS)
    reason = (
        F.when(F.col("player_id").isNull(), "missing_player")
        .when(F.col("_known").isNull(), "unknown_player")
        .when(minutes.isNotNull() & ((minutes < MINUTES_RANGE[0]) | (minutes > MINUTES_RANGE[1])), "bad_minutes")
        .when(F.coalesce(bad_count, F.lit(False)), "bad_count")
    )
    return tagged.withColumn("reason", reason).drop("_known")


def split_appearances(appearances: DataFrame, players: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with reason); together they are every input row."""
    classified = classify_appearances(appearances, players)
    valid = classified.where(F.col("reason").isNull()).drop("reason")
    quarantined = classified.where(F.col("reason").isNotNull())
    return valid, quarantined


def validate_appearances(appearances: DataFrame, players: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Quarantine report (appearance_id, ingested_at, reason).

    With ``out_dir`` the classified rows are written once, partitioned by outcome
    (``status=valid`` / ``status=quarantined``), so valid and quarantined rows
    come from one pass and always add up to the input; the report is then read
    back from the quarantine folder.
    """
    classified = classify_appearances(appearances, players)
    if out_dir is None:
        return classified.where(F.col("reason").isNotNull()).select("appearance_id", "ingested_at", "reason")
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    written = classified.withColumn("status", status)
    written.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    spark = appearances.sparkSession
    # Read with the known schema: an outcome with no rows has no folder at all.
    stored = spark.read.schema(written.schema).parquet(out_dir)
    return stored.where(F.col("status") == "quarantined").select("appearance_id", "ingested_at", "reason")


def goal_reconciliation(club_games: DataFrame, appearances: DataFrame) -> DataFrame:
    """Club game rows whose goals differ from the sum of their players' goals in that game."""
    games = one_row_per_key(club_games.select("game_id", "club_id", "own_goals"), ["game_id", "club_id"]).where(
        F.col("own_goals").isNotNull()
    )
    current = current_appearances(appearances.select("appearance_id", "ingested_at", "game_id", "player_club_id", "goals"))
    credited = current.groupBy("game_id", F.col("player_club_id").alias("club_id")).agg(
        F.sum("goals").alias("player_goals")
    )
    joined = games.join(credited, ["game_id", "club_id"], "left").select(
        "game_id",
        "club_id",
        F.col("own_goals").alias("club_goals"),
        F.coalesce(F.col("player_goals"), F.lit(0).cast("bigint")).alias("player_goals"),
    )
    return joined.where(F.col("club_goals") != F.col("player_goals"))


# ---- jobs ----------------------------------------------------------------------------

def namesake_players_job(spark: SparkSession, root: str) -> DataFrame:
    return namesake_players(read_table(spark, root, "players", ["player_id", "name"]))


def orphan_appearances_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_appearances(
        read_table(spark, root, "appearances", ["player_id"]), read_table(spark, root, "players", ["player_id"])
    )


def orphan_club_games_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_club_games(
        read_table(spark, root, "club_games", ["club_id"]), read_table(spark, root, "clubs", ["club_id"])
    )


def invalid_heights_job(spark: SparkSession, root: str) -> DataFrame:
    return invalid_heights(read_table(spark, root, "players", ["player_id", "height_in_cm"]))


def validate_appearances_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Classify every appearance row, write the valid and quarantined tables and return the quarantine.

    Tables go to ``out_dir``, or to a fresh folder under the shared checkpoint
    folder when none is given.
    """
    appearances = read_table(spark, root, "appearances")
    players = read_table(spark, root, "players", ["player_id"])
    return validate_appearances(appearances, players, out_dir or work_dir(spark, "validated-appearances"))


def goal_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return goal_reconciliation(read_table(spark, root, "club_games"), read_table(spark, root, "appearances"))


# ---- SQL of each result (DuckDB) ------------------------------------------------------------

NAMESAKE_PLAYERS_SQL = """
SELECT name, COUNT(DISTINCT player_id) AS player_ids FROM players WHERE name IS NOT NULL
GROUP BY name HAVING COUNT(DISTINCT player_id) > 1
"""
ORPHAN_APPEARANCES_SQL = """
SELECT player_id, COUNT(*) AS rows FROM appearances
WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)
GROUP BY player_id
"""
ORPHAN_CLUB_GAMES_SQL = """
SELECT club_id, COUNT(*) AS rows FROM club_games
WHERE club_id NOT IN (SELECT club_id FROM clubs WHERE club_id IS NOT NULL)
GROUP BY club_id
"""
INVALID_HEIGHTS_SQL = """
SELECT player_id, height_in_cm FROM players
WHERE height_in_cm IS NOT NULL AND NOT (
  regexp_full_match(trim(height_in_cm), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND coalesce(isfinite(TRY_CAST(trim(height_in_cm) AS DOUBLE)), false))
"""
VALIDATE_APPEARANCES_SQL = """
SELECT appearance_id, ingested_at, reason FROM (
  SELECT a.appearance_id, a.ingested_at,
    CASE WHEN a.player_id IS NULL THEN 'missing_player'
         WHEN a.player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL) THEN 'unknown_player'
         WHEN a.minutes_played IS NOT NULL AND (a.minutes_played < 0 OR a.minutes_played > 130) THEN 'bad_minutes'
         WHEN a.goals < 0 OR a.assists < 0 OR a.yellow_cards < 0 OR a.red_cards < 0
              OR a.yellow_cards > 2 OR a.red_cards > 1 THEN 'bad_count'
    END AS reason
  FROM appearances a) WHERE reason IS NOT NULL
"""
GOAL_RECONCILIATION_SQL = """
WITH g AS (SELECT DISTINCT game_id, club_id, own_goals FROM club_games WHERE own_goals IS NOT NULL),
cur AS (SELECT * FROM appearances
        QUALIFY row_number() OVER (PARTITION BY appearance_id ORDER BY ingested_at DESC) = 1),
c AS (SELECT game_id, player_club_id AS club_id, SUM(goals) AS s FROM cur GROUP BY 1, 2)
SELECT g.game_id, g.club_id, g.own_goals AS club_goals, CAST(coalesce(c.s, 0) AS BIGINT) AS player_goals
FROM g LEFT JOIN c ON g.game_id = c.game_id AND g.club_id = c.club_id
WHERE g.own_goals <> coalesce(c.s, 0)
"""

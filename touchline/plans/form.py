"""Form over time: the game before each appearance, and each club's longest unbeaten run.

Club games carry no date; it comes from their appearance rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.dedupe import current_appearances, one_row_per_key
from touchline.session import checkpoint_root
from touchline.sources.tables import read_table

GAME_COLUMNS = ["game_id", "club_id", "own_goals", "opponent_goals"]


def dated_games(club_games: DataFrame, appearances: DataFrame) -> DataFrame:
    """One row per game and club with the ``date`` of the game's latest appearance row; games without one are left out."""
    arrived = F.struct((-F.unix_micros("ingested_at")).alias("last"), "appearance_id", "date")
    days = appearances.groupBy("game_id").agg(F.min(arrived)["date"].alias("date"))
    return one_row_per_key(club_games.select(*GAME_COLUMNS), ["game_id", "club_id"]).join(days, "game_id")


def form_before_appearances(appearances: DataFrame, club_games: DataFrame) -> DataFrame:
    """Per current appearance: previous_game_id, rest_days and previous_goal_difference of the club's last earlier game.

    The last game is looked up once per club and match day, not per appearance, so
    a club's window holds its days and never its players' rows.
    """
    current = current_appearances(appearances.select("appearance_id", "ingested_at", "player_club_id", "date"))
    last = F.max_by(F.struct("game_id", "date", (F.col("own_goals") - F.col("opponent_goals")).alias("difference")), "game_id")
    played = dated_games(club_games, appearances).groupBy("club_id", "date").agg(last.alias("game"))
    asked = current.select(F.col("player_club_id").alias("club_id"), "date").distinct()
    before = Window.partitionBy("club_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = asked.join(played, ["club_id", "date"], "full").withColumn("before", F.last("game", ignorenulls=True).over(before))
    found = days.select(F.col("club_id").alias("player_club_id"), "date", "before")
    return current.join(found, ["player_club_id", "date"], "left").select(
        "appearance_id", F.col("before.game_id").alias("previous_game_id"), F.datediff("date", "before.date").alias("rest_days"),
        F.col("before.difference").alias("previous_goal_difference"))


FORM_BEFORE_APPEARANCES_SQL = """
WITH days AS (SELECT game_id, arg_min(date, (-epoch_us(ingested_at), appearance_id)) AS date FROM appearances GROUP BY game_id),
games AS (SELECT * FROM (SELECT DISTINCT game_id, club_id, own_goals, opponent_goals FROM club_games) JOIN days USING (game_id)),
played AS (SELECT club_id, date AS day, max(game_id) AS game_id, arg_max({'d': own_goals - opponent_goals}, game_id).d AS difference
           FROM games GROUP BY club_id, date),
latest AS (SELECT appearance_id, player_club_id, date FROM appearances
           QUALIFY row_number() OVER (PARTITION BY appearance_id ORDER BY ingested_at DESC) = 1)
SELECT appearance_id, game_id AS previous_game_id, CAST(date - day AS INTEGER) AS rest_days, difference AS previous_goal_difference
FROM latest ASOF LEFT JOIN played ON player_club_id = club_id AND date > day
"""


def club_unbeaten_runs(club_games: DataFrame, appearances: DataFrame) -> DataFrame:
    """Per club: games, first and last day of its longest series of games without a defeat.

    The earliest of equally long runs counts; a club that lost every game has 0
    games and no days. Games are put in order by ranges of (club, date, game), and
    a run is known by the defeats before it: those within the range plus those in
    earlier ranges of the club. So no club needs a task of its own.
    """
    checkpoint_root(club_games.sparkSession)
    games = dated_games(club_games, appearances).where("own_goals IS NOT NULL AND opponent_goals IS NOT NULL")
    order = ["club_id", "date", "game_id"]
    lost = (F.col("own_goals") < F.col("opponent_goals")).cast("long")
    ranged = games.select(*order, lost.alias("lost")).repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    inside = F.sum("lost").over(Window.partitionBy("part", "club_id").orderBy("date", "game_id"))
    pieces = ranged.withColumn("defeats", inside).groupBy("club_id", "part", "defeats").agg(
        F.sum(1 - F.col("lost")).alias("games"), F.min(F.when(F.col("lost") == 0, F.col("date"))).alias("first"),
        F.max(F.when(F.col("lost") == 0, F.col("date"))).alias("last"))
    # One row per range and club.
    earlier = Window.partitionBy("club_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("club_id", "part").agg(F.sum("lost").alias("all")).select(
        "club_id", "part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("offset"))
    runs = pieces.join(offsets, ["club_id", "part"]).groupBy("club_id", (F.col("offset") + F.col("defeats")).alias("defeats")).agg(
        F.sum("games").alias("games"), F.min("first").alias("first"), F.max("last").alias("last"))
    best = runs.groupBy("club_id").agg(F.min(F.struct((-F.col("games")).alias("games"), "defeats", "first", "last")).alias("best"))
    return best.select("club_id", (-F.col("best.games")).alias("run_games"), F.col("best.first").alias("first_date"), F.col("best.last").alias("last_date"))


CLUB_UNBEATEN_RUNS_SQL = """
WITH days AS (SELECT game_id, arg_min(date, (-epoch_us(ingested_at), appearance_id)) AS date FROM appearances GROUP BY game_id),
games AS (SELECT club_id, game_id, date, own_goals < opponent_goals AS lost
          FROM (SELECT DISTINCT game_id, club_id, own_goals, opponent_goals FROM club_games) JOIN days USING (game_id)
          WHERE own_goals IS NOT NULL AND opponent_goals IS NOT NULL),
numbered AS (SELECT *, count_if(lost) OVER (PARTITION BY club_id ORDER BY date, game_id) AS run FROM games),
runs AS (SELECT club_id, run, count_if(NOT lost) AS n, min(date) FILTER (NOT lost) AS first, max(date) FILTER (NOT lost) AS last
         FROM numbered GROUP BY club_id, run)
SELECT club_id, n AS run_games, first AS first_date, last AS last_date FROM runs
QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY n DESC, run) = 1
"""


def form_before_appearances_job(spark: SparkSession, root: str) -> DataFrame:
    return form_before_appearances(read_table(spark, root, "appearances"), read_table(spark, root, "club_games"))


def club_unbeaten_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return club_unbeaten_runs(read_table(spark, root, "club_games"), read_table(spark, root, "appearances"))

"""Adjusted plus-minus: how much each player moves the goal difference.

Each game is one observation: the home side's goal difference is explained by the
players on the pitch, weighted by their share of 90 minutes, positive for the home
side and negative for the visitors, and by one home advantage for all. Players who
always appear together can't be told apart by results, so ratings are pulled toward
zero (ridge regression, as in Sill, "Improved NBA adjusted +/- using regularization
and out-of-sample testing", 2010).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.dedupe import current_appearances, one_row_per_key
from touchline.operators.least_squares import ridge
from touchline.session import work_dir
from touchline.sources.tables import read_table

PENALTY = 300.0


def player_plus_minus(club_games: DataFrame, appearances: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """player_id, minutes and rating of every player in a game whose result and both line-ups are known.

    ``minutes`` are those behind the rating. Appearance rows without a player or
    with minutes outside 0 to 130 don't count.
    """
    home = one_row_per_key(club_games.where("hosting = 'Home' AND own_goals IS NOT NULL AND opponent_goals IS NOT NULL"), ["game_id", "club_id"])
    games = home.select("game_id", "club_id", "opponent_id", (F.col("own_goals") - F.col("opponent_goals")).alias("y"))
    played = current_appearances(appearances.select("appearance_id", "ingested_at", "game_id", "player_id", "player_club_id", "minutes_played"))
    played = played.where("player_id IS NOT NULL AND minutes_played BETWEEN 0 AND 130")
    side = F.when(F.col("player_club_id") == F.col("club_id"), 1).when(F.col("player_club_id") == F.col("opponent_id"), -1)
    # Dealt by game once: the sums of each player in a game and the look at both line-ups need no further shuffle.
    lineups = games.join(played.repartition("game_id"), "game_id").withColumn("side", side).where("side IS NOT NULL").groupBy(
        "game_id", "club_id", "y", F.col("player_id").alias("j")).agg(
        F.sum(F.col("side") * F.col("minutes_played") / 90).alias("a"), F.sum("minutes_played").alias("minutes"),
        F.max("player_club_id").alias("near"), F.max("side").alias("home"), F.min("side").alias("away"))
    game = Window.partitionBy("game_id", "club_id")
    complete = lineups.withColumn("home", F.max("home").over(game)).withColumn("away", F.min("away").over(game)).where("home = 1 AND away = -1")
    # A game's number is that of its first row.
    numbered = complete.withColumn("row", F.monotonically_increasing_id()).withColumn("i", F.min("row").over(game))
    counted = _stored(numbered.select("i", "j", "a", "y", "minutes", "near", (F.col("row") == F.col("i")).alias("first")))
    minutes = counted.groupBy("j").agg(F.sum("minutes").alias("minutes"))
    ratings = ridge(counted, counted.where("first").select("i", "y"), penalty)
    return minutes.join(ratings, "j").select(F.col("j").alias("player_id"), "minutes", F.col("x").alias("rating"))


def _stored(lineups: DataFrame) -> DataFrame:
    """``lineups``, written to the shared work folder and read back, so that the numbers of games stay."""
    path = work_dir(lineups.sparkSession, "lineups")
    lineups.write.parquet(path)
    return lineups.sparkSession.read.schema(lineups.schema).parquet(path)


def player_plus_minus_job(spark: SparkSession, root: str) -> DataFrame:
    return player_plus_minus(read_table(spark, root, "club_games"), read_table(spark, root, "appearances"))

"""Players whose playing record is most like that of another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.dedupe import current_appearances, one_row_per_key
from touchline.operators.neighbours import nearest_neighbours
from touchline.sources.tables import read_table

MIN_MINUTES = 900
PLACES = 10


def playing_records(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """(player_id, position, goals, assists, yellow_cards, minutes) of the players with ``MIN_MINUTES`` or more.

    The first three are per 90 minutes, the last per appearance. Rows with minutes
    outside 0 to 130 don't count.
    """
    columns = ["goals", "assists", "yellow_cards"]
    played = current_appearances(appearances.select("appearance_id", "ingested_at", "player_id", "minutes_played", *columns))
    totals = played.where("minutes_played BETWEEN 0 AND 130").groupBy("player_id").agg(
        F.sum("minutes_played").alias("total"), F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    known = one_row_per_key(players.select("player_id", "position"), ["player_id"])
    return totals.where(F.col("total") >= MIN_MINUTES).join(known, "player_id").select(
        "player_id", "position", *[(F.col(c) * 90 / F.col("total")).alias(c) for c in columns], (F.col("total") / F.col("n")).alias("minutes"))


def similar_players(appearances: DataFrame, players: DataFrame, places: int = PLACES) -> DataFrame:
    """player_id, place, similar_id and distance: the players of equal position with the nearest records.

    Each value of a record is measured in standard deviations over all players
    compared; one that is the same for all is ignored.
    """
    records = playing_records(appearances, players)
    values = ["goals", "assists", "yellow_cards", "minutes"]
    spread = records.agg(*[F.stddev_pop(c).alias(c) for c in values]).first()
    scaled = F.array(*[F.col(c) / F.lit(spread[c]) if spread[c] else F.lit(0.0) for c in values])
    near = nearest_neighbours(records.select(F.col("player_id").alias("id"), F.col("position").alias("grp"), scaled.alias("x")), places)
    return near.select(F.col("id").alias("player_id"), "place", F.col("neighbour").alias("similar_id"), "distance")


def similar_players_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_players(read_table(spark, root, "appearances"), read_table(spark, root, "players"))

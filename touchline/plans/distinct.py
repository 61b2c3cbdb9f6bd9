"""How many different players appeared, for any mix of competition, season and position.

Distinct counts can't be added up, but HyperLogLog sketches of them can be merged.
Each delivery of appearances is boiled down to one sketch per competition, season
and position and appended to a table of summaries. Every mix is answered by merging
summaries, so no appearance is read twice. Players that occur in several
deliveries, or in one that is added again, count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.calendar import season_of
from touchline.session import work_dir
from touchline.sources.batches import append_batch, read_batches
from touchline.sources.tables import read_table

#: 2^14 registers: a standard error of 0.8%, and at most 16 KB a sketch.
LOG_REGISTERS = 14
MIX = ["competition_id", "season", "position"]


def player_summaries(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """A sketch of the player ids per competition, season and position (NULL if unknown)."""
    # Distinct ids first: a player with very many appearances meets the join once a competition and season.
    seen = appearances.where("player_id IS NOT NULL").select(
        "competition_id", season_of(F.col("date")).alias("season"), "player_id").distinct()
    return seen.join(players.select("player_id", "position"), "player_id", "left").groupBy(*MIX).agg(
        F.hll_sketch_agg("player_id", LOG_REGISTERS).alias("players"))


def add_delivery(appearances: DataFrame, players: DataFrame, path: str, number: int) -> None:
    """Add the appearances of delivery ``number`` to the summaries at ``path``."""
    append_batch(player_summaries(appearances, players), path, number)


def distinct_players(spark: SparkSession, path: str) -> DataFrame:
    """Estimated players of every mix that occurs; NULL in a column of the mix stands for all its values.

    Players without a position count only where position is NULL.
    """
    merged = read_batches(spark, path).cube(*MIX).agg(
        F.hll_sketch_estimate(F.hll_union_agg("players")).cast("double").alias("distinct_players"),
        *[F.grouping(c).alias(f"all_{c}") for c in MIX])
    named = [F.col(c).isNotNull() | (F.col(f"all_{c}") == 1) for c in MIX]
    return merged.where(named[0] & named[1] & named[2]).select(*MIX, "distinct_players")


def distinct_players_by_any_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores the summaries of all appearances in the shared work folder and answers every mix from them."""
    path = work_dir(spark, "player-summaries")
    appearances = read_table(spark, root, "appearances", ["competition_id", "date", "player_id"])
    add_delivery(appearances, read_table(spark, root, "players", ["player_id", "position"]), path, 0)
    return distinct_players(spark, path)

"""Finding the players meant by misspelt names.

Two names within d edits share a piece: cut one into d + 1 segments, and an edit can
spoil only one of them, so at least one segment stands unchanged in the other name,
shifted by at most d characters (Li, Deng, Wang and Feng, "Pass-Join", 2011). Players'
names are cut into segments, the few delivered names look up all their substrings
that could be one, and only names that meet there are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.dedupe import current_appearances, one_row_per_key
from touchline.sources.tables import read_table

MAX_EDITS = 3
CHARACTERS_PER_EDIT = 5

# Segment i of a name of n characters cut into e + 1: where it starts and how long it is.
_START = "CAST(floor(i * {n} / (e + 1)) AS INT)"
_SIZE = "CAST(floor((i + 1) * {n} / (e + 1)) - floor(i * {n} / (e + 1)) AS INT)"


def near_names(delivered: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (delivered, known, distance) of the distinct ``name`` values of both tables that are near each other.

    A delivered name may be ``MAX_EDITS`` edits away, but only one for every
    ``CHARACTERS_PER_EDIT`` of its characters.
    """
    edits = F.least(F.lit(MAX_EDITS), F.floor(F.length("name") / CHARACTERS_PER_EDIT)).cast("int")
    start, size = _START.format(n="n"), _SIZE.format(n="n")
    segments = known.select(F.col("name").alias("known"), F.length("name").alias("n")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))).alias("e")).select("*", F.explode(F.sequence(F.lit(0), "e")).alias("i"))
    segments = segments.select("known", "n", "e", "i", F.expr(f"substring(known, {start} + 1, {size})").alias("piece"))
    asked = delivered.select(F.col("name").alias("delivered"), edits.alias("e"), F.length("name").alias("own"))
    lengths = asked.select("*", F.explode(F.expr("sequence(greatest(own - e, 0), own + e)")).alias("n")).select(
        "*", F.explode(F.sequence(F.lit(0), "e")).alias("i"))
    # A segment shifted by s has at least |s| edits before it, and after it as many as the lengths still differ.
    shifts = f"filter(sequence(-e, e), s -> abs(s) + abs(own - n - s) <= e AND {start} + s >= 0 AND {start} + s + {size} <= own)"
    piece = F.explode(F.expr(f"array_distinct(transform({shifts}, s -> substring(delivered, {start} + s + 1, {size})))"))
    pieces = lengths.select("delivered", "n", "e", "i", piece.alias("piece"))
    # Every player has many segments, so no task should hold those of all players.
    # Most names that meet are not near; they go before repeats are looked for, which takes memory for every pair.
    met = pieces.join(segments.hint("merge"), ["n", "e", "i", "piece"]).withColumn("distance", F.levenshtein("delivered", "known", MAX_EDITS))
    return met.where("distance BETWEEN 0 AND e").select("delivered", "known", "distance").distinct()


def match_player_names(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """(appearance_id, player_id, distance) for current appearances whose player id is missing or unknown.

    Names are compared in lower case without outer spaces. All players near enough
    are listed, namesakes too; appearances without any are left out.
    """
    plain = lambda c: F.lower(F.trim(c))
    current = current_appearances(appearances.select("appearance_id", "ingested_at", "player_id", "player_name")).where("player_name IS NOT NULL")
    lost = current.join(players.select("player_id").distinct(), "player_id", "left_anti").select("appearance_id", plain("player_name").alias("delivered"))
    named = one_row_per_key(players.where("name IS NOT NULL").select("player_id", "name"), ["player_id"]).select("player_id", plain("name").alias("known"))
    near = near_names(lost.select(F.col("delivered").alias("name")).distinct(), named.select(F.col("known").alias("name")).distinct())
    return lost.join(near, "delivered").join(named, "known").select("appearance_id", "player_id", "distance")


def match_player_names_job(spark: SparkSession, root: str) -> DataFrame:
    return match_player_names(read_table(spark, root, "appearances"), read_table(spark, root, "players"))

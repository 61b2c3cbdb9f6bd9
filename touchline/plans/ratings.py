"""Club strength ratings from game results.

Both ratings are linear systems with one unknown per club, solved by the
distributed solver in :mod:`touchline.operators.linear`.

Colley (Colley, "Colley's bias free college football ranking method", 2002):
for every club i, ``(2 + t_i) r_i - sum_j n_ij r_j = 1 + (w_i - l_i) / 2``
where t_i, w_i, l_i are its games, wins and losses (rows as club_id) and n_ij
its games against j. A club seen only as an opponent rates 0.5.

Win rank: the stationary ranking of the graph where every win adds weight 1
to an edge from the loser to the winner, with damping 0.85 and clubs without
wins spreading their rank evenly (PageRank, Brin and Page 1998). With
dangling clubs spread uniformly, the ranking is the normalised solution of
``(I - 0.85 P^T) x = 1`` where P holds the out-edge weights divided by their
total (Del Corso, Gulli and Romani, 2005), which converges in far fewer
distributed passes than power iteration.

Input rows: club game rows, copies of one (game_id, club_id) counted once,
rows with unknown goals left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.dedupe import one_row_per_key
from touchline.operators.linear import solve
from touchline.session import checkpoint_root
from touchline.sources.tables import read_table

DAMPING = 0.85


def _pairings(club_games: DataFrame) -> DataFrame:
    """Games ``t``, wins ``w`` and losses ``l`` of every club against every opponent.

    Checkpointed, so the games are read and deduplicated once for all that is derived from it.
    """
    rows = one_row_per_key(
        club_games.select("game_id", "club_id", "opponent_id", "own_goals", "opponent_goals"), ["game_id", "club_id"]
    )
    checkpoint_root(club_games.sparkSession)
    known = rows.where(F.col("own_goals").isNotNull() & F.col("opponent_goals").isNotNull())
    return known.groupBy("club_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("t"),
        F.count_if(F.col("own_goals") > F.col("opponent_goals")).alias("w"),
        F.count_if(F.col("own_goals") < F.col("opponent_goals")).alias("l"),
    ).checkpoint()


def _teams(pairings: DataFrame) -> DataFrame:
    return pairings.select(F.col("club_id").alias("id")).union(pairings.select(F.col("opponent_id").alias("id"))).distinct()


def club_colley_ratings(club_games: DataFrame) -> DataFrame:
    pairings = _pairings(club_games)
    per_team = pairings.groupBy(F.col("club_id").alias("id")).agg(*[F.sum(c).alias(c) for c in ("t", "w", "l")])
    teams = _teams(pairings).join(per_team, "id", "left").fillna(0, ["t", "w", "l"])
    diagonal = teams.select("id", (F.lit(2.0) + F.col("t")).alias("d"))
    rhs = teams.select("id", (F.lit(1.0) + (F.col("w") - F.col("l")) / 2.0).alias("b"))
    entries = pairings.select(F.col("club_id").alias("i"), F.col("opponent_id").alias("j"), (-F.col("t").cast("double")).alias("a"))
    ratings = solve(diagonal, entries, rhs)
    return ratings.select(F.col("id").alias("club_id"), F.col("x").alias("rating"))


def club_win_rank(club_games: DataFrame, damping: float = DAMPING) -> DataFrame:
    pairings = _pairings(club_games)
    teams = _teams(pairings)
    wins = pairings.where("w > 0").select(
        F.col("opponent_id").alias("src"), F.col("club_id").alias("dst"), F.col("w").cast("double").alias("w"))
    out_weight = wins.groupBy("src").agg(F.sum("w").alias("out"))
    # Row i of (I - damping * P^T): entry for j -> i is -damping * w_ji / W_j.
    entries = wins.join(out_weight, "src").select(
        F.col("dst").alias("i"), F.col("src").alias("j"), (-F.lit(damping) * F.col("w") / F.col("out")).alias("a")
    )
    diagonal = teams.select("id", F.lit(1.0).alias("d"))
    rhs = teams.select("id", F.lit(1.0).alias("b"))
    x = solve(diagonal, entries, rhs)
    total = x.select(F.sum("x")).scalar()
    return x.select(F.col("id").alias("club_id"), (F.col("x") / total).alias("rank"))


def club_colley_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return club_colley_ratings(read_table(spark, root, "club_games"))


def club_win_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return club_win_rank(read_table(spark, root, "club_games"))

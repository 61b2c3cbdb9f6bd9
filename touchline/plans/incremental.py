"""Keeping stored appearance rows and player totals current as new rows arrive.

Both tables grow by numbered batches (see :mod:`touchline.sources.batches`):

* the appearance table holds the rows as they arrived; reading it gives one
  current row per appearance_id (latest ingested_at wins, the earlier batch on a tie);
* the player totals table holds what each batch changed: per player_id the
  number of appearances, the sum of each stat and the number of non-NULL values
  behind each sum (so a sum whose values are all NULL reads as NULL, as a fresh
  aggregation would). Reading it adds the changes up.

For every appearance whose row changes, the new row adds its contribution and
the replaced row subtracts its own. A correction therefore replaces the earlier
contribution, and a re-sent copy adds nothing.

A batch is compared only with batches of smaller numbers, so applying it again
gives the same changes, which are counted once. A job that failed at any point is
finished by running it again with the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.dedupe import current_appearances, latest_per_key
from touchline.sources.batches import BATCH, append_batch, read_batches

STATS = ["goals", "assists", "minutes_played", "yellow_cards", "red_cards"]
TOTAL_COLUMNS = ["player_id", "appearances", *STATS]


# ---- appearance table ------------------------------------------------------------

def store_appearances(appearances: DataFrame, path: str) -> None:
    """Start the appearance table with the current ones of these rows, as batch 0."""
    append_batch(current_appearances(appearances), path, 0)


def merge_appearances(rows: DataFrame, path: str, number: int) -> None:
    """Insert new appearance ids; replace stored rows by later arrivals; ignore older or equal ones."""
    append_batch(rows, path, number)


def _current(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["appearance_id"], "ingested_at", BATCH).drop(BATCH)


def read_appearances(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = _current(read_batches(spark, path))
    return df.select(*columns) if columns else df


# ---- player totals -----------------------------------------------------------------

def signed_totals(rows: DataFrame) -> DataFrame:
    """Aggregate signed contributions (column ``sign`` = +1 / -1) per non-null player id."""
    sign = F.col("sign")
    aggs = [F.sum(sign).alias("appearances")]
    for s in STATS:
        aggs.append(F.sum(sign * F.col(s)).alias(s))
        aggs.append(F.sum(F.when(F.col(s).isNotNull(), sign).otherwise(0)).alias(f"{s}_n"))
    return rows.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(*aggs)


def _contribution(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select("player_id", F.lit(sign).alias("sign"), *STATS)


def store_player_totals(appearances: DataFrame, path: str) -> None:
    """Start the totals table from rows (deduplicated first), as batch 0."""
    append_batch(signed_totals(_contribution(current_appearances(appearances), 1)), path, 0)


def read_player_totals(spark: SparkSession, path: str) -> DataFrame:
    """Stored totals as (player_id, appearances, goals, assists, minutes_played, yellow_cards, red_cards)."""
    changes = read_batches(spark, path)
    # One shuffle by player serves both steps; a player has one row a batch.
    once = changes.repartition("player_id").dropDuplicates(["player_id", BATCH])
    summed = once.groupBy("player_id").agg(*[F.sum(c).alias(c) for c in changes.columns if c not in ("player_id", BATCH)])
    sums = [F.when(F.col(f"{s}_n") > 0, F.col(s)).alias(s) for s in STATS]
    return summed.where(F.col("appearances") > 0).select("player_id", "appearances", *sums)


def player_changes(rows: DataFrame, appearance_path: str, number: int) -> DataFrame:
    """What ``rows``, as batch ``number`` of the appearance table, change in the totals of each player."""
    new = current_appearances(rows)
    if number == 0:
        return signed_totals(_contribution(new, 1))
    earlier = read_batches(rows.sparkSession, appearance_path).where(F.col(BATCH) < number)
    # Hashing the new ids, the smaller side, spares sorting all earlier rows.
    ids = rows.select("appearance_id").distinct().hint("shuffle_hash")
    touched = earlier.select("appearance_id", "ingested_at", "player_id", *STATS, BATCH).join(ids, "appearance_id", "left_semi")
    old = _current(touched).select(
        "appearance_id",
        F.col("ingested_at").alias("_old_at"),
        *[F.col(c).alias(f"_old_{c}") for c in ["player_id", *STATS]],
    )
    joined = new.join(old, "appearance_id", "left")
    changed = joined.where(F.col("_old_at").isNull() | (F.col("ingested_at") > F.col("_old_at")))
    # Both contributions come from one pass: a union would read and join the earlier rows twice.
    plus = F.struct("player_id", F.lit(1).alias("sign"), *STATS)
    minus = F.struct(
        F.col("_old_player_id").alias("player_id"), F.lit(-1).alias("sign"), *[F.col(f"_old_{s}").alias(s) for s in STATS]
    )
    both = F.when(F.col("_old_at").isNull(), F.array(plus)).otherwise(F.array(plus, minus))
    return signed_totals(changed.select(F.inline(both)))


def apply_increment(rows: DataFrame, appearance_path: str, totals_path: str, number: int) -> None:
    """Apply new appearance rows to both stored tables as batch ``number``, one more than the last."""
    append_batch(player_changes(rows, appearance_path, number), totals_path, number)
    merge_appearances(rows, appearance_path, number)

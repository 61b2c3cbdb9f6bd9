"""Keeping one current row per business key.

Feeds re-send rows (exact repeats) and send corrections (a later row with the
same key and a later arrival time). The current row of a key is the one that
arrived last.

``latest_per_key`` is ``row_number() == 1`` over the key ordered by arrival
descending. Spark plans it with a partial WindowGroupLimit before the shuffle,
so a key repeated millions of times forwards one row per map task, not all of
its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], arrival: str, *ties: str) -> DataFrame:
    """For each key, the row with the latest ``arrival``, then the smallest ``ties``; columns unchanged."""
    w = Window.partitionBy(*keys).orderBy(F.col(arrival).desc_nulls_last(), *ties)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse rows that are copies of each other, identified by ``keys``."""
    return df.dropDuplicates(list(keys))


def current_appearances(appearances: DataFrame) -> DataFrame:
    """One row per appearance_id: the row with the latest ingested_at."""
    return latest_per_key(appearances, ["appearance_id"], "ingested_at")

"""Every version of each appearance, with the time it was current.

Feeds correct appearances after the fact, so a report run in spring may differ
from the same report run in autumn. The history keeps each version with the
span of arrival times in which it was the known one; :func:`known_at` gives back
the appearances as they were known at any time, from which the old report can
be computed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.session import work_dir
from touchline.sources.tables import read_table

VALUE_COLUMNS = [
    "game_id", "player_id", "player_club_id", "player_current_club_id", "date", "player_name",
    "competition_id", "yellow_cards", "red_cards", "goals", "assists", "minutes_played",
]


def appearance_history(appearances: DataFrame) -> DataFrame:
    """One row per version: appearance_id, version, valid_from, valid_to (NULL for the current one) and the values.

    A row that repeats the values before it, re-sent copies included, makes no
    new version. All steps share one shuffle and one sort.
    """
    arrivals = Window.partitionBy("appearance_id").orderBy("ingested_at")
    values = F.struct(*VALUE_COLUMNS)
    rows = appearances.select("appearance_id", "ingested_at", *VALUE_COLUMNS)
    versions = rows.withColumn("is_new", ~values.eqNullSafe(F.lag(values).over(arrivals))).where("is_new")
    return versions.select(
        "appearance_id",
        F.row_number().over(arrivals).alias("version"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(arrivals).alias("valid_to"),
        *VALUE_COLUMNS,
    )


def known_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The appearances known at ``time``, at most one row per appearance, with the columns of the appearances table."""
    known = history.where((F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))
    return known.select("appearance_id", *VALUE_COLUMNS, F.col("valid_from").alias("ingested_at"))


def store_history(appearances: DataFrame, path: str) -> DataFrame:
    """Write the history as a new Parquet table at ``path`` (fails if it exists) and read it back."""
    appearance_history(appearances).write.mode("errorifexists").parquet(path)
    return appearances.sparkSession.read.parquet(path)


def appearance_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores the history of all appearances in the shared work folder and returns it."""
    return store_history(read_table(spark, root, "appearances"), work_dir(spark, "appearance-history"))


APPEARANCE_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, row({', '.join(VALUE_COLUMNS)}) AS now,
           lag(row({', '.join(VALUE_COLUMNS)})) OVER (PARTITION BY appearance_id ORDER BY ingested_at) AS before
    FROM (SELECT DISTINCT * FROM appearances)
)
SELECT appearance_id,
       CAST(row_number() OVER versions AS INTEGER) AS version,
       ingested_at AS valid_from,
       lead(ingested_at) OVER versions AS valid_to,
       {', '.join(VALUE_COLUMNS)}
FROM marked
WHERE before IS NULL OR now IS DISTINCT FROM before
WINDOW versions AS (PARTITION BY appearance_id ORDER BY ingested_at)
"""

"""Live views over streamed appearance and club game rows.

Each view is a Structured Streaming query with its progress in a checkpoint
folder; stopping a query and starting it again with the same checkpoint
resumes where it left off. Each micro-batch is appended to the view's table under
its own number (see :mod:`touchline.sources.batches`), so one that runs again
after a failure counts once. A view's table belongs to one checkpoint; only
the deduplicated appearances may be filled by several streams, one after another.

* top scorers: stream-static join to players, running goal totals per name in
  the state store, the current top 10 (with positions) appended to the board
  table after every micro-batch;
* club wins: running wins per club name;
* appearance dedupe: the appearance table upserted with the latest arrival;
* career totals: each micro-batch is an increment on a table of current
  appearances and on the totals, so a correction takes back what it replaces;
* weekly competition goals and late-arrival monitor: running aggregates per
  competition and week / competition, with no watermark because late rows must
  still update old groups. Their state is bounded by competitions x weeks.

No query drops late rows. For large state use the RocksDB state store
provider (see ``touchline.session.RECOMMENDED_CONF``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from touchline.functions.calendar import MICROS_PER_DAY, utc_day_start_micros, week_start
from touchline.operators.ranking import board_order, top_k_per_group
from touchline.plans.incremental import STATS, apply_increment, read_player_totals
from touchline.sources.batches import BATCH, append_batch, read_batches, read_latest

LATE_AFTER_DAYS = 7


# Settings a stream's own session takes over from the caller's session.
_CARRIED_CONF = (
    "spark.sql.session.timeZone",
    "spark.sql.ansi.enabled",
    "spark.sql.streaming.stateStore.providerClass",
)


def stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session a stream runs in.

    A streaming query keeps the shuffle partition count of its first start
    for its state, for good. With ``state_partitions`` the stream gets its own
    session (sharing the caller's context, cache and checkpoint folder) with
    that many partitions, so the caller's session is left unchanged.
    """
    if state_partitions is None:
        return spark
    session = spark.newSession()
    for key in _CARRIED_CONF:
        value = spark.conf.get(key, None)
        if value is not None:
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def read_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``source_dir`` (any sub-folder).

    Static tables joined to the stream should be read from the stream's
    session (``stream.sparkSession``); see :func:`stream_session` for
    ``state_partitions``.
    """
    reader = stream_session(spark, state_partitions).readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _append_to(path: str):
    """Appends the updated rows of each micro-batch; their latest values count."""
    return lambda batch, batch_id: append_batch(batch, path, batch_id)


def _run(stream: DataFrame, mode: str, checkpoint: str, sink, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---- top scorers -----------------------------------------------------------------

def start_top_scorers(
    appearances: DataFrame, players: DataFrame, checkpoint: str, totals_path: str, board_path: str,
    k: int = 10, available_now: bool = False,
) -> StreamingQuery:
    """Running goals per player name; after each micro-batch the top ``k`` names are published."""
    totals = (
        appearances.select("player_id", "goals")
        .join(players.select("player_id", "name"), "player_id")
        .groupBy("name")
        .agg(F.sum("goals").alias("total_goals"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, totals_path, batch_id)
        current = read_latest(batch.sparkSession, totals_path, ["name"])
        top = top_k_per_group(current.withColumn("_board", F.lit(1)), ["_board"], board_order("total_goals", "name"), k)
        append_batch(top.drop("_board"), board_path, batch_id)

    return _run(totals, "update", checkpoint, publish, available_now)


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    """The latest published top-scorer board: (name, total_goals) by position."""
    boards = read_batches(spark, board_path)
    last = boards.agg(F.max(BATCH)).first()[0]
    return boards.where(F.col(BATCH) == last).dropDuplicates(["position"]).orderBy("position").select("name", "total_goals")


# ---- club wins ----------------------------------------------------------------------

def start_club_wins(
    club_games: DataFrame, clubs: DataFrame, checkpoint: str, wins_path: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Running wins per club name (inner join to clubs, repeats kept)."""
    wins = (
        club_games.select("club_id", "is_win")
        .join(clubs.select("club_id", "name"), "club_id")
        .groupBy("name")
        .agg(F.sum("is_win").cast("bigint").alias("wingames"))
    )
    return _run(wins, "update", checkpoint, _append_to(wins_path), available_now)


# ---- appearance dedupe ----------------------------------------------------------------

def start_appearance_dedupe(
    appearances: DataFrame, checkpoint: str, store_path: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Add each micro-batch to the appearance table, in which the latest arrival wins (``read_appearances``)."""
    return _run(appearances, "append", checkpoint, _append_to(store_path), available_now)


# ---- career totals with corrections ---------------------------------------------------------

def start_career_totals(
    appearances: DataFrame, checkpoint: str, appearances_path: str, totals_path: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Per-player career totals over current appearance rows, corrections included.

    The table at ``appearances_path`` holds the current row of every appearance seen so far.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_increment(batch, appearances_path, totals_path, batch_id)

    rows = appearances.select("appearance_id", "ingested_at", "player_id", *STATS)
    return _run(rows, "append", checkpoint, apply, available_now)


def read_career_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    return read_player_totals(spark, totals_path)


# ---- weekly goals per competition --------------------------------------------------

def start_weekly_competition_goals(
    appearances: DataFrame, checkpoint: str, path: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Appearances and goals per competition and match week (Monday); late rows update old weeks."""
    weekly = appearances.groupBy("competition_id", week_start(F.col("date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("appearances"), F.sum("goals").alias("goals")
    )
    return _run(weekly, "update", checkpoint, _append_to(path), available_now)


# ---- late arrivals ---------------------------------------------------------------------

def delay_micros(appearances: DataFrame) -> DataFrame:
    return appearances.withColumn(
        "_delay", F.unix_micros(F.col("ingested_at")) - utc_day_start_micros(F.col("date"))
    )


def start_late_arrivals(
    appearances: DataFrame, checkpoint: str, path: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Rows, late rows (more than 7 days after match day 00:00 UTC) and the largest delay per competition."""
    late = F.col("_delay") > F.lit(LATE_AFTER_DAYS * MICROS_PER_DAY)
    monitor = delay_micros(appearances).groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.floor(F.col("_delay") / F.lit(MICROS_PER_DAY))).cast("int").alias("max_delay_days"),
    )
    return _run(monitor, "update", checkpoint, _append_to(path), available_now)

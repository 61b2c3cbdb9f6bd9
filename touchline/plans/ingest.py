"""Loading raw CSV feeds into typed tables.

* :func:`ingest_tables` reads each raw table folder, binds columns by header
  name, checks that every known column is present, casts known columns to
  their declared types (unparsable numbers become NULL), keeps extra columns
  as text, and writes one typed Parquet table per input.
* :func:`load_competitions` reads the competition list as delivered: the
  sentinel country id -1 stays -1, empty fields are NULL, nothing is trimmed.
* :func:`scan_players_csv` reads a players CSV folder with inferred types and
  keeps the height as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.csv import MissingColumnsError, read_csv
from touchline.sources.schemas import TABLE_COLUMNS, column_names
from touchline.sources.tables import TABLE_NAMES, read_feed, table_path


def typed_table(raw: DataFrame, table: str) -> DataFrame:
    """Cast the known columns of a text-typed raw table; extra columns stay text.

    Known columns come first in their declared order, extra columns follow in
    file order. Raises :class:`MissingColumnsError` naming absent columns.
    """
    declared = TABLE_COLUMNS[table]
    missing = [name for name, _ in declared if name not in raw.columns]
    if missing:
        raise MissingColumnsError(f"table {table}: header lacks required columns {missing}")
    known = {name for name, _ in declared}
    typed = [
        (F.col(name) if kind == "string" else F.col(name).try_cast(kind)).alias(name)
        for name, kind in declared
    ]
    extras = [F.col(c) for c in raw.columns if c not in known]
    return raw.select(*typed, *extras)


def ingest_tables(
    spark: SparkSession, raw_dir: str, out_dir: str, tables: tuple[str, ...] = TABLE_NAMES
) -> DataFrame:
    """Type every raw CSV table under ``raw_dir`` into Parquet under ``out_dir``.

    Returns one row per loaded table: (table_name, rows), rows counted from
    the written table. Tables whose header lacks a required column are not
    written; after the others are loaded a :class:`MissingColumnsError`
    names all of them.
    """
    loaded: list[tuple[str, int]] = []
    failures: list[str] = []
    for table in tables:
        try:
            typed = typed_table(read_feed(spark, raw_dir, table, column_names(table)), table)
        except MissingColumnsError as err:
            failures.append(f"table {table}: {err}")
            continue
        target = table_path(out_dir, table)
        typed.write.mode("errorifexists").parquet(target)
        loaded.append((table, spark.read.parquet(target).count()))
    if failures:
        raise MissingColumnsError("; ".join(failures))
    return spark.createDataFrame(loaded, "table_name string, rows bigint")


def load_competitions(spark: SparkSession, path: str) -> DataFrame:
    """The competition list from its CSV file, all ten columns as delivered."""
    return typed_table(read_csv(spark, path, infer=False), "competitions")


PLAYER_SCAN_COLUMNS = ["player_id", "name", "city_of_birth", "height_in_cm", "market_value_in_eur"]


def scan_players_csv(spark: SparkSession, path: str) -> DataFrame:
    """Players from CSV with header names and inferred types; names, cities and heights stay text."""
    df = read_csv(spark, path, infer=True, text_columns=["name", "city_of_birth", "height_in_cm"])
    return df.select(
        F.col("player_id").cast("bigint").alias("player_id"),
        F.col("name").cast("string").alias("name"),
        F.col("city_of_birth").cast("string").alias("city_of_birth"),
        F.col("height_in_cm"),
        F.col("market_value_in_eur").cast("double").alias("market_value_in_eur"),
    )

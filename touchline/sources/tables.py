"""Reading the football tables from a folder.

A tables folder holds one dataset per table: Parquet named ``<table>.parquet``,
or the raw CSV feed named ``<table>.csv`` or ``<table>``, a file or a folder of
files with header rows. Columns are always selected by name, so inputs may
carry extra columns in any order; Spark prunes the Parquet scan down to the
named columns.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.csv import read_csv
from touchline.sources.schemas import TABLE_COLUMNS

TABLE_NAMES = ("competitions", "clubs", "players", "club_games", "appearances")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def feed_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the CSV feed of table ``name`` lies in ``root``."""
    for path in (os.path.join(root, f"{name}.csv"), os.path.join(root, name)):
        if _exists(spark, path):
            return path
    raise FileNotFoundError(f"{root} holds no table {name} ({name}.parquet, {name}.csv or {name})")


def read_feed(spark: SparkSession, root: str, name: str, required: Sequence[str]) -> DataFrame:
    """The CSV feed of table ``name``: declared columns typed, extra ones as text, ``required`` ones in every file.

    Text stays as written, line breaks included. Numbers that cannot be read
    are NULL.
    """
    raw = read_csv(spark, feed_path(spark, root, name), infer=False, required=required)
    kinds = dict(TABLE_COLUMNS.get(name, []))
    return raw.select(*[F.col(c).try_cast(kinds[c]).alias(c) if kinds.get(c, "string") != "string" else c for c in raw.columns])


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``root``, from its CSV feed if there is no Parquet; keep only ``columns`` if given."""
    try:
        df = spark.read.parquet(table_path(root, name))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        df = read_feed(spark, root, name, columns or ())
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*columns)
    return df

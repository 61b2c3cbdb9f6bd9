"""The single-step operations the reports are built from.

Each is a thin, named use of the DataFrame API so that the reports read as a
sequence of steps and each step can be tested on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import whole_number
from touchline.operators.ranking import top_rows


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns, in that order; rows and repeats unchanged."""
    return df.select(*columns)


def cast_to_int(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with its lenient whole-number reading (NULL when unreadable)."""
    return df.withColumn(column, whole_number(F.col(column), df.schema[column].dataType))


def rename(df: DataFrame, old: str, new: str) -> DataFrame:
    """Give a column (for example a generated aggregate name) a plain name."""
    if old not in df.columns:
        raise ValueError(f"no column {old!r} to rename")
    return df.withColumnRenamed(old, new)


def equi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on ``key``; the key appears once and repeats multiply."""
    return left.join(right, key, "inner")


def group_sum(df: DataFrame, key: str, measure: str, total: str) -> DataFrame:
    """Sum ``measure`` per ``key`` (NULL key is a group); NULL when all values are NULL."""
    return df.groupBy(key).agg(F.sum(measure).alias(total))


def group_count(df: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Number of rows per ``key`` (NULL key is a group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count))


def sort_desc(df: DataFrame, column: str, tie_break: str) -> DataFrame:
    """All rows by ``column`` descending NULLs last, then ``tie_break`` ascending NULLs last."""
    return top_rows(df, [F.col(column).desc_nulls_last(), F.col(tie_break).asc_nulls_last()], None)


def top_k(df: DataFrame, column: str, tie_break: str, k: int) -> DataFrame:
    """The first ``k`` rows of :func:`sort_desc`; ties at the cut are not extended."""
    return top_rows(df, [F.col(column).desc_nulls_last(), F.col(tie_break).asc_nulls_last()], k)

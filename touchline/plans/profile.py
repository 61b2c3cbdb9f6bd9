"""Profiles of the delivered tables: gaps, blank text and distinct values per column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from touchline.sources.tables import TABLE_NAMES, read_table

DISTINCT_ERROR = 0.01  # relative standard deviation of the distinct counts


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: table_name, column_name, rows, nulls, blanks and distinct_values.

    Blanks are texts that are empty or hold only spaces, tabs and line breaks.
    Distinct values are estimated by sketches, so one pass without a shuffle of
    the values covers all columns.
    """

    def measures(column: str) -> Column:
        value = F.col(f"`{column.replace('`', '``')}`")
        is_text = isinstance(df.schema[column].dataType, StringType)
        blank = F.translate(value, " \t\r\n", "") == "" if is_text else F.lit(False)
        return F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            F.count_if(blank).alias("blanks"),
            F.approx_count_distinct(value, DISTINCT_ERROR).cast("double").alias("distinct_values"),
        )

    return df.agg(F.array(*map(measures, df.columns)).alias("columns")).select(F.inline("columns"))


def profile_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Profiles all five football tables, every row as stored."""
    return reduce(DataFrame.unionAll, (profile_table(read_table(spark, root, name), name) for name in TABLE_NAMES))

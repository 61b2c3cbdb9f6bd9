"""Tables kept up to date by appending numbered batches of rows.

Batch ``n`` of a table is plain Parquet in the folder ``batch=n``, which Spark
reads as a partition column. Nothing is rewritten or deleted: a later row
replaces an earlier one when the table is read. A batch may be appended again
after a failure. It then holds some rows twice, so every way of reading counts
equal rows of a batch once. One job at a time gives out the numbers of a table.

Each batch adds files. To shorten a long table, append its current rows as
batch 0 of a new folder and let the job go on there with the next number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def append_batch(rows: DataFrame, path: str, number: int) -> None:
    """Add ``rows`` to the table at ``path``, which need not exist yet, as batch ``number``."""
    rows.write.mode("append").parquet(f"{path.rstrip('/')}/{BATCH}={number}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows of all batches, with the number of their batch in column ``batch``."""
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """One row per key (NULL is a key): the one of the last batch that holds the key."""
    rows = read_batches(spark, path)
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    return rows.groupBy(*keys).agg(*[F.max_by(c, BATCH).alias(c) for c in values])

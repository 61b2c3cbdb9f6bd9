"""Sliding windows over each key's rows, without one task per key.

A ``rowsBetween(-(n-1), 0)`` window partitioned by a key puts the whole
history of that key into one task, which breaks down when one key holds a
large share of the rows. Here the rows are range-partitioned on
(key, order columns) instead, so a hot key's history is split over several
partitions, and each partition is handed the last ``n - 1`` rows its first key
had in earlier partitions (its *carry*). The window then runs per
(partition, key) over carry + own rows and the carry rows are dropped.

The carry comes from a table of the last ``n - 1`` rows of every partition,
bounded by the partition count, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import checkpoint_root


def rolling(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    size: int,
    aggregates: dict[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add each aggregate over the row and the ``size - 1`` rows of the same key before it.

    ``order`` must make rows of a key unique and totally ordered (ascending,
    no NULLs). ``aggregates`` maps output names to aggregate expressions,
    e.g. ``{"goals_last5": F.sum("goals")}``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [key, *order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    rows = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    back = size - 1
    last_first = [F.col(c).desc() for c in keys]
    tails = (
        rows.withColumn("_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*last_first)))
        .where(F.col("_rn") <= back)
        .select("_part", F.col(key).alias("_key"), F.struct(*df.columns).alias("_row"))
    )
    # Each partition asks, just before its own rows, for the last rows of its first key so far.
    asked = rows.groupBy("_part").agg(F.min(F.struct(key)).alias("_first")).select("_part", F.col(f"_first.{key}").alias("_key"))
    events = tails.unionByName(asked, allowMissingColumns=True)
    in_order = ["_part", F.col("_row").isNotNull(), *[F.col(f"_row.{c}") for c in order]]
    # A partition of the key adds at least one row for each that asks, so twice the rows reach back far enough.
    before = F.collect_list("_row").over(Window.partitionBy("_key").orderBy(*in_order).rowsBetween(-2 * size, -1))
    carry = (
        events.withColumn("_before", before)
        .where(F.col("_row").isNull())
        .select("_part", F.explode(F.slice(F.reverse("_before"), 1, back)).alias("_row"))
        .select("_row.*", "_part", F.lit(True).alias("_carry"))
    )
    both = rows.withColumn("_carry", F.lit(False)).unionByName(carry)
    w = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(-back, 0)
    out = both.select("*", *[agg.over(w).alias(name) for name, agg in aggregates.items()])
    return out.where(~F.col("_carry")).drop("_part", "_carry")

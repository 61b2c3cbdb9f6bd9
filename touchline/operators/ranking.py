"""Leaderboards: totals by label, deterministic ordering, top-k and positions.

Every leaderboard orders by its metric descending with NULLs last, then by the
label ascending (byte order of UTF-8, which is Unicode code point order) with
NULL last. The tie-break makes results deterministic on any number of
partitions.

Scale notes:

* Totals through a fact/dimension join are aggregated per join key *before*
  the join (Yan and Larson, "Eager aggregation and lazy aggregation", VLDB
  1995). Partial aggregation on the map side collapses hot keys, so a player or
  club holding a third of all fact rows sends at most one row per map task into
  the shuffle, and the join sees one row per key instead of every fact row.
  Spark picks broadcast-hash or sort-merge for the join from the measured size
  of the dimension (adaptive execution re-plans with runtime sizes).
* Global top-k is ``orderBy().limit()``, planned as TakeOrderedAndProject: each
  partition keeps k rows and only those reach the final merge.
* Per-group top-k uses ``row_number() <= k``; Spark inserts a partial
  WindowGroupLimit before the shuffle, so each map task forwards at most k rows
  per group, however large the group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.numbers import numeric_measure
from touchline.session import checkpoint_root


def board_order(metric: str, label: str) -> list[Column]:
    """Metric descending NULLs last, then label ascending NULLs last."""
    return [F.col(metric).desc_nulls_last(), F.col(label).asc_nulls_last()]


def top_rows(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Rows in ``order``; the first ``k`` only when ``k`` is given (ties at the cut not extended)."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def sums_by_key(
    facts: DataFrame, key: str, measures: Mapping[str, str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum each measure per non-null key; ``measures`` maps output name -> fact column.

    Sums skip NULLs and are NULL when every value of the key is NULL.
    """
    types = {f.name: f.dataType for f in facts.schema.fields}
    aggs = [
        F.sum(numeric_measure(F.col(col), types[col])).alias(out)
        for out, col in measures.items()
    ]
    return facts.where(F.col(key).isNotNull()).groupBy(key, *group_keys).agg(*aggs)


def sums_by_label(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    label: str,
    measures: Mapping[str, str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Inner-join facts to dims on ``key`` and sum measures per dimension label.

    Semantics equal ``facts.join(dims, key).groupBy(label).agg(sum(...))``:
    repeated rows on either side multiply, NULL and unknown keys drop out, a
    NULL label is one group, sums skip NULLs. ``group_keys`` are extra fact
    columns to group by (for example a competition or season).
    """
    pre = sums_by_key(facts, key, measures, group_keys)
    joined = pre.join(dims.select(key, label), key)
    return joined.groupBy(*group_keys, label).agg(*[F.sum(o).alias(o) for o in measures])


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows of every group with their 1-based position."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def with_positions(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` without gathering them into one task.

    The rows are range-partitioned and sorted, tagged with
    ``monotonically_increasing_id`` (partition index in the upper bits, row
    index within the partition in the lower 33), checkpointed to the shared
    checkpoint folder so the numbering is fixed, and shifted by the row count
    of all earlier partitions. The offsets table has one row per partition, so
    broadcasting it is bounded by the partition count, not by the data.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # One range partition per core: ordered across partitions, and independent
    # of the session's shuffle partitions.
    ranged = df.repartitionByRange(spark.sparkContext.defaultParallelism, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    local = F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(position, (F.col("_offset") + local + 1).cast("int")).drop(
        "_rid", "_part", "_offset"
    )

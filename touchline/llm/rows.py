"""Tables written to the shared work folder between the steps of a job."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df``, written to the shared work folder and read back.

    This cuts lineage, so lost executors cost no recomputation, and tells the
    planner the size of the table: joins broadcast it if that is small enough.
    Larger ones are dealt by key, and adaptive execution splits the rows of a hot
    key; it can't where one side is aggregated by that key in the same stage, so
    such a side is stored before the join.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_rows(df: DataFrame, label: str) -> DataFrame:
    """``df`` as columns ``row`` (a unique long) and ``doc`` (a struct of all its columns).

    Ids of a corpus may be null or repeated, and its column names may clash
    with those a job adds; jobs that must join back to the very same row use
    this. The table is stored, so a task that runs again sees the same numbers.
    """
    return stored(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), label)


def placed_rows(df: DataFrame, label: str) -> DataFrame:
    """``df`` as columns ``row``, the place of a row in its files, and ``doc`` (a struct of all its columns).

    Like :func:`numbered_rows`, but a table that is read from files is not copied:
    its rows are known by a hash of the file's path and their position in it.
    """
    if not _read_from_files(df):
        df = stored(df, label)
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return df.select(place.alias("row"), F.struct(*df.columns).alias("doc"))


def _read_from_files(df: DataFrame) -> bool:
    """Whether every row of ``df`` is a row of one table's files: a join or explode could give two rows one place."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation"


#: Of a bitmap of hashed keys, whatever the size of the table.
FILTER_BITS = 1 << 26
_BLOCK_BITS = 1 << 15  # of one bitmap that Spark builds


def hashed_bits(rows: DataFrame, key: Column) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits (8 MB) with a bit set for the 64-bit hash ``key`` of each row."""
    bit = F.pmod(key, F.lit(FILTER_BITS))
    blocks = rows.select(bit.alias("bit")).groupBy(F.shiftright("bit", 15).alias("block")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit(_BLOCK_BITS - 1))).alias("bits"))
    out = np.zeros((FILTER_BITS // _BLOCK_BITS, _BLOCK_BITS // 8), dtype=np.uint8)
    for row in blocks.toLocalIterator():
        out[row.block] = np.frombuffer(row.bits, dtype=np.uint8)
    return out.ravel()


def has_bit(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash (as unsigned integers) is set: true for every key, and for others by chance."""
    at = hashes % np.uint64(FILTER_BITS)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def may_be_among(key: Column, bits: np.ndarray) -> Column:
    """:func:`has_bit` for a column of 64-bit hashes."""

    @F.arrow_udf("boolean")
    def run(keys: pa.Array) -> pa.Array:
        return pa.array(has_bit(bits, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return run(key)


def values(column: pa.Array, at_once: int = 256) -> Iterator[object]:
    """The values of ``column`` one by one, few of them held as Python objects at a time."""
    for start in range(0, len(column), at_once):
        yield from column.slice(start, at_once).to_pylist()


def first_by_hash(df: DataFrame, key: Column, n: int, *ties: str) -> DataFrame:
    """The ``n`` rows with the smallest 64-bit hash ``key``: a sample that does not depend on the partitions.

    Rows whose hash is too large to be among them are dropped first, so that the
    partitions send the driver little more than 1.5 ``n`` rows in all, however many there are.
    """
    share = min(1.0, (1.5 * n + 100) / max(df.count(), 1))
    return df.where(key <= min(int((share - 0.5) * 2**64), 2**63 - 1)).orderBy(key, *ties).limit(n)

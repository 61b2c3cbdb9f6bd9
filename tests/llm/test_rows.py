"""Helpers for tables between the steps of a job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.llm.rows import _read_from_files, first_by_hash, hashed_bits, may_be_among, placed_rows


@pytest.mark.parametrize("n", [1, 200, 5000])
def test_sample_by_hash(spark, n):
    rows = spark.range(0, 3000, 1, 40)
    key = F.xxhash64("id")
    sample = first_by_hash(rows, key, n)
    assert [r.id for r in sample.collect()] == [r.id for r in rows.orderBy(key).limit(n).collect()]
    assert first_by_hash(rows.limit(0), key, n).count() == 0


def test_bitmap_knows_every_key(spark):
    keys = spark.range(0, 3000, 3)
    bits = hashed_bits(keys, F.xxhash64("id"))
    found = {r.id for r in spark.range(3000).where(may_be_among(F.xxhash64("id"), bits)).collect()}
    assert set(range(0, 3000, 3)) <= found and len(found) < 1010


def test_rows_are_known_by_their_place(spark, tmp_path):
    df = spark.range(100).select(F.col("id").alias("row"), F.lit("x").alias("doc"))
    df.write.parquet(str(tmp_path / "t"))
    for table in (df, spark.read.parquet(str(tmp_path / "t")).select("row", "doc")):
        placed = placed_rows(table, "rows")
        first, again = ({r.doc.row: tuple(r.row) for r in placed.collect()} for _ in range(2))
        assert first == again and len(set(first.values())) == 100


def test_only_plain_reads_are_known_by_their_place(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    assert _read_from_files(table.where("id > 2").select("id"))
    twice = table.select("id", F.explode(F.array(F.lit(1), F.lit(2))))
    for other in (twice, table.join(table.select("id"), "id"), table.union(table), table.limit(3), spark.range(3)):
        assert not _read_from_files(other)
        assert placed_rows(other, "rows").select("row").distinct().count() == other.count()

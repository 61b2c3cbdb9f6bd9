"""Rolling form windows: exact against SQL, including hot players split over partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.operators.rolling import rolling
from touchline.plans import totals
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_player_rolling_form_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(totals.player_rolling_form_job(spark, root), root, totals.PLAYER_ROLLING_FORM_SQL)


@pytest.mark.parametrize("partitions", [1, 7, 64, 400])
def test_hot_key_split_over_partitions(spark, partitions):
    # Made-up rows: key 1 holds a third of them; tiny partitions force carries
    # that span several earlier partitions.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 40 + 2).alias("k"),
        F.col("id").alias("t"),
        F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 5).alias("v"),
    )
    got = rolling(df, "k", ["t"], 5, {"s": F.sum("v"), "c": F.count(F.lit(1))}, partitions=partitions)
    rows = sorted((r.k, r.t, r.v) for r in df.collect())
    expected, history = {}, {}
    for k, t, v in rows:
        h = history.setdefault(k, [])
        h.append(v)
        window = h[-5:]
        values = [x for x in window if x is not None]
        expected[(k, t)] = (sum(values) if values else None, len(window))
    assert {(r.k, r.t): (r.s, r.c) for r in got.collect()} == expected

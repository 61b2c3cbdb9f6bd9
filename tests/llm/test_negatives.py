"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from touchline.llm import negatives
from touchline.llm.negatives import SortedLists, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


def plain(rows):
    usable = [(i, [math.floor(256 * float(c)) for c in v], lab) for i, v, lab, _ in rows
              if lab is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)]
    dot = lambda a, b: sum(p * q for p, q in zip(a, b))
    out = []
    for i, v, lab in usable:
        if i % 5 == 0:
            scored = sorted((-dot(v, w), j, other) for j, w, other in usable if j != i)
            for p, j, _ in [s for s in scored if s[2] == lab][:5]:
                hits = [s for s in scored if s[2] != lab and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
                out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hits, 1)]
    return sorted(out)


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 70)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 12)).round(1).astype(np.float32)  # rounded, so that scores tie
    vectors[200:240] = vectors[0]
    vectors[240:250] = 0
    rows = [(i, v.tolist(), int(rng.integers(0, 4)), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, 1, "x"), (1005, [None] + [1.0] * 11, 1, "x"), (1010, [float("nan")] * 12, 1, "x"),
             (1015, [float("inf")] * 12, 2, "x"), (1020, [1.0] * 12, None, "x"), (1025, [], 3, "x"), (1030, [2.0, -1.0], 3, "x")]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    want = plain(rows)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 300
    assert [t for _, t in got.dtypes] == ["bigint", "bigint", "int", "bigint", "bigint", "bigint"]


class CountingRows(np.ndarray):
    """An array that adds up how many rows were taken from it."""

    taken = 0

    def __getitem__(self, at):
        CountingRows.taken += len(at)
        return np.asarray(self)[at]


def test_search_stops_before_it_has_scored_everything():
    x = (np.random.default_rng(1).normal(size=(20_000, 3)) * 256).astype(np.int64)
    lists, anchor = SortedLists(x), np.array([200, -100, 5])
    lists.as_floats = lists.as_floats.view(CountingRows)
    (hits, scores), = lists.best(anchor, np.ones(len(x), bool), [(-(1 << 40), 1 << 40)], 5)
    assert np.sort(scores)[-5:].tolist() == np.sort(x @ anchor)[-5:].tolist()
    assert 0 < CountingRows.taken < len(x) / 2


def test_large_components_are_scored_exactly():
    x = np.array([[2**25 + 1, 3], [2**25, 2**25], [-5, 2]])
    anchor = np.array([2**25 - 1, 1]) * 2
    (hits, scores), = SortedLists(x).best(anchor, np.ones(3, bool), [(-(1 << 60), 1 << 60)], 3)
    assert dict(zip(hits.tolist(), scores.tolist())) == {i: sum(int(a) * int(b) for a, b in zip(v, anchor)) for i, v in enumerate(x)}


def test_empty_and_odd_tables(spark):
    rows = [(0, [1.0, 2.0], 1, "x"), (0, [1.0, 2.0], 1, "x"), (None, [1.0, 2.0], 1, "x"), (3, [1e30, 0.0], 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives(df, F.lit(True)).count() == 0
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0

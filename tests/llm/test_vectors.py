"""Near-duplicate vectors against all cosines within a label."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.test_simhash import plain_components
from touchline.llm.vectors import near_duplicate_vectors, near_pairs

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(120, 24))
    near = base[rng.integers(0, 120, 200)] + rng.normal(size=(200, 24)) * 0.08
    vectors = np.vstack([base, near, base[:20], base[:5] * 3]).astype(np.float32)
    labels = [int(x) for x in rng.integers(0, 3, len(vectors))]
    rows = [(i, v.tolist(), lab, "x") for i, (v, lab) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(1000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(2000, rows[0][1], None, "x"), (2001, rows[0][1], None, "x")]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None])
    pairs = [(i, j) for i in range(len(vectors)) for j in range(i) if close[i, j]]
    label = plain_components(pairs, range(len(vectors)))
    want = {i: (int(close[i].sum()) - 1, label[i], label[i] == i) for i in range(len(vectors))}
    assert len(pairs) > 100
    right = sum(got[i] == want[i] for i in want) / len(want)
    assert right >= 0.95  # the search may miss a few pairs
    assert all(got[i][0] <= want[i][0] for i in want)
    assert all(got[i] == (0, i, True) for i in got if i >= 1000)


def test_small_and_empty_tables(spark):
    rows = [(5, [1.0, 2.0], 1, "x"), (5, [1.0, 2.0], 1, "x"), (None, [1.0, 2.0], 1, "x"), (7, [1.0], 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = sorted(map(tuple, near_duplicate_vectors(df).collect()), key=str)
    assert out == sorted([(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (7, 0, 7, True)], key=str)
    assert near_duplicate_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("width, mean_cosine", [(64, 0.0), (64, 0.9), (256, 0.9)])
def test_pairs_just_above_the_threshold_are_found(spark, width, mean_cosine):
    """Planted pairs with cosines of 0.98 to 0.985, among vectors that share a direction or don't."""
    rng = np.random.default_rng(8)

    def unit(x):
        return x / np.linalg.norm(x, axis=-1, keepdims=True)

    n = 600
    base = unit(np.sqrt(mean_cosine) * unit(rng.normal(size=width)) + np.sqrt(1 - mean_cosine) * unit(rng.normal(size=(n, width))))
    lean = rng.normal(size=base.shape)
    lean = unit(lean - (lean * base).sum(axis=1, keepdims=True) * base)
    cosine = rng.uniform(0.9801, 0.985, size=(n, 1))
    vectors = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * lean]).astype(np.float32)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    links = {r.vec_id: r.n_links for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    exact = unit(vectors.astype(float))
    want = (exact @ exact.T >= 0.98).sum(axis=1) - 1
    assert want.sum() >= 2 * n
    assert all(links[i] <= want[i] for i in range(2 * n))
    assert sum(links.values()) >= 0.93 * want.sum()


def test_lookups_are_not_broadcast(spark):
    """Each vector asks for many codes, so even a small table makes more of them than one process should hold."""
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.random.default_rng(2).normal(size=(50, 16)))]
    plan = near_pairs(spark.createDataFrame(rows, "id long, vector array<double>, label int"))._jdf.queryExecution().toString()
    joins = [line for line in plan.split("== Physical Plan ==")[1].splitlines() if "Join [label#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)

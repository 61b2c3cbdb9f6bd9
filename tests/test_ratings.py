"""Ratings from the distributed solver against dense solutions of the defining equations."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.operators.linear import solve
from touchline.plans import ratings
from touchline.sources.tables import read_table


def _distinct_results(spark, root):
    cg = read_table(spark, root, "club_games").dropDuplicates(["game_id", "club_id"])
    pdf = cg.where("own_goals IS NOT NULL AND opponent_goals IS NOT NULL").select(
        "club_id", "opponent_id", "own_goals", "opponent_goals"
    ).toPandas()
    teams = sorted(set(pdf.club_id) | set(pdf.opponent_id))
    return pdf, teams, {t: k for k, t in enumerate(teams)}


def test_solver_on_a_small_non_symmetric_system(spark):
    # Made-up 3x3 system with a self-entry and a missing right-hand side.
    diag = spark.createDataFrame([(1, 4.0), (2, 5.0), (3, 3.0)], "id long, d double")
    entries = spark.createDataFrame([(1, 2, -1.0), (2, 1, -2.0), (2, 3, 1.0), (3, 3, 0.5)], "i long, j long, a double")
    rhs = spark.createDataFrame([(1, 1.0), (2, 2.0)], "id long, b double")
    x = dict(solve(diag, entries, rhs).collect())
    a = np.array([[4.0, -1.0, 0.0], [-2.0, 5.0, 1.0], [0.0, 0.0, 3.5]])
    expected = np.linalg.solve(a, np.array([1.0, 2.0, 0.0]))
    assert np.allclose([x[1], x[2], x[3]], expected, atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_colley_ratings_solve_their_equations(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    pdf, teams, index = _distinct_results(spark, root)
    n = len(teams)
    a = np.zeros((n, n))
    b = np.ones(n)
    for r in pdf.itertuples():
        i, j = index[r.club_id], index[r.opponent_id]
        a[i, i] += 1
        a[i, j] -= 1
        b[i] += 0.5 if r.own_goals > r.opponent_goals else (-0.5 if r.own_goals < r.opponent_goals else 0)
    a += 2 * np.eye(n)
    expected = np.linalg.solve(a, b)
    got = dict(ratings.club_colley_ratings_job(spark, root).collect())
    assert set(got) == set(teams)
    assert np.allclose([got[t] for t in teams], expected, atol=1e-8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_win_rank_is_the_stationary_ranking(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    pdf, teams, index = _distinct_results(spark, root)
    n = len(teams)
    w = np.zeros((n, n))  # w[j, i]: weight of edge j -> i (loser -> winner)
    for r in pdf.itertuples():
        if r.own_goals > r.opponent_goals:
            w[index[r.opponent_id], index[r.club_id]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):  # power iteration on the defining equation
        dangling = r[out == 0].sum()
        spread = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (w.T @ spread + dangling / n)
    got = dict(ratings.club_win_rank_job(spark, root).collect())
    assert set(got) == set(teams)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert np.allclose([got[t] for t in teams], r, atol=1e-9)

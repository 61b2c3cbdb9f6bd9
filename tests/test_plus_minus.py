"""Plus-minus ratings against a dense solution, on made-up games."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from touchline.plans.plus_minus import player_plus_minus

GAMES = "game_id long, club_id long, opponent_id long, own_goals int, opponent_goals int, hosting string"
ROWS = "appearance_id string, game_id long, player_id long, player_club_id long, minutes_played int, ingested_at timestamp"


def dense(games, lineups, penalty):
    """Ratings by the normal equations; games: {i: (club, opponent, y)}, lineups: rows (i, player, club, minutes)."""
    sides = {i: {c for g, _, c, _ in lineups if g == i} for i in games}
    kept = [i for i, (club, opponent, _) in games.items() if {club, opponent} <= sides[i]]
    players = sorted({p for i, p, c, _ in lineups if i in kept and c in games[i][:2]})
    x, minutes = np.zeros((len(kept), len(players) + 1)), dict.fromkeys(players, 0)
    x[:, -1] = 1
    for i, p, c, m in lineups:
        if i in kept and c in games[i][:2]:
            x[kept.index(i), players.index(p)] += (1 if c == games[i][0] else -1) * m / 90
            minutes[p] += m
    ridge = np.diag([penalty] * len(players) + [0])
    solution = np.linalg.solve(x.T @ x + ridge, x.T @ np.array([games[i][2] for i in kept], dtype=float))
    return {p: (minutes[p], r) for p, r in zip(players, solution)}


@pytest.mark.parametrize("penalty", [300.0, 2.0])
def test_equals_a_dense_solution(spark, penalty):
    rng, day = random.Random(1), dt.datetime(2024, 1, 1)
    games, lineups, rows = {}, [], []
    for i in range(60):
        club, opponent = rng.sample(range(5), 2)
        own, other = rng.randint(0, 5), rng.randint(0, 3)
        games[i] = (club, opponent, own - other)
        rows += [(i, club, opponent, own, other, "Home")] * rng.choice([1, 2]) + [(i, opponent, club, other, own, "Away")]
        for c in (club, opponent, 77)[: 1 if i == 7 else 3]:
            lineups += [(i, 10 * c + p, c, rng.choice([0, 30, 90, 120])) for p in rng.sample(range(10), 4)]
    sent = [(f"{i}_{p}", i, p, c, m, day) for i, p, c, m in lineups]
    outdated = [(a, i, p, c, 45, day - dt.timedelta(1)) for a, i, p, c, _, _ in sent[::5]]
    unusable = [("x1", 1, None, 1, 90, day), ("x2", 1, 999, games[1][0], 999, day), ("x3", 1, 998, games[1][0], None, day)]
    rows += [(500, 1, 2, None, 1, "Home"), (501, 1, 2, 1, 1, "Home")]
    got = player_plus_minus(spark.createDataFrame(rows, GAMES), spark.createDataFrame(sent + outdated + unusable, ROWS), penalty).collect()
    want = dense(games, lineups, penalty)
    assert {r.player_id: r.minutes for r in got} == {p: m for p, (m, _) in want.items()}
    assert max(abs(r.rating - want[r.player_id][1]) for r in got) < 1e-7


def test_no_games(spark):
    assert player_plus_minus(spark.createDataFrame([], GAMES), spark.createDataFrame([], ROWS)).count() == 0

"""Nearest neighbours and similar players against comparing all pairs."""

from __future__ import annotations

import duckdb
import numpy as np

from touchline.operators import neighbours
from touchline.operators.neighbours import nearest_neighbours
from touchline.plans.scouting import similar_players_job

SCHEMA = "id long, grp string, x array<double>"


def all_pairs(points, k):
    out = {}
    for i, grp, x in points:
        found = sorted((float(np.sqrt(sum((a - b) ** 2 for a, b in zip(x, y)))), j) for j, other, y in points if other == grp and j != i)
        out |= {(i, place): found[place - 1] for place in range(1, min(k, len(found)) + 1)}
    return out


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 25)
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(size=(500, 3)), rng.normal(size=(60, 3)) * 0.01 + 9, np.zeros((80, 3))])
    points = [(i, "b" if i % 3 else "a", v) for i, v in enumerate((x * 1000).round().tolist())]  # whole numbers, so that distances tie exactly
    points += [(1000 + i, "few", [float(i)] * 3) for i in range(4)] + [(2000, "one", [1.0] * 3)]
    got = {(r.id, r.place): (r.distance, r.neighbour) for r in nearest_neighbours(spark.createDataFrame(points, SCHEMA), 7).collect()}
    want = all_pairs(points, 7)
    assert got.keys() == want.keys()
    wrong = [(at, got[at], want[at]) for at in want if got[at][1] != want[at][1] or abs(got[at][0] - want[at][0]) > 1e-9]
    assert not wrong, wrong[:3]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), 7).count() == 0


def test_points_visit_only_cells_near_them():
    x, pivots = np.arange(1000.0)[:, None], np.arange(4.5, 1000, 10)[:, None]
    own = np.arange(1000) // 10
    within, row, cell = neighbours._cells_in_reach(x, own, np.full(1000, 3.0), pivots, np.full(100, 4.5), np.full(100, 4.5))
    assert np.allclose(within, 3) and set(zip(row, cell)) >= set(enumerate(own))
    assert len(row) == 1000 + 99 * 6  # the three points on each side of a border visit the cell behind it


def test_similar_players_have_the_nearest_records(spark, sf0001):
    rows = duckdb.sql(f"""
        WITH latest AS (SELECT * FROM '{sf0001}/appearances.parquet' QUALIFY row_number() OVER (PARTITION BY appearance_id ORDER BY ingested_at DESC) = 1),
        totals AS (SELECT player_id, sum(minutes_played) m, count(*) n, coalesce(sum(goals), 0) g, coalesce(sum(assists), 0) a, coalesce(sum(yellow_cards), 0) y
                   FROM latest WHERE minutes_played BETWEEN 0 AND 130 GROUP BY player_id HAVING m >= 900)
        SELECT player_id, position, g * 90 / m, a * 90 / m, y * 90 / m, m / n
        FROM totals JOIN (SELECT DISTINCT player_id, position FROM '{sf0001}/players.parquet') USING (player_id)""").fetchall()
    values = np.array([r[2:] for r in rows], dtype=float)
    scaled = values / values.std(axis=0)
    want = all_pairs([(r[0], r[1], v) for r, v in zip(rows, scaled.tolist())], 10)
    got = {(r.player_id, r.place): r.distance for r in similar_players_job(spark, sf0001).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    assert all(abs(got[at] - want[at][0]) < 1e-9 for at in want)

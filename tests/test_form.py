"""Previous games and unbeaten runs against DuckDB, and for one club that holds most games."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.oracle import assert_same
from touchline.plans import form


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_equal_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert assert_same(form.form_before_appearances_job(spark, root), root, form.FORM_BEFORE_APPEARANCES_SQL)
    assert assert_same(form.club_unbeaten_runs_job(spark, root), root, form.CLUB_UNBEATEN_RUNS_SQL)


def test_runs_of_a_club_that_holds_most_games(spark):
    rng, day = random.Random(2), dt.date(2020, 1, 1)
    games = [(i, 1 if i % 10 else 2 + i % 3, rng.choice([0, 2, 2, 2, 2, 2]), 1) for i in range(3000)]
    rows = [(f"{i}_1", i, day + dt.timedelta(i // 2), dt.datetime(2024, 1, 1)) for i in range(3000)]
    got = {r.club_id: tuple(r)[1:] for r in form.club_unbeaten_runs(
        spark.createDataFrame(games, "game_id long, club_id long, own_goals int, opponent_goals int"),
        spark.createDataFrame(rows, "appearance_id string, game_id long, date date, ingested_at timestamp")).collect()}
    want = {}
    for club in {g[1] for g in games}:
        best, run = (0, None, None), []
        for i, c, own, other in games:
            if c == club:
                run = [*run, rows[i][2]] if own >= other else []
                if len(run) > best[0]:
                    best = (len(run), run[0], run[-1])
        want[club] = best
    assert got == want

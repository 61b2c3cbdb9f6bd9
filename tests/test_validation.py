"""Appearance validation on made-up rows: reasons, their priority and empty outcomes."""

from __future__ import annotations

from touchline.plans.quality import split_appearances, validate_appearances
from tests.test_increments import APPEARANCE_SCHEMA, appearance


def _row(aid, player, goals=0, minutes=90, yellow=0, red=0):
    r = list(appearance(aid, player, goals, minutes, 1))
    r[8], r[9] = yellow, red
    return tuple(r)


ROWS = [
    _row("ok", 1),
    _row("ok_nulls", 1, goals=None, minutes=None),
    _row("missing", None, minutes=999),  # missing player wins over bad minutes
    _row("unknown", 42),
    _row("minutes", 1, minutes=131),
    _row("minutes_negative", 1, minutes=-1),
    _row("count", 1, goals=-1),
    _row("yellow", 1, yellow=3),
    _row("red", 1, red=2),
    _row("red", 1, red=2),  # a repeated row gives a repeated output row
]
EXPECTED = sorted([
    ("missing", "missing_player"), ("unknown", "unknown_player"), ("minutes", "bad_minutes"),
    ("minutes_negative", "bad_minutes"), ("count", "bad_count"), ("yellow", "bad_count"),
    ("red", "bad_count"), ("red", "bad_count"),
])


def test_reasons_and_priority(spark, tmp_path):
    apps = spark.createDataFrame(ROWS, APPEARANCE_SCHEMA)
    players = spark.createDataFrame([(1,), (1,)], "player_id long")
    got = validate_appearances(apps, players, str(tmp_path / "out"))
    assert sorted((r.appearance_id, r.reason) for r in got.collect()) == EXPECTED
    valid, quarantined = split_appearances(apps, players)
    assert valid.count() + quarantined.count() == len(ROWS)
    assert spark.read.parquet(str(tmp_path / "out" / "status=valid")).count() == 2


def test_outcomes_without_rows(spark, tmp_path):
    apps = spark.createDataFrame([_row("ok", 1)], APPEARANCE_SCHEMA)
    players = spark.createDataFrame([(1,)], "player_id long")
    assert validate_appearances(apps, players, str(tmp_path / "a")).count() == 0
    assert validate_appearances(apps.limit(0), players, str(tmp_path / "b")).count() == 0

"""Tables of appended batches and incremental player totals against brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from touchline.plans import incremental
from touchline.plans.totals import APPEARANCE_COLUMNS, player_career_totals
from touchline.sources.batches import append_batch, read_latest

APPEARANCE_SCHEMA = (
    "appearance_id string, game_id long, player_id long, player_club_id long, player_current_club_id long, "
    "date date, player_name string, competition_id string, yellow_cards int, red_cards int, goals int, "
    "assists int, minutes_played int, ingested_at timestamp"
)


def _ts(day, hour=0):
    return dt.datetime(2020, 1, day, hour)


def appearance(aid, player, goals, minutes, day, hour=0, assists=0):
    return (aid, 1, player, 7, 7, dt.date(2019, 12, 1), "P", "C1", 0, 0, goals, assists, minutes, _ts(day, hour))


def test_the_last_batch_of_a_key_counts(spark, tmp_path):
    path = str(tmp_path / "latest")
    batches = [[("a", 1, 10), ("b", 2, None), (None, 3, 30)], [("b", None, 20), ("c", 4, 40)], [(None, 5, None)]]
    for number, rows in enumerate(batches):
        append_batch(spark.createDataFrame(rows, "k string, v int, x int"), path, number)
    want = {("a", 1, 10), ("b", None, 20), ("c", 4, 40), (None, 5, None)}
    assert {tuple(r) for r in read_latest(spark, path, ["k"]).collect()} == want
    # A batch written again after a failure changes nothing, whichever batch it is.
    append_batch(spark.createDataFrame(batches[0], "k string, v int, x int"), path, 0)
    got = read_latest(spark, path, ["k"]).collect()
    assert {tuple(r) for r in got} == want and len(got) == 4


def test_merging_keeps_the_latest_arrival(spark, tmp_path):
    path = str(tmp_path / "apps")
    first = [appearance("x", 1, 1, 90, 5), appearance("y", 1, 1, 90, 5), appearance("z", 1, 1, 90, 5)]
    later = [appearance("x", 1, 2, 90, 4), appearance("y", 1, 3, 90, 5), appearance("z", 1, 4, 90, 6), appearance("new", 1, 5, 90, 1)]
    incremental.store_appearances(spark.createDataFrame(first, APPEARANCE_SCHEMA), path)
    for _ in range(2):
        incremental.merge_appearances(spark.createDataFrame(later, APPEARANCE_SCHEMA), path, 1)
        stored = incremental.read_appearances(spark, path, ["appearance_id", "goals"]).collect()
        assert sorted(map(tuple, stored)) == [("new", 5), ("x", 1), ("y", 1), ("z", 4)]


def test_incremental_totals_equal_full_recomputation(spark, tmp_path):
    initial = [
        appearance("g1_p1", 1, 1, 90, 1),
        appearance("g1_p1", 1, 1, 90, 1),  # re-sent copy
        appearance("g1_p2", 2, None, 45, 1),
        appearance("g2_p1", 1, 0, 90, 2),
        appearance("g2_px", None, 3, 10, 2),  # unknown player at first
    ]
    batch = [
        appearance("g1_p1", 1, 2, 90, 10),  # correction: goals 1 -> 2
        appearance("g1_p1", 1, 0, 90, 1),  # older-or-equal arrival: ignored
        appearance("g2_p1", 1, 0, 90, 2),  # exact repeat: adds nothing
        appearance("g3_p2", 2, None, 30, 11),  # new appearance, NULL goals
        appearance("g2_px", 3, 3, 10, 12),  # correction assigns the player
        appearance("g4_p4", 4, None, None, 12),  # all-NULL stats
    ]
    first = spark.createDataFrame(initial, APPEARANCE_SCHEMA)
    later = spark.createDataFrame(batch, APPEARANCE_SCHEMA)
    a_path, t_path = str(tmp_path / "apps"), str(tmp_path / "totals")
    incremental.store_appearances(first, a_path)
    incremental.store_player_totals(first, t_path)

    def totals():
        return sorted((tuple(r) for r in incremental.read_player_totals(spark, t_path).collect()), key=str)

    def recomputed(*parts):
        rows = [row for part in parts for row in part]
        return sorted((tuple(r) for r in player_career_totals(spark.createDataFrame(rows, APPEARANCE_SCHEMA)).collect()), key=str)

    # A run that stored the totals but failed before the appearances is finished by running it again.
    append_batch(incremental.player_changes(later, a_path, 1), t_path, 1)
    incremental.apply_increment(later, a_path, t_path, 1)
    assert totals() == recomputed(initial, batch)
    last = [appearance("g1_p1", 5, 7, 90, 20), appearance("g4_p4", 4, 1, 9, 1)]  # moved to another player; too old
    incremental.apply_increment(spark.createDataFrame(last, APPEARANCE_SCHEMA), a_path, t_path, 2)
    assert totals() == recomputed(initial, batch, last)
    # Applying an earlier increment again changes nothing, even after later ones.
    incremental.apply_increment(later, a_path, t_path, 1)
    assert totals() == recomputed(initial, batch, last)
    stored = incremental.read_appearances(spark, a_path, APPEARANCE_COLUMNS)
    assert stored.count() == 6
    assert stored.where(F.col("appearance_id") == "g1_p1").first().goals == 7


def test_an_increment_reads_the_earlier_rows_once_and_unsorted(spark, tmp_path, capsys):
    path = str(tmp_path / "apps")
    incremental.store_appearances(spark.createDataFrame([appearance("x", 1, 1, 90, 1)], APPEARANCE_SCHEMA), path)
    later = spark.createDataFrame([appearance("x", 1, 2, 90, 5)], APPEARANCE_SCHEMA)
    incremental.player_changes(later, path, 1).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan.count("InMemoryFileIndex") == 1
    assert "ShuffledHashJoin LeftSemi" in plan


def test_incremental_totals_on_odd_rows(spark, tmp_path, odd_root):
    from touchline.sources.tables import read_table

    appearances = read_table(spark, odd_root, "appearances")
    cut = F.col("ingested_at") < F.lit(dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
    a_path, t_path = str(tmp_path / "apps"), str(tmp_path / "totals")
    incremental.store_appearances(appearances.where(cut), a_path)
    incremental.store_player_totals(appearances.where(cut), t_path)
    incremental.apply_increment(appearances.where(~cut), a_path, t_path, 1)
    got = incremental.read_player_totals(spark, t_path)
    expected = player_career_totals(appearances)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

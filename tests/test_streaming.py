"""Streaming views over small made-up files, compared with batch computations."""

from __future__ import annotations

import datetime as dt

import pytest

from touchline.plans.incremental import read_appearances, read_player_totals
from touchline.plans.totals import player_career_totals
from touchline.sources.batches import read_latest
from touchline.streaming import jobs
from tests.test_increments import APPEARANCE_SCHEMA, appearance


def _land(spark, rows, folder):
    spark.createDataFrame(rows, APPEARANCE_SCHEMA).coalesce(1).write.parquet(folder)


def test_career_totals_survive_a_restart(spark, tmp_path):
    first = [appearance("a1", 1, 1, 90, 1), appearance("a2", 2, None, 45, 1), appearance("a1", 1, 1, 90, 1)]
    second = [appearance("a3", 1, 2, 30, 3), appearance("a2", 2, 1, 45, 2)]  # new row + correction
    third = [appearance("a1", 1, 5, 90, 20), appearance("a4", None, 1, 1, 20)]  # late correction, no player
    source, base = str(tmp_path / "src"), str(tmp_path / "view")
    schema = spark.createDataFrame([], APPEARANCE_SCHEMA).schema
    _land(spark, first, f"{source}/s=0")
    _land(spark, second, f"{source}/s=1")
    for landing in (None, third):
        if landing is not None:
            _land(spark, landing, f"{source}/s=2")  # lands while the view is stopped
        stream = jobs.read_stream(spark, source, schema, max_files_per_trigger=1)
        jobs.start_career_totals(
            stream, f"{base}/ck", f"{base}/appearances", f"{base}/totals", available_now=True
        ).awaitTermination()
    everything = spark.createDataFrame(first + second + third, APPEARANCE_SCHEMA)
    expected = sorted((tuple(r) for r in player_career_totals(everything).collect()), key=str)
    assert sorted((tuple(r) for r in jobs.read_career_totals(spark, f"{base}/totals").collect()), key=str) == expected


def test_state_partitions_leave_the_callers_session_alone(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = [appearance("a1", 1, 1, 90, 1), appearance("a1", 1, 3, 90, 5), appearance("a2", 2, 2, 30, 2)]
    source, base = str(tmp_path / "src"), str(tmp_path / "view")
    _land(spark, rows, f"{source}/s=0")
    schema = spark.createDataFrame([], APPEARANCE_SCHEMA).schema
    stream = jobs.read_stream(spark, source, schema, state_partitions=3)
    assert stream.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    assert stream.sparkSession.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    jobs.start_career_totals(stream, f"{base}/ck", f"{base}/appearances", f"{base}/totals", available_now=True).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    expected = sorted((tuple(r) for r in player_career_totals(spark.createDataFrame(rows, APPEARANCE_SCHEMA)).collect()), key=str)
    assert sorted((tuple(r) for r in jobs.read_career_totals(spark, f"{base}/totals").collect()), key=str) == expected


@pytest.mark.parametrize("view", ["weekly", "career", "late"])
def test_views_resume_after_a_crash_between_sink_and_checkpoint(spark, tmp_path, view):
    import os
    import shutil

    start, table = {
        "weekly": (jobs.start_weekly_competition_goals, lambda p: read_latest(spark, p, ["competition_id", "week_start"])),
        "career": (lambda stream, checkpoint, out, **how: jobs.start_career_totals(
            stream, checkpoint, f"{out}-appearances", out, **how), lambda p: read_player_totals(spark, p)),
        "late": (jobs.start_late_arrivals, lambda p: read_latest(spark, p, ["competition_id"])),
    }[view]
    source, schema = str(tmp_path / "src"), spark.createDataFrame([], APPEARANCE_SCHEMA).schema
    rows = [appearance(f"a{i}", i % 3, i % 4, 90, 1 + i % 20) for i in range(30)]

    def run(checkpoint, out):
        stream = jobs.read_stream(spark, source, schema, max_files_per_trigger=1)
        start(stream, str(tmp_path / checkpoint), str(tmp_path / out), available_now=True).awaitTermination()

    for part in range(2):
        _land(spark, rows[part::3], f"{source}/s={part}")
    run("ck", "out")
    # As if stopped after the sink had committed the last batch, but before the checkpoint recorded it.
    last = max(int(f) for f in os.listdir(tmp_path / "ck" / "commits") if f.isdigit())
    shutil.copytree(tmp_path / "ck", tmp_path / "crashed", ignore=lambda d, names: [
        n for n in names if d.endswith("commits") and n in (str(last), f".{last}.crc")])
    _land(spark, rows[2::3], f"{source}/s=2")
    run("crashed", "out")
    run("fresh", "whole")
    read = lambda p: sorted(map(str, table(str(tmp_path / p)).collect()))
    assert read("out") == read("whole")


def test_two_dedupe_streams_fill_one_table(spark, tmp_path):
    schema = spark.createDataFrame([], APPEARANCE_SCHEMA).schema
    for name in ("x", "y"):
        _land(spark, [appearance(name, 1, 1, 90, 1)], str(tmp_path / name / "s=0"))
        stream = jobs.read_stream(spark, str(tmp_path / name), schema)
        jobs.start_appearance_dedupe(stream, str(tmp_path / f"ck-{name}"), str(tmp_path / "store"), available_now=True).awaitTermination()
    assert {r.appearance_id for r in read_appearances(spark, str(tmp_path / "store")).collect()} == {"x", "y"}

"""Jobs straight from CSV feeds, appearance versions over time, and column profiles."""

from __future__ import annotations

import datetime as dt

import pytest
from touchline.plans.history import appearance_history, known_at
from touchline.plans.profile import profile_table, profile_tables_job
from touchline.sources.csv import MissingColumnsError, write_csv
from touchline.sources.tables import TABLE_NAMES, read_table
from tests.oracle import assert_same, duck


@pytest.fixture
def feeds(spark, sf0001, tmp_path):
    """A folder with nothing but CSV, some of it named with an extension."""
    for table, name in {"appearances": "appearances.csv", "players": "players", "clubs": "clubs", "club_games": "club_games.csv"}.items():
        write_csv(read_table(spark, sf0001, table), str(tmp_path / name))
    return str(tmp_path)


def test_text_of_feeds_stays_as_written(spark, tmp_path):
    # Made-up names: numeric-looking, with a line break, quotes and spaces.
    names = ["007", 'a "b"\nc', " x ", "", None]
    write_csv(spark.createDataFrame(list(enumerate(names)), "player_id long, name string"), str(tmp_path / "players"))
    rows = read_table(spark, str(tmp_path), "players", ["name", "player_id"]).orderBy("player_id").collect()
    assert [r.name for r in rows] == names
    with pytest.raises(MissingColumnsError, match="city_of_birth"):
        read_table(spark, str(tmp_path), "players", ["city_of_birth"])
    with pytest.raises(FileNotFoundError, match="clubs"):
        read_table(spark, str(tmp_path), "clubs")


def test_what_was_known_at_a_time(spark, sf0001):
    appearances = read_table(spark, sf0001, "appearances")
    history = appearance_history(appearances)
    time = dt.datetime(2019, 1, 1)
    known = known_at(history, time).select("appearance_id", "goals", "minutes_played")
    sql = """SELECT appearance_id, goals, minutes_played FROM appearances WHERE ingested_at <= TIMESTAMP '2019-01-01'
        QUALIFY row_number() OVER (PARTITION BY appearance_id ORDER BY ingested_at DESC) = 1"""
    assert assert_same(known, sf0001, sql)


def test_a_return_to_earlier_values_is_a_version(spark, sf0001):
    row = read_table(spark, sf0001, "appearances").first().asDict()
    goals = [1, 1, 2, 1]  # made-up corrections, an hour apart
    rows = [row | {"goals": g, "ingested_at": dt.datetime(2020, 1, 1, hour)} for hour, g in enumerate(goals)]
    appearances = spark.createDataFrame(rows * 2, read_table(spark, sf0001, "appearances").schema)
    got = appearance_history(appearances).orderBy("version").collect()
    assert [(r.version, r.goals, r.valid_from.hour) for r in got] == [(1, 1, 0), (2, 2, 2), (3, 1, 3)]
    assert [r.valid_to and r.valid_to.hour for r in got] == [2, 3, None]


def test_profiles_match_exact_counts(spark, odd_root):
    got = {(r.table_name, r.column_name): r for r in profile_tables_job(spark, odd_root).collect()}
    for table in TABLE_NAMES:
        for column in duck(odd_root, f"SELECT * FROM {table} LIMIT 0")[0]:
            (want,) = duck(odd_root, f"""SELECT count(*), count(*) - count("{column}"), count(DISTINCT "{column}") FROM {table}""")[1]
            row = got.pop((table, column))
            assert (row.rows, row.nulls) == want[:2]
            assert row.distinct_values == pytest.approx(want[2], rel=0.05)
    assert not got


def test_blank_and_missing_values(spark):
    rows = spark.createDataFrame([("", None), (" \t\n", None), ("x", None), (None, None)], "`a.b` string, n int")
    text, number = profile_table(rows, "t").collect()
    assert tuple(text) == ("t", "a.b", 4, 1, 2, 3.0)
    assert tuple(number) == ("t", "n", 4, 4, 0, 0.0)
    assert [r.rows for r in profile_table(rows.limit(0), "t").collect()] == [0, 0]

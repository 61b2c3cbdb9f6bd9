"""Estimated numbers of players stay close to exact ones for every mix, however the rows arrive."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from touchline.plans import distinct
from touchline.sources.tables import read_table


def _exact(appearances, players) -> dict[tuple, int]:
    positions = defaultdict(set)
    for player, position in players.select("player_id", "position").collect():
        positions[player].add(position)
    mixes = defaultdict(set)
    for competition, date, player in appearances.select("competition_id", "date", "player_id").distinct().collect():
        season = date.year if date.month >= 7 else date.year - 1
        for position in {None, *positions[player]} if player is not None else ():
            for c, s in product((competition, None), (season, None)):
                mixes[c, s, position].add(player)
    return {mix: len(ids) for mix, ids in mixes.items()}


def _assert_close(result, exact):
    rows = result.collect()
    assert len(rows) == len(exact)
    for *mix, estimate in rows:
        assert abs(estimate - exact[tuple(mix)]) <= max(1, 0.05 * exact[tuple(mix)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_mix_is_within_five_percent(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    exact = _exact(read_table(spark, root, "appearances"), read_table(spark, root, "players"))
    _assert_close(distinct.distinct_players_by_any_mix_job(spark, root), exact)


def test_deliveries_add_up(spark, sf0001, tmp_path):
    appearances, players = read_table(spark, sf0001, "appearances"), read_table(spark, sf0001, "players")
    late = F.col("ingested_at") > "2018-01-01"
    path = str(tmp_path / "summaries")
    for number, part in enumerate([appearances.where(~late), appearances.where(late), appearances]):
        distinct.add_delivery(part, players, path, number)
        if number:
            _assert_close(distinct.distinct_players(spark, path), _exact(appearances, players))


def test_no_rows(spark, sf0001, tmp_path):
    nothing = read_table(spark, sf0001, "appearances").limit(0)
    distinct.add_delivery(nothing, read_table(spark, sf0001, "players"), str(tmp_path / "none"), 0)
    assert distinct.distinct_players(spark, str(tmp_path / "none")).count() == 0

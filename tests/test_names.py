"""Name matching against comparing every pair; the names are made up."""

from __future__ import annotations

import datetime as dt
import random

from touchline.plans.names import match_player_names, near_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_comparing_every_pair(spark):
    rng = random.Random(6)
    names = [" ".join("".join(rng.choices("aábcoe", k=rng.randint(1, 8))) for _ in range(rng.randint(1, 3))) for _ in range(150)]
    names += ["José Álvarez", "JOSÉ ÁLVAREZ ", "Ana", "", "Πέτρος Νίκου"]
    players = [(i, n) for i, n in enumerate(names)] + [(3, names[3]), (900, None)]

    def misspelt(name):
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(name))
            name = name[:at] + rng.choice(["", "x", "é"]) + name[at + rng.randint(0, 1):]
        return rng.choice([name, name.upper(), f"  {name} "])

    day = dt.datetime(2024, 1, 1)
    rows = [(f"a{i}", rng.choice([None, 5000, 1]), misspelt(rng.choice(names)), day) for i in range(400)] + [("b", None, None, day), ("c", None, "", day)]
    outdated = [(a, None, "zzzzz", day - dt.timedelta(1)) for a, *_ in rows[::7]]
    got = match_player_names(
        spark.createDataFrame(rows + outdated, "appearance_id string, player_id long, player_name string, ingested_at timestamp"),
        spark.createDataFrame(players, "player_id long, name string"))
    want = []
    for a, player, name, _ in rows:
        if player != 1 and name is not None:
            name = name.strip(" ").lower()
            found = [(a, i, edits(name, n.strip(" ").lower())) for i, n in enumerate(names)]
            want += [f for f in found if f[2] <= min(3, len(name) // 5)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 150


def test_no_task_holds_the_segments_of_all_players(spark, capsys):
    names = spark.sql("SELECT * FROM VALUES ('ana bánová'), ('ana banova') AS names (name)")  # small enough to be broadcast
    near = near_names(names, names)
    assert {tuple(r) for r in near.collect()} == {(a, b, 0 if a == b else 2) for a in ("ana bánová", "ana banova") for b in ("ana bánová", "ana banova")}
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out

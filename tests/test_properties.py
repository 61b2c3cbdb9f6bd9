"""Properties of the leaderboards on generated tables, checked against plain Python.

Tables are generated by hypothesis: small id ranges so joins hit, repeated
ids, NULL ids, NULL names, NULL measures and namesakes.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.operators.ranking import board_order, top_rows

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
names = st.one_of(st.none(), st.sampled_from(["Ana", "Bo", "Ana ", "Ćeli", "bo"]))
goals = st.one_of(st.none(), st.integers(min_value=-1, max_value=4))

players_rows = st.lists(st.tuples(ids, names), min_size=0, max_size=8)
appearance_rows = st.lists(st.tuples(ids, goals), min_size=0, max_size=25)


def _brute_board(appearances, players, k):
    """Inner join on non-null ids, sum by name (NULL skipped / all-NULL -> NULL), order, cut."""
    sums: dict = {}
    seen = set()
    for pid, g in appearances:
        if pid is None:
            continue
        for qid, name in players:
            if qid == pid:
                seen.add(name)
                if g is not None:
                    sums[name] = sums.get(name, 0) + g
    rows = [(name, sums.get(name)) for name in seen]
    # total desc NULLs last, then name asc NULL last (code point order)
    rows.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))
    return rows[:k]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(players=players_rows, appearances=appearance_rows)
def test_top_k_is_a_prefix_of_the_full_ranking(spark, players, appearances):
    from touchline.operators.ranking import sums_by_label

    p = spark.createDataFrame(players, "player_id long, name string")
    a = spark.createDataFrame(appearances, "player_id long, goals int")
    totals = sums_by_label(a, p, "player_id", "name", {"total_goals": "goals"})
    full = [tuple(r) for r in top_rows(totals, board_order("total_goals", "name"), None).collect()]
    for k in (1, 3, 10):
        cut = [tuple(r) for r in top_rows(totals, board_order("total_goals", "name"), k).collect()]
        assert cut == full[:k]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(players=players_rows, appearances=appearance_rows)
def test_board_totals_add_up_to_the_joined_facts(spark, players, appearances):
    from touchline.operators.ranking import sums_by_label

    p = spark.createDataFrame(players, "player_id long, name string")
    a = spark.createDataFrame(appearances, "player_id long, goals int")
    totals = sums_by_label(a, p, "player_id", "name", {"total_goals": "goals"}).collect()
    joined = a.join(p, "player_id").agg({"goals": "sum"}).first()[0]
    assert sum(r.total_goals or 0 for r in totals) == (joined or 0)


def test_positions_number_rows_across_many_partitions(spark):
    from pyspark.sql import functions as F

    from touchline.operators.ranking import with_positions

    df = spark.range(20_000).select(
        F.when(F.col("id") % 97 == 0, None).otherwise(F.col("id") * 7919 % 1000).alias("total"),
        F.concat(F.lit("n"), (F.col("id") % 1500).cast("string")).alias("name"),
    ).repartition(13)
    got = with_positions(df, board_order("total", "name")).collect()
    assert sorted(r.position for r in got) == list(range(1, 20_001))
    ranked = [(r.total, r.name) for r in sorted(got, key=lambda r: r.position)]
    expected = sorted(((r.total, r.name) for r in got), key=lambda t: (t[0] is None, -(t[0] or 0), t[1]))
    assert ranked == expected

"""Goal forecasts: score on the latest season, and that nothing of it is used."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from touchline.plans.forecast import forecast_goals, player_goal_forecasts_job
from touchline.sources.tables import read_table


def test_score_and_stored_model(spark, sf001, tmp_path):
    got = player_goal_forecasts_job(spark, sf001, str(tmp_path / "model")).collect()
    assert len({r.player_id for r in got}) == len(got) > 200
    assert {r.season for r in got} == {2024} and all(math.isfinite(r.expected_goals) and r.expected_goals >= 0 for r in got)
    report = spark.read.text(str(tmp_path / "model/score")).first()[0]
    assert float(report.split('"r2": ')[1].rstrip("}")) >= 0.5
    assert PipelineModel.load(str(tmp_path / "model/pipeline")).stages
    following = spark.read.parquet(str(tmp_path / "model/following"))
    assert following.count() >= len(got) and following.select("season").distinct().count() == 1


def test_the_latest_season_changes_nothing(spark, sf0001):
    rows, players = read_table(spark, sf0001, "appearances"), read_table(spark, sf0001, "players")
    latest = F.col("date") >= "2024-07-01"
    changed = rows.where(~latest | (F.hash("appearance_id") % 3 == 0)).withColumn("goals", F.when(latest, 50).otherwise(F.col("goals")))
    before, after = ({r.player_id: r.expected_goals for r in forecast_goals(x, players).expected.collect()} for x in (rows, changed))
    assert before.keys() == after.keys() and all(before[p] == pytest.approx(after[p], rel=1e-6) for p in before)


def test_few_and_no_seasons(spark, sf0001):
    rows, players = read_table(spark, sf0001, "appearances"), read_table(spark, sf0001, "players")
    assert forecast_goals(rows.limit(0), players).expected.count() == 0
    two = forecast_goals(rows.where("date BETWEEN '2020-07-01' AND '2022-06-30'"), players)
    assert two.model is None and two.expected.count() > 0

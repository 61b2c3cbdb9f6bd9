"""Market value model: held-out quality on two random splits, and prediction coverage."""

from __future__ import annotations

import math
import os

import pytest

from touchline.plans import model
from touchline.sources.tables import read_table


@pytest.fixture(scope="module")
def features(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    f = model.player_features(read_table(spark, root, "players"), read_table(spark, root, "appearances")).cache()
    yield f
    f.unpersist()


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_held_out_log_value_r2(features, seed):
    fitted = model.train(features, seed=seed)
    assert fitted.held_out_players >= 200
    assert fitted.held_out_r2 >= 0.25


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_predictions_cover_every_player(spark, data_root, tmp_path, folder):
    root = os.path.join(data_root, folder)
    predictions = model.market_value_model_job(spark, root, model_dir=str(tmp_path / "model"), seed=5)
    players = read_table(spark, root, "players", ["player_id"]).distinct()
    assert predictions.count() == players.count()
    assert predictions.select("player_id").distinct().count() == players.count()
    values = [r[0] for r in predictions.select("predicted_value_in_eur").collect()]
    assert all(v is not None and v > 0 and math.isfinite(v) for v in values)
    assert (tmp_path / "model" / "pipeline").exists()
    assert spark.read.text(str(tmp_path / "model" / "score")).count() == 1


def test_label_columns_are_not_features():
    assert not any("market_value" in c for c in model.NUMERIC + model.CATEGORICAL)

"""Goals that each player will score in a season, learned from the seasons before.

An example is a player and a season to forecast; all that is known about it comes
from that player's earlier seasons: goals per game, drawn toward the average of the
position for players with few games, how often and how lately the player played, and
age. The model is a Poisson regression (goals are counts), fitted on past seasons
and judged on the latest one, which it has never seen.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.calendar import season_of
from touchline.operators.dedupe import current_appearances, one_row_per_key
from touchline.session import checkpoint_root, work_dir
from touchline.sources.tables import read_table

#: Seasons the model is fitted on, before the latest one.
TRAINING_SEASONS = 5
#: Games' worth of the position's average mixed into each player's goals per game.
SHRINK_GAMES = 10.0
NUMERIC = ["log_expected", "log_last_goals", "log_games", "log_usual_games", "absent", "seasons_away", "age", "age_squared"]


@dataclass
class Forecast:
    season: int
    expected: DataFrame  # player_id, season, expected_goals
    following: DataFrame  # the same for the season after
    r2: float | None  # None without any player to judge it on
    model: PipelineModel | None  # None without an earlier season to learn from


def player_seasons(appearances: DataFrame) -> DataFrame:
    """(player_id, season, goals, games) over current appearances."""
    current = current_appearances(appearances.select("appearance_id", "ingested_at", "player_id", "date", "goals"))
    return current.where("player_id IS NOT NULL").groupBy("player_id", season_of(F.col("date")).alias("season")).agg(
        F.coalesce(F.sum("goals"), F.lit(0)).cast("double").alias("goals"), F.count(F.lit(1)).cast("double").alias("games"))


def examples(seasons: DataFrame, players: DataFrame, targets: list[int]) -> DataFrame:
    """One row per player and season of ``targets`` with an earlier season: features, and ``goals``, 0 where there are none."""
    before = seasons.select("*", F.explode(F.array(*map(F.lit, targets))).alias("target")).where("season < target")
    last = F.col("season") == F.col("target") - 1
    known = before.groupBy("player_id", "target").agg(
        F.sum("goals").alias("career_goals"), F.sum("games").alias("career_games"), F.count(F.lit(1)).alias("active"), F.max("season").alias("latest"),
        F.sum(F.when(last, F.col("goals")).otherwise(0)).alias("last_goals"), F.sum(F.when(last, F.col("games")).otherwise(0)).alias("last_games"))
    profile = one_row_per_key(players.select("player_id", "position", "date_of_birth"), ["player_id"])
    born = F.datediff(F.make_date("target", F.lit(7), F.lit(1)), "date_of_birth") / 365.25
    joined = known.join(profile, "player_id", "left").withColumn("position", F.coalesce("position", F.lit("unknown"))).withColumn(
        "age", F.when(born.between(14, 50), born).otherwise(26.0))
    rates = joined.groupBy("target", "position").agg((F.sum("career_goals") / F.sum("career_games")).alias("usual"))
    rate = F.greatest((F.col("career_goals") + SHRINK_GAMES * F.col("usual")) / (F.col("career_games") + SHRINK_GAMES), F.lit(0.0))
    usual_games = F.col("career_games") / F.col("active")
    actual = seasons.select("player_id", F.col("season").alias("target"), "goals")
    return joined.join(rates, ["target", "position"]).join(actual, ["player_id", "target"], "left").select(
        "player_id", F.col("target").alias("season"), "position", F.coalesce("goals", F.lit(0.0)).alias("goals"),
        F.log(rate * usual_games + 0.1).alias("log_expected"), F.log1p(F.greatest("last_goals", F.lit(0.0))).alias("log_last_goals"),
        F.log1p("last_games").alias("log_games"), F.log(usual_games).alias("log_usual_games"),
        (F.col("last_games") == 0).cast("double").alias("absent"), F.least(F.col("target") - F.col("latest") - 1, F.lit(5)).cast("double").alias("seasons_away"),
        "age", (F.col("age") * F.col("age")).alias("age_squared"))


def _model() -> Pipeline:
    regression = GeneralizedLinearRegression(family="poisson", link="log", labelCol="label", featuresCol="features", predictionCol="expected_goals", regParam=0.01)
    return Pipeline(stages=[
        StringIndexer(inputCol="position", outputCol="position_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="position_index", outputCol="position_flags", handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, "position_flags"], outputCol="features"), regression])


def forecast_goals(appearances: DataFrame, players: DataFrame, training_seasons: int = TRAINING_SEASONS) -> Forecast:
    """Forecasts of the latest season in the data, made from earlier ones only, and of the season after it.

    Covers every player with an appearance before the season. Without seasons to
    learn from, a player is expected to score as often as in the seasons before.
    """
    checkpoint_root(appearances.sparkSession)
    seasons = player_seasons(appearances).checkpoint()
    latest = seasons.agg(F.max("season")).first()[0] or 0
    learned = examples(seasons, players, [latest - i for i in range(1, training_seasons + 1)]).withColumn("label", F.greatest("goals", F.lit(0.0))).checkpoint()
    asked = examples(seasons, players, [latest, latest + 1])
    if learned.where("label > 0").isEmpty():
        model, scored = None, asked.withColumn("expected_goals", F.exp("log_expected"))
    else:
        model = _model().fit(learned)
        scored = model.transform(asked)
    scored = scored.select("player_id", "season", "expected_goals", "goals").checkpoint()
    now = scored.where(F.col("season") == latest)
    r2 = None if now.isEmpty() else RegressionEvaluator(labelCol="goals", predictionCol="expected_goals", metricName="r2").evaluate(now)
    return Forecast(latest, now.drop("goals"), scored.where(F.col("season") == latest + 1).drop("goals"), r2, model)


def save(forecast: Forecast, path: str) -> None:
    """Store the model, the following season's forecast and the score in new folders under ``path``."""
    if forecast.model is not None:
        forecast.model.write().save(f"{path}/pipeline")
    forecast.following.write.parquet(f"{path}/following")
    report = json.dumps({"season": forecast.season, "r2": forecast.r2})
    forecast.expected.sparkSession.createDataFrame([(report,)], "report string").coalesce(1).write.text(f"{path}/score")


def player_goal_forecasts_job(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Forecast the latest season, report the score on it, and store the model and the next season's forecast."""
    players = read_table(spark, root, "players", ["player_id", "position", "date_of_birth"])
    forecast = forecast_goals(read_table(spark, root, "appearances", ["appearance_id", "ingested_at", "player_id", "date", "goals"]), players)
    if forecast.r2 is not None:
        print(f"goal forecasts: R^2 {forecast.r2:.3f} on season {forecast.season}")
    save(forecast, model_dir or work_dir(spark, "goal-forecasts"))
    return forecast.expected

"""Predicting a player's market value from career record, position and age.

Features per player id (one row per distinct player):

* output: goals and assists per appearance, and their sum relative to the
  player's position (attackers score more for the same quality), shrunk
  toward the position's rate for players with few appearances;
* career from current appearance rows: appearances, goals, assists, minutes,
  cards, distinct clubs and competitions, days since the last appearance;
* profile: age (and its square) at the latest match day in the data, height
  (read leniently), position, sub-position and foot, last season, years left on
  the contract.

The market value columns are never features. The label is the natural log of
the value, so the model fits relative differences; predictions are
``exp(prediction)``, always positive. A random 20% of labelled players is
held out before training and the coefficient of determination on them is
reported. The model is a lightly regularised linear regression in Spark ML:
on this data it generalises more steadily across random splits than
gradient-boosted trees. The training set is never collected.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.numbers import whole_number
from touchline.operators.dedupe import current_appearances, one_row_per_key
from touchline.session import work_dir
from touchline.sources.tables import read_table

CATEGORICAL = ["position", "sub_position", "foot"]
NUMERIC = [
    "age", "age_squared", "goals_per_appearance", "assists_per_appearance", "relative_output",
    "log_relative_output", "height", "last_season", "contract_years", "appearances", "goals", "assists",
    "minutes", "yellow_cards", "red_cards", "clubs", "competitions", "days_since_last",
]
# Appearances' worth of the position's average output mixed into each player's rate.
SHRINK_APPEARANCES = 20.0
HOLDOUT_SHARE = 0.2


@dataclass
class FittedModel:
    model: PipelineModel
    held_out_r2: float
    held_out_players: int
    training_players: int
    log_value_range: tuple[float, float]  # smallest and largest training label


def _per_appearance(column: str):
    return F.when(F.col("appearances") > 0, F.col(column) / F.col("appearances")).otherwise(0.0)


def player_features(players: DataFrame, appearances: DataFrame) -> DataFrame:
    """One row per distinct player id with model features and ``label`` (log value, NULL if unknown)."""
    profile = one_row_per_key(players, ["player_id"])
    current = current_appearances(appearances)
    reference_day = current.select(F.max("date")).scalar()
    career = current.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
        F.sum(F.when(F.col("minutes_played").between(0, 130), F.col("minutes_played"))).alias("minutes"),
        F.sum("yellow_cards").alias("yellow_cards"),
        F.sum("red_cards").alias("red_cards"),
        F.countDistinct("player_club_id").alias("clubs"),
        F.countDistinct("competition_id").alias("competitions"),
        F.max("date").alias("last_date"),
    )
    ref = F.lit(reference_day)
    joined = profile.join(career, "player_id", "left")
    filled = joined.select(
        "player_id",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        (F.datediff(ref, F.col("date_of_birth")) / 365.25).alias("age"),
        whole_number(F.col("height_in_cm"), profile.schema["height_in_cm"].dataType).cast("double").alias("height"),
        F.col("last_season").cast("double").alias("last_season"),
        (F.datediff(F.col("contract_expiration_date"), ref) / 365.25).alias("contract_years"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in
          ["appearances", "goals", "assists", "minutes", "yellow_cards", "red_cards", "clubs", "competitions"]],
        F.datediff(ref, F.col("last_date")).cast("double").alias("days_since_last"),
        F.when(F.col("market_value_in_eur") > 0, F.log(F.col("market_value_in_eur"))).alias("label"),
    )
    output = F.col("goals") + F.col("assists")
    position_rate = filled.groupBy("position").agg(
        (F.sum(output) / F.greatest(F.sum("appearances"), F.lit(1.0))).alias("_position_rate")
    )
    k = F.lit(SHRINK_APPEARANCES)
    shrunk = (output + k * F.col("_position_rate")) / (F.col("appearances") + k)
    relative = F.when(F.col("_position_rate") > 0, shrunk / F.col("_position_rate")).otherwise(F.lit(1.0))
    return (
        filled.join(position_rate, "position", "left")
        .withColumn("age_squared", F.col("age") * F.col("age"))
        .withColumn("goals_per_appearance", _per_appearance("goals"))
        .withColumn("assists_per_appearance", _per_appearance("assists"))
        .withColumn("relative_output", relative)
        .withColumn("log_relative_output", F.log(F.greatest(relative, F.lit(0.05))))
        .drop("_position_rate")
    )


def _pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    imputed = [f"{c}_imp" for c in NUMERIC]
    regression = LinearRegression(
        featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, standardization=True
    )
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=[*imputed, *encoded], outputCol="features"),
        regression,
    ])


def train(features: DataFrame, seed: int | None = None, holdout: float = HOLDOUT_SHARE) -> FittedModel:
    """Fit on labelled players minus a random ``holdout`` share and score on the held-out ones."""
    labelled = features.where(F.col("label").isNotNull())
    held_out, training = labelled.randomSplit([holdout, 1.0 - holdout], seed=seed)
    training = training.cache()
    low, high = training.agg(F.min("label"), F.max("label")).first()
    model = _pipeline().fit(training)
    scored = model.transform(held_out).withColumn("prediction", _clamped(F.col("prediction"), (low, high)))
    r2 = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="r2").evaluate(scored)
    fitted = FittedModel(model, r2, held_out.count(), training.count(), (float(low), float(high)))
    training.unpersist()
    return fitted


def _clamped(prediction, bounds: tuple[float, float]):
    """Keep log predictions inside the range of values seen in training, so that
    extrapolation can never produce zero or infinite values."""
    return F.least(F.greatest(prediction, F.lit(bounds[0])), F.lit(bounds[1]))


def predict(fitted: FittedModel, features: DataFrame) -> DataFrame:
    """(player_id, predicted_value_in_eur) for every player in ``features``."""
    log_value = _clamped(F.col("prediction"), fitted.log_value_range)
    return fitted.model.transform(features).select("player_id", F.exp(log_value).alias("predicted_value_in_eur"))


def save(fitted: FittedModel, path: str) -> None:
    """Store the fitted pipeline and its held-out score under ``path`` (a new folder)."""
    fitted.model.write().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    report = {"held_out_r2": fitted.held_out_r2, "held_out_players": fitted.held_out_players,
              "training_players": fitted.training_players, "log_value_range": list(fitted.log_value_range)}
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("errorifexists").text(
        f"{path}/score"
    )


def market_value_model_job(
    spark: SparkSession, root: str, model_dir: str | None = None, seed: int | None = None
) -> DataFrame:
    """Train, report the held-out score, store the model and predict every player's value.

    The model goes to ``model_dir``, or to a fresh folder under the shared
    checkpoint folder when none is given.
    """
    players = read_table(spark, root, "players")
    appearances = read_table(
        spark, root, "appearances",
        ["appearance_id", "ingested_at", "player_id", "player_club_id", "competition_id", "date",
         "goals", "assists", "minutes_played", "yellow_cards", "red_cards"],
    )
    features = player_features(players, appearances).cache()
    fitted = train(features, seed=seed)
    print(f"market value model: held-out R^2 {fitted.held_out_r2:.3f} on {fitted.held_out_players} players")
    save(fitted, model_dir or work_dir(spark, "market-value-model"))
    return predict(fitted, features)

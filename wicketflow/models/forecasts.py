"""Forecasting models trained on earlier seasons and evaluated on later ones.

Every job logs its holdout error alongside that of simple baselines.
"""

import logging
from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    sqrt,
    when,
)

from wicketflow.functions.names import is_named
from wicketflow.functions.rates import OVERS_PER_INNINGS
from wicketflow.operators.cleaning import all_not_null
from wicketflow.operators.matches import numbered_innings
from wicketflow.runtime import materialize
from wicketflow.schemas import BATTING
from wicketflow.storage import Location, read_table

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = "2025-01-01"

# The early run rate is noisy, so it is smoothed by adding this many overs to its denominator.
_SMOOTHING_OVERS = 5

# Avoids division by zero in the chase features once the last over has been bowled.
_MIN_OVERS_LEFT = 0.25

# Just enough regularisation to keep the coefficients finite when there are few training matches.
_RIDGE_PENALTY = 1e-4


def _log_errors(
    forecasts: DataFrame,
    metric_name: str,
    metric_fn: Callable[[Column], Column],
    **residuals: Column
) -> None:
    errors = forecasts.agg(
        *[metric_fn(residual).alias(name) for name, residual in residuals.items()]
    ).first()
    log.info("%s on the held-out rows: %s", metric_name, errors.asDict())


def _split_snapshots(
    spark: SparkSession, source: Location, innings: int, held_out_from: str
) -> tuple[DataFrame, DataFrame]:
    """Split the snapshots of one innings into training and holdout sets by match start time."""
    numbered = numbered_innings(read_table(spark, source, "match_stats"))
    snapshots = materialize(numbered.where(col("innings") == innings))
    is_training = col("started_at") < lit(held_out_from).cast("timestamp_ntz")
    return snapshots.where(is_training), snapshots.where(~is_training)


def _overs_left() -> Column:
    overs_bowled = least(greatest("overs_completed", lit(0)), lit(OVERS_PER_INNINGS))
    return (OVERS_PER_INNINGS - overs_bowled).cast("double")


def _fit_and_predict(
    training: DataFrame,
    holdout: DataFrame,
    estimator: Estimator,
    features: list[Column],
    label: Column,
) -> DataFrame:
    """Fit the estimator on ``training`` and return ``holdout`` with a ``prediction`` column.

    If the label is constant, skip fitting and predict that value, or null if there are no labels.
    """
    feature_vector = array_to_vector(array(*features)).alias("features")
    examples = training.select(feature_vector, label.cast("double").alias("label"))
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return holdout.withColumn("prediction", lit(min_label).cast("double"))
    return estimator.fit(examples).transform(holdout.select("*", feature_vector))


def innings_total_forecast(
    spark: SparkSession, source: Location, held_out_from: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast the final total of a first innings from each of its score snapshots.

    A linear model predicts the remaining runs from the overs left and the current run rate. It is
    trained on the matches that began before ``held_out_from`` and applied to the rest.
    """
    training, holdout = _split_snapshots(spark, source, 1, held_out_from)
    score = col("total_score").cast("double")
    final_total = col("final_total")
    overs_left = _overs_left()
    overs_left_ratio = overs_left / (OVERS_PER_INNINGS - overs_left + _SMOOTHING_OVERS)
    features = [overs_left, overs_left_ratio, score * overs_left_ratio]
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=_RIDGE_PENALTY)

    forecasts = _fit_and_predict(
        training, holdout, estimator, features, label=final_total - score
    )
    predicted = score + when(col("prediction") < 0, 0.0).otherwise(col("prediction"))
    _log_errors(
        forecasts,
        "Mean absolute error",
        lambda residual: avg(F.abs(residual)),
        model=predicted - final_total,
        constant=training.agg(avg(final_total)).scalar() - final_total,
    )
    return forecasts.select(
        "event_id", "match_id", final_total, predicted.alias("predicted_total")
    )


def chase_win_probability(
    spark: SparkSession, source: Location, held_out_from: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Estimate the chasing team's win probability at each score snapshot of a second innings.

    The mean of the remaining runs grows with the overs left, and the standard deviation with their
    square root. The logistic model therefore uses runs needed and overs left, both divided by that
    root. It is trained on the matches that began before ``held_out_from`` and applied to the rest.
    """
    training, holdout = _split_snapshots(spark, source, 2, held_out_from)
    first_total = col("first_total")
    overs_left = _overs_left()
    chase_succeeded = col("final_total") > first_total
    label = chase_succeeded.cast("double")
    runs_needed = first_total + 1.0 - col("total_score")
    scale = sqrt(overs_left + _MIN_OVERS_LEFT)
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-3
    )

    forecasts = _fit_and_predict(
        training, holdout, estimator, [runs_needed / scale, overs_left / scale], label
    )
    _log_errors(
        forecasts,
        "Mean squared error",
        lambda residual: avg(residual * residual),
        model=col("prediction") - label,
        constant=training.agg(avg(label)).scalar() - label,
    )
    return forecasts.select(
        "event_id",
        "match_id",
        first_total.alias("to_beat"),
        chase_succeeded.alias("chased"),
        col("prediction").alias("win_probability"),
    )


def next_season_runs_forecast(spark: SparkSession, source: Location) -> DataFrame:
    """Forecast each batter's runs per innings in the latest season from their earlier cards.

    The forecast shrinks the player's mean towards the overall mean. The weight of the player's mean
    is estimated from the earlier seasons only, using Bühlmann-Straub credibility.
    """
    cards = read_table(spark, source, BATTING.cards).where(
        all_not_null("season", "runs") & is_named("player_name")
    )
    season = col("season")
    runs = col("runs").cast("double")
    is_past = season < cards.agg(F.max(season)).scalar()

    def sum_past_seasons(column: str) -> Column:
        return F.sum(when(col("is_past"), col(column))).alias(column)

    season_mean = col("runs") / col("innings")
    players = materialize(
        cards.groupBy("player_name", season)
        .agg(
            count("*").alias("innings"),
            F.sum(runs).alias("runs"),
            F.sum(runs * runs).alias("squares"),
        )
        .withColumn("is_past", is_past)
        .groupBy("player_name")
        .agg(
            *map(sum_past_seasons, ("innings", "runs", "squares")),
            max_by(season_mean, when(col("is_past"), season)).alias("latest_mean"),
            F.max(when(~col("is_past"), season_mean)).alias("actual_mean_runs"),
        )
        .where(isnotnull("innings"))
    )

    overall_mean, prior_innings = _estimate_shrinkage_prior(players)
    credibility = col("innings") / (col("innings") + prior_innings)
    predicted = overall_mean + credibility * (
        col("runs") / col("innings") - overall_mean
    )
    actual = col("actual_mean_runs")
    forecasts = players.where(actual.isNotNull())
    _log_errors(
        forecasts,
        "Root mean squared error",
        lambda residual: sqrt(avg(residual * residual)),
        model=predicted - actual,
        latest_season=col("latest_mean") - actual,
        constant=overall_mean - actual,
    )
    return forecasts.select(
        "player_name",
        col("innings").alias("past_innings"),
        actual,
        predicted.alias("predicted_mean_runs"),
    )


def _estimate_shrinkage_prior(players: DataFrame) -> tuple[float, float]:
    """Return the prior mean runs per innings and the prior's weight, measured in innings.

    The weight is the within-player variance divided by the between-player variance. It is
    infinite when the cards show no difference between players beyond sampling noise.
    """
    innings = col("innings").cast("double")
    runs = col("runs")
    sums = players.agg(
        count("*").alias("players"),
        F.sum(innings).alias("innings"),
        F.sum(innings * innings).alias("innings_squared"),
        F.sum(runs).alias("runs"),
        F.sum("squares").alias("squares"),
        F.sum(runs * runs / innings).alias("explained"),
    ).first()
    mean = sums.runs / sums.innings if sums.players else 0.0
    if sums.players < 2 or sums.innings == sums.players:
        return mean, float("inf")
    within_var = max(sums.squares - sums.explained, 0.0) / (sums.innings - sums.players)
    excess_sum_sq = sums.explained - sums.runs * mean - (sums.players - 1) * within_var
    between_var = excess_sum_sq / (sums.innings - sums.innings_squared / sums.innings)
    return mean, within_var / between_var if between_var > 0 else float("inf")

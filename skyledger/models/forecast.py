"""Forecast the next day's maximum temperature from a station's recent observations."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    least,
    lit,
    sort_array,
    sqrt,
    unix_date,
    when,
)

from skyledger.functions.measures import clamp
from skyledger.operators.hourly import daily_temperatures, station_window
from skyledger.schema import STATION
from skyledger.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Larger deviations from the recent level, in tenths of a degree, are treated as faulty readings.
_MAX_ANOMALY = 150

# Ridge penalty that shrinks the correction towards zero, in equivalent training days.
_PRIOR_DAYS = 50


@dataclass(frozen=True)
class ForecastEvaluation:
    """Test-year forecasts, with the RMSE of the model and of a previous-day baseline."""

    forecasts: DataFrame
    model_rmse: float | None
    persistence_rmse: float | None


def forecast_next_day_max(
    observations: DataFrame, test_year: int = 2018
) -> ForecastEvaluation:
    """Train on the dates before ``test_year`` and forecast each date of that year.

    All stations share one linear model. It predicts the anomaly from the station's recent level,
    the past week's median maximum, which is robust to a single faulty reading. The baseline is half
    of the previous day's anomaly, and a ridge regression over all training days fits the residual.
    The same model therefore applies at any data size and stays near the baseline when data is
    scarce. Target anomalies are clipped to ``_MAX_ANOMALY`` to limit the effect of faulty maxima.
    """
    examples = checkpoint(
        _build_examples(observations.filter(col("year") <= test_year))
    )
    features = [col(name) for name in examples.columns if name.startswith("x_")]
    anomaly = clamp(col("actual_max") - col("level"), -_MAX_ANOMALY, _MAX_ANOMALY)
    baseline = col("x_high") / 2
    training = examples.filter(col("year") < test_year)
    predicted_anomaly = baseline + _fit_ridge(
        training, [lit(1.0), *features], anomaly - baseline
    )
    forecasts = examples.filter(col("year") == test_year).select(
        *STATION,
        "obs_date",
        "previous_max",
        "actual_max",
        (col("level") + predicted_anomaly).alias("predicted_max"),
    )
    metrics = forecasts.agg(_rmse("predicted_max"), _rmse("previous_max")).first()
    log.info("test RMSE: model %s, repeating the previous day %s", *metrics)
    return ForecastEvaluation(forecasts, *metrics)


def _fit_ridge(df: DataFrame, features: list[Column], target: Column) -> Column:
    """Fit a ridge regression and return its prediction column. Only aggregates are collected."""
    products = [F.sum(a * b) for a in features for b in [*features, target]]
    count, *sums = (value or 0 for value in df.agg(F.count("*"), *products).first())
    gram, xty = np.hsplit(np.reshape(sums, (len(features), -1)), [len(features)])
    penalty = np.diag(_PRIOR_DAYS * np.diag(gram) / max(count, 1))
    # Round so the weights do not depend on task completion order.
    weights = np.linalg.lstsq(gram + penalty, xty)[0].ravel().round(6).tolist()
    return sum(
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )


def _build_examples(observations: DataFrame) -> DataFrame:
    """Build one example per station and date where the previous day has a maximum.

    The ``x_`` feature columns use only earlier dates, which avoids target leakage.
    """
    day_window = station_window().orderBy("day")

    def trailing_mean(column: str, days: int, lag: int = 1) -> Column:
        return avg(column).over(day_window.rangeBetween(1 - lag - days, -lag))

    def zero_if_invalid(anomaly: Column) -> Column:
        return when(F.abs(anomaly) <= _MAX_ANOMALY, anomaly).otherwise(0.0)

    daily_stats = daily_temperatures(observations).withColumns(
        {"day": unix_date("obs_date"), "mean": col("total") / col("hours")}
    )
    history = daily_stats.select(
        *STATION,
        "obs_date",
        "year",
        col("high").alias("actual_max"),
        trailing_mean("high", 1).cast("int").alias("previous_max"),
        sort_array(collect_list("high").over(day_window.rangeBetween(-7, -1))).alias(
            "week"
        ),
        trailing_mean("high", 1, lag=2).alias("high_before"),
        trailing_mean("high", 21).alias("high_of_weeks"),
        (trailing_mean("low", 1) - trailing_mean("low", 7)).alias("low_change"),
        (trailing_mean("mean", 1) - trailing_mean("mean", 7)).alias("mean_change"),
        (trailing_mean("mean", 1) - trailing_mean("mean", 1, lag=2)).alias("tendency"),
        (trailing_mean("hours", 1) / trailing_mean("hours", 7)).alias("coverage"),
    ).filter(col("previous_max").isNotNull())
    level = col("level")
    return history.withColumn(
        "level", expr("double(week[(size(week) - 1) div 2])")
    ).select(
        *STATION,
        "obs_date",
        "year",
        "actual_max",
        "previous_max",
        level,
        zero_if_invalid(col("previous_max") - level).alias("x_high"),
        zero_if_invalid(col("high_before") - level).alias("x_high_before"),
        zero_if_invalid(col("high_of_weeks") - level).alias("x_high_of_weeks"),
        zero_if_invalid(col("low_change")).alias("x_low"),
        zero_if_invalid(col("mean_change")).alias("x_mean"),
        zero_if_invalid(col("tendency")).alias("x_tendency"),
        # A day with few readings has probably missed its true maximum.
        (1 - least("coverage", lit(1.0))).alias("x_shortfall"),
    )


def _rmse(prediction_column: str) -> Column:
    return sqrt(avg((col(prediction_column).cast("double") - col("actual_max")) ** 2))

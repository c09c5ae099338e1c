"""Predict whether precipitation fell from other measurements, for hours with no gauge reading."""

import logging
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, exp, floor, lit, sqrt, when

from skyledger.functions.measures import clamp, null_if_implausible
from skyledger.functions.times import epoch_hour_to_timestamp
from skyledger.models.linear import feature_vector, linear_score
from skyledger.operators.hourly import hourly_values
from skyledger.schema import STATION
from skyledger.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_FEATURE_BIN_COLUMNS = ["dryness", "cloud", "pressure", "wind"]


@dataclass(frozen=True)
class ClassifierEvaluation:
    """Predicted probabilities for the test year, and their ROC AUC if both classes are present."""

    hours: DataFrame
    area_under_roc: float | None


def classify_wet_hours(
    observations: DataFrame, test_year: int = 2018
) -> ClassifierEvaluation:
    """Train on the hours before ``test_year`` and predict ``wet_probability`` for that year.

    Only hours with a temperature and a dew point are classified. ``wet`` is the label from the
    gauge, with trace amounts counted as wet, and is null when there is no gauge reading.
    """
    probability = _fit_logistic_regression(
        _bin_features(observations.filter(col("year") < test_year))
    )
    predictions = checkpoint(
        _bin_features(observations.filter(col("year") == test_year)).select(
            *STATION,
            epoch_hour_to_timestamp(col("epoch_hour")).alias("observed_at"),
            "wet",
            probability.alias("wet_probability"),
        )
    )
    auc = _area_under_roc(predictions)
    log.info("test area under the ROC curve: %s", auc)
    return ClassifierEvaluation(predictions, auc)


def _bin_features(observations: DataFrame) -> DataFrame:
    """Discretize each hour's features into coarse bins, giving fewer than 70,000 combinations."""
    hourly_df = hourly_values(
        observations,
        "temperature",
        "dew",
        "sea_level",
        "wind_speed",
        "sky_coverage",
        "one_hr_prep",
    ).dropna(subset=["temperature", "dew"])
    dew_point_spread = col("temperature").cast("long") - col("dew")
    sky_coverage = col("sky_coverage")
    return hourly_df.select(
        *STATION,
        "epoch_hour",
        (col("one_hr_prep") != 0).alias("wet"),
        ceil(clamp(dew_point_spread, 0, 150) / 5).alias("dryness"),
        when(sky_coverage.between(0, 9), sky_coverage).alias("cloud"),
        floor(clamp(null_if_implausible("sea_level") - 10130, -300, 300) / 25).alias(
            "pressure"
        ),
        floor(clamp(null_if_implausible("wind_speed"), 0, 180) / 30).alias("wind"),
    )


def _build_features() -> list[Column]:
    dryness = col("dryness")
    features = [dryness, sqrt(dryness)]
    for name in _FEATURE_BIN_COLUMNS[1:]:
        is_missing = col(name).isNull().cast("int")
        # The interaction term lets dryness carry more weight when a measurement is missing.
        features += [coalesce(name, lit(0)), is_missing, is_missing * dryness]
    return features


def _fit_logistic_regression(binned_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Training on counts per bin combination takes one pass over the data, regardless of its size.
    """
    counts = _count_by_label(binned_df, _FEATURE_BIN_COLUMNS)
    wet_count, dry_count = _count_classes(counts)
    if not (wet_count and dry_count):
        return lit((wet_count + 1) / (wet_count + dry_count + 2))
    features = _build_features()
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=1e-3
    )
    model = regression.fit(counts.select(feature_vector(features), "label", "count"))
    return 1 / (1 + exp(-linear_score(model, features)))


def _area_under_roc(predictions: DataFrame) -> float | None:
    counts = _count_by_label(predictions, ["wet_probability"])
    if not all(_count_classes(counts)):
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="wet_probability", weightCol="count", numBins=0
    ).evaluate(counts)


def _count_by_label(hourly_df: DataFrame, columns: list[str]) -> DataFrame:
    """Count labelled hours by ``columns`` and ``label``; sort the small result for determinism."""
    label = col("wet").cast("double").alias("label")
    counts = hourly_df.filter(col("wet").isNotNull()).groupBy(*columns, label).count()
    return checkpoint(counts.repartition(1).sortWithinPartitions(*columns, "label"))


def _count_classes(counts: DataFrame) -> tuple[int, int]:
    class_totals = (
        F.sum(when(col("label") == label, col("count"))) for label in (1, 0)
    )
    wet_count, dry_count = counts.agg(*class_totals).first()
    return wet_count or 0, dry_count or 0

"""Models fitted to the observations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import clusters, forecast, seasonal, weibull, wet_hours
from skyledger.sources.tables import read_observations


def wind_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each station's wind speeds."""
    return weibull.fit_weibull(read_observations(spark, data_dir))


def seasonal_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's annual and diurnal temperature cycles."""
    return seasonal.fit_seasonal_model(read_observations(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five climate types using temperature features."""
    return clusters.climate_clusters(read_observations(spark, data_dir))


def next_day_max_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each daily maximum of 2018 from earlier days, and log the test error."""
    return forecast.forecast_next_day_max(read_observations(spark, data_dir)).forecasts


def precipitation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hourly precipitation probability for 2018, and log classifier performance."""
    return wet_hours.classify_wet_hours(read_observations(spark, data_dir)).hours

"""Climate statistics per station."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.summaries import publish_daily_summaries, publish_typical_years
from skyledger.operators import climate, precipitation, trends, weather
from skyledger.sources.scratch import new_folder
from skyledger.sources.tables import read_observations


def daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily weather table, partitioned by year, and read it back."""
    observations = read_observations(spark, data_dir)
    return publish_daily_summaries(observations, new_folder(spark, "daily")).drop(
        "year"
    )


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly mean temperature with its normal and the previous year."""
    return climate.monthly_anomalies(read_observations(spark, data_dir))


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature trend and its statistical significance."""
    return trends.temperature_trends(read_observations(spark, data_dir))


def typical_weather_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an hourly year built from each station's most typical months, and read it back."""
    return publish_typical_years(
        read_observations(spark, data_dir), new_folder(spark, "typical")
    )


def station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's all-time highest and lowest temperature and its period of record."""
    return climate.station_extremes(read_observations(spark, data_dir))


def hourly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's temperature normals by calendar month and hour of day."""
    return climate.hourly_normals(read_observations(spark, data_dir))


def rolling_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour mean, minimum and maximum temperature per station."""
    return climate.rolling_day_temperature(read_observations(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days that were unusually hot for their station."""
    return climate.heat_waves(read_observations(spark, data_dir))


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a station set a record high for that calendar month."""
    return climate.record_breaking_days(read_observations(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum heating and cooling degree days per station and month, with year-to-date totals."""
    return climate.degree_days(read_observations(spark, data_dir))


def yearly_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frost days, summer days and related indices per station and year."""
    return climate.yearly_climate_indices(read_observations(spark, data_dir))


def monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each station's monthly precipitation without double counting."""
    return precipitation.monthly_precipitation(read_observations(spark, data_dir))


def yearly_precipitation_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's yearly dry and wet spells, heavy rain days and five-day maximum."""
    return precipitation.yearly_precipitation_indices(
        read_observations(spark, data_dir)
    )


def heaviest_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's heaviest precipitation of the year over 1, 6 and 24 hours."""
    return precipitation.heaviest_precipitation(read_observations(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind frequency by direction and speed."""
    return weather.wind_rose(read_observations(spark, data_dir))


def humidity_by_sky_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean relative humidity of each sky condition per station."""
    return weather.humidity_by_sky_cover(read_observations(spark, data_dir))


def rapid_pressure_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sharp 24-hour pressure falls and the peak wind speed that followed."""
    return weather.rapid_pressure_falls(read_observations(spark, data_dir))

"""Data quality checks and corrections for station records."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import homogenize, normals, patterns, reconstruction
from skyledger.operators import copies, neighbours, quality
from skyledger.sources.tables import read_observations_and_stations, read_observations


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps longer than a day in each station's temperature record."""
    return quality.reporting_gaps(read_observations(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored rows that passed conversion but fail plausibility checks."""
    return quality.implausible_values(read_observations(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated temperatures that deviate sharply from the previous and next readings."""
    return quality.temperature_spikes(read_observations(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least a day in which a station reported a constant temperature."""
    return quality.stuck_sensor_runs(read_observations(spark, data_dir))


def screened_yearly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's yearly maximum, excluding spikes and other faulty readings."""
    return quality.screened_yearly_max(read_observations(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperatures to an hourly series, filling gaps of up to six hours."""
    return quality.fill_short_gaps(read_observations(spark, data_dir))


def copied_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of station ids with identical temperatures on at least three days."""
    return copies.find_duplicate_series(read_observations(spark, data_dir))


def copied_station_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate station to its canonical station id."""
    return copies.map_duplicates_to_originals(read_observations(spark, data_dir))


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperatures that deviate strongly from nearby stations at the same hour."""
    return neighbours.neighbour_outliers(
        *read_observations_and_stations(spark, data_dir)
    )


def temperature_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of persistent level shifts in each station's temperatures."""
    return homogenize.level_shifts(*read_observations_and_stations(spark, data_dir))


def homogenize_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each station's daily temperatures for level shifts relative to its neighbours."""
    return homogenize.homogenize(*read_observations_and_stations(spark, data_dir))


def leading_temperature_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct long gaps in daily temperatures from their region's leading patterns."""
    return reconstruction.reconstruct_long_gaps(
        *read_observations_and_stations(spark, data_dir)
    )


def temperature_pattern_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station loadings of each region's leading daily anomaly patterns."""
    observations, stations = read_observations_and_stations(spark, data_dir)
    return patterns.fit_patterns(normals.daily_means(observations), stations).maps()


def gap_reconstruction_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate pattern-based gap reconstruction on held-out months for each region."""
    return reconstruction.reconstruction_skill(
        *read_observations_and_stations(spark, data_dir)
    )

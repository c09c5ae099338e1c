"""Geospatial reports based on station locations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.country_series import country_series
from skyledger.operators import groups, neighbours, regions, storms
from skyledger.sources.tables import read_observations_and_stations, read_table


def country_temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperatures by country, year and month, with subtotals and a grand total."""
    return regions.country_temperature_rollup(
        *read_observations_and_stations(spark, data_dir)
    )


def country_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly series per country that is unbiased by station openings and closures."""
    return country_series(*read_observations_and_stations(spark, data_dir))


def gridded_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station readings into monthly temperatures on a five-degree grid."""
    return regions.gridded_temperature(*read_observations_and_stations(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours within 100 km."""
    return neighbours.nearest_stations(read_table(spark, data_dir, "stations"))


def station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components, linking those at most 30 km apart."""
    return groups.station_groups(read_table(spark, data_dir, "stations"))


def windstorm_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster extreme wind days at nearby stations and on consecutive dates into storms."""
    return storms.windstorms(*read_observations_and_stations(spark, data_dir))

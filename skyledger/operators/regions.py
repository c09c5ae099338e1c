"""Temperatures by country and by grid cell.

Observations are pre-aggregated by station and month before joining the register. This keeps the
join small regardless of store size and lets large countries be aggregated in stages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    floor,
    get,
    grouping_id,
    lit,
    when,
)

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.stations import normalize_country_code, station_id
from skyledger.operators.hourly import monthly_temperatures
from skyledger.schema import STATION

CELL_KEYS = ["cell_latitude", "cell_longitude"]


def station_months_by_country(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return monthly temperatures per station with its ``country``, null if not in the register."""
    countries = stations.select(
        "station_id", normalize_country_code(col("country")).alias("country")
    )
    monthly_df = monthly_temperatures(observations).withColumn(
        "station_id", station_id()
    )
    return monthly_df.join(countries, "station_id", "left")


def country_temperature_rollup(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Roll up country temperature statistics to the "month", "year", "country" and "all" levels.

    Hourly values are weighted equally. Stations without a country are grouped under "unknown".
    """
    rollup_depth = bit_count(grouping_id())
    rollup_df = (
        station_months_by_country(observations, stations)
        .fillna("unknown", subset="country")
        .rollup("country", "year", "month")
        .agg(
            get(lit(["month", "year", "country", "all"]), rollup_depth).alias("level"),
            count_distinct(*STATION).alias("station_count"),
            F.sum("hours").alias("hours"),
            F.min("low").alias("min_temperature"),
            F.max("high").alias("max_temperature"),
            (F.sum("total") / F.sum("hours")).alias("mean_temperature"),
        )
    )
    return rollup_df.select("level", *rollup_df.drop("level").columns)


def station_cells(stations: DataFrame, degrees: int) -> DataFrame:
    """Map each ``station_id`` with valid coordinates to the south-west corner of its grid cell."""

    def floor_to_grid(coordinate: Column) -> Column:
        return (floor(coordinate / degrees) * degrees).cast("int")

    latitude = col("latitude")
    longitude = col("longitude")
    return stations.filter(has_valid_coordinates()).select(
        "station_id",
        floor_to_grid(when(latitude == 90, 89.5).otherwise(latitude)).alias(
            "cell_latitude"
        ),
        floor_to_grid(when(longitude == 180, -180.0).otherwise(longitude)).alias(
            "cell_longitude"
        ),
    )


def gridded_temperature(
    observations: DataFrame, stations: DataFrame, degrees: int = 5
) -> DataFrame:
    """Aggregate temperatures by grid cell and month, weighting each station's mean equally."""
    return (
        monthly_temperatures(observations)
        .withColumn("station_id", station_id())
        .join(station_cells(stations, degrees), "station_id")
        .groupBy(*CELL_KEYS, "year", "month")
        .agg(
            count("*").alias("station_count"),
            avg("mean_temperature").alias("mean_temperature"),
            F.max("high").alias("max_temperature"),
        )
    )

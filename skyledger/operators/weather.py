"""Wind, humidity and pressure statistics per station, computed from hourly values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, when

from skyledger.functions.measures import (
    null_if_implausible,
    is_plausible,
    relative_humidity,
)
from skyledger.functions.times import epoch_hour_to_timestamp
from skyledger.operators.hourly import hourly_values, station_window
from skyledger.schema import STATION

CALM_SECTOR = -1


def wind_rose(observations: DataFrame) -> DataFrame:
    """Compute each station's wind frequency across twelve direction sectors and four speed classes.

    Sector 0 is centred on north. Class boundaries are 3, 6 and 10 m/s. Calm hours need no direction
    and are counted as sector -1, class 0.
    """
    speed = col("wind_speed")
    direction = col("wind_direction")
    is_calm = speed == 0
    sector = (
        when(is_calm, CALM_SECTOR)
        .otherwise(floor((direction + 15) / 30) % 12)
        .cast("int")
    )
    speed_class = (
        when(is_calm, 0)
        .when(speed < 30, 1)
        .when(speed < 60, 2)
        .when(speed < 100, 3)
        .otherwise(4)
    )
    return (
        hourly_values(observations, "wind_direction", "wind_speed")
        .filter(is_calm | (is_plausible("wind_speed") & direction.between(1, 360)))
        .groupBy(*STATION, sector.alias("sector"), speed_class.alias("speed_class"))
        .agg(count("*").alias("hours"))
        .withColumn("share", col("hours") / F.sum("hours").over(station_window()))
    )


def humidity_by_sky_cover(observations: DataFrame) -> DataFrame:
    """Compute the frequency and mean relative humidity of each sky condition per station."""
    humidity = relative_humidity(
        null_if_implausible("temperature"), null_if_implausible("dew")
    )
    condition_stats = (
        hourly_values(observations, "sky_coverage", "temperature", "dew")
        .filter(col("sky_coverage").isNotNull())
        .withColumn("humidity", humidity)
        .groupBy(*STATION, "sky_coverage")
        .agg(
            count("*").alias("hours"),
            count("humidity").alias("humidity_hours"),
            avg("humidity").alias("mean_humidity"),
        )
    )
    share = col("hours") / F.sum("hours").over(station_window())
    return condition_stats.select(
        *STATION,
        "sky_coverage",
        "hours",
        share.alias("share"),
        "humidity_hours",
        "mean_humidity",
    )


def rapid_pressure_falls(observations: DataFrame, min_fall: int = 150) -> DataFrame:
    """Find hours whose pressure is at least ``min_fall`` lower than exactly 24 hours earlier.

    ``peak_wind_speed`` is the maximum wind speed over that hour and the next twelve. Values outside
    their physical range are ignored.
    """
    time_window = station_window().orderBy("epoch_hour")
    measures = ("sea_level", "wind_speed")
    pressure_24h_ago = F.max("sea_level").over(time_window.rangeBetween(-24, -24))
    return (
        hourly_values(observations, *measures)
        .withColumns({name: null_if_implausible(name) for name in measures})
        .select(
            *STATION,
            epoch_hour_to_timestamp(col("epoch_hour")).alias("observed_at"),
            "sea_level",
            (pressure_24h_ago - col("sea_level")).alias("fall"),
            F.max("wind_speed")
            .over(time_window.rangeBetween(0, 12))
            .alias("peak_wind_speed"),
        )
        .filter(col("fall") >= min_fall)
    )

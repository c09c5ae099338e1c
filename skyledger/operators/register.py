"""Reconciliation of the station register and station list against stored readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.stations import normalize_country_code, station_id

# Sentinel value the register uses for an unknown elevation.
UNKNOWN_ELEVATION = -999.9


def audit_register(
    readings: DataFrame, stations: DataFrame, station_list: DataFrame
) -> DataFrame:
    """Return one row per ``station_id`` and ``finding``, with the affected ``row_count``.

    * "unregistered": has readings or is listed, but is missing from the register.
    * "unlisted": has readings but is not on the list, so its future files would not be converted.
    * "silent": is registered or listed, but has no readings in the store.
    * "no_position", "no_country", "no_elevation": that register field is missing or invalid.
    """
    reading_counts = readings.groupBy(station_id().alias("station_id")).count()
    listed_stations = (
        station_list.dropna().select("station_id", lit(True).alias("listed")).distinct()
    )
    all_stations = (
        stations.withColumn("registered", lit(True))
        .join(reading_counts, "station_id", "full")
        .join(listed_stations, "station_id", "full")
        .fillna(
            {
                "registered": False,
                "listed": False,
                "count": 0,
                "elevation": UNKNOWN_ELEVATION,
            }
        )
    )
    is_registered = col("registered")
    has_readings = col("count") > 0
    checks = {
        "unregistered": ~is_registered,
        "unlisted": has_readings & ~col("listed"),
        "silent": ~has_readings,
        "no_position": is_registered & ~has_valid_coordinates().eqNullSafe(True),
        "no_country": is_registered & normalize_country_code(col("country")).isNull(),
        "no_elevation": is_registered & (col("elevation") == UNKNOWN_ELEVATION),
    }
    findings = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return all_stations.select(
        "station_id",
        explode(findings).alias("finding"),
        col("count").alias("row_count"),
    )

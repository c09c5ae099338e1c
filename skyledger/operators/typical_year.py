"""Typical weather years per station, built from the most typical year for each calendar month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    desc,
    lit,
    month,
    pmod,
    row_number,
    xxhash64,
    year,
)

from skyledger.functions.measures import parse_measure
from skyledger.functions.times import epoch_hour_to_date
from skyledger.operators.hourly import daily_temperatures, hourly_values, station_window
from skyledger.operators.skew import broadcast_if_small, split_skewed_groups, task_count
from skyledger.schema import STATION

WEATHER_MEASURES = [
    "temperature",
    "dew",
    "sea_level",
    "wind_direction",
    "wind_speed",
    "sky_coverage",
]

_STATION_MONTH = [*STATION, "year", "month"]

# Row cost multiplier for task sizing: each task sorts twice and writes one file per station.
_ROW_WEIGHT = 4


def typical_years(observations: DataFrame, min_days: int = 20) -> DataFrame:
    """Return the hourly values for each station's :func:`typical_months`.

    Excludes 29 February and hours without a temperature. Only the selected months are aggregated,
    with no gap filling or smoothing. Rows are parsed to numbers and shuffled once, and the result
    is partitioned by station. Skewed stations are aggregated first and rebalanced afterwards.
    """
    observations = observations.filter("NOT (month = 2 AND day = 29)")
    # Cast the score to a string, which is lossless. Grouping by a double costs an extra sort.
    score = col("score").cast("string")
    months = broadcast_if_small(
        typical_months(observations, min_days).withColumn("score", score)
    )
    selected = observations.join(months, _STATION_MONTH)
    selected = selected.withColumns(
        {name: parse_measure(name) for name in WEATHER_MEASURES}
    )
    unskewed, size, skewed = split_skewed_groups(
        selected, STATION, _station_sizes(observations, months)
    )
    unskewed = unskewed.repartition(
        task_count(observations.sparkSession, size), *STATION
    )
    return _scored_hours(unskewed).union(
        _scored_hours(skewed).hint("rebalance", *STATION)
    )


def _station_sizes(observations: DataFrame, months: DataFrame) -> DataFrame:
    """Return each station's weighted row count in ``months``, aggregating before the join."""
    counts = (
        observations.groupBy(*_STATION_MONTH)
        .count()
        .join(months, _STATION_MONTH, "left_semi")
    )
    by_station = counts.groupBy(xxhash64(*STATION).alias("group"))
    return by_station.agg((F.sum("count") * _ROW_WEIGHT).alias("count"))


def _scored_hours(observations: DataFrame) -> DataFrame:
    date = epoch_hour_to_date(col("epoch_hour"))
    return (
        hourly_values(observations, *WEATHER_MEASURES, also_by=("score",))
        .filter(col("temperature").isNotNull())
        .select(
            *STATION,
            month(date).alias("month"),
            dayofmonth(date).alias("day"),
            pmod("epoch_hour", lit(24)).alias("hour"),
            year(date).alias("source_year"),
            col("score").cast("double"),
            *WEATHER_MEASURES,
        )
    )


def typical_months(observations: DataFrame, min_days: int = 20) -> DataFrame:
    """Select the ``year`` with the lowest ``score`` for each station and ``month``.

    Candidates need temperatures on at least ``min_days`` days, and ties go to the latest year.
    The score is the Finkelstein-Schafer (1971) statistic: the mean absolute difference between a
    candidate's empirical CDF and the pooled CDF, summed over daily minima and maxima.
    """
    pool_window = station_window("month")
    candidate_window = station_window("month", "year")
    days = col("days")
    pool_days = col("pool_days")

    def scaled_cdf_distance(column: str) -> Column:
        """Return the absolute CDF difference, scaled by both denominators to keep it an integer."""
        rank, pool_rank = (
            count("*").over(w.orderBy(column)) for w in (candidate_window, pool_window)
        )
        return F.abs(rank * pool_days - pool_rank * days)

    # Equal ratios of small integers produce identical doubles, so ties compare exactly.
    score = F.sum("distance") / (days * days * pool_days)
    return (
        daily_temperatures(observations)
        .withColumn("days", count("*").over(candidate_window))
        .filter(days >= min_days)
        .withColumn("pool_days", count("*").over(pool_window))
        .withColumn(
            "distance", scaled_cdf_distance("low") + scaled_cdf_distance("high")
        )
        .groupBy(*_STATION_MONTH, days, pool_days)
        .agg(score.alias("score"))
        .withColumn(
            "place", row_number().over(pool_window.orderBy("score", desc("year")))
        )
        .filter("place = 1")
        .select(*_STATION_MONTH, "score")
    )

"""Deduplicate stored rows to one value per station and hour, the basis of all time series work.

The store may contain multiple rows for an hour. The *hourly value* of a measure is the most
recently loaded valid value, with ties within a load resolved to the highest. Only valid dates and
hours have values.

All operators here pre-aggregate rows before shuffling. Afterwards a station has at most one row per
calendar hour, regardless of duplicates in the store, so per-station windows are bounded.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    month,
    nullif,
    posexplode,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from skyledger.functions.measures import parse_measure
from skyledger.functions.times import epoch_hour, is_valid_hour, valid_date
from skyledger.operators.skew import task_count
from skyledger.schema import STATION


def station_window(*also_by: str) -> WindowSpec:
    """Return a window partitioned by station and any ``also_by`` columns."""
    return Window.partitionBy(*STATION, *also_by)


def repartition_by_station(series: DataFrame, row_weight: int = 1) -> DataFrame:
    """Repartition by station, deriving the partition count from the row count to bound task size.

    Counting triggers an extra scan, so ``series`` should be cheap to read twice. Each row counts as
    ``row_weight`` rows, to allow for rows that are widened or replicated downstream.
    """
    return series.repartition(
        task_count(series.sparkSession, series.count() * row_weight), *STATION
    )


def consecutive_date_run_id(window: WindowSpec) -> Column:
    """Return an id shared by rows with consecutive ``obs_date`` values in a window partition."""
    return unix_date("obs_date") - row_number().over(window.orderBy("obs_date"))


def filter_valid_times(observations: DataFrame) -> DataFrame:
    """Keep rows with a valid date and hour, and add ``obs_date`` and ``epoch_hour``."""
    valid_rows = observations.filter(is_valid_hour()).withColumn(
        "obs_date", valid_date()
    )
    return valid_rows.withColumn("epoch_hour", epoch_hour("obs_date", col("hour")))


def hourly_values(
    observations: DataFrame, *measures: str, also_by: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per station and reported ``epoch_hour``, with each measure's value or null.

    ``also_by`` retains columns that are functionally dependent on those keys. Input already
    partitioned by these columns needs no shuffle.
    """
    parsed = filter_valid_times(observations).withColumns(
        {name: parse_measure(name) for name in measures}
    )
    latest_values = [
        F.max(when(col(name).isNotNull(), struct("loaded_at", name)))[name].alias(name)
        for name in measures
    ]
    return parsed.groupBy("epoch_hour", *STATION, *also_by).agg(*latest_values)


def hourly_series(observations: DataFrame, measure: str = "temperature") -> DataFrame:
    """Return one row per hourly value of a measure, with ``obs_date``, ``hour`` and ``epoch_hour``.

    Hours are packed into daily arrays, which shuffles up to 24 times fewer rows than
    ``hourly_values``. The result is partitioned by station, so per-station windows and aggregations
    need no further shuffle. The input is counted first to keep task size bounded as the store grows.
    """
    num_partitions = task_count(observations.sparkSession, observations.count())
    later_loads_window = (
        station_window("obs_date")
        .orderBy(desc("loaded_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _daily_profiles_per_load(observations, measure, num_partitions)
        .repartition(num_partitions, *STATION)
        .withColumn(
            "revised", coalesce(bit_or("hour_bits").over(later_loads_window), lit(0))
        )
        .transform(unfold_hours, measure)
        .filter(bit_get("revised", "hour") == 0)
        .select(*STATION, "obs_date", "hour", "epoch_hour", measure)
    )


def _daily_profiles_per_load(
    observations: DataFrame, measure: str, num_partitions: int
) -> DataFrame:
    """Build a ``profile`` array and a bitmask of populated hours per station, date and load.

    Among loads covering the same hours, only the latest is kept, so reruns add no rows.
    """
    hour_bit = expr(f"if({measure} IS NULL, NULL, shiftleft(1, hour))")
    dedup_window = Window.partitionBy("obs_date", *STATION, "hour_bits").orderBy(
        desc("loaded_at")
    )
    return (
        filter_valid_times(observations)
        .withColumn(measure, parse_measure(measure))
        .groupBy(*STATION, "obs_date", "loaded_at")
        .agg(_build_hourly_profile(measure), bit_or(hour_bit).alias("hour_bits"))
        .filter(col("hour_bits").isNotNull())
        .repartition(num_partitions, "obs_date", *STATION, "hour_bits")
        .withColumn("age", row_number().over(dedup_window))
        .filter("age = 1")
    )


def reported_hours(observations: DataFrame) -> DataFrame:
    """Return one row per station and valid reported hour, with its earliest ``loaded_at``.

    As in ``hourly_series``, hours are shuffled as daily arrays and end up partitioned by station.
    """
    null_sentinel = lit("0001-01-01").cast("timestamp_ntz")
    return (
        filter_valid_times(observations)
        .withColumn("loaded_at", coalesce("loaded_at", null_sentinel))
        .groupBy(*STATION, "obs_date")
        .agg(_build_hourly_profile("loaded_at", "min"))
        .repartition(
            task_count(observations.sparkSession, observations.count()), *STATION
        )
        .transform(unfold_hours, "loaded_at")
        .withColumn("loaded_at", nullif("loaded_at", null_sentinel))
    )


def _build_hourly_profile(column: str, agg_func: str = "max") -> Column:
    hourly_aggs = ", ".join(
        f"{agg_func}(if(hour = {hour}, {column}, NULL))" for hour in range(24)
    )
    return expr(f"array({hourly_aggs}) AS profile")


def aggregate_daily_profiles(
    series: DataFrame, measure: str = "temperature"
) -> DataFrame:
    """Build a ``profile`` array per station and ``obs_date``, with a value or null for each hour."""
    return series.groupBy(*STATION, "obs_date").agg(_build_hourly_profile(measure))


def unfold_hours(days: DataFrame, measure: str = "temperature") -> DataFrame:
    """Explode ``profile`` into one row per non-null value, adding ``hour`` and ``epoch_hour``."""
    exploded = days.select("*", posexplode("profile").alias("hour", measure)).drop(
        "profile"
    )
    non_null_rows = exploded.filter(col(measure).isNotNull())
    return non_null_rows.withColumn("epoch_hour", epoch_hour("obs_date", col("hour")))


def daily_temperatures(observations: DataFrame) -> DataFrame:
    """Aggregate hourly temperatures for each station and date with at least one value.

    Columns: ``obs_date`` with its ``year`` and ``month``, the number of ``hours`` with a value,
    and their ``low``, ``high`` and ``total``.
    """
    daily_groups = hourly_series(observations).groupBy(*STATION, "obs_date")
    return daily_groups.agg(
        year("obs_date").alias("year"),
        month("obs_date").alias("month"),
        count("*").alias("hours"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
        F.sum("temperature").alias("total"),
    )


def monthly_temperatures(observations: DataFrame) -> DataFrame:
    """Roll up ``daily_temperatures`` by ``year`` and ``month``, and add ``mean_temperature``."""
    monthly_groups = daily_temperatures(observations).groupBy(*STATION, "year", "month")
    return monthly_groups.agg(
        F.sum("hours").alias("hours"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("total").alias("total"),
    ).withColumn("mean_temperature", col("total") / col("hours"))

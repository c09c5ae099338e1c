"""Continuous reporting periods that can be computed incrementally and merged later."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from skyledger.functions.times import timestamp_to_epoch_hour, epoch_hour_to_timestamp
from skyledger.operators.hourly import filter_valid_times, station_window
from skyledger.schema import STATION

# A reporting gap of at least this many hours ends a period.
BREAK_HOURS = 24


def daily_periods(readings: DataFrame) -> DataFrame:
    """Return one partial period per station and date. Gaps within a date are too short to end one."""
    daily_groups = filter_valid_times(readings).groupBy(*STATION, "obs_date")
    return daily_groups.agg(
        epoch_hour_to_timestamp(F.min("epoch_hour")).alias("started_at"),
        epoch_hour_to_timestamp(F.max("epoch_hour")).alias("ended_at"),
        count("*").alias("row_count"),
    ).drop("obs_date")


def merge_periods(periods: DataFrame) -> DataFrame:
    """Merge each station's periods that overlap or are less than ``BREAK_HOURS`` apart."""
    time_window = station_window().orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_hours = timestamp_to_epoch_hour(col("started_at")) - timestamp_to_epoch_hour(
        col("reached")
    )
    return (
        periods.withColumn("reached", max_previous_end)
        .withColumn("period", count_if(gap_hours >= BREAK_HOURS).over(time_window))
        .groupBy(*STATION, "period")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("period")
    )

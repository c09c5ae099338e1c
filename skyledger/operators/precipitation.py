"""Precipitation per station, in tenths of a millimetre. Trace amounts count as 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from skyledger.functions.times import (
    epoch_hour_to_date,
    earliest_argmax,
    epoch_hour_to_timestamp,
)
from skyledger.operators.hourly import (
    hourly_series,
    hourly_values,
    station_window,
    consecutive_date_run_id,
)
from skyledger.schema import MISSING, STATION

# Minimum daily totals: 1 mm for a wet day and 10 mm for a heavy precipitation day.
WET_DAY_THRESHOLD = 10
HEAVY_DAY_THRESHOLD = 100


def _non_negative_amount(measure: str) -> Column:
    return when(col(measure) < 0, 0).otherwise(col(measure))


def daily_precipitation(observations: DataFrame) -> DataFrame:
    """Return the ``total`` and number of six-hour ``periods`` with data per station and ``obs_date``.

    Periods end at 06:00, 12:00, 18:00 and 24:00. Each uses the six-hour report at its end, falling
    back to the sum of its one-hour reports, to avoid double counting.
    """
    missing_sentinel = str(MISSING)
    reports = observations.filter(
        (col("one_hr_prep") != missing_sentinel)
        | (col("six_hr_prep") != missing_sentinel)
    )
    hour = col("epoch_hour")
    six_hour_report = F.max(when(hour % 6 == 0, _non_negative_amount("six_hr_prep")))
    periods = (
        hourly_values(reports, "one_hr_prep", "six_hr_prep")
        .withColumn("obs_date", epoch_hour_to_date(hour - 1))
        .repartition(*STATION)
        .groupBy(*STATION, "obs_date", ceil(hour / 6))
        .agg(
            coalesce(six_hour_report, F.sum(_non_negative_amount("one_hr_prep"))).alias(
                "amount"
            )
        )
        .filter(col("amount").isNotNull())
    )
    return periods.groupBy(*STATION, "obs_date").agg(
        count("*").alias("periods"), F.sum("amount").alias("total")
    )


def monthly_precipitation(observations: DataFrame) -> DataFrame:
    """Return the total, wet day count and maximum daily total per station and month."""
    year = F.year("obs_date").alias("year")
    month = F.month("obs_date").alias("month")
    return (
        daily_precipitation(observations)
        .groupBy(*STATION, year, month)
        .agg(
            F.sum("periods").alias("periods"),
            F.sum("total").alias("total"),
            count_if(col("total") >= WET_DAY_THRESHOLD).alias("wet_days"),
            F.max("total").alias("max_day"),
        )
    )


def yearly_precipitation_indices(observations: DataFrame) -> DataFrame:
    """Compute drought and heavy precipitation indices per station and year.

    ``wet_day_intensity`` is the mean total on wet days, and ``max_five_days`` is the maximum rolling
    five-day total within the year. A date with no data ends a dry or wet spell.
    """
    total, is_wet = col("total"), col("wet")
    five_day_window = (
        station_window("year").orderBy(unix_date("obs_date")).rangeBetween(-4, 0)
    )
    return (
        daily_precipitation(observations)
        .withColumns({"year": F.year("obs_date"), "wet": total >= WET_DAY_THRESHOLD})
        .withColumn("five_days", F.sum(total).over(five_day_window))
        .withColumn("spell", consecutive_date_run_id(station_window("year", "wet")))
        .withColumn(
            "spell_days", count("*").over(station_window("year", "wet", "spell"))
        )
        .groupBy(*STATION, "year")
        .agg(
            count("*").alias("days"),
            F.sum(total).alias("total"),
            count_if(is_wet).alias("wet_days"),
            count_if(total >= HEAVY_DAY_THRESHOLD).alias("heavy_days"),
            avg(when(is_wet, total)).alias("wet_day_intensity"),
            F.max("five_days").alias("max_five_days"),
            F.max(when(is_wet, 0).otherwise(col("spell_days"))).alias(
                "longest_dry_spell"
            ),
            F.max(when(is_wet, col("spell_days")).otherwise(0)).alias(
                "longest_wet_spell"
            ),
        )
    )


def heaviest_precipitation(
    observations: DataFrame, durations: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Return the peak rolling sum of one-hour reports and its end time per station, year and duration.

    A window belongs to the year in which it ends. Ties go to the earliest window.
    """
    time_window = station_window().orderBy("epoch_hour")
    rolling_sums = {
        f"over_{hours}": F.sum(_non_negative_amount("one_hr_prep")).over(
            time_window.rangeBetween(1 - hours, 0)
        )
        for hours in durations
    }
    peaks = [
        struct(
            lit(hours).alias("duration_hours"),
            F.max(name).alias("amount"),
            epoch_hour_to_timestamp(
                earliest_argmax(col(name), col("epoch_hour"))
            ).alias("ended_at"),
        )
        for hours, name in zip(durations, rolling_sums, strict=True)
    ]
    return (
        hourly_series(observations, "one_hr_prep")
        .withColumns(rolling_sums)
        .groupBy(*STATION, F.year("obs_date").alias("year"))
        .agg(array(*peaks).alias("peaks"))
        .select(*STATION, "year", inline("peaks"))
    )

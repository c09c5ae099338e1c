"""Temperature statistics per station, from hourly values. Units are tenths of a degree."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    expr,
    month,
    row_number,
    sort_array,
    stddev_samp,
    unix_date,
    when,
)

from skyledger.functions.times import (
    epoch_hour_to_date,
    earliest_argmax,
    epoch_hour_to_timestamp,
)
from skyledger.operators.hourly import (
    daily_temperatures,
    hourly_series,
    hourly_values,
    monthly_temperatures,
    station_window,
    consecutive_date_run_id,
)
from skyledger.schema import STATION


def daily_summaries(observations: DataFrame) -> DataFrame:
    """Aggregate temperature, dew point, pressure and wind speed per station and date.

    Dates with no value for any of the four measures are omitted.
    """
    measures = ["temperature", "dew", "sea_level", "wind_speed"]
    return (
        hourly_values(observations, *measures)
        .dropna(how="all", subset=measures)
        .groupBy(*STATION, epoch_hour_to_date(col("epoch_hour")).alias("obs_date"))
        .agg(
            count("temperature").alias("temperature_hours"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            avg("temperature").alias("mean_temperature"),
            avg("dew").alias("mean_dew"),
            avg("sea_level").alias("mean_sea_level"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )


def monthly_anomalies(observations: DataFrame) -> DataFrame:
    """Compute each station's monthly temperature anomaly and year-over-year change.

    The anomaly is relative to the normal: the average of the station's own means for that calendar
    month across all years.
    """
    month_window = station_window("month")
    previous_year_window = month_window.orderBy("year").rangeBetween(-1, -1)
    mean = col("mean_temperature")
    return monthly_temperatures(observations).select(
        *STATION,
        "year",
        "month",
        "hours",
        mean,
        avg(mean).over(month_window).alias("normal"),
        count(mean).over(month_window).alias("normal_years"),
        (mean - avg(mean).over(month_window)).alias("anomaly"),
        (mean - F.max(mean).over(previous_year_window)).alias("yearly_change"),
    )


def station_extremes(observations: DataFrame) -> DataFrame:
    """Return each station's period of record, all-time extremes and when they first occurred."""
    hour = col("epoch_hour")
    temperature = col("temperature")
    return (
        hourly_series(observations)
        .groupBy(*STATION)
        .agg(
            epoch_hour_to_timestamp(F.min(hour)).alias("first_at"),
            epoch_hour_to_timestamp(F.max(hour)).alias("last_at"),
            count("*").alias("hours"),
            F.max(temperature).alias("max_temperature"),
            epoch_hour_to_timestamp(earliest_argmax(temperature, hour)).alias("max_at"),
            F.min(temperature).alias("min_temperature"),
            epoch_hour_to_timestamp(
                earliest_argmax(-temperature.cast("long"), hour)
            ).alias("min_at"),
        )
    )


def hourly_normals(observations: DataFrame) -> DataFrame:
    """Compute mean, stddev and exact percentiles per station, calendar month and hour of day.

    A group has at most 31 values per year, so it is safe to collect and sort in memory.
    """
    stats = (
        hourly_series(observations)
        .groupBy(*STATION, month("obs_date").alias("month"), "hour")
        .agg(
            count("*").alias("readings"),
            avg("temperature").alias("mean_temperature"),
            stddev_samp("temperature").alias("stddev_temperature"),
            sort_array(collect_list("temperature")).alias("sorted"),
        )
    )
    percentiles = {
        f"p{percent}": expr(f"sorted[int(({percent} * readings - 1) div 100)]")
        for percent in (10, 50, 90)
    }
    return stats.withColumns(percentiles).drop("sorted")


def rolling_day_temperature(observations: DataFrame) -> DataFrame:
    """Return each hourly temperature with its trailing 24-hour count, mean, min and max."""
    trailing_24h_window = station_window().orderBy("epoch_hour").rangeBetween(-23, 0)
    return hourly_series(observations).select(
        *STATION,
        epoch_hour_to_timestamp(col("epoch_hour")).alias("observed_at"),
        "temperature",
        count("temperature").over(trailing_24h_window).alias("readings_24h"),
        avg("temperature").over(trailing_24h_window).alias("mean_24h"),
        F.min("temperature").over(trailing_24h_window).alias("min_24h"),
        F.max("temperature").over(trailing_24h_window).alias("max_24h"),
    )


def heat_waves(
    observations: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days whose high exceeds the station's own ``percentile`` of highs."""
    rank_window = station_window().orderBy("high")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    meets_percentile = 100 * row_number().over(rank_window) >= percentile * count(
        "*"
    ).over(full_window)
    return (
        daily_temperatures(observations)
        .withColumn("upper_high", when(meets_percentile, col("high")))
        .withColumn("threshold", F.min("upper_high").over(station_window()))
        .filter(col("high") > col("threshold"))
        .withColumn("spell", consecutive_date_run_id(station_window()))
        .groupBy(*STATION, "spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").alias("days"),
            F.max("threshold").alias("threshold"),
            F.max("high").alias("peak_temperature"),
        )
        .filter(col("days") >= min_days)
        .drop("spell")
    )


def record_breaking_days(observations: DataFrame) -> DataFrame:
    """Return the days that broke a station's previous record high for the calendar month."""
    prior_days_window = (
        station_window("month")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_record_day = earliest_argmax(col("high"), unix_date("obs_date")).over(
        prior_days_window
    )
    return (
        daily_temperatures(observations)
        .select(
            *STATION,
            "obs_date",
            col("high").alias("max_temperature"),
            F.max("high").over(prior_days_window).alias("previous_record"),
            date_from_unix_date(previous_record_day).alias("previous_date"),
        )
        .filter(col("max_temperature") > col("previous_record"))
    )


def degree_days(observations: DataFrame, base_temperature: int = 180) -> DataFrame:
    """Compute monthly and year-to-date heating and cooling degree days per station.

    Each day contributes the difference between its min/max midpoint and ``base_temperature``.
    """
    deviation = (col("low").cast("long") + col("high")) / 2 - base_temperature
    monthly_totals = (
        daily_temperatures(observations)
        .groupBy(*STATION, "year", "month")
        .agg(
            count("*").alias("days"),
            F.sum(when(deviation < 0, -deviation).otherwise(0.0)).alias("heating"),
            F.sum(when(deviation > 0, deviation).otherwise(0.0)).alias("cooling"),
        )
    )
    ytd_window = station_window("year").orderBy("month")
    return monthly_totals.withColumns(
        {
            f"{name}_to_date": F.sum(name).over(ytd_window)
            for name in ("heating", "cooling")
        }
    )


def yearly_climate_indices(observations: DataFrame) -> DataFrame:
    """Count frost days, ice days, summer days and tropical nights per station and year.

    Also computes the mean daily range and the longest run of frost-free dates within the year.
    """
    low, high = col("low"), col("high")
    return (
        daily_temperatures(observations)
        .withColumn("frost", low < 0)
        .withColumn("spell", consecutive_date_run_id(station_window("year", "frost")))
        .withColumn(
            "spell_days", count("*").over(station_window("year", "frost", "spell"))
        )
        .groupBy(*STATION, "year")
        .agg(
            count("*").alias("days"),
            count_if("frost").alias("frost_days"),
            count_if(high < 0).alias("ice_days"),
            count_if(high > 250).alias("summer_days"),
            count_if(low > 200).alias("tropical_nights"),
            avg(high.cast("long") - low).alias("mean_daily_range"),
            F.max(when(low < 0, 0).otherwise(col("spell_days"))).alias(
                "longest_frost_free"
            ),
        )
    )

"""Gap and fault detection for station records. Temperatures are in tenths of a degree."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    year,
)

from skyledger.functions.measures import is_plausible, parse_measure
from skyledger.functions.times import (
    earliest_argmax,
    epoch_hour,
    epoch_hour_to_timestamp,
    is_valid_hour,
    valid_date,
)
from skyledger.operators.hourly import filter_valid_times, hourly_series, station_window
from skyledger.schema import MEASURES, STATION, STATION_HOUR


def implausible_values(readings: DataFrame) -> DataFrame:
    """Return one row per reading and failed check.

    The checks are a physical range check named after each measure,
    "dew_above_temperature", and "time" for an invalid observation time.
    """
    checks = {
        **{name: (~is_plausible(name), col(name)) for name in MEASURES},
        "dew_above_temperature": (col("dew") > col("temperature"), col("dew")),
        "time": (~is_valid_hour(), lit(None).cast("int")),
    }
    findings = [
        when(failed, struct(lit(name).alias("failed_check"), value.alias("bad_value")))
        for name, (failed, value) in checks.items()
    ]
    # Nearly every row passes, so only build the findings array for rows that fail.
    any_failed = reduce(or_, (failed for failed, _ in checks.values()))
    return (
        readings.withColumns({name: parse_measure(name) for name in MEASURES})
        .select(
            *STATION_HOUR, explode(when(any_failed, array(*findings))).alias("finding")
        )
        .filter(col("finding").isNotNull())
        .select(*STATION_HOUR, "finding.*")
    )


def reporting_gaps(observations: DataFrame, longer_than_days: int = 1) -> DataFrame:
    """Return gaps of more than ``longer_than_days`` between a station's consecutive temperatures.

    ``reported_hours`` distinguishes a sensor failure, where rows still arrive, from a full outage.
    These gaps cannot fit within one date, so each date is pre-aggregated to its first and last hour
    with a temperature and a bitmask of the hours that have a row.
    """
    measured_hour = when(parse_measure("temperature").isNotNull(), col("hour"))
    daily_df = (
        filter_valid_times(observations)
        .withColumn("measured", measured_hour)
        .groupBy(*STATION, "obs_date")
        .agg(
            expr("bit_or(shiftleft(1, hour)) AS hour_bits"),
            F.min("measured").alias("first"),
            F.max("measured").alias("last"),
        )
    )
    time_window = station_window().orderBy("obs_date")
    cumulative_reports = F.sum(bit_count("hour_bits")).over(time_window)

    def build_gap_boundary(hour_col: str) -> Column:
        reports_before = cumulative_reports - expr(
            f"bit_count(shiftright(hour_bits, {hour_col}))"
        )
        boundary_hour = epoch_hour("obs_date", col(hour_col)).cast("long")
        return struct(boundary_hour.alias("hour"), reports_before.alias("reports"))

    gap_start = col("before")
    gap_end = col("opening")
    return (
        daily_df.withColumns(
            {
                "opening": build_gap_boundary("first"),
                "closing": build_gap_boundary("last"),
            }
        )
        .filter(col("first").isNotNull())
        .withColumn("before", lag("closing").over(time_window))
        .filter(gap_end["hour"] - gap_start["hour"] > 24 * longer_than_days)
        .select(
            *STATION,
            epoch_hour_to_timestamp(gap_start["hour"]).alias("last_before"),
            epoch_hour_to_timestamp(gap_end["hour"]).alias("first_after"),
            (gap_end["hour"] - gap_start["hour"] - 1).alias("missing_hours"),
            (gap_end["reports"] - gap_start["reports"] - 1).alias("reported_hours"),
        )
    )


def mark_spikes(
    series: DataFrame, jump: int = 150, within_hours: int | Column = 6
) -> DataFrame:
    """Add the previous and next temperatures and a ``spike`` flag to an hourly series.

    A spike is more than ``jump`` above both adjacent readings or more than ``jump`` below both,
    with neither reading more than ``within_hours`` away.
    """
    time_window = station_window().orderBy("epoch_hour")
    hour = col("epoch_hour")
    temperature = col("temperature").cast("long")
    with_adjacent_df = series.select(
        "*",
        lag("temperature").over(time_window).alias("previous_temperature"),
        lead("temperature").over(time_window).alias("next_temperature"),
        (hour - lag(hour).over(time_window)).alias("since"),
        (lead(hour).over(time_window) - hour).alias("until"),
    )
    adjacent_cols = ("previous_temperature", "next_temperature")
    within_max_gap = (col("since") <= within_hours) & (col("until") <= within_hours)
    exceeds_jump = (temperature - greatest(*adjacent_cols) > jump) | (
        least(*adjacent_cols) - temperature > jump
    )
    return with_adjacent_df.withColumn(
        "spike", (within_max_gap & exceeds_jump).eqNullSafe(True)
    ).drop("since", "until")


def temperature_spikes(
    observations: DataFrame, jump: int = 150, within_hours: int = 6
) -> DataFrame:
    """Return the readings flagged as spikes by ``mark_spikes``."""
    flagged_df = mark_spikes(hourly_series(observations), jump, within_hours)
    return flagged_df.filter("spike").select(
        *STATION,
        epoch_hour_to_timestamp(col("epoch_hour")).alias("observed_at"),
        "temperature",
        "previous_temperature",
        "next_temperature",
    )


def number_constant_runs(series: DataFrame, within_hours: int = 6) -> DataFrame:
    """Add a ``run`` id shared by consecutive equal temperatures at most ``within_hours`` apart."""
    time_window = station_window().orderBy("epoch_hour")
    same_value = col("temperature") == lag("temperature").over(time_window)
    within_max_gap = (
        col("epoch_hour") - lag("epoch_hour").over(time_window) <= within_hours
    )
    flagged_df = series.withColumn(
        "run", when(same_value & within_max_gap, 0).otherwise(1)
    )
    cumulative_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return flagged_df.withColumn("run", F.sum("run").over(cumulative_window))


def stuck_sensor_runs(
    observations: DataFrame, min_hours: int = 24, within_hours: int = 6
) -> DataFrame:
    """Return periods of at least ``min_hours`` in which a station reported a constant temperature."""
    first_hour = F.min("epoch_hour")
    last_hour = F.max("epoch_hour")
    return (
        number_constant_runs(hourly_series(observations), within_hours)
        .groupBy(*STATION, "run", "temperature")
        .agg(
            first_hour.alias("first"),
            last_hour.alias("last"),
            count("*").alias("readings"),
        )
        .filter(col("last") - col("first") >= min_hours)
        .select(
            *STATION,
            epoch_hour_to_timestamp(col("first")).alias("started_at"),
            epoch_hour_to_timestamp(col("last")).alias("ended_at"),
            "temperature",
            "readings",
        )
    )


def fill_short_gaps(observations: DataFrame, max_step_hours: int = 6) -> DataFrame:
    """Return hourly temperatures, linearly interpolating gaps of up to ``max_step_hours``."""
    time_window = station_window().orderBy("epoch_hour")
    hours_to_next = lead("epoch_hour").over(time_window) - col("epoch_hour")
    temperature = col("temperature").cast("double")
    segments = hourly_series(observations).select(
        "*",
        when(hours_to_next <= max_step_hours, hours_to_next)
        .otherwise(1)
        .alias("steps"),
        coalesce(lead("temperature").over(time_window) - temperature, lit(0.0)).alias(
            "rise"
        ),
    )
    step = col("step")
    return segments.withColumn(
        "step", explode(sequence(lit(0), col("steps") - 1))
    ).select(
        *STATION,
        epoch_hour_to_timestamp(col("epoch_hour") + step).alias("observed_at"),
        (temperature + col("rise") * step / col("steps")).alias("temperature"),
        (step > 0).alias("filled"),
    )


def flag_temperature_faults(
    observations: DataFrame, stuck_hours: int = 24
) -> DataFrame:
    """Return hourly temperatures with ``fault``: "implausible", "spike", "stuck", or null if valid.

    Spike detection compares readings up to twice the station's local reporting interval apart, to
    allow for one missed report. This limit is clamped to between 6 and 48 hours. A reading at the
    edge of an outage is a spike if it deviates sharply from the two readings on its other side.
    """
    time_window = station_window().orderBy("epoch_hour")
    hour = col("epoch_hour")
    # Estimate the reporting interval as the median of the five intervals around a reading.
    intervals = array_sort(collect_list("step").over(time_window.rowsBetween(-2, 2)))
    max_gap_hours = expr(
        "least(48, greatest(6, 2 * get(steps, (size(steps) - 1) div 2)))"
    )
    series = (
        hourly_series(observations)
        .withColumn("step", hour - lag(hour).over(time_window))
        .withColumn("steps", intervals)
        .withColumn("reach", max_gap_hours)
        .drop("steps")
        .withColumn("edge_spike", _is_edge_spike(1) | _is_edge_spike(-1))
    )
    run_window = station_window("run")
    run_hours = F.max("epoch_hour").over(run_window) - F.min("epoch_hour").over(
        run_window
    )
    fault = (
        when(~is_plausible("temperature"), "implausible")
        .when(col("spike") | col("edge_spike"), "spike")
        .when(run_hours >= stuck_hours, "stuck")
    )
    flagged_df = number_constant_runs(mark_spikes(series, within_hours=col("reach")))
    return flagged_df.select(
        *STATION, "obs_date", "hour", "epoch_hour", "temperature", fault.alias("fault")
    )


def _is_edge_spike(direction: int, jump: int = 150) -> Column:
    """Flag a spike against the two readings in ``direction`` if only that side is within ``reach``."""
    time_window = station_window().orderBy("epoch_hour")

    def is_within_max_gap(offset: int) -> Column:
        gap_hours = F.abs(
            lead("epoch_hour", offset).over(time_window) - col("epoch_hour")
        )
        return (gap_hours <= abs(offset) * col("reach")).eqNullSafe(True)

    temperature = col("temperature").cast("long")
    adjacent_values = [
        lead("temperature", offset).over(time_window)
        for offset in (direction, 2 * direction)
    ]
    exceeds_jump = (temperature - greatest(*adjacent_values) > jump) | (
        least(*adjacent_values) - temperature > jump
    )
    return (
        ~is_within_max_gap(-direction)
        & is_within_max_gap(direction)
        & is_within_max_gap(2 * direction)
        & exceeds_jump
    )


def filter_fault_free_temperatures(observations: DataFrame) -> DataFrame:
    """Return the hourly temperatures not flagged by ``flag_temperature_faults``.

    Rows dated after their load date, for example because of a mistyped year, are also excluded.
    """
    is_future_dated = (valid_date() > col("loaded_at").cast("date")).eqNullSafe(True)
    flagged_df = flag_temperature_faults(observations.filter(~is_future_dated))
    return flagged_df.filter(col("fault").isNull()).drop("fault")


def screened_yearly_max(observations: DataFrame) -> DataFrame:
    """Return each station's yearly maximum with and without faulty readings, plus fault counts."""
    fault = col("fault")
    valid_temperature = when(fault.isNull(), col("temperature"))
    return (
        flag_temperature_faults(observations)
        .groupBy(*STATION, year("obs_date").alias("year"))
        .agg(
            count("*").alias("hours"),
            count_if(fault == "implausible").alias("implausible_hours"),
            count_if(fault == "spike").alias("spike_hours"),
            count_if(fault == "stuck").alias("stuck_hours"),
            F.max("temperature").alias("unscreened_max"),
            F.max(valid_temperature).alias("max_temperature"),
            epoch_hour_to_timestamp(
                earliest_argmax(valid_temperature, col("epoch_hour"))
            ).alias("max_at"),
        )
    )

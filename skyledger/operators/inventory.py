"""Inventory, data profiling and load history reports for the store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    first,
    floor,
    inline,
    lag,
    lit,
    struct,
    when,
    year,
)

from skyledger.functions.measures import parse_measure
from skyledger.functions.text import parse_integer
from skyledger.functions.times import (
    timestamp_to_epoch_hour,
    epoch_hour_to_timestamp,
    hours_in_year,
    is_valid_hour,
)
from skyledger.operators.hourly import station_window, reported_hours
from skyledger.operators.skew import repartition_unskewed_groups
from skyledger.schema import (
    MEASURES,
    MISSING,
    STATION,
    STATION_HOUR,
    STATION_YEAR,
    YEAR_USAF,
)
from skyledger.session import small_split_settings
from skyledger.sources.scratch import checkpoint
from skyledger.years import YearRange


def year_row_counts(readings: DataFrame, years: YearRange) -> DataFrame:
    """Count rows, distinct USAF ids and stations for each year in a range, including empty years."""
    in_range = readings.filter(col("year").between(years.first, years.last))
    station_counts = in_range.groupBy(*STATION_YEAR).count()
    year_spine = readings.sparkSession.range(
        years.first, years.last + 1, numPartitions=1
    ).select(col("id").cast("int").alias("year"), lit(0).alias("count"))
    return (
        station_counts.unionByName(year_spine, allowMissingColumns=True)
        .groupBy("year")
        .agg(
            (F.sum("count") > 0).alias("present"),
            F.sum("count").alias("row_count"),
            count_distinct("usaf").alias("usaf_count"),
            count_if(col("count") > 0).alias("station_count"),
        )
    )


def station_history(readings: DataFrame) -> DataFrame:
    """Return row and day counts and temperature extremes per station-year, over all stored rows."""
    parsed = readings.withColumn("temperature", parse_measure("temperature"))
    return parsed.groupBy(*STATION, "year").agg(
        count("*").alias("row_count"),
        count_distinct("month", "day").alias("days"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def measure_profile(readings: DataFrame) -> DataFrame:
    """Profile each measure per year and USAF id.

    Reports valid, missing and unparseable counts, plus the min, max and mean of the valid values.
    All measures are aggregated in wide format, so only the summaries need to be unpivoted.
    """

    def summarise_measure(name: str) -> Column:
        value = col(name)
        valid_value = when(value != MISSING, value)
        return struct(
            lit(name).alias("measure"),
            count(valid_value).alias("valid_count"),
            (count(value) - count(valid_value)).alias("missing_count"),
            (count("*") - count(value)).alias("unreadable_count"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
            avg(valid_value).alias("mean_value"),
        )

    parsed = readings.withColumns({name: parse_integer(col(name)) for name in MEASURES})
    summaries = parsed.groupBy(*YEAR_USAF).agg(
        array(*map(summarise_measure, MEASURES)).alias("summaries")
    )
    return summaries.select(*YEAR_USAF, inline("summaries"))


def station_inventory(readings: DataFrame) -> DataFrame:
    """Count each station's distinct valid hours per month and compute its yearly completeness."""
    daily_counts = (
        readings.filter(is_valid_hour())
        .groupBy(*STATION, "year", "month", "day")
        .agg(expr("bit_count(bit_or(shiftleft(1, hour))) AS hours"))
    )
    monthly_aggs = [
        expr(f"sum(if(month = {m}, hours, 0)) AS m{m:02}") for m in range(1, 13)
    ]
    yearly_counts = daily_counts.groupBy(*STATION, "year").agg(
        *monthly_aggs, F.sum("hours").alias("hours")
    )
    return yearly_counts.withColumn(
        "completeness", col("hours") / hours_in_year(col("year"))
    )


def reporting_schedules(observations: DataFrame) -> DataFrame:
    """Infer the reporting interval of each station-year and measure how reliably it was met.

    ``interval_hours`` is the most frequent gap between reported hours, or the shortest on ties.
    ``missed_reports`` counts the reports expected within longer gaps. A station that reports every
    six hours, or only in summer, can therefore still have a ``reliability`` of 1. Station-years
    with a single report are omitted.
    """
    hour = col("epoch_hour")
    gap_hours = col("step")
    gap_count = col("steps")
    histogram = (
        reported_hours(observations)
        .withColumn("year", year("obs_date"))
        .withColumn("step", hour - lag(hour).over(station_window("year").orderBy(hour)))
        .filter(gap_hours.isNotNull())
        .groupBy(*STATION, "year", "step")
        .agg(
            count("*").alias("steps"),
            F.min(hour - gap_hours).alias("first"),
            F.max(hour).alias("last"),
        )
    )
    modal_interval = first(gap_hours).over(
        station_window("year").orderBy(gap_count.desc(), gap_hours)
    )
    report_count = F.sum(gap_count) + 1
    missed_count = F.sum(gap_count * floor((gap_hours - 1) / col("interval_hours")))
    return (
        histogram.withColumn("interval_hours", modal_interval)
        .groupBy(*STATION, "year", "interval_hours")
        .agg(
            epoch_hour_to_timestamp(F.min("first")).alias("first_at"),
            epoch_hour_to_timestamp(F.max("last")).alias("last_at"),
            report_count.alias("reports"),
            missed_count.alias("missed_reports"),
            (report_count / (report_count + missed_count)).alias("reliability"),
        )
    )


def repeated_hours(observations: DataFrame) -> DataFrame:
    """Find station-hours that are stored more than once. ``versions`` is 1 for exact duplicates.

    Each station-year is sorted once in a task of bounded size, and only its duplicate rows reach
    the distinct counts. Skewed station-years that are too large for one task skip this filter and
    rely on partial aggregation instead.
    """
    unskewed, skewed = repartition_unskewed_groups(
        observations.dropna(subset=STATION_HOUR), STATION_YEAR
    )
    rows_per_hour = count("*").over(Window.partitionBy(*STATION_HOUR))
    duplicates = (
        unskewed.withColumn("repeated", rows_per_hour > 1)
        .filter("repeated")
        .drop("repeated")
    )
    hourly_stats = (
        duplicates.union(skewed)
        .groupBy(*STATION_HOUR)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*MEASURES)).alias("versions"),
            count_distinct("loaded_at").alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    with small_split_settings(observations.sparkSession):
        return checkpoint(hourly_stats.filter("row_count > 1"))


def late_loads(observations: DataFrame) -> DataFrame:
    """Report each load's new station-hours, their ingestion delay and how many arrived late.

    An hour is late if a later hour for the same station arrived in an earlier load. Hours dated
    after their first load are misdated: they are not counted and do not mark other hours as late.
    """
    delay = timestamp_to_epoch_hour(col("loaded_at")) - col("epoch_hour")
    arrivals = (
        reported_hours(observations)
        .withColumn("delay", delay)
        .filter(col("delay") >= 0)
    )
    later_hours_window = (
        station_window()
        .orderBy(desc("epoch_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        arrivals.withColumn(
            "late", F.min("loaded_at").over(later_hours_window) < col("loaded_at")
        )
        .groupBy("loaded_at")
        .agg(
            count("*").alias("new_hours"),
            count_if("late").alias("late_hours"),
            avg("delay").alias("mean_delay_hours"),
            F.max("delay").cast("long").alias("max_delay_hours"),
        )
    )

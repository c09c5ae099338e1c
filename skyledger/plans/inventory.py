"""Coverage and profiling reports for the stored observations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.summaries import add_coverage_sketches
from skyledger.operators import inventory, register, sketches
from skyledger.sources.scratch import new_folder
from skyledger.sources.tables import (
    read_observations_and_stations,
    read_observations,
    read_table,
)
from skyledger.years import YearRange


def year_row_counts(
    spark: SparkSession,
    data_dir: str,
    first_year: str = "2013",
    last_year: str = "2020",
) -> DataFrame:
    """Count rows and stations for each year in a range, including years with no data."""
    years = YearRange.parse(first_year, last_year)
    return inventory.year_row_counts(read_observations(spark, data_dir), years)


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure's completeness, range and mean per year and usaf."""
    return inventory.measure_profile(read_observations(spark, data_dir))


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours reported per station and month."""
    return inventory.station_inventory(read_observations(spark, data_dir))


def reporting_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each station's reporting interval per year, and count missed reports."""
    return inventory.reporting_schedules(read_observations(spark, data_dir))


def station_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete entries and mismatches between the register, station list and store."""
    station_list = read_table(spark, data_dir, "station_list")
    return register.audit_register(
        *read_observations_and_stations(spark, data_dir), station_list
    )


def repeated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours stored more than once, distinguishing exact duplicates from conflicts."""
    return inventory.repeated_hours(read_observations(spark, data_dir))


def late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how far out of order each load's new hours arrived."""
    return inventory.late_loads(read_observations(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and station hours, per year and overall, from saved sketches."""
    saved_sketches = add_coverage_sketches(
        read_observations(spark, data_dir), new_folder(spark, "coverage")
    )
    return sketches.estimated_coverage(saved_sketches)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each measure's most frequent raw values to reveal sentinels, defaults and rounding."""
    return sketches.frequent_values(read_observations(spark, data_dir))

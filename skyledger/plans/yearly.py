"""Yearly temperature statistics per usaf, computed over all stored rows."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.analyse import YEARLY_MAX_STATEMENT, analyse, run_sql
from skyledger.jobs.maintain import migrate_to_typed
from skyledger.operators import sketches, yearly
from skyledger.plans.staging import starting_store
from skyledger.sources.scratch import checkpoint, new_folder
from skyledger.sources.store import Layout, Store
from skyledger.sources.tables import read_observations, read_table
from skyledger.years import YearRange


def yearly_max_temperature(
    spark: SparkSession,
    data_dir: str,
    first_year: str = "2018",
    last_year: str = "2018",
) -> DataFrame:
    """Stage the observations as an ORC store, and report each usaf's maximum per year."""
    years = YearRange.parse(first_year, last_year)
    store = starting_store(spark, data_dir, Layout.BY_STATION)
    return analyse(spark, store.path, years.first, years.last).maxima


def yearly_max_from_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all yearly maxima from the ORC footers of a typed store partitioned by station.

    If the data folder has no such store, the observations are first migrated to a scratch store.
    This previews the result of a migration at the cost of a full scan.
    """
    store = Store(spark, f"{data_dir}/store")
    if not store.has_footer_maxima():
        observations = read_observations(spark, data_dir)
        store = migrate_to_typed(
            observations, new_folder(spark, "typed"), Layout.BY_STATION
        )
    return store.footer_maxima("temperature")


def yearly_max_sql(
    spark: SparkSession,
    data_dir: str,
    first_year: str = "2016",
    last_year: str = "2018",
) -> DataFrame:
    """Compute yearly maxima with a SQL query over named views, passing the years as parameters."""
    years = YearRange.parse(first_year, last_year)
    parameters = {"first_year": years.first, "last_year": years.last}
    return run_sql(read_observations(spark, data_dir), YEARLY_MAX_STATEMENT, parameters)


def year_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a batch of year-range requests, and serve the valid ones from a single scan."""
    maxima = checkpoint(yearly.yearly_max(read_observations(spark, data_dir)))
    return yearly.process_year_requests(
        read_table(spark, data_dir, "year_requests"), maxima
    )


def temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored rows into numeric temperature readings."""
    return yearly.temperature_readings(read_observations(spark, data_dir))


def temperature_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every temperature within its usaf and year, hottest first."""
    return yearly.temperature_ranks(read_observations(spark, data_dir))


def hottest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records for the hours at which each usaf reached its yearly maximum."""
    return yearly.hottest_readings(read_observations(spark, data_dir))


def hottest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each year's ten hottest usaf ids, with their previous year's maximum and rank."""
    maxima = checkpoint(yearly.yearly_max(read_observations(spark, data_dir)))
    return yearly.hottest_stations(maxima)


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly temperature percentiles per usaf (more robust to spikes than maxima)."""
    return sketches.temperature_percentiles(read_observations(spark, data_dir))

"""Materialized summary tables that let downstream readers avoid scanning the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from skyledger.operators import climate, history, sketches, typical_year, yearly
from skyledger.operators.skew import prepare_skew_join_lookup
from skyledger.schema import STATION, STATION_YEAR, STORE_ORDER, YEAR_USAF
from skyledger.session import small_split_settings
from skyledger.sources import catalog
from skyledger.sources.filesystem import escape_glob
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.loads import create_append_writer
from skyledger.sources.scratch import checkpoint


def yearly_max_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of maximum temperature and temperature reading count per year and usaf."""
    schema = "year int, usaf string, max_temperature int, readings bigint"
    return KeyedTable(spark, folder, schema, YEAR_USAF)


def get_merged_loads(table: KeyedTable) -> DataFrame:
    """Return the ``loaded_at`` of every load merged into the table by ``refresh_yearly_max``."""
    return table.journal.read(
        "loads", "loaded_at timestamp_ntz", table.journal.entries()
    )


def refresh_yearly_max(table: KeyedTable, observations: DataFrame) -> bool:
    """Merge complete loads into the yearly max table and return whether any load was new.

    The refresh is idempotent: loads are recorded in the same commit as the updated rows, so a
    replayed load is not counted twice.
    """
    load_stats = yearly.max_and_count(observations, "loaded_at")
    merged_loads = prepare_skew_join_lookup(get_merged_loads(table))
    new_stats = checkpoint(
        load_stats.join(
            merged_loads,
            load_stats.loaded_at.eqNullSafe(merged_loads.loaded_at),
            "anti",
        )
    )
    if new_stats.isEmpty():
        return False
    existing_stats = table.read().join(new_stats, YEAR_USAF, "left_semi")
    updates = (
        existing_stats.unionByName(new_stats.drop("loaded_at"))
        .groupBy(*YEAR_USAF)
        .agg(
            F.max("max_temperature").alias("max_temperature"),
            F.sum("readings").alias("readings"),
        )
    )
    table.upsert(
        updates,
        table.journal.next_version(),
        loads=new_stats.select("loaded_at").distinct(),
    )
    return True


def publish_daily_summaries(observations: DataFrame, folder: str) -> DataFrame:
    """Write daily summaries as Parquet partitioned by ``year``, and return the written table."""
    daily_df = climate.daily_summaries(observations).withColumn(
        "year", year("obs_date")
    )
    return _write_partitioned(
        daily_df.hint("rebalance", *YEAR_USAF), folder, "year", [*STATION, "obs_date"]
    )


def publish_reading_history(observations: DataFrame, folder: str) -> DataFrame:
    """Write all versions of all readings as Parquet partitioned by ``year``, and return them."""
    parts = history.repartition_packed_readings(observations, STATION_YEAR)
    unskewed, skewed = map(history.reading_versions, parts)
    versions = unskewed.union(skewed.hint("rebalance", *YEAR_USAF))
    with small_split_settings(observations.sparkSession):
        written_df = _write_partitioned(
            versions, folder, "year", [*STORE_ORDER[1:], "version"]
        )
    return written_df.select(*versions.columns)


def publish_typical_years(observations: DataFrame, folder: str) -> DataFrame:
    """Write each station's typical year as Parquet partitioned by ``usaf``, and return them."""
    hourly_df = typical_year.typical_years(observations)
    written_df = _write_partitioned(
        hourly_df, folder, "usaf", ["wban", "month", "day", "hour"]
    )
    # Partition directory names do not distinguish an empty usaf from null.
    return written_df.select(*hourly_df.columns).fillna("", subset="usaf")


def _write_partitioned(
    df: DataFrame, folder: str, partition_col: str, sort_cols: list[str]
) -> DataFrame:
    df.sortWithinPartitions(partition_col, *sort_cols).write.partitionBy(
        partition_col
    ).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def publish_month_buckets(
    readings: DataFrame, table_name: str, folder: str
) -> DataFrame:
    """Publish readings as the month-bucketed table ``table_name``, and return that table."""
    spark = readings.sparkSession
    catalog.write_month_buckets(readings, table_name, folder)
    if not spark.catalog.tableExists(table_name):
        raise LookupError(f"the catalog does not list {table_name}")
    return catalog.read_month_buckets(spark, table_name)


def add_coverage_sketches(readings: DataFrame, folder: str) -> DataFrame:
    """Append yearly coverage sketches for new readings, and return all stored sketches."""
    new_sketches = sketches.coverage_sketches(readings)
    create_append_writer(new_sketches).parquet(folder)
    return readings.sparkSession.read.schema(new_sketches.schema).parquet(
        escape_glob(folder)
    )

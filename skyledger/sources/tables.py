"""Read the named Parquet tables in a data folder with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import LOADED_AT, OBSERVATION_SCHEMA
from skyledger.sources.filesystem import exists, escape_glob
from skyledger.sources.store import Store

TABLE_SCHEMAS = {
    "observations": OBSERVATION_SCHEMA,
    "raw_lines": "file_path string, line_no bigint, line string",
    "raw_files": "file_path string, modified_at timestamp_ntz",
    "station_list": "station_id string",
    "stations": (
        "station_id string, station_name string, country string, "
        "latitude double, longitude double, elevation double"
    ),
    "year_requests": "request_id bigint, args array<string>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of files."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all loaded observations with their load timestamps.

    Uses the ORC store at ``<data_dir>/store`` if it exists, and the Parquet table otherwise.
    """
    if not exists(spark, f"{data_dir}/store"):
        return read_table(spark, data_dir, "observations")
    return Store(spark, f"{data_dir}/store").read(LOADED_AT)


def read_observations_and_stations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the observations and the station metadata table."""
    return read_observations(spark, data_dir), read_table(spark, data_dir, "stations")

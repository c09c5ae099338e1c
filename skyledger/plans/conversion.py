"""Ingestion of raw lines into the store, and reports on the input files."""

from collections.abc import Iterable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skyledger.functions.measures import parse_measure
from skyledger.jobs.analyse import analyse
from skyledger.jobs.convert import convert
from skyledger.jobs.resume import ResumableConversion
from skyledger.operators import deliveries, parsing
from skyledger.plans.staging import delivered_folder
from skyledger.schema import READING_COLUMNS, STATION_YEAR
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.raw_folder import MAX_FILES_BY_NAME, RawFolder
from skyledger.sources.scratch import new_folder
from skyledger.sources.store import Layout, Store
from skyledger.sources.tables import read_observations, read_table
from skyledger.years import YearRange

DELIVERY_YEARS = YearRange(2016, 2018)


def _build_converted_store(
    spark: SparkSession, data_dir: str, years: Iterable[int]
) -> Store:
    """Stage the raw lines as text files and convert the listed stations into a new store."""
    raw = delivered_folder(spark, data_dir)
    store = Store(spark, new_folder(spark, "store"))
    stations = read_table(spark, data_dir, "station_list")
    convert(spark, years, stations, raw.path, store.path, regroup=False)
    return store


def convert_raw_to_orc(
    spark: SparkSession, data_dir: str, years: Iterable[int] = DELIVERY_YEARS
) -> DataFrame:
    """Convert the listed stations' text files into an ORC store, and read the store back."""
    return _build_converted_store(spark, data_dir, years).read()


def raw_files_to_yearly_max(
    spark: SparkSession,
    data_dir: str,
    first_year: str | int = DELIVERY_YEARS.first,
    last_year: str | int = DELIVERY_YEARS.last,
) -> DataFrame:
    """Convert the listed stations' text files, then compute yearly maxima from the new store."""
    years = YearRange.parse(first_year, last_year)
    store = _build_converted_store(spark, data_dir, years)
    return analyse(spark, store.path, years.first, years.last).maxima


def resume_conversion_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted conversion and count the stored rows after resuming.

    The first run commits one load and writes a second without marking it as finished. The next
    run completes the conversion, and a third is a no-op.
    """
    raw = RawFolder(spark, new_folder(spark, "raw"))
    raw.write(read_table(spark, data_dir, "raw_lines"))
    store = Store(spark, new_folder(spark, "store"), Layout.BY_YEAR)
    progress_dir = new_folder(spark, "progress")
    files_per_load = min(raw.files().count() // 3 + 1, MAX_FILES_BY_NAME)

    interrupted_run = ResumableConversion(raw, store, progress_dir, files_per_load)
    for index, load in enumerate(islice(interrupted_run.open_loads(), 2)):
        interrupted_run.write(load)
        if index == 0:
            interrupted_run.loads.finish(load)
    for _ in range(2):
        ResumableConversion(raw, store, progress_dir).run()

    max_temp = F.max(parse_measure("temperature")).alias("max_temperature")
    return (
        store.read().groupBy(*STATION_YEAR).agg(count("*").alias("row_count"), max_temp)
    )


def input_manifest(
    spark: SparkSession, data_dir: str, years: Iterable[int] = DELIVERY_YEARS
) -> DataFrame:
    """List requested files as present, empty or absent, along with any unrequested files."""
    return deliveries.build_manifest(
        deliveries.requested_files(read_table(spark, data_dir, "station_list"), years),
        read_table(spark, data_dir, "raw_files"),
        read_table(spark, data_dir, "raw_lines"),
    )


def parse_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw fixed-width lines into named string columns without validating them."""
    return parsing.split_fields(read_table(spark, data_dir, "raw_lines"))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each line rejected by conversion, with the first validation rule it fails."""
    quarantine = Quarantine(spark, new_folder(spark, "quarantine"))
    quarantine.append(parsing.rejected_lines(read_table(spark, data_dir, "raw_lines")))
    return quarantine.read()


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and defects per input file to identify files to request again."""
    return deliveries.file_quality(
        read_table(spark, data_dir, "raw_files"),
        read_table(spark, data_dir, "raw_lines"),
    )


def file_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five valid records of each input file."""
    return deliveries.preview_files(read_table(spark, data_dir, "raw_lines"))


def reconcile_raw_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, missing, duplicate and revised hours in the raw data relative to the store."""
    incoming = parsing.clean_readings(read_table(spark, data_dir, "raw_lines")).select(
        *READING_COLUMNS
    )
    return deliveries.reconcile(incoming, read_observations(spark, data_dir))

"""Backfills for the streaming jobs: tables are replayed in batches, with a restart after each."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.schema import MEASURES, STATION_HOUR
from skyledger.session import small_split_settings
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.scratch import new_folder
from skyledger.sources.store import Layout, Store
from skyledger.sources.tables import read_observations, read_table
from skyledger.streaming import daily, readings, temperatures
from skyledger.streaming.conversion import start_conversion
from skyledger.streaming.replay import replay_files, replay_observations


def _backfill(
    spark: SparkSession,
    data_dir: str,
    *jobs: Callable[..., StreamingQuery],
    measures: Sequence[str] = ("temperature",),
) -> str:
    """Replay observations through the jobs, each in a new folder, and return the first folder.

    Only the ``measures`` that the jobs read are included in the replay.
    """
    observations = read_observations(spark, data_dir).select(
        *STATION_HOUR, "loaded_at", *measures
    )
    folders = [new_folder(spark, job.__name__.removeprefix("start_")) for job in jobs]
    bound_jobs = [
        partial(job, folder=folder) for job, folder in zip(jobs, folders, strict=True)
    ]
    replay_observations(observations, *bound_jobs)
    return folders[0]


def stream_convert_to_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert text files as they arrive, quarantine invalid lines, and read the store back."""
    store = Store(spark, new_folder(spark, "store"), Layout.BY_YEAR)
    job = partial(
        start_conversion,
        store=store,
        quarantine=Quarantine(spark, new_folder(spark, "quarantine")),
        progress_dir=new_folder(spark, "progress"),
    )
    raw = RawFolder(spark, new_folder(spark, "raw"))
    replay_files(read_table(spark, data_dir, "raw_lines"), raw, job)
    return store.read()


def stream_yearly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each usaf's yearly maximum as rows arrive."""
    folder = _backfill(spark, data_dir, temperatures.start_yearly_max)
    return temperatures.read_yearly_max(spark, folder)


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings that are redelivered by reruns."""
    with small_split_settings(spark):
        folder = _backfill(
            spark, data_dir, readings.start_distinct_readings, measures=MEASURES
        )
    return readings.read_distinct_readings(spark, folder)


def stream_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily temperatures, finalised after two weeks, and store late rows separately."""
    jobs = daily.start_daily_temperature, daily.start_late_rows
    folder = _backfill(spark, data_dir, *jobs, measures=MEASURES)
    return daily.read_daily_temperature(spark, folder)


def stream_latest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's latest temperature by event time, so late rows cannot overwrite it."""
    folder = _backfill(spark, data_dir, temperatures.start_latest_temperature)
    return temperatures.read_latest_temperature(spark, folder)


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a load increases a usaf's yearly maximum."""
    folder = _backfill(spark, data_dir, temperatures.start_record_alerts)
    return temperatures.read_record_alerts(spark, folder)


def stream_reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's continuous reporting periods, merging them when late rows fill a gap."""
    folder = _backfill(spark, data_dir, readings.start_reporting_periods, measures=())
    return readings.read_reporting_periods(spark, folder)

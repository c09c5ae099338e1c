"""Exactly-once appends to plain directories, across failures and restarts."""

import secrets
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from skyledger.schema import FILE_SCHEMA
from skyledger.sources import filesystem
from skyledger.sources.journal import JournalEntry, Journal

LOAD_ID_SCHEMA = "load_id string"


def current_utc_literal() -> Column:
    """Return the current UTC time as a literal, so it stays fixed when a plan is re-executed."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def with_loaded_at(readings: DataFrame) -> DataFrame:
    """Add the current time as ``loaded_at``, so readings loaded later can supersede these."""
    return readings.withColumn("loaded_at", current_utc_literal())


def collect_years(readings: DataFrame) -> list[int]:
    """Collect the distinct years. The year field has four characters, so the result is bounded."""
    return readings.agg(collect_set("year")).first()[0]


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that appends ``df`` without committing leftover output from other jobs.

    Hadoop's committer publishes every finished task in its staging directory, including those left
    by a killed job. A random attempt ID gives this job its own staging directory.
    """
    attempt_id = secrets.randbelow(2**31)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


@dataclass(frozen=True)
class Load:
    """A batch to append. ``resumed`` is true if an earlier run started but did not finish it."""

    entry: JournalEntry
    resumed: bool

    def still_to_write(
        self, df: DataFrame, read_target: Callable[[], DataFrame]
    ) -> DataFrame:
        """Tag ``df`` with this load's ID and exclude rows the load already wrote to the target.

        The earlier run may have written none, some or all of the rows. A multiset difference
        completes the load in each case and preserves duplicate rows.
        """
        tagged_df = df.withColumn("load_id", lit(self.entry.attempt))
        if not self.resumed:
            return tagged_df
        written_df = read_target().filter(col("load_id") == self.entry.attempt)
        # A write is partial only if interrupted mid-commit, so row counts are usually enough.
        written_count = written_df.count()
        if written_count == 0:
            return tagged_df
        if written_count == tagged_df.count():
            return tagged_df.limit(0)
        return tagged_df.exceptAll(written_df.select(*tagged_df.columns))


class LoadLog:
    """A durable log of started loads, their input files and their completion status."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.journal = Journal(spark, folder)

    def begin(self, version: int | None = None, files: DataFrame | None = None) -> Load:
        """Record the start of a load (by default the next one), or resume it if already started."""
        version = self.journal.next_version() if version is None else version
        for entry in self.journal.entries(since=version):
            if entry.version == version:
                return Load(entry, resumed=True)
        with self.journal.write(version) as entry:
            if files is not None:
                files.write.parquet(entry.folder("files"))
        return Load(entry, resumed=False)

    def finish(self, load: Load) -> None:
        """Record that all rows of a load have been written."""
        filesystem.create_marker(self.spark, self._marker(load.entry.version))

    def is_finished(self, version: int) -> bool:
        """Return whether the load with this journal version has finished."""
        return filesystem.exists(self.spark, self._marker(version))

    def unfinished(self) -> list[Load]:
        """Return the loads that were started but not finished."""
        finished_versions = set(
            filesystem.children(self.spark, f"{self.folder}/finished")
        )
        entries = self.journal.entries()
        return [
            Load(e, resumed=True)
            for e in entries
            if str(e.version) not in finished_versions
        ]

    def files(self, load: Load | None = None) -> DataFrame:
        """Return the raw input files of ``load``, or of all started loads if omitted."""
        entries = [load.entry] if load else self.journal.entries()
        return self.journal.read("files", FILE_SCHEMA, entries).drop("version")

    def not_begun(self, files: DataFrame) -> DataFrame:
        """Return the ``files`` not yet assigned to any load."""
        return files.join(self.files(), "file_path", "left_anti")

    def _marker(self, version: int) -> str:
        return f"{self.folder}/finished/{version}"

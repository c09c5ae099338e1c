"""Versioned outputs with atomic commits."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import filesystem
from skyledger.sources.empty import empty_frame

# Commit markers are sharded across directories so a long-running stream lists only recent ones.
VERSIONS_PER_FOLDER = 500


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits while a write is in progress."""


class JournalEntry(NamedTuple):
    """A single write attempt for a version, which may consist of several named parts."""

    version: int
    attempt: str
    root: str

    def folder(self, part: str) -> str:
        """Return this attempt's output directory for ``part``."""
        return f"{self.root}/{part}/version={self.version}/attempt={self.attempt}"


class Journal:
    """A single-writer commit log of versioned outputs.

    Each attempt writes to its own directories and commits by creating an empty marker file. Readers
    load only committed attempts, so an interrupted write is never visible and needs no recovery. No
    directory is renamed, which keeps this safe on object stores.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def entries(self, since: int = 0) -> list[JournalEntry]:
        """Return committed entries from version ``since`` onwards, oldest first."""
        return sorted(
            takewhile(lambda entry: entry.version >= since, self.newest_first())
        )

    def newest_first(self) -> Iterator[JournalEntry]:
        """Yield committed entries newest first, listing marker directories lazily."""
        commits_dir = f"{self.root}/commits"
        for shard in sorted(
            filesystem.children(self.spark, commits_dir), key=int, reverse=True
        ):
            markers = (
                m.split("-")
                for m in filesystem.children(self.spark, f"{commits_dir}/{shard}")
            )
            entries = (
                JournalEntry(int(version), attempt, self.root)
                for version, attempt in markers
            )
            yield from sorted(entries, reverse=True)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for an empty journal."""
        return next((entry.version + 1 for entry in self.newest_first()), 0)

    @contextmanager
    def write(self, version: int) -> Iterator[JournalEntry]:
        """Yield a new entry to write to, and commit it if the block exits without an error."""
        entry = JournalEntry(version, uuid.uuid4().hex, self.root)
        yield entry
        if self.next_version() > version:
            raise ConcurrentWriteError(f"{self.root} already has version {version}")
        shard_dir = f"{self.root}/commits/{version // VERSIONS_PER_FOLDER}"
        filesystem.create_marker(self.spark, f"{shard_dir}/{version}-{entry.attempt}")

    def read(
        self, part: str, schema: str, entries: Sequence[JournalEntry]
    ) -> DataFrame:
        """Read a Parquet part of the given entries in a single scan, with a ``version`` column."""
        schema = f"{schema}, version bigint, attempt string"
        if not entries:
            return empty_frame(self.spark, schema).drop("attempt")
        reader = self.spark.read.format("parquet").schema(schema)
        reader = reader.option("basePath", f"{self.root}/{part}")
        paths = [entry.folder(part) for entry in entries]
        return filesystem.scan(reader, paths).drop("attempt")

"""Crash-safe file replacement in plain folders, without losing or duplicating rows.

A rewrite stages its new files in a hidden folder, then writes and commits a manifest of the moves
that will publish them. Files move only after that commit. The next process to open the folder
completes any interrupted moves. Nothing is deleted: superseded files are archived in the hidden
folder.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, every, lit, regexp_replace, when

from skyledger.session import small_file_settings
from skyledger.sources import filesystem
from skyledger.sources.journal import JournalEntry, Journal

_MOVES_SCHEMA = "source string, target string, outgoing boolean"


@dataclass
class Rewrite:
    """The planned file moves of an uncommitted rewrite."""

    spark: SparkSession
    entry: JournalEntry
    moves: list[DataFrame] = field(default_factory=list)

    def bring_in(self, staging_dir: str, folder: str) -> None:
        """Plan to move all files under ``staging_dir`` to the same relative paths in ``folder``."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        name = filesystem.relative_input_file_name(self.spark, staging_dir).alias(
            "name"
        )
        self._plan(
            filesystem.scan(reader, [staging_dir]).select(name),
            staging_dir,
            folder,
            False,
        )

    def set_aside(self, files: DataFrame, folder: str) -> None:
        """Plan to archive the files, each identified by its ``name`` relative to ``folder``."""
        self._plan(files, folder, self.entry.folder("superseded"), True)

    def _plan(self, files: DataFrame, source: str, target: str, outgoing: bool) -> None:
        folders = (
            filesystem.qualify_path(self.spark, folder) for folder in (source, target)
        )
        paths = (concat(lit(f"{folder}/"), "name") for folder in folders)
        self.moves.append(
            files.select(*paths, lit(outgoing)).toDF("source", "target", "outgoing")
        )


class RewriteManager:
    """Manages the rewrites of one folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self.journal = Journal(spark, f"{self.folder}/_rewrites")

    @contextmanager
    def begin(self) -> Iterator[Rewrite]:
        """Yield a new rewrite, then commit and apply it if the block exits without an error."""
        self.finish()
        version = self.journal.next_version()
        with small_file_settings(self.spark), self.journal.write(version) as entry:
            rewrite = Rewrite(self.spark, entry)
            yield rewrite
            reduce(DataFrame.union, rewrite.moves).write.parquet(entry.folder("moves"))
        self.finish()

    def finish(self) -> None:
        """Apply the latest committed rewrite, unless it has already been applied.

        New files are published before old ones are archived, so external readers never miss a row.
        """
        entry = next(self.journal.newest_first(), None)
        if entry is None or filesystem.exists(self.spark, self._marker(entry)):
            return
        moves = self.journal.read("moves", _MOVES_SCHEMA, [entry])
        for outgoing in (False, True):
            paths = moves.filter(col("outgoing") == outgoing).select("source", "target")
            filesystem.finish_moves(
                self.spark, paths.hint("rebalance").toLocalIterator()
            )
        self._set_emptied_folders_aside(entry, moves)
        filesystem.create_marker(self.spark, self._marker(entry))

    def _set_emptied_folders_aside(self, entry: JournalEntry, moves: DataFrame) -> None:
        """Archive emptied partition folders, since readers assume that a partition has rows."""
        path = when(col("outgoing"), col("source")).otherwise(col("target"))
        moves_by_folder = moves.groupBy(
            regexp_replace(path, r"/[^/]*\z", "").alias("folder")
        )
        candidate_folders = (
            moves_by_folder.agg(every("outgoing").alias("left"))
            .filter("left")
            .select("folder")
        )
        for (folder,) in candidate_folders.toLocalIterator():
            while folder != self.folder and filesystem.is_missing_or_empty(
                self.spark, folder
            ):
                if filesystem.exists(self.spark, folder):
                    archive_path = f"{entry.folder('emptied')}/{uuid.uuid4().hex}"
                    filesystem.finish_moves(self.spark, [(folder, archive_path)])
                folder = posixpath.dirname(folder)

    def _marker(self, entry: JournalEntry) -> str:
        return f"{self.journal.root}/finished/{entry.version}"

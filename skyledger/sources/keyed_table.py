"""A persisted result table that supports upserts by key."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank

from skyledger.sources.journal import Journal

# Number of versions between full snapshots, which bounds how many deltas a reader has to merge.
SNAPSHOT_EVERY = 16


class KeyedTable:
    """A merge-on-read table: versions store only changed keys, and reads return each key's latest.

    A key may have several rows, which are replaced together. Upserts are atomic, and their cost
    scales with the size of the change rather than the size of the table.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: list[str]):
        self.journal = Journal(spark, folder)
        self.schema = schema
        self.keys = keys

    def read(self) -> DataFrame:
        """Read the table as of its latest committed version."""
        entries = self.journal.newest_first()
        snapshot_groups = groupby(
            entries, key=lambda entry: entry.version // SNAPSHOT_EVERY
        )
        entries_since_snapshot = next((list(group) for _, group in snapshot_groups), [])
        rows = self.journal.read("rows", self.schema, entries_since_snapshot)
        return (
            self._newest(rows)
            if len(entries_since_snapshot) > 1
            else rows.drop("version")
        )

    def upsert(self, rows: DataFrame, version: int, **extra_parts: DataFrame) -> bool:
        """Upsert ``rows`` as ``version``, or return False if it or a later one is committed.

        ``extra_parts`` are committed atomically with the rows, in the same journal entry.
        """
        latest_version = self.journal.next_version() - 1
        if latest_version >= version:
            return False
        if (
            latest_version >= 0
            and latest_version // SNAPSHOT_EVERY < version // SNAPSHOT_EVERY
        ):
            existing_df = self.read().withColumn("version", lit(version - 1))
            rows = self._newest(
                existing_df.unionByName(rows.withColumn("version", lit(version)))
            )
        with self.journal.write(version) as entry:
            for part, df in {"rows": rows, **extra_parts}.items():
                df.write.parquet(entry.folder(part))
        return True

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        return (
            rows.withColumn("age", version_rank)
            .filter("age = 1")
            .drop("age", "version")
        )

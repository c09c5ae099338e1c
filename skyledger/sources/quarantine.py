"""Quarantine storage for rejected raw lines awaiting review."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import filesystem
from skyledger.sources.empty import empty_frame
from skyledger.sources.loads import create_append_writer

_SCHEMA = "file_path string, line_no bigint, reason string, line string"


@dataclass(frozen=True)
class Quarantine:
    """A Parquet dataset of rejected lines. ``line_no`` is null for lines read from text files."""

    spark: SparkSession
    path: str

    def append(self, rejected_df: DataFrame) -> None:
        """Append rejected lines. They are sparse, so they are rebalanced to avoid small files."""
        create_append_writer(rejected_df.hint("rebalance")).parquet(self.path)

    def read(self, *extra_fields: str) -> DataFrame:
        """Read all quarantined lines. ``extra_fields`` are DDL definitions of additional columns."""
        schema = ", ".join([_SCHEMA, *extra_fields])
        if not filesystem.exists(self.spark, self.path):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(filesystem.escape_glob(self.path))

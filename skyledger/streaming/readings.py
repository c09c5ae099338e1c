"""Streams that deduplicate readings and track reporting periods, regardless of measure validity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.periods import daily_periods, merge_periods
from skyledger.operators.skew import (
    broadcast_if_small,
    repartition_balanced,
    group_sizes,
    split_skewed_groups,
)
from skyledger.schema import READING_COLUMNS, STATION, STATION_HOUR, reading_schema
from skyledger.sources import filesystem
from skyledger.sources.empty import empty_frame
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.loads import create_append_writer
from skyledger.sources.scratch import checkpoint
from skyledger.streaming.running import get_checkpoint_dir, start

# The distinct readings table is partitioned by year, month and this many station hash buckets.
STATION_BUCKETS = 4
_PARTITION_COLUMNS = ["year", "month", "bucket"]
_STATION_MONTH = [*STATION, "year", "month"]
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def start_distinct_readings(
    stream: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate a stream of readings into a Parquet table.

    A rerun may redeliver a reading years later, so deduplication must cover the full history.
    Each batch is checked against the table itself, and the stream is stateless.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: append_new_readings(batch, folder)
    )
    return start(writer, f"{folder}/_progress", every)


def append_new_readings(readings: DataFrame, folder: str) -> None:
    """Append readings that are not yet in the table, scanning only the affected partitions.

    This is idempotent: a retry adds only the missing rows, even after a partial commit.
    Rows are counted once per station and month, and the whole append is planned from those counts.
    """
    spark = readings.sparkSession
    incoming = readings.select(*READING_COLUMNS, _station_bucket())
    incoming_counts = checkpoint(
        group_sizes(incoming, _STATION_MONTH, *_PARTITION_COLUMNS)
    )
    partition_values = [
        coalesce(col(key).cast("string"), lit(_HIVE_DEFAULT_PARTITION))
        for key in _PARTITION_COLUMNS
    ]
    partition_path = format_string("year=%s/month=%s/bucket=%s", *partition_values)
    affected_partitions = (
        incoming_counts.select(*_PARTITION_COLUMNS).distinct().select(partition_path)
    )
    paths = [
        f"{folder}/{partition_path}"
        for (partition_path,) in affected_partitions.collect()
    ]
    existing, total_counts = _filter_to_incoming_station_months(
        _read_partitions(spark, folder, paths), incoming_counts
    )
    rows = incoming.withColumn("new", lit(True)).unionByName(
        existing.withColumn("new", lit(False))
    )
    # A single shuffle co-locates both duplicate readings and the rows of each output partition.
    groups = split_skewed_groups(rows, _STATION_MONTH, total_counts)
    non_skewed = repartition_balanced(groups, total_counts, _PARTITION_COLUMNS, STATION)
    new_readings = _filter_new_readings(non_skewed, "task").union(
        _filter_new_readings(groups.crowded).hint("rebalance", *_PARTITION_COLUMNS)
    )
    sorted_readings = new_readings.sortWithinPartitions(
        *_PARTITION_COLUMNS, *STATION_HOUR
    )
    create_append_writer(sorted_readings).partitionBy(*_PARTITION_COLUMNS).parquet(
        folder
    )


def _station_bucket() -> Column:
    return pmod(xxhash64(*STATION), STATION_BUCKETS).alias("bucket")


def _filter_to_incoming_station_months(
    existing: DataFrame, incoming_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter existing readings to the station-months that have incoming rows.

    Also returns the combined incoming and existing row count for each of those station-months.
    """
    existing_counts = group_sizes(existing, _STATION_MONTH).withColumnRenamed(
        "count", "stored"
    )
    total = col("count") + coalesce("stored", lit(0))
    total_counts = checkpoint(
        incoming_counts.join(existing_counts, "group", "left").withColumn(
            "count", total
        )
    )
    overlapping_groups = broadcast_if_small(
        total_counts.filter("stored > 0").select("group")
    )
    return (
        existing.join(
            overlapping_groups, xxhash64(*_STATION_MONTH) == col("group"), "left_semi"
        ),
        total_counts,
    )


def _filter_new_readings(rows: DataFrame, *also_by: str) -> DataFrame:
    readings = rows.groupBy(*READING_COLUMNS, *also_by).agg(F.every("new").alias("new"))
    return readings.filter("new").select(*READING_COLUMNS, _station_bucket())


def read_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read all deduplicated readings written so far."""
    return _read_partitions(spark, folder, [folder]).select(*READING_COLUMNS)


def _read_partitions(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    schema = f"{reading_schema()}, bucket bigint"
    existing_folders = [
        folder for folder in folders if filesystem.exists(spark, folder)
    ]
    reader = spark.read.format("parquet").schema(schema).option("basePath", table)
    return (
        filesystem.scan(reader, existing_folders)
        if existing_folders
        else empty_frame(spark, schema)
    )


def reporting_periods_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of continuous reporting periods. Upserts replace all of a station's rows."""
    schema = (
        "usaf string, wban string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "row_count bigint"
    )
    return KeyedTable(spark, folder, schema, STATION)


def start_reporting_periods(
    stream: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each station's reporting periods, merging two when a late row fills their gap.

    A session window would need a watermark and drop such rows. Instead, each batch is merged with
    the stored periods of the stations it contains.
    """
    table = reporting_periods_table(stream.sparkSession, folder)

    def upsert_periods(batch: DataFrame, batch_id: int) -> None:
        batch_periods = daily_periods(batch)
        existing_periods = table.read().join(
            batch_periods.select(*STATION).distinct(), STATION, "left_semi"
        )
        table.upsert(
            merge_periods(batch_periods.unionByName(existing_periods)), batch_id
        )

    return start(
        stream.writeStream.foreachBatch(upsert_periods),
        get_checkpoint_dir(table),
        every,
    )


def read_reporting_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Read all reporting periods as of the last committed batch."""
    return reporting_periods_table(spark, folder).read()

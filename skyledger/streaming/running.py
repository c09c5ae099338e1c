"""Helpers for reading the observation stream and starting queries with shared defaults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.schema import OBSERVATION_SCHEMA
from skyledger.session import (
    get_session_defaults,
    scoped_settings,
    filter_unset_settings,
)
from skyledger.sources.filesystem import escape_glob
from skyledger.sources.keyed_table import KeyedTable

# Applied only to settings that are not already set on the session.
STREAM_DEFAULTS = {
    # State grows with the number of stations, so it is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits for a watermark, so state eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_observation_stream(
    spark: SparkSession, input_dir: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files loaded into ``input_dir`` as a stream of observations.

    ``max_bytes_per_batch`` spreads a backlog over several micro-batches. It may split a load, so
    use it only for jobs that do not depend on row order.
    """
    reader = spark.readStream.schema(OBSERVATION_SCHEMA).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # Moved files keep their original modification time and must not be skipped as too old.
    return reader.option("maxFileAge", "36500d").parquet(escape_glob(input_dir))


def start(
    writer: DataStreamWriter, progress_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``progress_dir`` if one exists."""
    spark = SparkSession.active()
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with scoped_settings(
        spark,
        filter_unset_settings(spark, get_session_defaults(spark) | STREAM_DEFAULTS),
    ):
        return (
            writer.option("checkpointLocation", progress_dir).trigger(**trigger).start()
        )


def start_upsert_stream(
    aggregated_df: DataFrame, table: KeyedTable, trigger_interval: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into ``table``, once per micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # A replayed batch has nothing to write, but must run for its state to be committed.
            batch_df.write.format("noop").mode("append").save()

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(writer, get_checkpoint_dir(table), trigger_interval)


def get_checkpoint_dir(table: KeyedTable) -> str:
    """Return the checkpoint path, inside the table so batch IDs and table versions stay in sync."""
    return f"{table.journal.root}/progress"

"""Streaming daily temperature aggregates, with each day finalized after two weeks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    timestamp_seconds,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.measures import parse_measure
from skyledger.operators.hourly import filter_valid_times
from skyledger.operators.yearly import with_valid_temperature
from skyledger.schema import OBSERVATION_SCHEMA, STATION
from skyledger.sources.keyed_table import KeyedTable
from skyledger.streaming.running import start_upsert_stream, start

ALLOWED_LATENESS_DAYS = 14

_KEY = [*STATION, "obs_date", "opened_at"]
_SECONDS_PER_DAY = 86_400


def _is_late() -> Column:
    """Flag late rows using only their own dates, independent of batching and of other rows."""
    return datediff(col("loaded_at").cast("date"), "obs_date") >= ALLOWED_LATENESS_DAYS


def _daily_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = (
        "usaf string, wban string, obs_date date, opened_at timestamp, "
        "readings bigint, low int, high int, total bigint"
    )
    return KeyedTable(spark, folder, schema, _KEY)


def start_daily_temperature(
    stream: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily aggregates of on-time temperatures. The stream must arrive in load order.

    A day appears in the table with its first row, and its state is evicted once it is finalized.
    The watermark is on ``opened_at``: the start of the observation date, capped at the load date.
    This prevents a future-dated row from finalizing any day early.
    """
    epoch_day = unix_date(least("obs_date", col("loaded_at").cast("date")))
    daily_aggregates = (
        with_valid_temperature(filter_valid_times(stream).filter(~_is_late()))
        .withColumn("opened_at", _event_time(epoch_day))
        .select(*_KEY, "temperature")
        .withWatermark("opened_at", f"{ALLOWED_LATENESS_DAYS} days")
        .groupBy(*_KEY)
        .agg(
            count("*").alias("readings"),
            F.min("temperature").alias("low"),
            F.max("temperature").alias("high"),
            F.sum("temperature").alias("total"),
        )
    )
    return start_upsert_stream(
        daily_aggregates, _daily_table(stream.sparkSession, folder), every
    )


def _event_time(epoch_day: Column) -> Column:
    # Spark's initial watermark is the epoch, so clamp to day 1 to avoid dropping earlier dates.
    return timestamp_seconds(
        greatest(epoch_day, lit(1)).cast("long") * _SECONDS_PER_DAY
    )


def start_late_rows(
    stream: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Write late-arriving rows that have a valid temperature to Parquet, unchanged."""
    late_rows = filter_valid_times(stream).filter(
        _is_late() & parse_measure("temperature").isNotNull()
    )
    writer = (
        late_rows.select(*stream.columns)
        .writeStream.format("parquet")
        .option("path", folder)
    )
    return start(writer, f"{folder}/_progress", every)


def read_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the late rows from all committed batches."""
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(folder)


def read_daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Return temperature statistics per station and date, including days not yet finalized."""
    return (
        _daily_table(spark, folder)
        .read()
        .groupBy(*STATION, "obs_date")
        .agg(
            F.sum("readings").alias("readings"),
            F.min("low").alias("min_temperature"),
            F.max("high").alias("max_temperature"),
            (F.sum("total") / F.sum("readings")).alias("mean_temperature"),
        )
    )

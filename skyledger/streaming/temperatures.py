"""Temperature tables that are updated incrementally from a stream of observations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import epoch_hour_to_timestamp
from skyledger.jobs.summaries import yearly_max_table
from skyledger.operators.hourly import filter_valid_times
from skyledger.operators.yearly import max_and_count, with_valid_temperature
from skyledger.schema import STATION, YEAR_USAF
from skyledger.sources.keyed_table import KeyedTable
from skyledger.streaming.running import start_upsert_stream, get_checkpoint_dir, start

_ALERT_SCHEMA = (
    "year int, usaf string, loaded_at timestamp_ntz, new_max int, previous_max int"
)


def start_yearly_max(
    stream: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the maximum temperature and reading count per year and usaf.

    There is no watermark because late rows always count. State is one row per result row.
    """
    return start_upsert_stream(
        max_and_count(stream), yearly_max_table(stream.sparkSession, folder), every
    )


def read_yearly_max(spark: SparkSession, folder: str) -> DataFrame:
    """Read the yearly maximum temperatures as of the last committed batch."""
    return yearly_max_table(spark, folder).read()


def latest_temperature_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores each station's latest temperature."""
    schema = (
        "usaf string, wban string, observed_at timestamp_ntz, temperature int, "
        "loaded_at timestamp_ntz"
    )
    return KeyedTable(spark, folder, schema, STATION)


def start_latest_temperature(
    stream: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each station's latest reading by observation hour.

    Ties are broken by latest load time, then highest temperature. Late rows never overwrite a
    newer reading. Rows dated after their load time are ignored, as they would block updates for
    the station until that date.
    """
    readings = (
        with_valid_temperature(filter_valid_times(stream))
        .withColumn("observed_at", epoch_hour_to_timestamp(col("epoch_hour")))
        .filter(col("observed_at") <= col("loaded_at"))
    )
    latest_reading = F.max(struct("observed_at", "loaded_at", "temperature")).alias(
        "newest"
    )
    latest_df = (
        readings.groupBy(*STATION).agg(latest_reading).select(*STATION, "newest.*")
    )
    return start_upsert_stream(
        latest_df, latest_temperature_table(stream.sparkSession, folder), every
    )


def read_latest_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Read each station's latest temperature as of the last committed batch."""
    return latest_temperature_table(spark, folder).read()


def _records_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, "year int, usaf string, record int", YEAR_USAF)


def start_record_alerts(
    stream: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that emits an alert when a load breaks the record high for a year and usaf.

    Loads must arrive in order and must not be split across batches. Each batch is aggregated per
    load before it is joined to the stored record highs, and its alerts are committed together
    with the new records.
    """
    records_table = _records_table(stream.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_highs = _find_record_breaking_loads(
            batch_df, records_table.read()
        ).persist()
        try:
            records_table.upsert(
                new_highs.groupBy(*YEAR_USAF).agg(F.max("new_max").alias("record")),
                batch_id,
                alerts=new_highs.filter(col("previous_max").isNotNull()),
            )
        finally:
            new_highs.unpersist()

    return start(
        stream.writeStream.foreachBatch(process_batch),
        get_checkpoint_dir(records_table),
        every,
    )


def read_record_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all record-high alerts emitted so far."""
    journal = _records_table(spark, folder).journal
    return journal.read("alerts", _ALERT_SCHEMA, journal.entries()).drop("version")


def _find_record_breaking_loads(
    observations: DataFrame, record_highs: DataFrame
) -> DataFrame:
    """Return the loads that set the first record high for a year and usaf or exceed the last."""
    prior_loads_window = (
        Window.partitionBy(*YEAR_USAF)
        .orderBy("loaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_max = greatest("record", F.max("max_temperature").over(prior_loads_window))
    return (
        max_and_count(observations, "loaded_at")
        .join(record_highs, YEAR_USAF, "left")
        .select(
            *YEAR_USAF,
            "loaded_at",
            col("max_temperature").alias("new_max"),
            previous_max.alias("previous_max"),
        )
        .filter("previous_max IS NULL OR new_max > previous_max")
    )

"""Reconstruct a table's load history: reading versions and the deliveries they arrived in."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lag,
    lead,
    lit,
    row_number,
    struct,
    substring_index,
    when,
    width_bucket,
)

from skyledger.functions.times import timestamp_to_epoch_hour
from skyledger.operators.skew import repartition_unskewed_groups
from skyledger.schema import MEASURES, STATION_HOUR

_SEPARATOR = "|"


def repartition_packed_readings(
    observations: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply ``repartition_unskewed_groups``, packing the measures into one string for the shuffle.

    This reduces shuffle size: a string column takes at least 16 bytes in a shuffled row, while a
    measure is only a few characters long. If a measure is null or contains the separator, the row's
    measures are shuffled as a struct instead. The original columns are restored afterwards.
    """
    string_columns = [
        name
        for name, dtype in observations.dtypes
        if name in MEASURES and dtype == "string"
    ]
    is_packable = reduce(
        and_, (~col(name).contains(_SEPARATOR) for name in string_columns), lit(True)
    )
    packed = (
        observations.withColumn(
            "line", when(is_packable, concat_ws(_SEPARATOR, *string_columns))
        )
        .withColumn("apart", when(col("line").isNull(), struct(*string_columns)))
        .drop(*string_columns)
    )

    def extract_field(position: int) -> Column:
        return substring_index(
            substring_index("line", _SEPARATOR, position), _SEPARATOR, -1
        )

    unpacked_measures = {
        name: coalesce(extract_field(n), f"apart.{name}")
        for n, name in enumerate(string_columns, 1)
    }
    unskewed, skewed = (
        df.withColumns(unpacked_measures).select(*observations.columns)
        for df in repartition_unskewed_groups(packed, keys)
    )
    return unskewed, skewed


def reading_versions(observations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each station-hour, valid over [``valid_from``, ``valid_to``).

    Each load is represented by its maximum row, comparing measures as strings. A new version starts
    when that row differs from the previous reading, so an identical rerun adds no version but
    reverting to older values does. Rows are first deduplicated to one per load, so an hour's window
    is bounded by the number of loads.
    """
    load_window = Window.partitionBy(*STATION_HOUR).orderBy("loaded_at")
    return (
        observations.groupBy(*STATION_HOUR, "loaded_at")
        .agg(F.max(struct(*MEASURES)).alias("reading"))
        .withColumn(
            "unchanged", col("reading").eqNullSafe(lag("reading").over(load_window))
        )
        .filter("NOT unchanged")
        .select(
            *STATION_HOUR,
            row_number().over(load_window).alias("version"),
            "reading.*",
            col("loaded_at").alias("valid_from"),
            lead("loaded_at").over(load_window).alias("valid_to"),
        )
    )


def delivery_by_load_time(observations: DataFrame, num_deliveries: int) -> Column:
    """Assign zero-based delivery ids from equal-width ``loaded_at`` buckets, oldest first.

    A load is never split across deliveries.
    """
    bounds = (
        timestamp_to_epoch_hour(agg_func("loaded_at")) for agg_func in (F.min, F.max)
    )
    min_hour, max_hour = (hour or 0 for hour in observations.agg(*bounds).first())
    load_hour = coalesce(timestamp_to_epoch_hour(col("loaded_at")), lit(min_hour))
    return width_bucket(load_hour, lit(min_hour), lit(max_hour + 1), num_deliveries) - 1


def delivery_by_file(num_deliveries: int) -> Column:
    """Assign zero-based delivery ids by hashing ``file_path``.

    Files are distributed roughly evenly, and a file is never split across deliveries.
    """
    return crc32("file_path") % num_deliveries

"""Export the store in the raw fixed-width format, for consumers that support only that format."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    dayofmonth,
    dayofyear,
    greatest,
    length,
    lit,
    lpad,
    month,
    pmod,
    when,
    xxhash64,
    year,
)

from skyledger.functions.stations import raw_file_path, station_id
from skyledger.functions.times import epoch_hour_to_date, epoch_hour_to_timestamp
from skyledger.operators.hourly import hourly_values
from skyledger.operators.merging import cast_measures
from skyledger.operators.skew import broadcast_if_small, repartition_unskewed_groups
from skyledger.schema import LINE_LAYOUT, MEASURES, MISSING, STATION, STATION_HOUR
from skyledger.session import small_split_settings
from skyledger.sources import filesystem
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Parquet table of values that overflow their field width. Hidden from readers of the text files.
OVERFLOW_TABLE = "_too_wide/values"


def export(observations: DataFrame, target_dir: str) -> RawFolder:
    """Write one text file per station and year, sorted by hour, to a new directory.

    All hourly values are exported, including implausible ones, unless they exceed their field
    width. Those are written as missing, reported and saved to ``OVERFLOW_TABLE``.
    """
    spark = observations.sparkSession
    if filesystem.children(spark, target_dir, limit=1):
        raise FileExistsError(f"{target_dir} is not empty")
    target = RawFolder(spark, target_dir)
    with small_split_settings(spark):
        target.write_gathered(_format_lines(_partition_hours_by_file(observations)))
        overflow_df = checkpoint(
            _find_overflow_values(_find_overflow_candidates(observations))
        )
    if count := overflow_df.count():
        overflow_df.hint("rebalance").write.parquet(f"{target_dir}/{OVERFLOW_TABLE}")
        log.warning("%d values do not fit their fields; see %s", count, OVERFLOW_TABLE)
    return target


def _partition_hours_by_file(observations: DataFrame) -> DataFrame:
    """Return the hourly values with each output file's rows colocated in one partition."""
    df = cast_measures(observations).withColumn("file", xxhash64("year", station_id()))
    unskewed, skewed = (
        hourly_values(part, *MEASURES, also_by=("file",))
        for part in repartition_unskewed_groups(df, ["file"])
    )
    return unskewed.union(skewed.repartition("file"))


def _find_overflow_candidates(observations: DataFrame) -> DataFrame:
    """Return the hourly values for station-hours where any raw value exceeds its field width."""
    widths = {name: LINE_LAYOUT[name].width for name in MEASURES}
    too_long = reduce(
        or_, (length(name) > width for name, width in widths.items() if width)
    )
    candidate_keys = broadcast_if_small(
        observations.filter(too_long).select(*STATION_HOUR).distinct()
    )
    return hourly_values(
        observations.join(candidate_keys, STATION_HOUR, "left_semi"), *MEASURES
    )


def _format_lines(hourly_df: DataFrame) -> DataFrame:
    """Format each row as a fixed-width ``line`` with its ``file_path`` and ``line_no`` sort key."""
    date = epoch_hour_to_date(col("epoch_hour"))
    hour = pmod("epoch_hour", lit(24))
    time_fields = (
        _pad_number(field, 2, "0") for field in (month(date), dayofmonth(date), hour)
    )
    measures = (
        _pad_number(when(_fits_field_width(name), col(name)).otherwise(MISSING), 6)
        for name in MEASURES
    )
    return hourly_df.select(
        raw_file_path(year(date), station_id()).alias("file_path"),
        (dayofyear(date) * 24 + hour).alias("line_no"),
        concat(concat_ws(" ", year(date), *time_fields), *measures).alias("line"),
    )


def _find_overflow_values(hourly_df: DataFrame) -> DataFrame:
    masked_df = hourly_df.withColumns(
        {name: when(~_fits_field_width(name), col(name)) for name in MEASURES}
    )
    id_cols = [
        *STATION,
        epoch_hour_to_timestamp(col("epoch_hour")).alias("observed_at"),
    ]
    overflow_df = masked_df.dropna("all", subset=MEASURES)
    return overflow_df.unpivot(id_cols, MEASURES, "measure", "value").dropna()


def _fits_field_width(measure: str) -> Column:
    value = col(measure)
    width = LINE_LAYOUT[measure].width
    if width is None:
        return value.isNotNull()
    return (value > -(10 ** (width - 1))) & (value < 10**width)


def _pad_number(number: Column, width: int, fill: str = " ") -> Column:
    text = number.cast("string")
    return lpad(text, greatest(length(text), lit(width)), fill)

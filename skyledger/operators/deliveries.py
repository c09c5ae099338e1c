"""Reports on delivered files, for use before and after a conversion."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    when,
)

from skyledger.functions.stations import raw_file_path
from skyledger.functions.text import parse_integer
from skyledger.operators.parsing import (
    clean_lines,
    clean_readings,
    cut_measures,
    is_short,
)
from skyledger.operators.skew import broadcast_if_small
from skyledger.schema import MISSING, READING_COLUMNS, STATION_HOUR, STATION_YEAR

# Line order is checked in blocks of this many lines, so that a large file is split across tasks.
LINES_PER_BLOCK = 250_000


def requested_files(stations: DataFrame, years: Iterable[int]) -> DataFrame:
    """Return ``file_path``, ``year`` and ``station_id`` for each year and distinct station."""
    station_ids = stations.select("station_id").dropna().distinct()
    exploded_years = explode(lit(sorted(set(years))).cast("array<int>"))
    path = raw_file_path(col("year"), col("station_id")).alias("file_path")
    return station_ids.withColumn("year", exploded_years).select(
        path, "year", "station_id"
    )


def _line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count total and short lines for each file that appears in ``files`` or ``lines``."""
    line_flags = lines.select(
        "file_path", lit(True).alias("is_line"), is_short().alias("short")
    )
    combined = line_flags.unionByName(
        files.select("file_path"), allowMissingColumns=True
    )
    return combined.groupBy("file_path").agg(
        count("is_line").alias("line_count"), count_if("short").alias("short_lines")
    )


def build_manifest(
    requested: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Classify each requested or existing path as present, empty, absent or unrequested."""
    status = (
        when(col("year").isNull(), "unrequested")
        .when(col("line_count").isNull(), "absent")
        .when(col("line_count") == 0, "empty")
        .otherwise("present")
    )
    return requested.join(_line_counts(files, lines), "file_path", "full").select(
        "file_path", "year", "station_id", status.alias("status"), "line_count"
    )


def file_quality(
    files: DataFrame, lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Count the lines and data quality issues in each file.

    Missing or unparseable temperatures, duplicate hours and out-of-order lines are counted among
    clean lines only.
    """
    date_sort_key = (
        (col("year").cast("long") * 13 + col("month")) * 32 + col("day")
    ) * 24
    readings = clean_readings(lines)
    parsed_lines = readings.select(
        "file_path",
        "line_no",
        (date_sort_key + col("hour")).alias("moment"),
        parse_integer(col("temperature")).alias("temperature"),
    )
    hour_counts = _count_hours(readings, ["file_path"], "hours")
    return (
        _line_counts(files, lines)
        .join(
            _count_sequence_defects(parsed_lines, lines_per_block), "file_path", "left"
        )
        .join(hour_counts, "file_path", "left")
        .select(
            "file_path",
            "line_count",
            "short_lines",
            "clean_lines",
            "missing_temperatures",
            "unreadable_temperatures",
            (col("clean_lines") - col("hours")).alias("repeated_lines"),
            "out_of_order_lines",
        )
        .fillna(0)
    )


def _count_sequence_defects(parsed_lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Count defects per block of lines, then add the out-of-order lines at block boundaries."""
    block_window = Window.partitionBy("file_path", "block").orderBy("line_no")
    block_stats = (
        parsed_lines.withColumn("block", floor(col("line_no") / lines_per_block))
        .withColumn("steps_back", col("moment") < lag("moment").over(block_window))
        .groupBy("file_path", "block")
        .agg(
            count("*").alias("lines"),
            count_if(col("temperature") == MISSING).alias("missing"),
            count_if(col("temperature").isNull()).alias("unreadable"),
            count_if("steps_back").alias("steps_back"),
            min_by("moment", "line_no").alias("first"),
            max_by("moment", "line_no").alias("last"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    return (
        block_stats.withColumn(
            "starts_back", col("first") < lag("last").over(file_window)
        )
        .groupBy("file_path")
        .agg(
            F.sum("lines").alias("clean_lines"),
            F.sum("missing").alias("missing_temperatures"),
            F.sum("unreadable").alias("unreadable_temperatures"),
            (F.sum("steps_back") + count_if("starts_back")).alias("out_of_order_lines"),
        )
    )


def preview_files(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` clean records of each file.

    Each task applies the limit locally before the shuffle.
    """
    row_num = row_number().over(Window.partitionBy("file_path").orderBy("line_no"))
    first_lines = (
        clean_lines(lines).withColumn("place", row_num).filter(col("place") <= limit)
    )
    return cut_measures(first_lines).select("file_path", "line_no", *READING_COLUMNS)


def reconcile(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Count delivered-only, stored-only, matching and mismatched hours per station-year.

    An hour matches if both sides have the same set of readings, compared as exact strings. Only
    station-years present in the delivery are compared. For the rest of the store, no measure
    columns are read and no unaggregated rows are shuffled.
    """
    delivered_keys = broadcast_if_small(delivered.select(*STATION_YEAR).distinct())
    comparison = _compare_hours(
        delivered, stored.join(delivered_keys, STATION_YEAR, "left_semi")
    )
    stored_hours = _count_hours(stored, STATION_YEAR, "only_store")
    stored_only = stored_hours.join(delivered_keys, STATION_YEAR, "left_anti")
    return comparison.unionByName(stored_only, allowMissingColumns=True).fillna(0)


def _count_hours(readings: DataFrame, keys: list[str], output_column: str) -> DataFrame:
    """Count distinct hours grouped by ``keys``, using one bitmask per day."""
    date_columns = [field for field in ("year", "month", "day") if field not in keys]
    # Hours outside 0-63 only occur in a corrupt store, and go into additional bitmasks for the day.
    daily_groups = readings.groupBy(*keys, *date_columns, shiftright("hour", 6))
    daily_counts = daily_groups.agg(
        expr("bit_count(bit_or(shiftleft(1L, hour & 63))) AS hours")
    )
    return daily_counts.groupBy(*keys).agg(F.sum("hours").alias(output_column))


def _compare_hours(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    in_raw, in_store, in_both = 1, 2, 3
    tagged_readings = delivered.select(
        *READING_COLUMNS, lit(in_raw).alias("side")
    ).unionByName(stored.select(*READING_COLUMNS, lit(in_store).alias("side")))
    reading_masks = tagged_readings.groupBy(*READING_COLUMNS).agg(
        bit_or("side").alias("side")
    )
    hourly_masks = reading_masks.groupBy(*STATION_HOUR).agg(
        bit_or("side").alias("some"), bit_and("side").alias("every")
    )
    any_mask, all_mask = col("some"), col("every")
    return hourly_masks.groupBy(*STATION_YEAR).agg(
        count_if(any_mask == in_raw).alias("only_raw"),
        count_if(any_mask == in_store).alias("only_store"),
        count_if(all_mask == in_both).alias("same"),
        count_if((any_mask == in_both) & (all_mask != in_both)).alias("different"),
    )

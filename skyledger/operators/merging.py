"""Deduplication and upsert logic for overlapping deliveries and reruns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from skyledger.functions.measures import parse_measure
from skyledger.functions.stations import raw_file_path, station_id
from skyledger.operators.parsing import clean_lines, cut_measures
from skyledger.operators.skew import broadcast_if_small, prepare_skew_join_lookup
from skyledger.schema import (
    MEASURES,
    READING_COLUMNS,
    STATION_HOUR,
    STATION_YEAR,
    STORE_ORDER,
    YEAR_USAF,
)


def repartition_and_sort_for_store(df: DataFrame) -> DataFrame:
    """Rebalance by year and usaf, splitting oversized partitions, and sort within partitions."""
    return df.hint("rebalance", *YEAR_USAF).sortWithinPartitions(*STORE_ORDER)


def readings_to_store(clean_df: DataFrame, *, regroup: bool = True) -> DataFrame:
    """Parse clean lines into readings. With ``regroup``, repartition and sort them for the store."""
    lines = clean_df.select(*STATION_HOUR, "line")
    return cut_measures(
        repartition_and_sort_for_store(lines) if regroup else lines
    ).select(*READING_COLUMNS)


def filter_lines_matching_path(lines: DataFrame) -> DataFrame:
    """Return the clean lines whose file path is the expected one for their station and year.

    Backup copies and misfiled lines from another year must not overwrite a whole stored year.
    """
    matches_expected_path = col("file_path") == raw_file_path(col("year"), station_id())
    return clean_lines(lines).filter(matches_expected_path)


def get_latest_delivered_readings(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return one reading per station and hour, preferring the newest file, then the last line.

    Files missing from the listing are treated as oldest. Modification time ties are broken by path.
    """
    modification_times = files.select("file_path", "modified_at")
    timestamped_lines = clean_lines(lines).join(modification_times, "file_path", "left")
    latest_line = F.max(struct("modified_at", "file_path", "line_no", "line")).alias(
        "winner"
    )
    latest_df = timestamped_lines.groupBy(*STATION_HOUR).agg(latest_line)
    return cut_measures(latest_df.select(*STATION_HOUR, "winner.line")).select(
        *READING_COLUMNS
    )


def upsert_hours(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` and return all rows of the affected station-years with an ``action``.

    ``updates_df`` must have one row per station and hour. Each is marked "updated" if it replaces
    stored rows and "inserted" otherwise. The other stored rows of those station-years are "kept".
    """
    affected_keys = broadcast_if_small(updates_df.select(*STATION_YEAR).distinct())
    affected_df = stored_df.join(affected_keys, STATION_YEAR, "left_semi")
    unchanged_df = affected_df.join(
        prepare_skew_join_lookup(updates_df.select(*STATION_HOUR)),
        STATION_HOUR,
        "left_anti",
    )
    stored_hours = (
        affected_df.select(*STATION_HOUR)
        .distinct()
        .withColumn("action", lit("updated"))
    )
    upserted_df = updates_df.join(stored_hours, STATION_HOUR, "left").fillna(
        "inserted", subset="action"
    )
    unchanged_df = unchanged_df.select(*stored_df.columns, lit("kept").alias("action"))
    return unchanged_df.unionByName(upserted_df, allowMissingColumns=True)


def deduplicate_hours(observations: DataFrame) -> DataFrame:
    """Keep the last-loaded row per station and hour, with the original row count in ``copies``.

    Load time ties are broken by comparing the measures as strings, so input order does not matter.
    """
    latest_record = F.max(struct("loaded_at", *MEASURES)).alias("newest")
    latest_df = observations.groupBy(*STORE_ORDER).agg(
        latest_record, count("*").alias("copies")
    )
    return latest_df.select(*STATION_HOUR, "newest.*", "copies").select(
        *READING_COLUMNS, "loaded_at", "copies"
    )


def cast_measures(readings: DataFrame) -> DataFrame:
    """Cast the eight measures to numbers. Missing-value sentinels and malformed values become null."""
    return readings.withColumns({name: parse_measure(name) for name in MEASURES})

"""Detect station ids with duplicate readings.

A self-join on date and daily pattern would emit each pair once per shared day, and would pair all
stations that ever reported the same day of default values. Two exact optimisations avoid that:

* Each station's ``min_days - 1`` most common days are excluded from candidate generation. A pair
  that shares ``min_days`` days must share one that is excluded for neither station (prefix
  filtering; Chaudhuri, Ganti and Kaushik, 2006). Excluded days are only looked up for candidates.
* For the remaining days, a pair is emitted only at the start and end of a run of shared days.
  The run length is derived from the row numbers of those two boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    count,
    create_map,
    desc,
    explode,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    size,
    struct,
)

from skyledger.functions.stations import station_id
from skyledger.operators.hourly import aggregate_daily_profiles, hourly_series
from skyledger.operators.skew import prepare_skew_join_lookup
from skyledger.sources.scratch import checkpoint

_DAY_PATTERN_KEYS = ["obs_date", "pattern"]
_PAIR_KEYS = ["station_a", "station_b"]

# Stations sharing a daily pattern are paired in buckets of about this size, each in its own task.
STATIONS_PER_BUCKET = 256


def extract_daily_patterns(
    observations: DataFrame, min_values: int = 8, min_distinct: int = 4
) -> DataFrame:
    """Encode the hourly temperatures of each ``station`` and ``obs_date`` as a ``pattern`` string.

    Days with fewer than ``min_values`` values or ``min_distinct`` distinct values are dropped, as
    they are not distinctive enough to identify duplicates.
    """
    values = array_compact("profile")
    return checkpoint(
        aggregate_daily_profiles(hourly_series(observations))
        .filter(
            (size(values) >= min_values)
            & (size(array_distinct(values)) >= min_distinct)
        )
        .select(
            station_id().alias("station"),
            "obs_date",
            array_join(col("profile").cast("array<string>"), ",", "").alias("pattern"),
        )
    )


def find_duplicate_series(observations: DataFrame, min_days: int = 3) -> DataFrame:
    """Find station pairs with identical hourly temperatures on at least ``min_days`` dates."""
    return find_pairs_sharing_days(extract_daily_patterns(observations), min_days)


def map_duplicates_to_originals(
    observations: DataFrame, min_days: int = 3
) -> DataFrame:
    """Map each duplicate station to the ``original_id`` to keep, so that a site is counted once.

    Among stations with the same date and pattern, the lowest id is treated as the original. A site
    with many ids yields one row per extra id, whereas ``find_duplicate_series`` yields one per pair.
    """
    daily_patterns = extract_daily_patterns(observations)
    originals = daily_patterns.groupBy(*_DAY_PATTERN_KEYS).agg(
        F.min("station").alias("original_id"), count("*").alias("holders")
    )
    return (
        daily_patterns.join(
            prepare_skew_join_lookup(originals.filter("holders > 1")), _DAY_PATTERN_KEYS
        )
        .filter(col("station") != col("original_id"))
        .groupBy(col("station").alias("station_id"), "original_id")
        .agg(
            count("*").alias("copied_days"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
        .filter(col("copied_days") >= min_days)
    )


def find_pairs_sharing_days(
    daily_patterns: DataFrame,
    min_days: int,
    holders_per_bucket: int = STATIONS_PER_BUCKET,
) -> DataFrame:
    """Find station pairs matching on ``obs_date`` and ``pattern`` at least ``min_days`` times."""
    pattern_counts = (
        daily_patterns.groupBy(*_DAY_PATTERN_KEYS)
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("station").orderBy(
        desc("holders"), "obs_date"
    )
    shared_patterns = checkpoint(
        daily_patterns.join(
            prepare_skew_join_lookup(pattern_counts), _DAY_PATTERN_KEYS
        ).withColumn("aside", row_number().over(frequency_window) < min_days)
    )
    candidate_pairs = checkpoint(
        _count_shared_days_from_runs(
            shared_patterns.filter("NOT aside"), holders_per_bucket
        )
    )
    return (
        candidate_pairs.unionByName(
            _find_excluded_shared_days(
                candidate_pairs.select(*_PAIR_KEYS), shared_patterns
            )
        )
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.sum("shared_days").alias("shared_days"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter(col("shared_days") >= min_days)
    )


def _count_shared_days_from_runs(
    daily_patterns: DataFrame, holders_per_bucket: int
) -> DataFrame:
    """Count the shared days of each station pair using only run boundaries.

    A run starts on a shared day where the two stations' previous rows do not match, and ends on one
    where their next rows do not match. No pair is emitted for a side whose adjacent rows match.
    """
    date_window = Window.partitionBy("station").orderBy("obs_date")
    day_key = struct(*_DAY_PATTERN_KEYS)
    row_num = row_number().over(date_window)
    boundary_map = create_map(
        lit("begin"),
        struct(
            lag(day_key).over(date_window).alias("beyond"),
            (1 - row_num).alias("weight"),
        ),
        lit("end"),
        struct(
            lead(day_key).over(date_window).alias("beyond"), row_num.alias("weight")
        ),
    )
    bucket = pmod(F.hash("station"), ceil(col("holders") / holders_per_bucket))
    boundaries = (
        daily_patterns.select(
            "station",
            *_DAY_PATTERN_KEYS,
            bucket.alias("bucket"),
            boundary_map.alias("ends")
        )
        .select("*", explode("ends").alias("side", "end"))
        .select("station", *_DAY_PATTERN_KEYS, "side", "bucket", "end.*")
    )
    join_keys = [*_DAY_PATTERN_KEYS, "side", "bucket", "way"]
    # Wrap the adjacent day in a struct for a null-safe join key: null struct fields compare equal.
    adjacent_day_key = struct("beyond").alias("way")
    right_boundaries = boundaries.select(
        col("station").alias("station_b"),
        *_DAY_PATTERN_KEYS,
        "side",
        "bucket",
        adjacent_day_key
    )
    adjacent_days_match = (col("beyond") == col("way.beyond")).eqNullSafe(True)
    return (
        boundaries.select(
            col("station").alias("station_a"),
            *_DAY_PATTERN_KEYS,
            "side",
            "beyond",
            "weight"
        )
        .join(
            right_boundaries.select(*join_keys).distinct(), [*_DAY_PATTERN_KEYS, "side"]
        )
        .filter(~adjacent_days_match)
        .join(right_boundaries, join_keys)
        .filter(col("station_a") < col("station_b"))
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.sum("weight").alias("shared_days"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )


def _find_excluded_shared_days(
    pairs: DataFrame, daily_patterns: DataFrame
) -> DataFrame:
    """Return one row per pair and shared day that prefix filtering excluded for either station."""
    both_directions = explode(
        create_map("station_a", "station_b", "station_b", "station_a")
    )
    return (
        pairs.select(*_PAIR_KEYS, both_directions.alias("station", "partner"))
        .join(
            daily_patterns.filter("aside").select("station", *_DAY_PATTERN_KEYS),
            "station",
        )
        .join(
            daily_patterns.withColumnRenamed("station", "partner"),
            ["partner", *_DAY_PATTERN_KEYS],
            "left_semi",
        )
        .select(
            *_PAIR_KEYS,
            col("obs_date").alias("first_date"),
            col("obs_date").alias("last_date")
        )
        .distinct()
        .withColumn("shared_days", lit(1))
    )

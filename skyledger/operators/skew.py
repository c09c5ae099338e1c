"""Utilities for partitioning, joining and ranking data with skewed keys."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    pmod,
    rank,
    spark_partition_id,
    when,
    xxhash64,
)

from skyledger.sources.scratch import checkpoint

# A million keys with a few numeric columns each take about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000

# Sorting this many full reading rows takes about 200 MB.
ROWS_PER_TASK = 750_000
_MIN_ROWS_PER_CORE = 10_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that keeps the cores busy and caps each task at about ``ROWS_PER_TASK``.

    Adaptive query execution sizes tasks by compressed bytes, far below these rows' in-memory size.
    """
    cores = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_CORE)
    return max(1, cores, math.ceil(rows / ROWS_PER_TASK))


class SkewSplit(NamedTuple):
    """The rows of groups that fit in one task, their row count, and the rows of skewed groups."""

    ordinary: DataFrame
    ordinary_rows: int
    crowded: DataFrame


def group_sizes(rows: DataFrame, keys: list[str], *also_by: str) -> DataFrame:
    """Count rows per ``group`` (a hash of ``keys``), keeping the dependent columns in ``also_by``."""
    return rows.groupBy(xxhash64(*keys).alias("group"), *also_by).count()


def _is_skewed() -> Column:
    return col("count") > ROWS_PER_TASK


def split_skewed_groups(
    rows: DataFrame, keys: list[str], sizes: DataFrame | None = None
) -> SkewSplit:
    """Split rows into unskewed groups and skewed groups that are too large for one task.

    When duplicates are rare, pre-aggregating before a shuffle costs a sort and saves nothing. Only
    skewed groups need it, and there is at most one of those per ``ROWS_PER_TASK`` rows.
    Pass precomputed :func:`group_sizes` as ``sizes`` to avoid scanning ``rows``.
    """
    group_hash = xxhash64(*keys)
    is_skewed = _is_skewed()
    if sizes is None:
        sizes = group_sizes(rows, keys)
    unskewed_count, skewed_hashes = sizes.agg(
        F.sum(when(~is_skewed, col("count"))),
        collect_list(when(is_skewed, col("group"))),
    ).first()
    return SkewSplit(
        rows.filter(~group_hash.isin(skewed_hashes)),
        unskewed_count or 0,
        rows.filter(group_hash.isin(skewed_hashes)),
    )


def repartition_unskewed_groups(
    rows: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return unskewed groups in bounded-size partitions by ``keys``, and skewed groups unshuffled."""
    unskewed_df, unskewed_count, skewed_df = split_skewed_groups(rows, keys)
    return (
        unskewed_df.repartition(task_count(rows.sparkSession, unskewed_count), *keys),
        skewed_df,
    )


def repartition_balanced(
    split: SkewSplit, sizes: DataFrame, folder: list[str], keys: list[str]
) -> DataFrame:
    """Repartition unskewed rows by a new ``task`` column so that each folder spans few partitions.

    Unlike ``repartitionByRange``, this needs no sampling pass. Each folder gets a row range from the
    cumulative group ``sizes``, and the total range is split evenly across tasks. Rows with the same
    folder and ``keys`` share a partition. Only one row per folder is broadcast.
    """
    num_tasks = task_count(sizes.sparkSession, split.ordinary_rows)
    folder_id = xxhash64(*folder)
    folder_ranges = (
        sizes.filter(~_is_skewed())
        .groupBy(folder_id.alias("folder_id"))
        .agg(F.sum("count").alias("length"))
        .withColumn(
            "start", F.sum("length").over(Window.orderBy("folder_id")) - col("length")
        )
    )
    offset = col("start") + pmod(F.hash(*keys), "length")
    partition_id = coalesce(
        floor(offset * num_tasks / max(split.ordinary_rows, 1)), lit(0)
    )
    return (
        split.ordinary.join(
            broadcast(folder_ranges), folder_id == col("folder_id"), "left"
        )
        .select(*split.ordinary.columns, partition_id.cast("int").alias("task"))
        .repartitionById(num_tasks, "task")
    )


def prepare_skew_join_lookup(lookup: DataFrame) -> DataFrame:
    """Rebalance the one-row-per-key side of a join whose other side may have a hot key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate on the join key would reuse its partitioning, sending the whole hot key
    to one task. Rebalancing discards that partitioning at the cost of shuffling the small side.
    """
    return lookup.hint("rebalance")


def broadcast_if_small(lookup: DataFrame, weight: int = 1) -> DataFrame:
    """Checkpoint and count a narrow, one-row-per-key lookup, and broadcast it if it is small enough.

    Broadcasting avoids shuffling the other side. A large lookup falls back to a shuffle join that
    splits hot keys. For wider lookups, each row counts as ``weight`` narrow rows.
    """
    lookup = checkpoint(lookup)
    return (
        broadcast(lookup)
        if _is_broadcastable(lookup, weight)
        else prepare_skew_join_lookup(lookup)
    )


def _is_broadcastable(lookup: DataFrame, weight: int = 1) -> bool:
    return lookup.count() * weight <= MAX_BROADCAST_ROWS


def rows_at_maximum(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Return all rows with the maximum ``value`` per ``keys``, without shuffling a group to one task.

    Rows are semi-joined to the maxima. If there are too many maxima to broadcast, each partition is
    first filtered to its local maxima, so little more than the result is shuffled.
    """
    maxima = checkpoint(rows.groupBy(*keys).agg(F.max(value).alias(value)))
    if _is_broadcastable(maxima):
        return rows.join(broadcast(maxima), [*keys, value], "left_semi").select(
            *rows.columns
        )
    rank_window = Window.partitionBy(*keys, "task").orderBy(desc(value))
    return (
        rows.withColumn("task", spark_partition_id())
        .withColumn("place", rank().over(rank_window))
        .filter("place = 1")
        .join(prepare_skew_join_lookup(maxima), [*keys, value], "left_semi")
        .select(*rows.columns)
    )


def descending_ranks(
    rows: DataFrame, keys: list[str], value: str, name: str
) -> DataFrame:
    """Rank each distinct ``value`` within ``keys`` as 1 plus the number of rows with a higher value.

    Ranks are computed from a histogram, so the window processes distinct values instead of all rows.
    """
    counts = rows.groupBy(*keys, value).count()
    rank_window = Window.partitionBy(*keys).orderBy(desc(value))
    higher_count = F.sum("count").over(rank_window) - col("count")
    return counts.select(*keys, value, (higher_count + 1).alias(name))


def with_descending_rank(
    rows: DataFrame, keys: list[str], value: str, name: str
) -> DataFrame:
    """Add ``rank()`` by descending ``value`` within ``keys``, without sorting a group in one task."""
    ranks = broadcast_if_small(descending_ranks(rows, keys, value, name))
    return rows.join(ranks, [*keys, value], "left").select(*rows.columns, name)

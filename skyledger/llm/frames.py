"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    from_json,
    get,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from skyledger.operators.skew import broadcast_if_small
from skyledger.sources.filesystem import escape_glob
from skyledger.sources.scratch import new_folder

# A ranking uses at most this many slices, plus one per group, which bounds the broadcast size.
MAX_SLICES = 500_000
_MIN_SLICE_ROWS = 64


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select(struct("*").alias("row"), *aliased_columns)


def unwrap_rows(wrapped_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows`, adding or overwriting ``extra_columns``."""
    field_names = wrapped_df.schema["row"].dataType.names
    temp_column = "_" * (1 + max(map(len, field_names)))
    return (
        wrapped_df.select("row.*", struct(*extra_columns).alias(temp_column))
        .withColumns({name: col(temp_column)[name] for name in extra_columns})
        .drop(temp_column)
    )


def content_hash(*columns: Column) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, depends on which columns are null."""
    return xxhash64(*(part for column in columns for part in (column.isNull(), column)))


def document_key(identifier: Column, *content: Column) -> Column:
    """Build a key for joining results back to documents, even with null or duplicate ids."""
    return struct(identifier.alias("id"), content_hash(*content).alias("content"))


def materialize(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a DataFrame to Parquet in shared scratch storage and read it back.

    Unlike a checkpoint, Parquet is columnar, so later scans benefit from column pruning.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an integer array literal that is sent to the JVM in one call regardless of length."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>")


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 24) / float(1 << 40)


def bounded_sample(
    rows: DataFrame, key: str, size: int, total: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``size`` of ``total`` rows by a hash of ``key``.

    Each task pre-filters its rows, so the final sort and limit see little more than ``size`` rows.
    """
    sample_key = uniform(key, seed=seed)
    return (
        rows.filter(sample_key * total < 1.1 * size + 100)
        .orderBy(sample_key)
        .limit(size)
    )


def with_rank(
    rows: DataFrame, group_counts: list[int], *tie_breakers: str
) -> DataFrame:
    """Add ``rank``: the cumulative ``size`` of preceding rows in the ``group``, by ``draw`` order.

    ``group`` is an index into ``group_counts``, and ``draw`` comes from :func:`uniform`. Each group
    is range-partitioned on ``draw`` into slices, which are summed and then ranked independently, so
    large groups are spread over many tasks. Ties are ordered by ``tie_breakers``, then arbitrarily.
    """
    slice_rows = rows_per_slice(sum(group_counts))
    slice_counts = int_array_literal(count // slice_rows + 1 for count in group_counts)
    return with_sliced_rank(
        rows, get(slice_counts, "group"), *tie_breakers, lookup=broadcast
    )


def rows_per_slice(total: int) -> int:
    """Return the target slice size for ranking ``total`` rows."""
    return max(_MIN_SLICE_ROWS, total // MAX_SLICES + 1)


def with_sliced_rank(
    rows: DataFrame,
    num_slices: Column,
    *tie_breakers: str,
    lookup: Callable[[DataFrame], DataFrame] = broadcast_if_small,
) -> DataFrame:
    """Rank like :func:`with_rank` for any number of groups, given each group's ``num_slices``."""
    sliced_df = rows.withColumn("slice", floor(col("draw") * num_slices))

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    totals_df = sliced_df.groupBy("group", "slice").agg(F.sum("size").alias("size"))
    slice_offset = sum_preceding(Window.partitionBy("group").orderBy("slice")).alias(
        "rank"
    )
    local_rank = sum_preceding(
        Window.partitionBy("group", "slice").orderBy("draw", *tie_breakers)
    )
    return (
        sliced_df.join(
            lookup(totals_df.select("group", "slice", slice_offset)), ["group", "slice"]
        )
        .withColumn("rank", col("rank") + local_rank)
        .drop("slice")
    )

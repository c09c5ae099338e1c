"""SparkSession creation and default configuration for this workload."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

SQL_DEFAULTS = {
    # A station-year file is at most 0.5 MB; Spark's default open cost is 4 MB per file.
    _OPEN_COST_KEY: "128k",
    # Hourly readings are aggregated by day before the shuffle, so work per shuffled byte is high.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These defaults are sized for a cluster. In local mode they are set to the core count.
_PARALLELISM_KEYS = ("spark.sql.shuffle.partitions", _LISTING_PARALLELISM_KEY)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit supplies it."""
    builder = (
        SparkSession.builder.appName("skyledger")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Query plans share their most expensive stages, so keep the generated code cached.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply tuning defaults not already set by the caller or cluster. Results are unaffected."""
    for key, value in filter_unset_settings(spark, get_session_defaults(spark)).items():
        spark.conf.set(key, value)


def get_session_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the tuning defaults for this session, including parallelism in local mode."""
    parallelism_keys = _PARALLELISM_KEYS if is_local_mode(spark) else ()
    return SQL_DEFAULTS | dict.fromkeys(
        parallelism_keys, str(spark.sparkContext.defaultParallelism)
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the subset of ``settings`` not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to list and read small files in fewer, larger tasks.

    By default, Spark launches one task per listed directory and one per 32 files read, and the
    scheduling overhead exceeds the cost of the listing itself.
    """
    settings = {
        _OPEN_COST_KEY: SQL_DEFAULTS[_OPEN_COST_KEY],
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism),
    }
    return scoped_settings(spark, filter_unset_settings(spark, settings))


def small_split_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the input split size so each task can sort its rows in memory.

    A reading takes about 5 bytes in a compressed file, and over 200 in a sort or a shuffle buffer.
    """
    return scoped_settings(
        spark, filter_unset_settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"})
    )

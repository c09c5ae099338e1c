"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from skyledger.functions.measures import parse_measure
from skyledger.schema import MEASURES, STATION, STATION_HOUR, YEAR_USAF

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**14 registers give a standard error of 0.8 percent in 16 KB.
_HLL_PRECISION = 14


def temperature_percentiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate temperature percentiles per year and usaf, within a relative ``rank_error``."""
    estimates = percentile_approx(
        "temperature", [*PERCENTILES.values()], round(1 / rank_error)
    )
    estimates_df = (
        readings.withColumn("temperature", parse_measure("temperature"))
        .groupBy(*YEAR_USAF)
        .agg(count("temperature").alias("readings"), estimates.alias("estimates"))
        .filter(col("readings") > 0)
    )
    percentile_cols = {
        name: col("estimates")[index] for index, name in enumerate(PERCENTILES)
    }
    return estimates_df.withColumns(percentile_cols).drop("estimates")


def coverage_sketches(readings: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of stations and station hours for each year."""
    return readings.groupBy("year").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(*STATION), _HLL_PRECISION).alias("stations"),
        hll_sketch_agg(xxhash64(*STATION_HOUR), _HLL_PRECISION).alias("station_hours"),
    )


def estimated_coverage(sketches: DataFrame) -> DataFrame:
    """Merge any number of ``coverage_sketches`` per year into yearly and overall ("all") estimates."""
    aggregations = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("stations")).alias("station_count"),
        hll_sketch_estimate(hll_union_agg("station_hours")).alias("station_hours"),
    ]
    yearly_df = sketches.groupBy(col("year").cast("string").alias("period")).agg(
        *aggregations
    )
    return yearly_df.unionByName(
        sketches.agg(lit("all").alias("period"), *aggregations)
    )


def frequent_values(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the string values that make up at least ``min_share`` of a measure's non-null rows.

    There are no false negatives, and no value below half that share is reported. Each measure uses
    one frequent-items sketch, so the cost is independent of cardinality.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(30 / min_share)
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("rows"),
            expr(
                f"approx_top_k(string({name}), {top_k}, {max_items_tracked}) "
                f"FILTER (WHERE {name} IS NOT NULL) AS top"
            ),
        )
        for name in MEASURES
    ]
    return (
        readings.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("measure", "rows", inline("top").alias("value_text", "estimated_rows"))
        .filter(col("estimated_rows") >= 0.75 * min_share * col("rows"))
        .drop("rows")
    )

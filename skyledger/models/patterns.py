"""Fit the leading spatial patterns of daily temperature anomalies per region.

The fit alternates between per-station loadings and per-region daily scores. Blocks of stations are
refitted in parallel, and Spark aggregates their partial sums by day. Each region is therefore
fitted jointly regardless of its size, while a task holds only one block of stations at a time.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_from_unix_date,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from skyledger.models import factor_steps
from skyledger.models.factor_steps import NUM_DAILY_SUMS, NUM_PATTERNS
from skyledger.models.normals import normal_temperature, regional_normals
from skyledger.models.seasonal import year_angle
from skyledger.operators.hourly import repartition_by_station
from skyledger.operators.skew import prepare_skew_join_lookup, task_count
from skyledger.schema import STATION
from skyledger.sources.empty import empty_frame
from skyledger.sources.scratch import checkpoint

# Controls parallelism only; the fit does not depend on it.
STATIONS_PER_BLOCK = 128

# Approximate replication factor: a station's daily rows are copied to each region that includes it.
_REGIONS_PER_STATION = 4

_SUMS_SCHEMA = "region string, day int, sums array<double>"
_FIT_SCHEMA = "region string, usaf string, wban string, loadings array<double>, correction array<double>"


@dataclass(frozen=True)
class Patterns:
    """A fitted factor model: a daily mean is the seasonal normal plus loadings times scores.

    ``stations`` holds each station's home ``region``, its ``seasons`` coefficients, and its
    ``loadings``. ``days`` holds each region's daily ``scores``.
    """

    stations: DataFrame
    days: DataFrame

    def estimate(self, station_days: DataFrame) -> DataFrame:
        """Add the model's estimate and its ``method`` to each station and ``obs_date`` row.

        ``method`` is "patterns" if any station in the region reported that day, and "normal" if
        only the seasonal normal is available. Stations absent from the training data get "none"
        and a null estimate.
        """
        method = (
            when(isnotnull("scores"), "patterns")
            .when(isnotnull("seasons"), "normal")
            .otherwise("none")
        )
        # With seasonal coefficients and loadings joined, a daily row is the size of two readings.
        num_partitions = task_count(station_days.sparkSession, 2 * station_days.count())
        return (
            station_days.repartition(num_partitions, *STATION)
            .join(self.stations, STATION, "left")
            .repartition(num_partitions, "region", "obs_date")
            .join(self.days, ["region", "obs_date"], "left")
            .select(
                *station_days.columns,
                "region",
                method.alias("method"),
                coalesce("reporting_stations", lit(0)).alias("reporting_stations"),
                normal_temperature().alias("normal"),
                coalesce(_dot("loadings", "scores"), lit(0.0)).alias("anomaly"),
            )
            .withColumn("estimated_temperature", col("normal") + col("anomaly"))
        )

    def maps(self) -> DataFrame:
        """Return each station's ``loading`` per ``pattern`` of its region, in tenths of a degree.

        Patterns are rotated to be orthogonal and ordered by decreasing variance. ``variance_share``
        is a pattern's fraction of the total explained variance.
        """
        sum_exprs = [f"sum(loadings[{i}])" for i in range(NUM_PATTERNS)]
        sum_exprs += [
            f"sum(loadings[{i}] * loadings[{j}])"
            for i in range(NUM_PATTERNS)
            for j in range(NUM_PATTERNS)
        ]
        principal_axes_udf = arrow_udf(
            factor_steps.principal_axes, "array<array<double>>"
        )
        axes = principal_axes_udf(expr(f"array({', '.join(sum_exprs)})")).alias("axes")
        regions = self.stations.groupBy("region").agg(
            axes, count("*").cast("int").alias("size")
        )
        rotated_loadings = transform(
            F.slice("axes", 1, "size"), lambda axis: _dot(axis, "loadings")
        )
        loadings_df = self.stations.join(
            prepare_skew_join_lookup(regions), "region"
        ).select(
            "region", *STATION, posexplode(rotated_loadings).alias("index", "loading")
        )
        variances = loadings_df.groupBy("region", "index").agg(
            expr("sum(loading * loading) AS strength")
        )
        share = expr(
            "try_divide(strength, sum(strength) OVER (PARTITION BY region)) AS share"
        )
        shares = variances.select("region", "index", share)
        return loadings_df.join(
            prepare_skew_join_lookup(shares), ["region", "index"]
        ).selectExpr(
            "region",
            *STATION,
            "index + 1 AS pattern",
            "loading",
            "share AS variance_share",
        )


def fit_patterns(
    daily_df: DataFrame,
    stations: DataFrame,
    tolerance: float = 0.03,
    stations_per_block: int = STATIONS_PER_BLOCK,
) -> Patterns:
    """Fit seasonal normals and spatial patterns to the daily means of all stations.

    A region converges when an iteration reduces its loss by less than the fraction ``tolerance``.
    """
    normals = checkpoint(regional_normals(daily_df, stations))
    records, regions = assign_station_blocks(daily_df, normals, stations_per_block)
    daily_sums = _iterate_until_converged(records, regions, tolerance)
    fits = _cogroup_blocks(records, regions, daily_sums).applyInArrow(
        factor_steps.station_fits, _FIT_SCHEMA
    )
    coefficients = zip_with("seasons", "correction", lambda a, b: a + b).alias(
        "seasons"
    )
    fitted_df = normals.where("home").join(fits, ["region", *STATION])
    return Patterns(
        checkpoint(fitted_df.select(*STATION, "region", coefficients, "loadings")),
        daily_sums.select(
            "region",
            date_from_unix_date("day").alias("obs_date"),
            col("sums")[0].cast("int").alias("reporting_stations"),
            arrow_udf(factor_steps.daily_scores, "array<double>")("sums").alias(
                "scores"
            ),
        ),
    )


def assign_station_blocks(
    daily_df: DataFrame, normals: DataFrame, stations_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return each station's ``record`` and ``block`` per region, and each region's ``blocks``."""
    num_blocks = ceil(count("*") / stations_per_block).alias("blocks")
    anomaly = col("mean_temperature") - normal_temperature()
    entry = struct(unix_date("obs_date"), year_angle("obs_date"), anomaly)
    records = checkpoint(
        repartition_by_station(daily_df, _REGIONS_PER_STATION)
        .join(normals, STATION)
        .groupBy(*STATION, "region", "east", "north")
        .agg(collect_list(entry).alias("record"))
        .join(
            prepare_skew_join_lookup(normals.groupBy("region").agg(num_blocks)),
            "region",
        )
        .withColumn("block", pmod(xxhash64(*STATION), "blocks"))
        .drop("blocks")
    )
    return records, checkpoint(
        records.groupBy("region").agg(collect_set("block").alias("blocks"))
    )


def _iterate_until_converged(
    records: DataFrame, regions: DataFrame, tolerance: float
) -> DataFrame:
    """Return each region's daily sums from the iteration in which it converged."""
    elementwise_sum = expr(
        f"array({', '.join(f'sum(sums[{i}])' for i in range(NUM_DAILY_SUMS))}) AS sums"
    )
    # Readings are integer tenths, so a loss below 1 is noise. This floor guarantees termination.
    loss = expr("1 + sum(sums[1]) / sum(sums[0]) AS misfit")
    daily_sums = empty_frame(records.sparkSession, _SUMS_SCHEMA)
    converged_sums = []
    active_regions = regions.withColumn("misfit", lit(float("inf")))
    while True:
        partial_sums = _cogroup_blocks(
            records, active_regions, daily_sums
        ).applyInArrow(factor_steps.daily_sums, _SUMS_SCHEMA)
        daily_sums = checkpoint(
            partial_sums.groupBy("region", "day").agg(elementwise_sum)
        )
        region_losses = checkpoint(
            daily_sums.groupBy("region")
            .agg(loss)
            .join(active_regions.withColumnRenamed("misfit", "earlier"), "region")
        )
        has_improved = col("misfit") < (1 - tolerance) * col("earlier")
        converged_sums.append(
            daily_sums.join(region_losses.where(~has_improved), "region", "left_semi")
        )
        active_regions = region_losses.where(has_improved).drop("earlier")
        if active_regions.isEmpty():
            return checkpoint(reduce(DataFrame.union, converged_sums))


def _cogroup_blocks(
    records: DataFrame, regions: DataFrame, daily_sums: DataFrame
) -> PandasCogroupedOps:
    """Cogroup each station block in ``regions`` with a copy of its region's daily sums."""
    blocks = regions.select("region", explode("blocks").alias("block"))
    block_records = records.join(blocks, ["region", "block"], "left_semi")
    replicated_sums = daily_sums.join(blocks, "region").toDF(
        *daily_sums.columns, "block"
    )
    return block_records.groupBy("region", "block").cogroup(
        replicated_sums.groupBy("region", "block")
    )


def _dot(a: Column | str, b: Column | str) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )

"""Impute long gaps in daily temperatures from the spatial patterns of surrounding stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    lead,
    lit,
    pmod,
    sequence,
    sqrt,
    unix_date,
    when,
)

from skyledger.models.normals import daily_means
from skyledger.models.patterns import fit_patterns
from skyledger.operators.hourly import repartition_by_station, station_window
from skyledger.schema import STATION


def find_long_gaps(daily_df: DataFrame, min_days: int) -> DataFrame:
    """Return one row per station and missing date in gaps of at least ``min_days`` days."""
    gap_days = (
        datediff(
            lead("obs_date").over(station_window().orderBy("obs_date")), "obs_date"
        )
        - 1
    )
    gaps = (
        repartition_by_station(daily_df)
        .withColumn("gap_days", gap_days)
        .filter(col("gap_days") >= min_days)
    )
    exploded_df = gaps.withColumn("step", explode(sequence(lit(1), "gap_days")))
    return exploded_df.select(
        *STATION, date_add("obs_date", "step").alias("obs_date"), "gap_days"
    )


def reconstruct_long_gaps(
    observations: DataFrame, stations: DataFrame, min_days: int = 3
) -> DataFrame:
    """Estimate the daily mean temperature for every date in each station's long gaps."""
    daily_df = daily_means(observations)
    return fit_patterns(daily_df, stations).estimate(find_long_gaps(daily_df, min_days))


def reconstruction_skill(
    observations: DataFrame, stations: DataFrame, block_days: int = 30, folds: int = 5
) -> DataFrame:
    """Hold out one in ``folds`` blocks of each station's days, fit on the rest, and evaluate.

    Returns, per region, the RMSE of the estimates, the RMSE of the seasonal normal as a baseline,
    and the RMSE on ``covered_days``, when another station in the region reported. Stations whose
    entire record is held out cannot be evaluated.
    """
    daily_df = daily_means(observations)
    block = floor(unix_date("obs_date") / block_days)
    is_holdout = pmod(block + F.hash(*STATION), folds) == 0
    estimates = fit_patterns(daily_df.filter(~is_holdout), stations).estimate(
        daily_df.filter(is_holdout)
    )
    estimate = col("estimated_temperature")
    is_covered = col("reporting_stations") > 0

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("mean_temperature")) ** 2))

    return (
        estimates.filter("method != 'none'")
        .groupBy("region")
        .agg(
            count("*").alias("hidden_days"),
            rmse(estimate).alias("rmse"),
            rmse(col("normal")).alias("normal_rmse"),
            count_if(is_covered).alias("covered_days"),
            rmse(when(is_covered, estimate)).alias("covered_rmse"),
        )
    )

"""Temperature trends per station: the seasonal Kendall test and slope (Hirsch et al., 1982)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    median,
    signum,
    sqrt,
    struct,
)

from skyledger.operators.hourly import daily_temperatures, station_window
from skyledger.schema import STATION


def temperature_trends(observations: DataFrame, min_days: int = 10) -> DataFrame:
    """Estimate each station's temperature trend per year and its statistical significance.

    The trend is the median slope over pairs of the same calendar month in different years. A month
    needs temperatures on at least ``min_days`` days. ``balance`` is Kendall's S statistic
    (increasing minus decreasing ``pairs``), and ``z_score`` is its standardised value.
    The record length bounds the pairs per station, and generating them needs no extra shuffle.
    """
    monthly_means = (
        daily_temperatures(observations)
        .groupBy(*STATION, "year", "month")
        .agg(count("*").alias("days"), (F.sum("total") / F.sum("hours")).alias("mean"))
        .filter(col("days") >= min_days)
    )
    month_window = station_window("month")
    prior_years_window = month_window.orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slope = (col("mean") - col("earlier.mean")) / (col("year") - col("earlier.year"))
    kendall_s = F.sum(signum(slope)).cast("long")
    # Each month's variance, n * (n - 1) * (2 * n + 5) / 18, is split over n * (n - 1) / 2 pairs.
    variance = F.sum(2 * col("years") + 5) / 9
    return (
        monthly_means.withColumn("years", count("*").over(month_window))
        .withColumn(
            "earlier", collect_list(struct("year", "mean")).over(prior_years_window)
        )
        .withColumn("earlier", explode("earlier"))
        .groupBy(*STATION)
        .agg(
            count("*").alias("pairs"),
            median(slope).alias("trend"),
            kendall_s.alias("balance"),
            ((kendall_s - signum(kendall_s)) / sqrt(variance)).alias("z_score"),
        )
    )

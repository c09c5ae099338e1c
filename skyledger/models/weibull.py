"""Weibull wind speed distributions for wind turbine siting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, size, sort_array, struct

from skyledger.functions.measures import is_plausible
from skyledger.operators.hourly import hourly_series
from skyledger.schema import STATION

# Search bounds for the shape parameter; bisection narrows them to double precision.
_SHAPE_BOUNDS = (1e-3, 1e12)
_BISECTION_ITERATIONS = 60


def fit_weibull(
    observations: DataFrame, min_hours: int = 30, min_speeds: int = 3
) -> DataFrame:
    """Fit the maximum-likelihood Weibull shape and scale to each station's non-calm wind speeds.

    The likelihood depends only on the frequency of each speed, so each station is fitted from a
    histogram of at most 900 bins. A station needs at least ``min_hours`` readings and
    ``min_speeds`` distinct speeds.
    """
    speed, count = col("wind_speed"), col("count")
    histograms = (
        hourly_series(observations, "wind_speed")
        .filter(is_plausible("wind_speed") & (speed > 0))
        .groupBy(*STATION, speed)
        .count()
        .groupBy(*STATION)
        .agg(
            F.sum(count).alias("hours"),
            (F.sum(speed * count) / F.sum(count)).alias("mean_speed"),
            sort_array(collect_list(struct(speed, count))).alias("histogram"),
        )
        .filter((col("hours") >= min_hours) & (size("histogram") >= min_speeds))
    )
    solve_udf = arrow_udf(
        _solve_weibull_mle, "weibull_shape double, weibull_scale double"
    )
    fitted_df = histograms.withColumn("fit", solve_udf("histogram"))
    return fitted_df.select(*STATION, "hours", "mean_speed", "fit.*")


def _solve_weibull_mle(histograms: pa.Array) -> pa.Array:
    """Solve a batch of likelihood equations by bisection; each is increasing in the shape."""
    num_bins = histograms.value_lengths().to_numpy()
    speeds, counts = (field.to_numpy() for field in histograms.flatten().flatten())
    station_idx = np.repeat(np.arange(len(num_bins)), num_bins)

    def weighted_sum(values: np.ndarray) -> np.ndarray:
        return np.bincount(station_idx, counts * values, len(num_bins))

    # Normalize by each station's maximum speed so that the powers cannot overflow.
    max_speeds = speeds[np.cumsum(num_bins) - 1]
    log_speeds = np.log(speeds / max_speeds[station_idx])
    hours = weighted_sum(np.ones_like(log_speeds))
    mean_log = weighted_sum(log_speeds) / hours
    low, high = (np.full(len(num_bins), bound) for bound in _SHAPE_BOUNDS)
    for _ in range(_BISECTION_ITERATIONS):
        shape = np.sqrt(low * high)
        powers = np.exp(shape[station_idx] * log_speeds)
        too_high = (
            weighted_sum(powers * log_speeds) / weighted_sum(powers) - 1 / shape
            > mean_log
        )
        low = np.where(too_high, low, shape)
        high = np.where(too_high, shape, high)
    scale = max_speeds * (weighted_sum(powers) / hours) ** (1 / shape)
    return pa.StructArray.from_arrays(
        [shape, scale], ["weibull_shape", "weibull_scale"]
    )

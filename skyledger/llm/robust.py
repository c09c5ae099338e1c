"""Fit minimum covariance determinant (MCD) estimates per group using only DataFrame functions.

The fit starts from medians and interquartile ranges, then applies concentration steps (Rousseeuw
and Van Driessen, 1999): keep the fraction of each group closest to its current estimate and refit
on those rows. Each step scans all rows, but no group is ever collected or sorted: tasks aggregate
moments by distance bucket, and the nearest buckets are then summed. Matrix factorization also uses
column expressions, so there is no limit on the number of groups.
"""

import math
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    expr,
    floor,
    hypot,
    least,
    lit,
    log,
    nanvl,
    percentile,
    rint,
)

from skyledger.operators import skew
from skyledger.sources.scratch import checkpoint

# Growth factor between consecutive squared-distance buckets (the ``ring`` column).
_RING_GROWTH = 1.1
# Initialization rounds each feature to this fraction of its resolution to bound histogram size.
_INITIAL_GRID_STEP = 0.1
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def fit_mcd(
    points: DataFrame,
    resolutions: list[float],
    support: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate a robust ``mean`` and Cholesky ``factor`` for each ``group`` of vectors ``x``.

    The fit uses the fraction ``support`` of each group, so the remaining rows may be outliers. A
    group converges when a step reduces its log determinant by less than ``tolerance``. The estimate
    is then corrected for consistency at the normal distribution and refitted on all rows within its
    97.5% ellipsoid.

    Each feature's variance is regularized by adding the square of its entry in ``resolutions``, the
    smallest meaningful difference. This keeps the covariance nonsingular even when most rows are
    identical, and bounds the determinant from below, which guarantees termination.
    """
    if not 0.5 <= support < 1 or min(resolutions) <= 0 or tolerance <= 0:
        raise ValueError(
            "support must be in [0.5, 1), and resolutions and tolerance above 0"
        )
    num_features = len(resolutions)
    unconverged = checkpoint(_compute_initial_estimates(points, resolutions))
    can_broadcast = unconverged.count() * num_features**2 <= skew.MAX_BROADCAST_ROWS

    def compute_distances(estimates: DataFrame) -> DataFrame:
        joined = points.join(
            (
                broadcast(estimates)
                if can_broadcast
                else skew.prepare_skew_join_lookup(estimates)
            ),
            "group",
        )
        return with_mahalanobis_distance(joined, num_features)

    converged = [unconverged.limit(0)]
    while not unconverged.isEmpty():
        refitted = _estimate_from_moments(
            _compute_trimmed_moments(
                compute_distances(unconverged), num_features, support
            ),
            resolutions,
            support,
        )
        gain = nanvl(col("earlier") - col("log_determinant"), lit(0.0))
        step_result = checkpoint(refitted.withColumn("gain", gain))
        unconverged = step_result.filter(col("gain") >= tolerance).drop(
            "earlier", "gain"
        )
        converged.append(
            step_result.filter(col("gain") < tolerance).drop("earlier", "gain")
        )

    inliers = compute_distances(reduce(DataFrame.unionByName, converged)).filter(
        col("distance_squared") <= chi_square_quantile(num_features, 0.975)
    )
    moments = inliers.groupBy("group").agg(
        *(F.sum(v).alias(n) for n, v in _moment_terms(num_features).items())
    )
    return _estimate_from_moments(moments, resolutions, 0.975)


def with_mahalanobis_distance(df: DataFrame, num_features: int) -> DataFrame:
    """Add ``distance_squared``, the squared Mahalanobis distance of ``x`` from ``mean``."""
    whitened_columns = [f"whitened_{i}" for i in range(num_features)]
    for i, name in enumerate(whitened_columns):
        solved_terms = "".join(
            f" - factor[{i}][{j}] * {whitened_columns[j]}" for j in range(i)
        )
        df = df.withColumn(
            name, expr(f"(x[{i}] - mean[{i}]{solved_terms}) / factor[{i}][{i}]")
        )
    sum_squares = " + ".join(f"{name} * {name}" for name in whitened_columns)
    return df.withColumn("distance_squared", expr(sum_squares)).drop(*whitened_columns)


def chi_square_cdf(dof: int, value: float) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_value, shape = value / 2, dof / 2
    powers = (shape + step for step in range(int(value) + 60))
    return sum(
        math.exp(p * math.log(half_value) - half_value - math.lgamma(p + 1))
        for p in powers
    )


def chi_square_quantile(dof: int, probability: float) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(dof, middle) < probability
            else (low, middle)
        )
    return high


def _moment_terms(num_features: int) -> dict[str, Column]:
    """Return the per-row terms of a group's count, sums and sums of products."""
    pairs = combinations_with_replacement(range(num_features), 2)
    return (
        {"rows": lit(1.0)}
        | {f"sum_{i}": expr(f"x[{i}]") for i in range(num_features)}
        | {f"sum_{j}_{i}": expr(f"x[{j}] * x[{i}]") for j, i in pairs}
    )


def _compute_initial_estimates(
    points: DataFrame, resolutions: list[float]
) -> DataFrame:
    """Initialize each group with its medians and a diagonal factor from interquartile ranges."""
    quartiles, medians, factor = [], [], []
    for i, resolution in enumerate(resolutions):
        grid_step = resolution * _INITIAL_GRID_STEP
        column = col(f"quartiles_{i}")
        quantized = rint(col("x")[i] / grid_step) * grid_step
        quartiles.append(
            percentile(quantized, [0.25, 0.5, 0.75]).alias(f"quartiles_{i}")
        )
        medians.append(column[1])
        scale = hypot((column[2] - column[0]) / _NORMAL_IQR, resolution)
        factor.append(array(*[lit(0.0)] * i, scale))
    return (
        points.groupBy("group")
        .agg(*quartiles)
        .select(
            "group",
            array(*medians).alias("mean"),
            array(*factor).alias("factor"),
            lit(math.inf).alias("log_determinant"),
        )
    )


def _compute_trimmed_moments(
    distances: DataFrame, num_features: int, support: float
) -> DataFrame:
    """Sum the moments of each group's nearest rows, giving the boundary bucket partial weight."""
    terms = _moment_terms(num_features)
    bucket = floor(log(_RING_GROWTH, 1 + col("distance_squared"))).alias("ring")
    bucket_moments = distances.groupBy(
        "group", col("log_determinant").alias("earlier"), bucket
    ).agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    group_window = Window.partitionBy("group")
    preceding_rows = F.sum("rows").over(group_window.orderBy("ring")) - col("rows")
    rows_needed = ceil(support * F.sum("rows").over(group_window)) - preceding_rows
    return (
        bucket_moments.withColumn("part", least(rows_needed / col("rows"), lit(1.0)))
        .filter("part > 0")
        .groupBy("group", "earlier")
        .agg(*(expr(f"sum(part * {name}) AS {name}") for name in terms))
    )


def _estimate_from_moments(
    moments: DataFrame, resolutions: list[float], coverage: float
) -> DataFrame:
    """Estimate the mean and Cholesky factor from moments of the central ``coverage`` fraction."""
    num_features = len(resolutions)
    consistency_factor = coverage / chi_square_cdf(
        num_features + 2, chi_square_quantile(num_features, coverage)
    )
    passthrough_columns = [
        name for name in moments.columns if name not in _moment_terms(num_features)
    ]

    def build_residual_sql(i: int, j: int) -> str:
        covariance = (
            f"{consistency_factor}D * (sum_{j}_{i} - sum_{i} * sum_{j} / rows) / rows"
        )
        return covariance + "".join(
            f" - factor_{i}_{k} * factor_{j}_{k}" for k in range(j)
        )

    for j, resolution in enumerate(resolutions):
        diagonal = expr(f"sqrt({resolution**2}D + {build_residual_sql(j, j)})")
        below_diagonal = {
            f"factor_{i}_{j}": expr(build_residual_sql(i, j)) / diagonal
            for i in range(j + 1, num_features)
        }
        moments = moments.withColumns({f"factor_{j}_{j}": diagonal} | below_diagonal)
    factor = [
        array(*(f"factor_{i}_{j}" for j in range(i + 1))) for i in range(num_features)
    ]
    return moments.select(
        *passthrough_columns,
        array(*(expr(f"sum_{i} / rows") for i in range(num_features))).alias("mean"),
        array(*factor).alias("factor"),
        sum(2 * log(f"factor_{i}_{i}") for i in range(num_features)).alias(
            "log_determinant"
        ),
    )

"""Harmonic regression of each station's annual and diurnal temperature cycles."""

import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    cos,
    count,
    dayofyear,
    expr,
    lit,
    sin,
    var_pop,
)

from skyledger.operators.hourly import hourly_series
from skyledger.schema import STATION

TERMS = ["intercept", "year_sin", "year_cos", "day_sin", "day_cos"]

# Singular values below this fraction of the largest are treated as zero in the pseudoinverse.
_RANK_TOLERANCE = 1e-13


def year_angle(date: Column | str) -> Column:
    """Return the phase of a date in the annual cycle, in radians."""
    return 2 * math.pi * dayofyear(date) / 365.25


def day_angle(hour: Column) -> Column:
    """Return the phase of an hour in the diurnal cycle, in radians."""
    return 2 * math.pi * hour / 24


def harmonic_terms(date: Column, hour: Column) -> dict[str, Column]:
    """Return the value of each model term for the given date and hour."""
    annual = year_angle(date)
    diurnal = day_angle(hour)
    return dict(
        zip(
            TERMS,
            [lit(1.0), sin(annual), cos(annual), sin(diurnal), cos(diurnal)],
            strict=True,
        )
    )


def expected_temperature(date: Column, hour: Column) -> Column:
    """Predict the temperature at a date and hour from ``fit_seasonal_model`` coefficients."""
    return sum(col(name) * term for name, term in harmonic_terms(date, hour).items())


def fit_seasonal_model(
    observations: DataFrame, min_months: int = 6, min_hours_of_day: int = 4
) -> DataFrame:
    """Fit an intercept and annual and diurnal harmonics by least squares, and report the ``rmse``.

    Spark aggregates each station to the mean cross-products of its terms, so only the 5x5 systems
    are sent to Python. Stations that cover too few months or hours of the day are excluded.
    """
    temperature = col("temperature")
    products = [
        avg(col(a) * col(b)) for a, b in combinations_with_replacement(TERMS, 2)
    ]
    moments = (
        hourly_series(observations)
        .withColumns(harmonic_terms(col("obs_date"), col("hour")))
        .groupBy(*STATION)
        .agg(
            count("*").alias("hours"),
            expr("bit_count(bit_or(shiftleft(1, month(obs_date)))) AS months"),
            expr("bit_count(bit_or(shiftleft(1, hour))) AS hours_of_day"),
            array(*products).alias("products"),
            array(*(avg(temperature * col(name)) for name in TERMS)).alias(
                "with_value"
            ),
            var_pop(temperature).alias("variance"),
        )
        .filter(
            (col("months") >= min_months) & (col("hours_of_day") >= min_hours_of_day)
        )
    )
    solve_udf = arrow_udf(
        _solve_least_squares, ", ".join(f"{name} double" for name in [*TERMS, "rmse"])
    )
    fitted_df = moments.withColumn(
        "fit", solve_udf("products", "with_value", "variance")
    )
    return fitted_df.select(*STATION, "hours", "fit.*")


def _solve_least_squares(
    products: pa.Array, with_value: pa.Array, variance: pa.Array
) -> pa.Array:
    """Solve a batch of normal equations, using the minimum-norm solution if rank-deficient."""
    rows, columns = np.triu_indices(len(TERMS))
    upper = products.flatten().to_numpy().reshape(-1, len(rows))
    gram = np.zeros((len(upper), len(TERMS), len(TERMS)))
    gram[:, rows, columns] = gram[:, columns, rows] = upper
    rhs = with_value.flatten().to_numpy().reshape(-1, len(TERMS))
    pseudoinverse = np.linalg.pinv(gram, _RANK_TOLERANCE, hermitian=True)
    coefficients = np.einsum("sij,sj->si", pseudoinverse, rhs)
    covariances = rhs - gram[:, 0] * rhs[:, :1]
    residual_variance = variance.to_numpy() - np.sum(coefficients * covariances, axis=1)
    rmse = np.sqrt(np.maximum(residual_variance, 0))
    return pa.StructArray.from_arrays([*coefficients.T, rmse], [*TERMS, "rmse"])

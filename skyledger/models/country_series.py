"""Estimate a monthly temperature series per country from incomplete station records.

A simple mean jumps whenever a warm or cold station opens or closes. Instead, each station's monthly
mean is modelled as a monthly level plus a station offset, fitted by least squares. The offsets are
eliminated in Spark, leaving one equation per month, so the size of each task's linear system
depends on the number of months and not on the number of stations.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, inline, struct

from skyledger.operators.regions import station_months_by_country
from skyledger.schema import STATION
from skyledger.sources.scratch import checkpoint

_SCHEMA = "country string, year int, month int, station_count bigint, plain_mean double, level double"


def country_series(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the station average (``plain_mean``) and unbiased ``level`` per country and month.

    Offsets sum to zero within each group of stations connected by shared months. Stations without
    a country are excluded.
    """
    period = (col("year") * 12 + col("month") - 1).alias("period")
    station_series = checkpoint(
        station_months_by_country(observations, stations)
        .where(col("country").isNotNull())
        .groupBy("country", *STATION)
        .agg(
            collect_list(struct(period, "mean_temperature")).alias("record"),
            avg("mean_temperature").alias("own_mean"),
            (1 / count("*")).alias("share"),
        )
    )
    monthly_stats = (
        station_series.select("country", "own_mean", "share", inline("record"))
        .groupBy("country", "period")
        .agg(
            count("*").alias("station_count"),
            avg("mean_temperature").alias("plain_mean"),
            F.sum(col("mean_temperature") - col("own_mean")).alias("departure"),
            F.sum("share").alias("share"),
            F.sum(col("share") * col("own_mean")).alias("anchor"),
        )
    )
    overlaps = (
        station_series.select("country", col("record.period").alias("periods"))
        .sortWithinPartitions("country")
        .mapInPandas(
            _compute_partial_overlaps,
            "country string, period int, other int, overlap double",
        )
        .groupBy("country", "period", "other")
        .agg(F.sum("overlap").alias("overlap"))
    )
    cogrouped = monthly_stats.groupBy("country").cogroup(overlaps.groupBy("country"))
    return cogrouped.applyInPandas(_solve_levels, _SCHEMA)


def _compute_partial_overlaps(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Compute each batch's month-pair overlap weights, using one matrix product per country."""
    for batch in batches:
        for country, station_periods in batch.groupby("country")["periods"]:
            lengths = station_periods.map(len).to_numpy()
            periods, column_indices = np.unique(
                np.concatenate(station_periods.to_list()), return_inverse=True
            )
            observed = np.zeros((len(lengths), len(periods)))
            observed[np.repeat(np.arange(len(lengths)), lengths), column_indices] = 1
            overlap = (observed.T / lengths) @ observed
            i, j = np.nonzero(overlap)
            entries = {
                "period": periods[i],
                "other": periods[j],
                "overlap": overlap[i, j],
            }
            yield pd.DataFrame({"country": country, **entries})


def _solve_levels(months: pd.DataFrame, overlaps: pd.DataFrame) -> pd.DataFrame:
    get_indices = pd.Index(months["period"]).get_indexer
    overlap = np.zeros((len(months), len(months)))
    overlap[get_indices(overlaps["period"]), get_indices(overlaps["other"])] = overlaps[
        "overlap"
    ]
    normal_matrix = np.diag(months["station_count"]) - overlap
    levels = np.zeros(len(months))
    for component in _connected_components(overlap > 0):
        # Levels are only determined up to a constant, so constrain the offsets to sum to zero.
        component_months = months[component]
        weights = component_months["share"].to_numpy()
        levels[component] = np.linalg.solve(
            normal_matrix[np.ix_(component, component)]
            + np.outer(weights, weights) / weights.sum(),
            component_months["departure"]
            + weights * component_months["anchor"].sum() / weights.sum(),
        )
    years, month_indices = divmod(months["period"], 12)
    result = months.assign(year=years, month=month_indices + 1, level=levels)
    return result[["country", "year", "month", "station_count", "plain_mean", "level"]]


def _connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a mask per connected component of months. ``adjacency`` must include self-loops."""
    unvisited = np.ones(len(adjacency), bool)
    while unvisited.any():
        component = adjacency[unvisited.argmax()]
        while (expanded := adjacency[component].any(axis=0)).sum() > component.sum():
            component = expanded
        unvisited &= ~component
        yield component

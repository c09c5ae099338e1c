"""Windstorm detection by clustering extreme wind days across nearby stations and consecutive dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from skyledger.functions.geo import to_cartesian, position
from skyledger.functions.measures import is_plausible
from skyledger.functions.stations import station_id
from skyledger.operators.components import connected_components
from skyledger.operators.groups import link_cube_key, find_linked_cubes
from skyledger.operators.hourly import hourly_series, station_window
from skyledger.operators.skew import prepare_skew_join_lookup
from skyledger.schema import STATION
from skyledger.sources.scratch import checkpoint


def storm_days(observations: DataFrame, percentile: int = 98) -> DataFrame:
    """Return dates whose maximum plausible ``speed`` exceeds the station's percentile ``threshold``."""
    by_station = station_window()
    cumulative_days, total_days = (
        count("*").over(window) for window in (by_station.orderBy("speed"), by_station)
    )
    return (
        hourly_series(observations, "wind_speed")
        .filter(is_plausible("wind_speed"))
        .groupBy(*STATION, "obs_date")
        .agg(F.max("wind_speed").alias("speed"))
        .withColumn(
            "high_enough",
            when(100 * cumulative_days >= percentile * total_days, col("speed")),
        )
        .withColumn("threshold", F.min("high_enough").over(by_station))
        .filter("threshold > 0 AND speed > threshold")
        .drop("high_enough")
    )


def windstorms(
    observations: DataFrame, stations: DataFrame, link_km: float = 100.0
) -> DataFrame:
    """Return one row per connected component of :func:`storm_days` within one day and ``link_km``.

    To avoid a pairwise join, every two consecutive dates form a layer in which only distance matters
    and all sites in a small cube are connected. Each storm day belongs to two layers and adds an
    edge between its cubes in both. A station without coordinates gets its own node in each layer.

    ``severity`` is the index of Klawa and Ulbrich (2003): the sum of cubed relative exceedances.
    """
    sites = stations.select("station_id", position().alias("site"))
    storm_days_df = checkpoint(
        storm_days(observations)
        .withColumn("station_id", station_id())
        .join(sites, "station_id", "left")
        .withColumns(to_cartesian(col("site")))
    )
    layers = [unix_date("obs_date") - day_offset for day_offset in (0, 1)]
    fallback_key = when(isnull("site"), array(*STATION))
    current_node, previous_node = (
        _node(link_cube_key(link_km, layer), fallback_key) for layer in layers
    )

    site_layers = storm_days_df.filter("site IS NOT NULL").select(
        "site", explode(array(*layers)).alias("layer")
    )
    spatial_edges = find_linked_cubes(site_layers, link_km).select(
        *(_node(col(endpoint)).alias(endpoint) for endpoint in "ab")
    )
    components = connected_components(
        spatial_edges.union(storm_days_df.select(current_node, previous_node))
    )

    first_storm_day = F.min(struct("obs_date", "station_id"))
    return (
        storm_days_df.withColumn("node", current_node)
        .join(prepare_skew_join_lookup(components), "node")
        .groupBy("component")
        .agg(
            first_storm_day["obs_date"].alias("start_date"),
            first_storm_day["station_id"].alias("first_station"),
            F.max("obs_date").alias("end_date"),
            count_distinct(*STATION).alias("station_count"),
            count("*").alias("storm_days"),
            F.max("speed").alias("peak_speed"),
            F.sum((col("speed") / col("threshold") - 1) ** 3).alias("severity"),
        )
        .drop("component")
    )


def _node(cube: Column, station: Column | None = None) -> Column:
    station = lit(None).cast("array<string>") if station is None else station
    return struct(cube.alias("cube"), station.alias("station"))

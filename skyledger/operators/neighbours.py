"""Nearest-neighbour search for stations, and outlier checks against neighbouring readings.

The search is exact and scales roughly linearly regardless of station density:

1. Group co-located stations into one site. Only its lowest station ids can be selected as neighbours.
2. Count stations in nested 3D grids, halving the cell size at each level. Any cell that contains a
   site and enough stations gives an upper bound on the distance to its k-th nearest neighbour.
3. For each site, search only the few cells within that radius, at the grid level that matches it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from skyledger.functions import cubes
from skyledger.functions.geo import (
    to_cartesian,
    distance_km,
    has_valid_coordinates,
    position,
)
from skyledger.functions.stations import station_id
from skyledger.functions.times import epoch_hour_to_timestamp
from skyledger.operators.hourly import (
    aggregate_daily_profiles,
    hourly_series,
    unfold_hours,
)
from skyledger.operators.skew import prepare_skew_join_lookup
from skyledger.schema import STATION
from skyledger.sources.scratch import checkpoint

# Cells in the finest grid are about a millionth of the search radius wide.
FINEST_LEVEL = 20

# Eight cubes with this edge length enclose the Earth.
_OCTANT_KM = 8192.0


def nearest_stations(
    stations: DataFrame, k: int = 5, within_km: float = 100.0, among: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per station within ``within_km``, ranked by ``place``.

    Distance ties go to the lower ``neighbour_id``. If ``among`` is given, rows are matched only
    when they have equal values in those columns, such as the reporting period.
    """
    site = position().withField("network", xxhash64(lit(0), *among))
    station_sites = stations.filter(has_valid_coordinates()).select(
        "station_id", site.alias("site")
    )
    # Fetch one extra entry per site, since each station is excluded from its own neighbours.
    nearest_by_site = _nearest_to_sites(station_sites, k + 1, within_km)
    neighbours = F.filter(
        "nearest", lambda entry: entry["neighbour_id"] != col("station_id")
    )
    return (
        station_sites.join(prepare_skew_join_lookup(nearest_by_site), "site")
        .select(
            "station_id", posexplode(F.slice(neighbours, 1, k)).alias("index", "entry")
        )
        .select(
            "station_id",
            "entry.neighbour_id",
            (col("index") + 1).alias("place"),
            "entry.distance_km",
        )
    )


def _nearest_to_sites(station_sites: DataFrame, k: int, within_km: float) -> DataFrame:
    """Return a sorted array of the ``nearest`` stations per ``site``, including those at the site."""
    distance_window = Window.partitionBy("site").orderBy("distance_km", "neighbour_id")
    return (
        candidate_sites(station_sites, k, within_km)
        .withColumn("distance_km", distance_km(col("site"), col("other")))
        .filter(col("distance_km") <= within_km)
        .select("site", "distance_km", explode("ids").alias("neighbour_id"))
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= k)
        .groupBy("site")
        .agg(
            sort_array(collect_list(struct("distance_km", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )


def candidate_sites(station_sites: DataFrame, k: int, within_km: float) -> DataFrame:
    """Pair each ``site`` with every ``other`` whose ``ids`` may be among its ``k`` nearest stations.

    If sites have fields besides their coordinates, only sites that match on those fields are paired.
    """
    network_key = (
        col("site").withField("latitude", lit(0)).withField("longitude", lit(0))
    )
    station_id_window = Window.partitionBy("site").orderBy("station_id")
    sites = checkpoint(
        station_sites.withColumn("place", row_number().over(station_id_window))
        .filter(col("place") <= k)
        .groupBy("site")
        .agg(collect_list("station_id").alias("ids"))
        .withColumns(to_cartesian(col("site")) | {"network": xxhash64(network_key)})
    )
    cell_keys = ["network", "level", "cube"]
    edge_km = within_km / F.pow(lit(2.0), "level")
    levels = explode(sequence(lit(0), lit(FINEST_LEVEL)))
    site_cells = sites.withColumn("level", levels).withColumn(
        "cube", cubes.grid_cell_index(edge_km)
    )
    dense_cells = (
        site_cells.groupBy(*cell_keys)
        .agg(F.sum(size("ids")).alias("stations"), cubes.bounding_box().alias("box"))
        .filter(col("stations") >= k)
    )
    max_distance = cubes.max_box_distance(cubes.point_bounding_box(), col("box"))
    search_radius = least(F.min(max_distance), lit(within_km)) + cubes.TOLERANCE_KM
    search_level = F.round(log2(within_km / col("reach"))).cast("int")
    distance_to_cell = cubes.min_box_distance(
        cubes.point_bounding_box(), cubes.cell_bounding_box(col("cube"), edge_km)
    )
    search_cells = (
        site_cells.join(prepare_skew_join_lookup(dense_cells), cell_keys, "left")
        .groupBy("site", "network", *cubes.AXES)
        .agg(search_radius.alias("reach"))
        .withColumn("level", least(greatest(search_level, lit(0)), lit(FINEST_LEVEL)))
        .withColumn(
            "cube",
            explode(
                cubes.grid_cells_within_radius(
                    cubes.point_bounding_box(), col("reach"), edge_km
                )
            ),
        )
        .filter(distance_to_cell <= col("reach"))
    )
    search_cells = checkpoint(search_cells.select("site", *cell_keys))
    candidates = site_cells.filter(
        col("level").isin(search_cells.agg(collect_set("level")).first()[0])
    )
    return search_cells.join(
        candidates.select(*cell_keys, col("site").alias("other"), "ids"), cell_keys
    )


def assign_spatial_partitions(stations: DataFrame, num_partitions: int) -> DataFrame:
    """Assign each ``station_id`` with valid coordinates a ``district`` below ``num_partitions``.

    Districts are range partitions of roughly equal size along a Z-order curve, so neighbours
    usually share a partition and dense clusters are split across as many as needed.
    """
    levels = sequence(lit(0), lit(FINEST_LEVEL))
    z_order_key = transform(
        levels, lambda level: cubes.grid_cell_index(_OCTANT_KM / F.pow(lit(2.0), level))
    )
    return checkpoint(
        stations.filter(has_valid_coordinates())
        .withColumns(to_cartesian(position()))
        .repartitionByRange(num_partitions, z_order_key, "station_id")
        .select("station_id", spark_partition_id().alias("district"))
        .groupBy("station_id")
        .agg(F.min("district").alias("district"))
    )


def join_neighbour_values(
    df: DataFrame, neighbours: DataFrame, time_col: str, value_col: str
) -> DataFrame:
    """Join each row to its neighbours' ``value_col`` at the same ``time_col``, aliased as ``theirs``.

    ``df`` must have one row per station and time, and is read twice. ``neighbours`` comes from
    ``nearest_stations``. The join key combines ``neighbour_id`` and time, so a station that
    neighbours many others does not become a hot key.
    """
    neighbour_values = df.select(
        station_id().alias("neighbour_id"), time_col, col(value_col).alias("theirs")
    )
    return (
        df.withColumn("station_id", station_id())
        .join(neighbours, "station_id")
        .join(neighbour_values, ["neighbour_id", time_col])
    )


def _median_of_sorted(values: Column) -> Column:
    lower, upper = (get(values, shiftright(size(values) - n, 1)) for n in (1, 0))
    return (lower.cast("double") + upper) / 2


def neighbour_outliers(
    observations: DataFrame,
    stations: DataFrame,
    tolerance: int = 150,
    min_neighbours: int = 2,
) -> DataFrame:
    """Return temperatures more than ``tolerance`` from the neighbours' median for the same hour."""
    profiles = checkpoint(aggregate_daily_profiles(hourly_series(observations)))
    daily_df = (
        join_neighbour_values(
            profiles, nearest_stations(stations), "obs_date", "profile"
        )
        .groupBy(*profiles.columns)
        .agg(collect_list("theirs").alias("nearby"))
    )
    neighbour_temperatures = transform("nearby", lambda profile: profile[col("hour")])
    hourly_df = unfold_hours(daily_df.filter(size("nearby") >= min_neighbours))
    return (
        hourly_df.withColumn(
            "nearby", sort_array(array_compact(neighbour_temperatures))
        )
        .select(
            *STATION,
            epoch_hour_to_timestamp(col("epoch_hour")).alias("observed_at"),
            "temperature",
            size("nearby").cast("long").alias("neighbours"),
            _median_of_sorted(col("nearby")).alias("neighbour_median"),
        )
        .filter(F.abs(col("temperature") - col("neighbour_median")) > tolerance)
        .filter(col("neighbours") >= min_neighbours)
    )

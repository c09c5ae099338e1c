"""Single-linkage clustering of stations by distance.

Enumerating all links would be quadratic in a dense network. Instead, space is divided into a grid
of cubes small enough that all stations in a cube are linked (Gan and Tao, 2015). The problem then
reduces to finding nearby cubes with at least one link between them, and the number of cubes is
bounded by the size of the Earth.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exists,
    explode,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from skyledger.functions import cubes
from skyledger.functions.geo import to_cartesian, chord_km, distance_km, position
from skyledger.operators.components import connected_components
from skyledger.operators.skew import prepare_skew_join_lookup
from skyledger.sources.scratch import checkpoint

# Number of sites sampled from each cube when comparing two cubes. If no link is found and either
# cube has more sites, both are halved along every axis and their child cubes are compared.
SITES_PER_COMPARISON = 16

# After this many subdivisions, a cube is smaller than double-precision coordinates can resolve.
_MAX_DEPTH = 48


def station_groups(
    stations: DataFrame,
    link_km: float = 30.0,
    sites_per_comparison: int = SITES_PER_COMPARISON,
) -> DataFrame:
    """Assign each station a ``group_id`` (the lowest station id in its group) and ``group_size``.

    A station without a valid position forms its own group.
    """
    positions = stations.select("station_id", position().alias("site"))
    valid_positions = positions.filter(col("site").isNotNull()).withColumns(
        to_cartesian(col("site"))
    )
    sites = valid_positions.select("site", lit(0).alias("layer"))
    components = connected_components(
        find_linked_cubes(sites, link_km, sites_per_comparison)
    )
    station_components = checkpoint(
        valid_positions.select(
            "station_id", link_cube_key(link_km, lit(0)).alias("node")
        )
        .join(prepare_skew_join_lookup(components), "node", "left")
        .select("station_id", coalesce("component", "node").alias("component"))
    )
    groups = station_components.groupBy("component").agg(
        F.min("station_id").alias("group_id"), count("*").alias("group_size")
    )
    singletons = positions.filter(col("site").isNull()).select(
        "station_id", col("station_id").alias("group_id"), lit(1).alias("group_size")
    )
    return (
        station_components.join(prepare_skew_join_lookup(groups), "component")
        .drop("component")
        .unionByName(singletons)
    )


def link_cube_key(link_km: float, layer: Column) -> Column:
    """Return the key of the cube containing ``x``, ``y``, ``z`` in the given layer.

    Cubes are sized so that all sites in a cube are within ``link_km`` of each other.
    """
    return _append_layer(cubes.grid_cell_index(_cube_edge_km(link_km)), layer)


def find_linked_cubes(
    sites: DataFrame, link_km: float, sample_size: int = SITES_PER_COMPARISON
) -> DataFrame:
    """Find cube pairs ``a``, ``b`` linked by two sites at most ``link_km`` apart.

    ``sites`` has a ``site`` and a numeric ``layer`` column. Sites in different layers never link.
    """
    sites = sites.distinct().withColumns(to_cartesian(col("site")))
    edge_km = _cube_edge_km(link_km)
    radius_km = chord_km(link_km) + cubes.TOLERANCE_KM
    root_cubes = checkpoint(_summarise_cubes(sites, edge_km, sample_size))
    left, right = col("one"), col("other")
    pairs = (
        root_cubes.select(
            col("cube").alias("a"),
            col("content").alias("one"),
            explode(
                cubes.grid_cells_within_radius(col("content.box"), radius_km, edge_km)
            ).alias("b"),
        )
        .withColumn("b", _append_layer(col("b"), element_at("a", -1)))
        .filter(col("a") < col("b"))
        .join(
            root_cubes.select(col("cube").alias("b"), col("content").alias("other")),
            "b",
        )
    )
    is_linked = exists(
        left["sites"],
        lambda p: exists(right["sites"], lambda q: distance_km(p, q) <= link_km),
    )
    links = []
    for depth in range(1, _MAX_DEPTH + 1):
        candidate_pairs = pairs.filter(
            cubes.min_box_distance(left["box"], right["box"]) <= radius_km
        )
        compared_pairs = checkpoint(candidate_pairs.withColumn("linked", is_linked))
        links.append(compared_pairs.filter("linked").select("a", "b"))
        unresolved_pairs = compared_pairs.filter(
            ~col("linked") & ~(left["whole"] & right["whole"])
        ).join(links[-1], ["a", "b"], "left_anti")
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.unionByName, links)
        pairs = _expand_to_child_pairs(
            unresolved_pairs, _summarise_cubes(sites, edge_km / 2**depth, sample_size)
        )
    raise ArithmeticError("some sites lie too close together to be told apart")


def _cube_edge_km(link_km: float) -> float:
    return (chord_km(link_km) - cubes.TOLERANCE_KM) / 3**0.5


def _append_layer(cube: Column, layer: Column) -> Column:
    return array_append(cube, layer.cast("long"))


def _summarise_cubes(sites: DataFrame, edge_km: float, sample_size: int) -> DataFrame:
    """Summarise each ``cube`` in a ``content`` struct with a bounding box and sampled ``sites``.

    The ``whole`` field is true if the sample contains every site in the cube.
    """
    gridded_sites = sites.withColumn(
        "cube", _append_layer(cubes.grid_cell_index(edge_km), col("layer"))
    )
    sample_window = Window.partitionBy("cube").orderBy(xxhash64("site"), "site")
    samples = (
        gridded_sites.withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= sample_size)
        .groupBy("cube")
        .agg(collect_list("site").alias("sites"))
    )
    bounding_boxes = gridded_sites.groupBy("cube").agg(
        cubes.bounding_box().alias("box"), (count("*") <= sample_size).alias("whole")
    )
    content = struct("cube", "box", "sites", "whole").alias("content")
    return bounding_boxes.join(samples, "cube").select("cube", content)


def _expand_to_child_pairs(pairs: DataFrame, child_cubes: DataFrame) -> DataFrame:
    """Expand ``one`` and ``other`` into all pairs of their child cubes (up to eight per side)."""
    parent_index = array(
        *(shiftright(col("cube")[axis], 1) for axis in range(len(cubes.AXES)))
    )
    parent_key = _append_layer(parent_index, element_at("cube", -1)).alias("parent")
    child_cubes = checkpoint(child_cubes.select(parent_key, "content"))
    for side in ("one", "other"):
        pairs = pairs.withColumn("parent", col(side)["cube"]).join(
            child_cubes, "parent"
        )
        pairs = pairs.withColumn(side, col("content")).drop("parent", "content")
    return pairs

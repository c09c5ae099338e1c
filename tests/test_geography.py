"""Compare spatial searches with brute force on synthetic networks that stress a grid index."""

import math
import random

import pytest

from skyledger.functions.geo import position
from skyledger.operators.components import connected_components
from skyledger.operators.groups import station_groups
from skyledger.operators.neighbours import candidate_sites, nearest_stations
from skyledger.sources.tables import read_table
from tests.building import (
    make_dataframe,
    collect_row_counts,
    make_station,
    write_tables,
)
from tests.comparing import assert_matches_sql

DEGREES_PER_KM = 360 / (2 * math.pi * 6371)


def generate_random_positions(rng, count, latitude, longitude, spread_degrees):
    return [
        (
            min(latitude + rng.uniform(-spread_degrees, spread_degrees), 90.0),
            (longitude + rng.uniform(-spread_degrees, spread_degrees) + 180) % 360
            - 180,
        )
        for _ in range(count)
    ]


def make_stations(positions):
    rng = random.Random(0)
    return [
        make_station(f"{rng.randrange(10**6):06}-{i:05}", *coords)
        for i, coords in enumerate(positions)
    ]


@pytest.fixture(scope="module")
def uneven_dir(tmp_path_factory):
    rng = random.Random(3)
    positions = [
        *(
            coords
            for spread_degrees in (1e-6, 1e-3, 0.05, 3)
            for coords in generate_random_positions(rng, 60, 48, 8, spread_degrees)
        ),
        *[(48.5, 8.5)] * 30,
        *generate_random_positions(rng, 80, -16, 180, 1.2),
        *((90 - rng.uniform(0, 1), rng.uniform(-180, 180)) for _ in range(60)),
        *((0.0, -60 + i * 29.999 * DEGREES_PER_KM) for i in range(70)),
        *((10.0 + i * 30.001 * DEGREES_PER_KM, -90.0) for i in range(5)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("uneven"), stations=make_stations(positions)
    )


def test_nearest_stations_are_exact_at_every_density(spark, uneven_dir):
    result_df = nearest_stations(read_table(spark, uneven_dir, "stations"))
    assert_matches_sql(result_df, "nearest_stations", uneven_dir)


@pytest.mark.parametrize("sites_per_comparison", [1, 16])
def test_groups_are_exact_at_every_density(spark, uneven_dir, sites_per_comparison):
    stations_df = read_table(spark, uneven_dir, "stations")
    result_df = station_groups(stations_df, sites_per_comparison=sites_per_comparison)
    assert_matches_sql(result_df, "station_groups", uneven_dir)


@pytest.mark.parametrize(("bridge_km", "sizes"), [(29.99, {802}), (30.01, {401})])
def test_dense_networks_merge_only_if_closest_pair_is_within_range(
    spark, bridge_km, sizes
):
    rng = random.Random(4)
    west = generate_random_positions(rng, 400, 0.05, -0.03, 0.02)
    east = generate_random_positions(rng, 400, 0.05, 30 * DEGREES_PER_KM + 0.03, 0.02)
    stations = make_stations(
        [*west, (0.05, 0.0), (0.05, bridge_km * DEGREES_PER_KM), *east]
    )
    groups_df = station_groups(make_dataframe(spark, "stations", stations))
    assert {size for (size,) in collect_row_counts(groups_df, "group_size")} == sizes


def test_dense_network_search_avoids_all_pairs_comparison(spark):
    rng = random.Random(5)
    stations = make_stations(
        [*generate_random_positions(rng, 4000, 48, 8, 0.01), *[(48.0, 8.0)] * 2000]
    )
    sites_df = make_dataframe(spark, "stations", stations).select(
        "station_id", position().alias("site")
    )
    assert candidate_sites(sites_df, 6, 100.0).count() < 100 * len(stations)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (2000, 2000), (3001, 3000)], "a long, b long"
    )
    nodes_by_component = {}
    for node, component in (
        connected_components(edges_df).select("node", "component").collect()
    ):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(301)), list(range(1000, 1200)), [2000], [3000, 3001]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected

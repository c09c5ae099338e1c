"""Tests that spatial partitioning co-locates neighbours to avoid shuffling readings per neighbour."""

from datetime import datetime

import numpy as np

from skyledger.models import homogenize
from skyledger.operators.neighbours import assign_spatial_partitions, nearest_stations
from tests.building import make_dataframe, collect_row_counts, make_series, make_station
from tests.inspecting import recorded_stages


def test_dense_cluster_is_partitioned_evenly_with_most_neighbours_colocated(spark):
    positions = np.random.default_rng(1).uniform(50, 51, (2_000, 2)).tolist()
    stations_df = make_dataframe(
        spark,
        "stations",
        [make_station(f"{n}-1", *coords) for n, coords in enumerate(positions)],
    )
    assignments_df = assign_spatial_partitions(stations_df, 8)
    partition_sizes = collect_row_counts(assignments_df, "district")
    partition_by_station = dict(assignments_df.collect())
    assert (
        set(partition_sizes) == {(n,) for n in range(8)}
        and max(partition_sizes.values()) < 400
    )
    pairs = collect_row_counts(
        nearest_stations(stations_df), "station_id", "neighbour_id"
    )
    assert sum(
        partition_by_station[station] == partition_by_station[neighbour]
        for station, neighbour in pairs
    ) > 0.8 * len(pairs)


def test_readings_are_not_shuffled_once_per_neighbour(spark):
    # Use random noise so that the shuffle data does not compress.
    noise = np.random.default_rng(1).integers(0, 140, (40, 64 * 24)).tolist()
    start = datetime(2018, 1, 1)
    rows = [
        row for n in range(40) for row in make_series(start, noise[n], station=f"{n}-1")
    ]
    observations_df = make_dataframe(spark, "observations", rows).checkpoint()
    clustered_stations = [
        make_station(f"{n}-1", 50 + n / 100, 90.0 * (n % 4) - 135) for n in range(40)
    ]
    stations_df = make_dataframe(spark, "stations", clustered_stations)

    def measure_max_shuffle_bytes(num_neighbours):
        shifts_df = homogenize.level_shifts(
            observations_df,
            stations_df,
            homogenize.ShiftDetectionConfig(num_neighbours),
        )
        with recorded_stages(spark) as stages:
            assert shifts_df.collect() == []
        return max(stage.shuffleWriteBytes() for stage in stages)

    assert measure_max_shuffle_bytes(8) < 1.3 * measure_max_shuffle_bytes(1)

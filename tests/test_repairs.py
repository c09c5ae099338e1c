"""Tests for homogenisation and gap filling on a synthetic network with known ground truth."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count,
    crc32,
    date_from_unix_date,
    expr,
    percentile_approx,
    unix_date,
    when,
)

from skyledger.functions.measures import parse_measure
from skyledger.functions.times import valid_date
from skyledger.models import homogenize, normals, patterns, reconstruction
from skyledger.schema import STATION
from skyledger.sources.tables import read_observations_and_stations
from tests.building import (
    make_dataframe,
    make_observation,
    collect_row_counts,
    make_station,
)

START_TIME = datetime(2017, 1, 1)
DAYS, PER_DAY = 500, 4
STATION_IDS = [f"{letter}-1" for letter in "abcdef"]


def generate_true_temperatures():
    """Return a days-by-slots array per station: shared weather plus offset, seasonality and noise."""
    rng = np.random.default_rng(6)
    weather = np.convolve(rng.normal(0, 18, DAYS + 4), np.ones(5), "valid")
    season = np.cos(2 * np.pi * np.arange(DAYS) / 365.25)
    return {
        station_id: (10 * index - (100 + 3 * index) * season + weather)[:, None]
        + [-40, 0, 40, 0]
        + rng.normal(0, 7, (DAYS, PER_DAY))
        for index, station_id in enumerate(STATION_IDS)
    }


def make_network_dfs(spark, temperatures):
    rows = [
        make_observation(
            START_TIME + timedelta(days=day, hours=6 * slot), round(value), station_id
        )
        for station_id, series in temperatures.items()
        for (day, slot), value in np.ndenumerate(series)
        if np.isfinite(value)
    ]
    station_rows = [
        make_station(station_id, 40 + 0.1 * index, 30.0)
        for index, station_id in enumerate(STATION_IDS)
    ]
    return make_dataframe(spark, "observations", rows), make_dataframe(
        spark, "stations", station_rows
    )


def day_number(day: date) -> int:
    return (day - START_TIME.date()).days


@pytest.fixture(scope="module")
def shifted(spark):
    temperatures = generate_true_temperatures()
    temperatures["b-1"][:150] -= 25
    temperatures["b-1"][:330] += 40
    temperatures["e-1"][:240] -= 18
    temperatures["c-1"][100, 2] += 400
    temperatures["d-1"][200:215] = 55
    temperatures["unregistered-1"] = temperatures["b-1"]
    return make_network_dfs(spark, temperatures)


def test_level_shifts_have_correct_station_date_and_magnitude(shifted):
    shifts = homogenize.level_shifts(*shifted).orderBy("usaf", "obs_date").collect()
    assert [row.usaf for row in shifts] == ["b", "b", "e"]
    assert [day_number(row.obs_date) for row in shifts] == pytest.approx(
        [150, 330, 240], abs=1
    )
    assert [row.shift for row in shifts] == pytest.approx([25, -40, 18], abs=5)


def test_homogenize_corrects_only_shifted_stations(shifted):
    result_pdf = homogenize.homogenize(*shifted).toPandas().sort_values("obs_date")
    shifted_pdf = result_pdf[result_pdf["usaf"] == "b"]
    true_means = generate_true_temperatures()["b-1"].mean(axis=1)
    assert np.abs(shifted_pdf["mean_temperature"] - true_means).mean() > 15
    assert np.abs(shifted_pdf["adjusted_temperature"] - true_means).mean() < 3
    assert set(result_pdf.loc[result_pdf["adjustment"] != 0, "usaf"]) == {"b", "e"}
    assert (result_pdf["usaf"] == "unregistered").sum() == DAYS


def test_homogeneous_network_has_no_shifts(spark):
    assert (
        homogenize.level_shifts(
            *make_network_dfs(spark, generate_true_temperatures())
        ).count()
        == 0
    )


def test_ambiguous_shift_in_isolated_pair_adjusts_neither_station(spark):
    temperatures = {
        station_id: generate_true_temperatures()[station_id]
        for station_id in STATION_IDS[:2]
    }
    temperatures["b-1"][:150] -= 25
    result_pdf = homogenize.homogenize(
        *make_network_dfs(spark, temperatures)
    ).toPandas()
    suspected_pdf = result_pdf.dropna(subset="suspected_shift").sort_values("usaf")
    assert list(suspected_pdf["suspected_shift"]) == pytest.approx([-25, 25], abs=5)
    assert (result_pdf["adjustment"] == 0).all()


def test_large_shift_in_isolated_pair_is_confirmed_by_station_anomalies(spark):
    temperatures = {
        station_id: generate_true_temperatures()[station_id]
        for station_id in STATION_IDS[:2]
    }
    temperatures["b-1"][:150] -= 60
    shifts_df = homogenize.level_shifts(*make_network_dfs(spark, temperatures))
    assert collect_row_counts(shifts_df, "usaf", "confirmed") == {
        ("a", False): 1,
        ("b", True): 1,
    }


def test_detects_injected_shifts_with_few_false_positives(spark, large_dir):
    observations, stations = read_observations_and_stations(spark, large_dir)
    median_date = date_from_unix_date(percentile_approx(unix_date("obs_date"), 0.5))
    by_station = normals.daily_means(observations).groupBy(*STATION)
    long_series_df = by_station.agg(
        median_date.alias("moved_on"), count("*").alias("days")
    ).where("days >= 120")
    breakpoints_df = long_series_df.where(crc32(concat(*STATION)) % 4 == 0).checkpoint()
    # Inject a two-degree shift from the median date onward in about a quarter of the long series.
    offset = when(valid_date() >= col("moved_on"), 20).otherwise(0)
    shifted_df = observations.join(breakpoints_df, STATION, "left").withColumn(
        "temperature", (parse_measure("temperature") + offset).cast("string")
    )
    baseline, detected = (
        collect_row_counts(
            homogenize.level_shifts(df, stations).where("confirmed"),
            *STATION,
            "obs_date",
        )
        for df in (observations, shifted_df.select(*observations.columns))
    )

    def has_match(shift, candidates):
        return any(
            shift[:2] == c[:2] and abs((shift[2] - c[2]).days) <= 15 for c in candidates
        )

    injected = collect_row_counts(breakpoints_df, *STATION, "moved_on")
    true_positives = sum(has_match(shift, detected) for shift in injected)
    false_positives = sum(
        not has_match(shift, injected + baseline) for shift in detected
    )
    assert true_positives >= 0.4 * len(injected)
    assert false_positives <= 0.2 * true_positives


def test_duplicate_series_under_other_ids_do_not_mask_shift(spark):
    temperatures = generate_true_temperatures()
    temperatures["a-1"][:150] -= 25
    temperatures |= dict.fromkeys(["b-1", "c-1", "d-1"], temperatures["a-1"])
    confirmed_df = homogenize.level_shifts(
        *make_network_dfs(spark, temperatures)
    ).where("confirmed")
    assert collect_row_counts(confirmed_df, "usaf") == {(usaf,): 1 for usaf in "abcd"}


def test_reconstructs_long_gap_from_other_stations(spark):
    temperatures = generate_true_temperatures()
    temperatures["c-1"][200:290] = temperatures["d-1"][50:52] = np.nan
    for data in temperatures.values():
        data[400:404] = np.nan
    data = reconstruction.reconstruct_long_gaps(
        *make_network_dfs(spark, temperatures)
    ).toPandas()

    gap_pdf = data[data["gap_days"] == 90].sort_values("obs_date")
    true_means = generate_true_temperatures()["c-1"][200:290].mean(axis=1)
    assert list(map(day_number, gap_pdf["obs_date"])) == list(range(200, 290))
    assert np.sqrt(np.mean((gap_pdf["normal"] - true_means) ** 2)) > 25
    assert np.sqrt(np.mean((gap_pdf["estimated_temperature"] - true_means) ** 2)) < 7

    outage_pdf = data.drop(gap_pdf.index)
    assert len(outage_pdf) == 4 * len(STATION_IDS)
    assert (set(gap_pdf["method"]), set(outage_pdf["method"])) == (
        {"patterns"},
        {"normal"},
    )
    assert (outage_pdf[["reporting_stations", "anomaly"]] == 0).all(axis=None)


def test_reconstruction_fills_daytime_station_gap_and_ignores_inactive_stations(spark):
    temperatures = generate_true_temperatures()
    temperatures["c-1"][:, 0] = temperatures["c-1"][200:290] = np.nan
    observations, stations = make_network_dfs(spark, temperatures)
    inactive_df = make_dataframe(
        spark,
        "stations",
        [make_station(f"silent-{n}", 40 + n / 999, 30.0) for n in range(700)],
    )
    baseline_pdf, with_inactive_pdf = (
        reconstruction.reconstruct_long_gaps(observations, registry_df)
        .orderBy("obs_date")
        .toPandas()
        for registry_df in (stations, stations.union(inactive_df))
    )
    errors = baseline_pdf["estimated_temperature"] - generate_true_temperatures()[
        "c-1"
    ][200:290].mean(axis=1)
    assert np.sqrt(np.mean(errors**2)) < 7
    assert list(with_inactive_pdf["estimated_temperature"]) == pytest.approx(
        baseline_pdf["estimated_temperature"]
    )


def test_first_pattern_captures_shared_weather(spark):
    observations, stations = make_network_dfs(spark, generate_true_temperatures())
    model = patterns.fit_patterns(normals.daily_means(observations), stations)
    first_pattern = model.maps().where("pattern = 1").collect()
    assert len(first_pattern) == len(STATION_IDS)
    assert all(row.loading > 0 and row.variance_share > 0.95 for row in first_pattern)


def make_meridian_network_dfs(spark, latitudes):
    """Return 60 days of correlated daily means and their stations, all at the same longitude."""
    daily_df = spark.range(60 * len(latitudes)).selectExpr(
        "string(id div 60) AS usaf",
        "'1' AS wban",
        "date_add(DATE '2018-01-01', int(id % 60)) AS obs_date",
        "40 * sin(id % 60) + hash(id) % 10 AS mean_temperature",
    )
    return daily_df, make_dataframe(
        spark,
        "stations",
        [make_station(f"{n}-1", lat, 30.0) for n, lat in enumerate(latitudes)],
    )


def test_blockwise_fit_of_large_region_matches_single_block_fit(spark):
    daily_df, stations = make_meridian_network_dfs(
        spark, [40 + n / 2_000 for n in range(1_000)]
    )
    records_df, regions_df = patterns.assign_station_blocks(
        daily_df, normals.regional_normals(daily_df, stations), 50
    )
    assert regions_df.count() == 1
    assert max(collect_row_counts(records_df, "block").values()) < 100
    blockwise_df, single_block_df = (
        patterns.fit_patterns(
            daily_df, stations, stations_per_block=size
        ).stations.orderBy("usaf")
        for size in (50, 1_000)
    )
    actual, expected = (
        np.array([row.loadings for row in df.collect()])
        for df in (blockwise_df, single_block_df)
    )
    assert len(actual) == 1_000
    assert actual == pytest.approx(expected, abs=1e-6)


def test_estimates_use_neighbour_across_region_boundary(spark):
    daily_df, stations = make_meridian_network_dfs(spark, [0.1, -0.1])
    is_holdout = expr("usaf = '0' AND obs_date BETWEEN '2018-01-20' AND '2018-01-30'")
    model = patterns.fit_patterns(daily_df.where(~is_holdout), stations)
    result_pdf = model.estimate(daily_df.where(is_holdout)).toPandas()
    assert len(collect_row_counts(model.stations, "region")) == 2
    assert (
        np.sqrt(
            np.mean(
                (result_pdf["estimated_temperature"] - result_pdf["mean_temperature"])
                ** 2
            )
        )
        < 12
    )


def test_reconstruction_outperforms_normals_on_holdout_months(spark, sample_dir):
    skill_pdf = reconstruction.reconstruction_skill(
        *read_observations_and_stations(spark, sample_dir)
    ).toPandas()
    model_error, baseline_error = (
        np.sqrt(skill_pdf["hidden_days"] @ skill_pdf[metric] ** 2)
        for metric in ("rmse", "normal_rmse")
    )
    assert model_error < 0.75 * baseline_error

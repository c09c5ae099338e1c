"""Test plans on small synthetic edge-case inputs against hand-calculated results."""

import itertools
import math
from datetime import date, datetime, timedelta

import pytest

from skyledger.plans.registry import PLANS
from tests.building import (
    make_raw_line,
    make_raw_line_rows,
    make_observation,
    make_series,
    make_station,
    write_tables,
)

START_TIME = datetime(2018, 1, 1)


def timestamp_at(hours=0, days=0):
    return START_TIME + timedelta(days=days, hours=hours)


def date_at(days):
    return timestamp_at(days=days).date()


def make_hourly_observations(values_by_hour, measure="temperature", **common_fields):
    return [
        make_observation(timestamp_at(hour), **{measure: value}, **common_fields)
        for hour, value in values_by_hour.items()
    ]


def make_daily_range_observations(temperatures_by_day):
    return [
        row
        for day, temperatures in temperatures_by_day.items()
        for row in make_series(timestamp_at(days=day), temperatures)
    ]


@pytest.fixture
def check(spark, tmp_path):
    """Assert a plan's output rows in any order, dropping station keys for single-station input."""
    input_dirs = (tmp_path / str(index) for index in itertools.count())

    def assert_plan_output(plan_name, observations, expected, **tables):
        result_df = PLANS[plan_name](
            spark, write_tables(next(input_dirs), observations=observations, **tables)
        )
        if len({(row["usaf"], row["wban"]) for row in observations}) == 1:
            result_df = result_df.drop("usaf", "wban")
        assert normalise_rows(result_df.collect()) == normalise_rows(expected)

    def normalise_rows(rows):
        numeric_types = (int, float)
        rounded_rows = (
            tuple(round(v + 0.0, 6) if type(v) in numeric_types else v for v in row)
            for row in rows
        )
        return sorted(rounded_rows, key=repr)

    return assert_plan_output


def test_reporting_gap_must_exceed_24_hours(check):
    rows = make_hourly_observations({-25: 1, -1: 1, 5: -9999, 6: "junk", 24: 1}) * 2
    check("reporting_gaps", rows, [(timestamp_at(-1), timestamp_at(24), 24, 2)])


def test_spike_differs_by_over_150_from_adjacent_readings_within_six_hours(check):
    rows = make_hourly_observations(
        {-8: 0, -7: 150, -6: 0, 0: 151, 6: 0, 7: 0, 8: -151, 9: 0, 16: 400, 17: 0}
    )
    check(
        "temperature_spikes",
        rows,
        [(timestamp_at(0), 151, 0, 0), (timestamp_at(8), -151, 0, 0)],
    )


@pytest.mark.parametrize("hours", [(0, 12, 24), (0, 12, 36), (24, 0, 12), (0, 3, 6)])
def test_yearly_max_excludes_spikes_at_any_reporting_interval(check, hours):
    rows = make_hourly_observations(dict(zip(hours, [220, 580, 220])))
    check(
        "screened_yearly_max",
        rows,
        [(2018, 3, 0, 1, 0, 580, 220, timestamp_at(min(hours[0], hours[2])))],
    )


def test_stuck_sensor_run_requires_at_least_24_hours(check):
    rows = (
        make_series(timestamp_at(-12), [7] * 5, 6)
        + make_series(timestamp_at(13), [8] * 24)
        + make_series(timestamp_at(40), [9] * 5, 7)
    )
    check("stuck_sensor_runs", rows, [(timestamp_at(-12), timestamp_at(12), 7, 5)])


def test_interpolates_gaps_up_to_six_hours(check):
    interpolated = [(timestamp_at(hour), 3 + hour * 1.5, True) for hour in range(-1, 4)]
    observed = [
        (timestamp_at(-2), 0, False),
        (timestamp_at(4), 9, False),
        (timestamp_at(11), 0, False),
    ]
    check(
        "fill_short_gaps",
        make_hourly_observations({-2: 0, 4: 9, 11: 0}),
        observed + interpolated,
    )


def test_plausible_range_bounds_are_inclusive(check):
    rows = [
        make_observation(timestamp_at(0), 600, dew=600, one_hr_prep=-1),
        make_observation((2018, 2, 29, 0)),
    ]
    rows += [make_observation(timestamp_at(1), 601, dew=602)]
    violations = [("temperature", 601), ("dew", 602), ("dew_above_temperature", 602)]
    expected = [(2018, 1, 1, 1, *violation) for violation in violations] + [
        (2018, 2, 29, 0, "time", None)
    ]
    check("implausible_values", rows, expected)


def test_daily_summaries_use_latest_valid_value_per_measure(check):
    rows = make_hourly_observations({0: 90, 23: 15}, dew=4) + make_hourly_observations(
        {24: 30}, "wind_speed"
    )
    rows += make_hourly_observations({0: 10, 23: -9999}, loaded_at=datetime(2020, 1, 1))
    expected = [
        (date_at(0), 2, 10, 15, 12.5, 4, None, None),
        (date_at(1), 0, *[None] * 5, 30),
    ]
    check("daily_summaries", rows, expected)


def test_monthly_anomalies_compare_with_normal_and_previous_calendar_year(check):
    temperatures_by_year = {2015: [10, 20], 2017: [30], 2018: [60]}
    rows = [
        row
        for year, values in temperatures_by_year.items()
        for row in make_series(datetime(year, 1, 1), values)
    ]
    expected = [(2015, 1, 2, 15, 35, 3, -20, None), (2017, 1, 1, 30, 35, 3, -5, None)]
    check("monthly_anomalies", rows, [*expected, (2018, 1, 1, 60, 35, 3, 25, 30)])


def test_station_extremes_break_ties_by_earliest_hour(check):
    rows = make_series(timestamp_at(-1), [99, 121, -5, 121, -5])
    check(
        "station_extremes",
        rows,
        [
            (
                timestamp_at(-1),
                timestamp_at(3),
                5,
                121,
                timestamp_at(0),
                -5,
                timestamp_at(1),
            )
        ],
    )


def test_all_stations_tied_for_tenth_place_are_listed(check):
    maxima = [*range(30, 21, -1), 20, 20, 19]
    rows = [
        make_observation(timestamp_at(0), value, f"{n}-1")
        for n, value in enumerate(maxima)
    ]
    rows += [make_observation(timestamp_at(-1), 5, "10-1")]
    expected = [(2018, str(n), maxima[n], n + 1, None, None) for n in range(10)]
    expected += [(2018, "10", 20, 10, 5, 1), (2017, "10", 5, 1, None, None)]
    check("hottest_stations", rows, expected)


def test_hourly_normals_compute_percentiles_without_interpolation(check):
    rows = make_series(timestamp_at(0), range(1, 11), 24) + make_hourly_observations(
        {1: 7}
    )
    expected = [
        (1, 0, 10, 5.5, math.sqrt(82.5 / 9), 1, 5, 9),
        (1, 1, 1, 7, None, 7, 7, 7),
    ]
    check("hourly_normals", rows, expected)


def test_rolling_window_includes_preceding_23_hours(check):
    expected = [
        (timestamp_at(-12), 10, 1, 10, 10, 10),
        (timestamp_at(11), 20, 2, 15, 10, 20),
        (timestamp_at(12), 40, 2, 30, 20, 40),
    ]
    check(
        "rolling_day_temperature",
        make_hourly_observations({-12: 10, 11: 20, 12: 40}),
        expected,
    )


def test_heat_wave_spans_year_boundary_but_not_missing_dates(check):
    hot_day_highs = {-1: 101, 0: 130, 1: 101, 3: 140, 4: 140}
    rows = make_series(
        timestamp_at(days=5), [100] * 45, 24
    ) + make_daily_range_observations(
        {day: [high] for day, high in hot_day_highs.items()}
    )
    check("heat_waves", rows, [(date_at(-1), date_at(1), 3, 100, 130)])


def test_equalling_a_record_does_not_break_it(check):
    rows = make_daily_range_observations({-365: [50], -1: [99], 0: [50], 1: [51]})
    check("record_breaking_days", rows, [(date_at(1), 51, 50, date(2017, 1, 1))])


def test_cumulative_degree_days_reset_each_year(check):
    rows = make_daily_range_observations(
        {-1: [80], 0: [100, 201], 1: [180], 31: [170], 32: [200, 220]}
    )
    expected = [(2017, 12, 1, 100, 0, 100, 0), (2018, 1, 2, 29.5, 0, 29.5, 0)]
    check("degree_days", rows, [*expected, (2018, 2, 2, 10, 30, 39.5, 30)])


def test_climate_index_thresholds_are_exclusive(check):
    rows = make_daily_range_observations(
        {0: [-9, -1], 1: [-1, 0], 2: [0, 250], 3: [200, 251], 5: [201, 201]}
    )
    check("yearly_climate_indices", rows, [(2018, 5, 2, 1, 1, 1, 62, 2)])


def test_precipitation_is_counted_once_and_period_ending_at_midnight_belongs_to_previous_day(
    check,
):
    rows = make_hourly_observations({0: 10, 3: 500, 12: -1}, "six_hr_prep")
    rows += make_hourly_observations({-1: 77, 1: 4, 2: -1, 6: 5, 11: 77}, "one_hr_prep")
    check(
        "monthly_precipitation", rows, [(2017, 12, 1, 10, 1, 10), (2018, 1, 2, 9, 0, 9)]
    )


def test_missing_daily_precipitation_ends_spell(check):
    amounts = {0: 10, 1: 100, 2: 9, 3: 0, 5: 0, 6: 99}
    rows = make_hourly_observations(
        {24 * day + 6: amount for day, amount in amounts.items()}, "six_hr_prep"
    )
    check(
        "yearly_precipitation_indices", rows, [(2018, 6, 218, 3, 1, 209 / 3, 119, 2, 2)]
    )


def test_heaviest_precipitation_window_can_start_in_previous_year(check):
    rows = make_hourly_observations({-1: 5, 4: 3, 5: 3, 22: 1, 23: 1}, "one_hr_prep")
    expected = [
        (2018, 1, 3, timestamp_at(4)),
        (2018, 6, 8, timestamp_at(4)),
        (2018, 24, 12, timestamp_at(22)),
    ]
    check(
        "heaviest_precipitation",
        rows,
        expected + [(2017, n, 5, timestamp_at(-1)) for n in (1, 6, 24)],
    )


def test_wind_sectors_wrap_around_north(check):
    winds = [(-9999, 0), (345, 1), (14, 29), (15, 30), (344, 100), (0, 50), (90, 901)]
    rows = [
        make_observation(timestamp_at(n), wind_direction=d, wind_speed=s)
        for n, (d, s) in enumerate(winds)
    ]
    check(
        "wind_rose",
        rows,
        [(-1, 0, 1, 0.2), (0, 1, 2, 0.4), (1, 2, 1, 0.2), (11, 4, 1, 0.2)],
    )


def test_humidity_is_capped_at_saturation(check):
    readings = [(8, 100, 150), (8, 601, 0), (0, 200, 0), (9, 100, -9999)]
    rows = [
        make_observation(timestamp_at(n), t, dew=dew, sky_coverage=sky)
        for n, (sky, t, dew) in enumerate(readings)
    ]
    clear_sky_humidity = 100 * math.exp(-17.625 * 200 / 2630.4)
    expected = [
        (8, 2, 0.5, 1, 100),
        (0, 1, 0.25, 1, clear_sky_humidity),
        (9, 1, 0.25, 0, None),
    ]
    check("humidity_by_sky_cover", rows, expected)


def test_pressure_fall_compares_readings_exactly_24_hours_apart(check):
    rows = make_hourly_observations(
        {-24: 10_000, -23: 10_000, 0: 9_850, 1: 9_851, 2: 9_000}, "sea_level"
    )
    rows += make_hourly_observations({-1: 300, 5: 901, 12: 200, 13: 300}, "wind_speed")
    check("rapid_pressure_falls", rows, [(timestamp_at(0), 9_850, 150, 200)])


def test_country_rollup_averages_observations_and_grid_averages_station_means(check):
    rows = make_series(
        timestamp_at(0), [10, 20], station="a-1"
    ) + make_hourly_observations({0: 60}, station="b-1")
    rows += make_hourly_observations({0: 2}, station="unregistered-1")
    stations = [
        make_station("a-1", 90.0, 180.0, " xa"),
        make_station("b-1", 85.0, -175.1),
    ]
    country_stats = {"XA": (2, 3, 10, 60, 30), "unknown": (1, 1, 2, 2, 2)}
    levels = {"month": (2018, 1), "year": (2018, None), "country": (None, None)}
    expected = [
        (level, country, *period, *country_stats[country])
        for level, period in levels.items()
        for country in country_stats
    ]
    expected += [("all", None, None, None, 3, 4, 2, 60, 23)]
    check("country_temperature_rollup", rows, expected, stations=stations)
    check(
        "gridded_temperature",
        rows,
        [(85, -180, 2018, 1, 2, 37.5, 60)],
        stations=stations,
    )


def test_outlier_differs_by_over_150_from_median_of_at_least_two_neighbours(check):
    readings = {"a-1": [155, 156, 500], "b-1": [0, 0, 0], "c-1": [10, 10]}
    rows = [
        row
        for station_id, values in readings.items()
        for row in make_series(timestamp_at(0), values, station=station_id)
    ]
    stations = [make_station(station_id, 10.0, 10.0) for station_id in readings]
    check(
        "neighbour_outliers",
        rows,
        [("a", "1", timestamp_at(1), 156, 2, 5)],
        stations=stations,
    )


def test_observation_is_late_if_loaded_after_newer_observation(check):
    rows = make_hourly_observations(
        {0: 1, 2: 1, 99: 1}, loaded_at=timestamp_at(10.5)
    ) + make_hourly_observations({1: 1, 2: 1, 3: 1}, loaded_at=timestamp_at(20))
    check(
        "late_loads",
        rows,
        [(timestamp_at(10.5), 2, 0, 9, 10), (timestamp_at(20), 2, 1, 18, 19)],
    )


def test_missed_reports_are_counted_using_most_common_interval(check):
    rows = make_hourly_observations(dict.fromkeys([0, 6, 12, 30, 31], 1))
    check(
        "reporting_schedules",
        rows,
        [(2018, 6, timestamp_at(0), timestamp_at(31), 5, 2, 5 / 7)],
    )


def test_station_register_is_audited_against_station_list_and_observations(check):
    stations = [make_station("quiet-1", 91.0, 0.0, " ") | {"elevation": -999.9}]
    expected = [
        ("quiet-1", issue, 0)
        for issue in ("silent", "no_position", "no_country", "no_elevation")
    ]
    expected += [("a-1", "unregistered", 2), ("a-1", "unlisted", 2)]
    check(
        "station_register_audit",
        make_hourly_observations({0: 1, 1: 1}, station="a-1"),
        expected,
        stations=stations,
    )


def test_raw_file_manifest_quality_report_previews_and_reconciliation(check):
    temperatures = [(0, 5), (2, -9999), (1, "x"), (1, "x"), (3, "007"), (4, 5)]
    lines = [
        "cut",
        make_raw_line(month=13),
        *(make_raw_line(2018, 1, 1, *t, rest=[-9999] * 7) for t in temperatures),
    ]
    tables = {
        "raw_lines": make_raw_line_rows({"2018/a-1-2018": lines}),
        "raw_files": [{"file_path": "2017/a-1-2017"}, {"file_path": "stray"}],
        "station_list": [
            {"station_id": station_id} for station_id in ("a-1", "a-1", None)
        ],
    }
    stored_rows = make_hourly_observations({0: 5, 3: 7, 9: 1}, station="a-1")
    statuses = {2016: ("absent", None), 2017: ("empty", 0), 2018: ("present", 8)}
    manifest_rows = [
        (f"{year}/a-1-{year}", year, "a-1", *status)
        for year, status in statuses.items()
    ]
    check(
        "input_manifest",
        stored_rows,
        [*manifest_rows, ("stray", None, None, "unrequested", 0)],
        **tables,
    )
    empty_file_rows = [
        (file_path, *[0] * 7) for file_path in ("2017/a-1-2017", "stray")
    ]
    check(
        "file_quality_report",
        stored_rows,
        [("2018/a-1-2018", 8, 1, 6, 1, 2, 1, 1), *empty_file_rows],
        **tables,
    )
    numbered_readings = enumerate(temperatures[:5], 3)
    preview_rows = [
        ("2018/a-1-2018", n, 2018, 1, 1, hour, str(t), *["-9999"] * 7)
        for n, (hour, t) in numbered_readings
    ]
    check("file_previews", stored_rows, preview_rows, **tables)
    check("reconcile_raw_with_store", stored_rows, [(2018, 3, 1, 1, 1)], **tables)


def test_typical_month_is_closest_to_pooled_distribution_with_ties_broken_by_latest_year(
    check,
):
    temperatures_by_year = {
        2013: [0] * 20,
        2014: [0, 9] * 10,
        2015: [9, 0] * 10,
        2016: [0, 0, 9] * 6 + [0, 9],
    }
    rows = [
        row
        for year, values in temperatures_by_year.items()
        for row in make_series(datetime(year, 3, 1), [-9999, *values], -24)
    ]
    # Half the days in 2015 are cold, versus two thirds across all years. 2016 is one day short once
    # February 29 is excluded.
    expected = [
        (2, day, 0, 2015, 1 / 6, 0 if day % 2 else 9, *[None] * 5)
        for day in range(9, 29)
    ]
    check("typical_weather_year", rows, expected)


def test_trend_is_median_slope_between_same_calendar_months(check):
    means = {(2014, 1): 0, (2015, 1): 10, (2018, 1): 40, (2014, 7): 5, (2016, 7): 5}
    rows = [
        row
        for year_month, mean in means.items()
        for row in make_series(datetime(*year_month, 1), [mean] * 10, 24)
    ]
    rows += make_series(datetime(2017, 7, 1), [-500] * 9, 24)
    check("temperature_trends", rows, [(4, 10, 3, 2 / math.sqrt(66 / 18 + 1))])


def test_windstorms_are_connected_components_across_stations_and_dates(check):
    gale_days_by_station = {
        "a-1": [0],
        "b-1": [1],
        "c-1": [0, 3],
        "d-1": [0],
        "unregistered-1": [0, 1],
    }
    rows = [
        make_observation(
            timestamp_at(days=day),
            station=station_id,
            wind_speed=300 if day in days else 100,
        )
        for station_id, days in gale_days_by_station.items()
        for day in range(100)
    ]
    # 0.89 degrees of latitude is 99 km; 0.91 degrees is 101 km.
    latitudes = {"a-1": 0.0, "b-1": 0.89, "c-1": 1.78, "d-1": 2.69}
    isolated_storms = [
        (date_at(3), "c-1", date_at(3), 1, 1, 300, 8),
        (date_at(0), "d-1", date_at(0), 1, 1, 300, 8),
    ]
    multi_day_storms = [
        (date_at(0), "a-1", date_at(1), 3, 3, 300, 24),
        (date_at(0), "unregistered-1", date_at(1), 1, 2, 300, 16),
    ]
    stations = [
        make_station(station_id, latitude, 0.0)
        for station_id, latitude in latitudes.items()
    ]
    check(
        "windstorm_catalogue",
        rows,
        isolated_storms + multi_day_storms,
        stations=stations,
    )

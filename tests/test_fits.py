"""Compare fits that have a unique solution with direct solutions on the unaggregated data."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from skyledger.models.country_series import country_series
from skyledger.models.seasonal import TERMS, expected_temperature, fit_seasonal_model
from skyledger.models.weibull import fit_weibull
from skyledger.plans.statements import with_shared_ctes
from skyledger.sources.tables import read_observations_and_stations, read_observations
from tests.building import make_dataframe, make_observation, make_series, make_station
from tests.comparing import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(data_dir, sql):
    return run_sql(data_dir, with_shared_ctes(sql)).to_pandas()


def assert_maximum_likelihood_fit(fit, speeds):
    ratio = np.asarray(speeds) / fit.weibull_scale
    power = ratio**fit.weibull_shape
    assert (fit.hours, fit.mean_speed) == (len(speeds), pytest.approx(np.mean(speeds)))
    assert power.mean() == pytest.approx(1, abs=1e-9)
    assert fit.weibull_shape * np.mean((power - 1) * np.log(ratio)) == pytest.approx(
        1, abs=1e-8
    )


def test_weibull_parameters_solve_likelihood_equations(spark, data_dir):
    hourly_pdf = select(
        data_dir, "FROM hourly_values WHERE wind_speed BETWEEN 1 AND 900"
    )
    speeds = dict(list(hourly_pdf.groupby(["usaf", "wban"])["wind_speed"]))
    fits = {
        (r.usaf, r.wban): r
        for r in fit_weibull(read_observations(spark, data_dir)).collect()
    }
    assert fits.keys() == {
        key for key, v in speeds.items() if len(v) >= 30 and v.nunique() >= 3
    }
    for key, fit in fits.items():
        assert_maximum_likelihood_fit(fit, speeds[key])


def test_weibull_handles_extreme_spreads_and_skips_insufficient_data(spark):
    speeds = {
        "narrow": [900] * 500 + [899, 898],
        "wide": [1] * 28 + [2, 900],
        "few": list(range(1, 30)) + [0, 901],
        "two": [10, 20] * 30,
    }
    rows = [
        make_observation(
            (2018, 1, 1 + i // 24, i % 24), station=f"{name}-1", wind_speed=speed
        )
        for name, values in speeds.items()
        for i, speed in enumerate(values)
    ]
    fits = fit_weibull(make_dataframe(spark, "observations", rows)).collect()
    assert {fit.usaf for fit in fits} == {"narrow", "wide"}
    for fit in fits:
        assert_maximum_likelihood_fit(fit, speeds[fit.usaf])


@pytest.mark.parametrize(
    ("tables", "min_months"), [("sample_dir", 6), ("awkward_dir", 4)]
)
def test_seasonal_coefficients_match_direct_least_squares_fit(
    spark, request, tables, min_months
):
    data_dir = request.getfixturevalue(tables)
    result_df = fit_seasonal_model(read_observations(spark, data_dir), min_months)
    fits = {(row.usaf, row.wban): row for row in result_df.collect()}
    assert fits
    for key, hourly_pdf in select(data_dir, "FROM hourly_temperatures").groupby(
        ["usaf", "wban"]
    ):
        time = hourly_pdf["observed_at"].dt
        if time.month.nunique() < min_months or time.hour.nunique() < 4:
            assert key not in fits
            continue
        annual_phase = 2 * np.pi * time.dayofyear / 365.25
        daily_phase = 2 * np.pi * time.hour / 24
        design_matrix = np.column_stack(
            [
                np.ones(len(annual_phase)),
                np.sin(annual_phase),
                np.cos(annual_phase),
                np.sin(daily_phase),
                np.cos(daily_phase),
            ]
        )
        coefficients = np.linalg.lstsq(design_matrix, hourly_pdf["temperature"])[0]
        rmse = np.sqrt(
            np.mean((design_matrix @ coefficients - hourly_pdf["temperature"]) ** 2)
        )
        assert fits[key][2:] == pytest.approx(
            (len(hourly_pdf), *coefficients, rmse), rel=1e-7, abs=1e-7
        )


def test_underdetermined_seasonal_model_uses_minimum_norm_solution(spark):
    midnight_df = make_dataframe(
        spark, "observations", make_series(datetime(2018, 1, 1), [100] * 365, 24)
    )
    fitted_df = fit_seasonal_model(midnight_df, min_hours_of_day=1)
    assert fitted_df.select(*TERMS, "rmse").first() == pytest.approx(
        (50, 0, 0, 0, 50, 0), abs=1e-7
    )
    prediction_col = expected_temperature(lit("2030-07-01").cast("date"), lit(0))
    assert fitted_df.select(prediction_col).first()[0] == pytest.approx(100)


def test_country_levels_match_direct_least_squares_fit(spark, data_dir):
    monthly_means_pdf = select(
        data_dir,
        """SELECT country, station_id, year * 100 + month AS period, avg(temperature) AS mean
           FROM hourly_temperatures JOIN station_countries USING (station_id)
           WHERE country IS NOT NULL GROUP BY ALL""",
    )
    expected = {}
    for country, country_pdf in monthly_means_pdf.groupby("country"):
        month_dummies = pd.get_dummies(country_pdf["period"], dtype=float)
        station_dummies = pd.get_dummies(country_pdf["station_id"], dtype=float)
        # The minimum-norm offsets sum to zero within each connected component.
        demeaning_matrix = np.eye(
            len(country_pdf)
        ) - month_dummies.to_numpy() @ np.linalg.pinv(month_dummies)
        offsets = np.linalg.lstsq(
            demeaning_matrix @ station_dummies,
            demeaning_matrix @ country_pdf["mean"],
            1e-9,
        )[0]
        by_month = country_pdf.assign(
            level=country_pdf["mean"] - station_dummies @ offsets
        ).groupby("period")
        for period, month_pdf in by_month:
            stats = (
                len(month_pdf),
                month_pdf["mean"].mean(),
                month_pdf["level"].mean(),
            )
            expected[country, *divmod(period, 100)] = pytest.approx(
                stats, rel=1e-7, abs=1e-5
            )
    result = country_series(*read_observations_and_stations(spark, data_dir)).collect()
    assert {row[:3]: row[3:] for row in result} == expected


def test_new_cold_station_does_not_bias_country_trend(spark):
    monthly_means = {
        "warm-1": {1: 200, 2: 210, 3: 220},
        "cold-1": {2: 10, 3: 20},
        "apart-1": {7: 55},
    }
    rows = [
        make_observation((2018, month, 1, 0), value, name)
        for name, months in monthly_means.items()
        for month, value in months.items()
    ]
    stations_df = make_dataframe(
        spark, "stations", [make_station(name, 0.0, 0.0) for name in monthly_means]
    )
    result = (
        country_series(make_dataframe(spark, "observations", rows), stations_df)
        .orderBy("month")
        .collect()
    )
    assert [row.plain_mean for row in result] == [200, 110, 120, 55]
    assert [row.level for row in result] == pytest.approx([100, 110, 120, 55])

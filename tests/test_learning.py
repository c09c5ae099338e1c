"""Tests for ML models: accuracy on held-out data, no target leakage, and reproducibility."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skyledger.models.clusters import FEATURES, climate_clusters
from skyledger.models.forecast import forecast_next_day_max
from skyledger.models.wet_hours import classify_wet_hours
from skyledger.plans.statements import with_shared_ctes
from skyledger.session import scoped_settings
from skyledger.sources.tables import read_observations
from tests.building import make_dataframe, collect_row_counts, make_series
from tests.comparing import assert_same_table, run_sql

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def observations(spark, sample_dir):
    return read_observations(spark, sample_dir)


@pytest.fixture(scope="module")
def clusters(observations):
    return climate_clusters(observations)


@pytest.fixture(scope="module")
def forecast(observations):
    return forecast_next_day_max(observations)


@pytest.fixture(scope="module")
def classified(observations):
    return classify_wet_hours(observations)


def assert_matches_sql(result_df, data_dir, sql):
    assert_same_table(result_df.toArrow(), run_sql(data_dir, with_shared_ctes(sql)))


def test_clusters_are_compact_and_assign_stations_to_nearest_centroid(
    clusters, sample_dir
):
    assert_matches_sql(
        clusters.drop("cluster"),
        sample_dir,
        """SELECT usaf, wban, avg(temperature) AS mean_temperature,
                  stddev_pop(temperature) AS stddev_temperature, mean_daily_range
           FROM hourly_temperatures
           JOIN (SELECT usaf, wban, avg(high - low) AS mean_daily_range FROM daily_temperatures
                 GROUP BY usaf, wban HAVING count(*) >= 10) USING (usaf, wban)
           GROUP BY usaf, wban, mean_daily_range""",
    )
    clusters_pdf = clusters.toPandas()
    scaled_features = (
        clusters_pdf[FEATURES] - clusters_pdf[FEATURES].mean()
    ) / clusters_pdf[FEATURES].std(ddof=0)
    centroids = scaled_features.groupby(clusters_pdf["cluster"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids["mean_temperature"].is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == clusters_pdf["cluster"]).all()
    assert (
        squared_distances.min(axis=1).sum() <= (scaled_features**2).to_numpy().sum() / 2
    )


def test_clusters_do_not_depend_on_partitioning(spark, observations, clusters):
    with scoped_settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert collect_row_counts(
            climate_clusters(observations.repartition(7))
        ) == collect_row_counts(clusters)


def test_identical_stations_form_one_cluster(spark):
    start = datetime(2018, 1, 1)
    rows = [
        row
        for n in "abc"
        for row in make_series(start, [7, 9, 2] * 10, 8, station=f"{n}-1")
    ]
    assert collect_row_counts(
        climate_clusters(make_dataframe(spark, "observations", rows)), "cluster"
    ) == {(0,): 3}


def test_forecast_beats_persistence_baseline(forecast, sample_dir):
    assert_matches_sql(
        forecast.forecasts.drop("predicted_max"),
        sample_dir,
        """SELECT usaf, wban, today.obs_date, before.high AS previous_max, today.high AS actual_max
           FROM daily_temperatures today JOIN daily_temperatures before USING (usaf, wban)
           WHERE today.year = 2018 AND before.obs_date = today.obs_date - 1""",
    )
    forecasts_pdf = forecast.forecasts.toPandas()
    errors = forecasts_pdf[["predicted_max", "previous_max"]].sub(
        forecasts_pdf["actual_max"], axis=0
    )
    model_rmse, persistence_rmse = np.sqrt((errors**2).mean(skipna=False))
    assert (forecast.model_rmse, forecast.persistence_rmse) == pytest.approx(
        (model_rmse, persistence_rmse)
    )
    assert model_rmse < 0.9 * persistence_rmse


def test_forecast_does_not_leak_same_day_or_future_data(spark, observations, forecast):
    temperature_col = col("temperature")
    should_alter = (
        (col("year") == 2018) & (col("month") >= 7) & temperature_col.rlike(r"^\d+$")
    )
    altered_df = observations.withColumn(
        "temperature", when(should_alter, "1").otherwise(temperature_col)
    )
    with scoped_settings(spark, ALTERNATE_PARTITIONING_CONF):
        altered_forecast = forecast_next_day_max(altered_df)
    before, after = (
        collect_row_counts(
            result.forecasts.where("obs_date <= DATE '2018-07-01'").drop("actual_max")
        )
        for result in (forecast, altered_forecast)
    )
    assert before == after


def test_forecast_returns_predictions_without_training_data(spark):
    df = make_dataframe(
        spark, "observations", make_series(datetime(2018, 1, 1), [100, 100, 130], 24)
    )
    assert collect_row_counts(forecast_next_day_max(df).forecasts, "predicted_max") == {
        (100.0,): 2
    }


def test_forecast_is_robust_to_one_extra_training_day_or_outlier(spark):
    maxima = 100 + np.convolve(
        np.random.default_rng(1).normal(0, 15, 240), np.ones(4), "same"
    )
    rows = make_series(datetime(2017, 6, 14), maxima.astype(int), 24)
    rows_with_outlier = [*rows[:90], rows[90] | {"temperature": "9000"}, *rows[91:]]
    forecasts = (
        forecast_next_day_max(make_dataframe(spark, "observations", r))
        for r in (rows, rows[1:], rows_with_outlier)
    )
    baseline, *variants = (
        f.forecasts.orderBy("obs_date").toPandas()["predicted_max"] for f in forecasts
    )
    assert all(0 < np.abs(variant - baseline).mean() < 3 for variant in variants)


def test_classifier_separates_wet_and_dry_hours(classified, sample_dir):
    assert_matches_sql(
        classified.hours.drop("wet_probability"),
        sample_dir,
        """SELECT usaf, wban, observed_at, one_hr_prep <> 0 AS wet FROM hourly_values
           WHERE year(observed_at) = 2018 AND temperature IS NOT NULL AND dew IS NOT NULL""",
    )
    predictions_pdf = classified.hours.toPandas()
    assert predictions_pdf["wet_probability"].between(0, 1).all()
    labelled_pdf = predictions_pdf.dropna(subset="wet").astype({"wet": bool})
    wet_count = labelled_pdf["wet"].sum()
    dry_count = (~labelled_pdf["wet"]).sum()
    auc = (
        labelled_pdf["wet_probability"].rank()[labelled_pdf["wet"]].mean()
        - (wet_count + 1) / 2
    ) / dry_count
    assert classified.area_under_roc == pytest.approx(auc)
    assert auc > 0.85


def test_classifier_does_not_leak_test_year_precipitation(
    spark, observations, classified
):
    masked_columns = {
        n: when(col("year") < 2018, col(n)) for n in ("one_hr_prep", "six_hr_prep")
    }
    with scoped_settings(spark, ALTERNATE_PARTITIONING_CONF):
        masked_result = classify_wet_hours(observations.withColumns(masked_columns))
    assert masked_result.area_under_roc is None
    assert collect_row_counts(masked_result.hours.drop("wet")) == collect_row_counts(
        classified.hours.drop("wet")
    )


def test_classifier_predicts_equal_probabilities_without_training_data(spark):
    df = make_dataframe(
        spark, "observations", make_series(datetime(2018, 1, 1), [100, 90], dew=80)
    )
    assert collect_row_counts(
        classify_wet_hours(df).hours, "wet", "wet_probability"
    ) == {(None, 0.5): 2}

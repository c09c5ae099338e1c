"""Tests that compare sketch estimates with exact results."""

import numpy as np
import pytest

from skyledger.jobs.summaries import add_coverage_sketches
from skyledger.operators import sketches
from skyledger.operators.history import delivery_by_load_time
from skyledger.operators.yearly import temperature_readings
from skyledger.schema import MEASURES, STATION, STATION_HOUR
from skyledger.sources.tables import read_observations


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def observations(spark, request):
    return read_observations(spark, request.getfixturevalue(request.param)).repartition(
        5
    )


def test_percentiles_are_observed_values_within_rank_tolerance(observations):
    temperature_groups = (
        temperature_readings(observations)
        .toPandas()
        .groupby(["year", "usaf"])["temperature"]
    )
    rows = sketches.temperature_percentiles(observations).collect()
    assert {(row.year, row.usaf) for row in rows} == set(temperature_groups.groups)
    for row in rows:
        values = temperature_groups.get_group((row.year, row.usaf)).to_numpy()
        assert row.readings == len(values)
        assert row.p05 <= row.p50 <= row.p95 <= row.p99
        for column, quantile in sketches.PERCENTILES.items():
            assert row[column] in values
            assert np.sum(values < row[column]) <= (quantile + 0.005) * len(values) + 1
            assert np.sum(values <= row[column]) >= (quantile - 0.005) * len(values) - 1


def test_incrementally_saved_coverage_sketches_can_be_merged(observations, tmp_path):
    batch_col = delivery_by_load_time(observations, 2)
    for batch_id in range(2):
        sketches_df = add_coverage_sketches(
            observations.where(batch_col == batch_id), str(tmp_path)
        )
    hours_pdf = observations.select(*STATION_HOUR).toPandas()
    periods = {"all": hours_pdf} | {
        str(year): year_pdf for year, year_pdf in hours_pdf.groupby("year")
    }
    estimates = {
        row.period: row for row in sketches.estimated_coverage(sketches_df).collect()
    }
    assert estimates.keys() == periods.keys()
    for period, period_pdf in periods.items():
        assert estimates[period].row_count == len(period_pdf)
        for column, key_columns in (
            ("station_count", STATION),
            ("station_hours", STATION_HOUR),
        ):
            exact_count = len(period_pdf.drop_duplicates(key_columns))
            assert estimates[period][column] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def assert_frequent_values_are_found(readings_df):
    measures_pdf = readings_df.select(*MEASURES).toPandas()
    rows = sketches.frequent_values(readings_df).collect()
    for measure in MEASURES:
        counts, total = (
            measures_pdf[measure].value_counts(),
            measures_pdf[measure].count(),
        )
        estimates = {
            row.value_text: row.estimated_rows for row in rows if row.measure == measure
        }
        assert set(counts.index[counts >= 0.01 * total]) <= estimates.keys()
        assert estimates.keys() <= set(counts.index[counts >= 0.005 * total])
        assert all(
            abs(estimate - counts[value]) <= 0.005 * total
            for value, estimate in estimates.items()
        )


def test_frequent_values_are_found(observations):
    assert_frequent_values_are_found(observations)


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 220 = 1 THEN 'too rare' "
        "WHEN id % 1000 = 2 THEN NULL ELSE string(id) END"
    )
    columns = [f"{value_expr} AS {measure}" for measure in MEASURES]
    assert_frequent_values_are_found(
        spark.range(100_000, numPartitions=4).selectExpr(*columns)
    )

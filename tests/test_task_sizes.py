"""Tests that task size stays bounded as the store grows and full rows are shuffled only once."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from skyledger.jobs import summaries
from skyledger.jobs.export import export
from skyledger.models import homogenize, normals
from skyledger.operators import climate, hourly, inventory, quality, skew
from skyledger.plans.registry import PLANS
from skyledger.schema import STATION_YEAR
from skyledger.sources.tables import read_observations
from skyledger.streaming import readings
from tests.building import read_data_files, make_dataframe, make_series, make_station
from tests.comparing import assert_matches_sql
from tests.inspecting import recorded_stages

START_TIME = datetime(2018, 1, 1)
STATIONS, HOURS = 100, 30


@pytest.fixture(scope="module")
def steady(spark):
    """Return synthetic observations with a constant temperature per station."""
    rows = [
        row
        for n in range(STATIONS)
        for row in make_series(START_TIME, [n] * HOURS, station=f"{n}-1")
    ]
    return make_dataframe(spark, "observations", rows).checkpoint()


def daily_means(rows):
    """Compute daily means with varied temperatures, since constant ones are dropped as stuck."""
    return normals.daily_means(
        rows.withColumn("temperature", col("hour").cast("string"))
    )


@pytest.mark.parametrize(
    "work",
    [
        hourly.hourly_series,
        hourly.reported_hours,
        quality.stuck_sensor_runs,
        daily_means,
        quality.screened_yearly_max,
        quality.fill_short_gaps,
        partial(quality.temperature_spikes, jump=-1),
        climate.rolling_day_temperature,
    ],
)
def test_station_transforms_scale_partitions_with_hour_count(steady, monkeypatch, work):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", STATIONS * HOURS // 20)
    assert len(set(work(steady).select(spark_partition_id()).collect())) > 15


@pytest.mark.parametrize("search", [homogenize.level_shifts, homogenize.homogenize])
def test_shift_detection_does_not_shuffle_pairwise_daily_rows(spark, search):
    station_ids = [f"{n}-1" for n in range(9)]
    num_days = 200
    temperatures = [day % 7 for day in range(num_days)]
    rows = [
        row
        for station_id in station_ids
        for row in make_series(START_TIME, temperatures, 24, station=station_id)
    ]
    stations = make_dataframe(
        spark,
        "stations",
        [
            make_station(station_id, 50 + n / 10, 8.0)
            for n, station_id in enumerate(station_ids)
        ],
    )
    shifts_df = search(make_dataframe(spark, "observations", rows), stations).filter(
        "shift IS NOT NULL"
    )
    with recorded_stages(spark) as stages:
        assert shifts_df.collect() == []
    assert max(stage.shuffleWriteRecords() for stage in stages) <= len(rows)


def get_shuffle_writes_per_row(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages) / (STATIONS * HOURS)


@pytest.mark.parametrize("plan", ["repeated_hours"])
def test_results_match_sql_with_skewed_station_years(
    spark, awkward_dir, monkeypatch, plan
):
    observations = read_observations(spark, awkward_dir)
    (max_group_size,) = (
        observations.groupBy(*STATION_YEAR).count().agg(F.max("count")).first()
    )
    monkeypatch.setattr(skew, "ROWS_PER_TASK", max_group_size // 2)
    assert (
        0
        < skew.split_skewed_groups(observations, STATION_YEAR).ordinary_rows
        < observations.count()
    )
    assert_matches_sql(PLANS[plan](spark, awkward_dir), plan, awkward_dir)


def test_reading_history_shuffles_each_row_once(spark, steady, tmp_path):
    with recorded_stages(spark) as stages:
        summaries.publish_reading_history(steady, str(tmp_path / "history"))
    assert 1 <= get_shuffle_writes_per_row(stages) < 1.2


def test_duplicate_detection_scales_tasks_with_row_count(spark, steady, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", STATIONS * HOURS // 20)
    with recorded_stages(spark) as stages:
        assert (
            inventory.repeated_hours(steady.union(steady.filter("usaf = '7'"))).count()
            == HOURS
        )
    assert max(stages, key=lambda stage: stage.shuffleReadRecords()).numTasks() >= 20


def test_append_shuffles_new_readings_once_and_skips_other_stations(
    spark, steady, tmp_path
):
    readings.append_new_readings(steady.withColumn("wban", lit("2")), str(tmp_path))
    with recorded_stages(spark) as stages:
        readings.append_new_readings(steady, str(tmp_path))
    assert 1 <= get_shuffle_writes_per_row(stages) < 1.2
    assert (
        readings.read_distinct_readings(spark, str(tmp_path)).count()
        == 2 * STATIONS * HOURS
    )


def test_export_shuffles_each_row_once(spark, steady, tmp_path):
    with recorded_stages(spark) as stages:
        export(steady, str(tmp_path))
    assert 1 <= get_shuffle_writes_per_row(stages) < 1.2


def test_skewed_station_year_does_not_change_export_output(
    steady, tmp_path, monkeypatch
):
    export(steady, str(tmp_path / "plain"))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20 * HOURS)
    duplicates_df = steady.filter("usaf = '7'").withColumn(
        "run", explode(lit(list(range(20))))
    )
    export(steady.union(duplicates_df.drop("run")), str(tmp_path / "crowded"))
    baseline_files, skewed_files = (
        read_data_files(tmp_path / name, "-2018") for name in ("plain", "crowded")
    )
    assert skewed_files == baseline_files and len(baseline_files) == STATIONS

"""Scalability tests: scan pruning, joins without broadcasts and skew handling."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lag

from skyledger.operators import hourly, skew, yearly
from skyledger.plans.registry import PLANS
from skyledger.session import scoped_settings
from skyledger.sources.store import Store
from tests.building import (
    read_data_files,
    make_dataframe,
    make_observation,
    make_series,
)
from tests.comparing import assert_matches_sql
from tests.inspecting import get_executed_plan

# Low thresholds make Spark plan a few thousand rows as it would terabytes of data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}

START_TIME = datetime(2018, 1, 1)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with scoped_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed synthetic observations, with one station-hour repeated in 20,000 loads."""
    rows = [
        row
        for n in range(20)
        for row in make_series(START_TIME, range(48), station=f"{n}-1")
    ]
    load_times = (START_TIME + timedelta(days=2, minutes=n) for n in range(20_000))
    rows += [
        make_observation(START_TIME, 99, "0-1", loaded_at) for loaded_at in load_times
    ]
    return make_dataframe(spark, "observations", rows).repartition(16).checkpoint()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "plan",
    [
        "hottest_readings",
        "hottest_stations",
        "temperature_ranks",
        "repeated_hours",
        "reconcile_raw_with_store",
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, awkward_dir, plan):
    result_df = PLANS[plan](spark, awkward_dir)
    assert_matches_sql(result_df, plan, awkward_dir)
    assert "Broadcast" not in get_executed_plan(result_df)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_join_key_is_split_across_tasks(lopsided):
    ranked_df = skew.with_descending_rank(lopsided, ["usaf"], "temperature", "place")
    assert "skew=true" in get_executed_plan(ranked_df)


@pytest.mark.usefixtures("as_if_large")
def test_hottest_readings_applies_window_group_limit_before_shuffle(lopsided):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(yearly.hottest_readings(lopsided)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_store_partition_is_written_by_multiple_tasks(spark, lopsided, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append(lopsided)
    assert len(read_data_files(tmp_path / "year=2018/usaf=0")) > 3
    assert store.read().count() == lopsided.count()


@pytest.mark.parametrize("hours", [hourly.hourly_series, hourly.reported_hours])
def test_station_window_over_hourly_data_adds_no_shuffle(lopsided, hours):
    previous_hour = lag("epoch_hour").over(
        hourly.station_window().orderBy("epoch_hour")
    )
    plans = get_executed_plan(hours(lopsided)), get_executed_plan(
        hours(lopsided).withColumn("before", previous_hour)
    )
    assert hours(lopsided).count() == 20 * 48
    assert plans[0].count("Exchange") == plans[1].count("Exchange")


def test_yearly_max_prunes_columns_and_pushes_down_year_filter(spark, awkward_dir):
    plan = get_executed_plan(PLANS["yearly_max_sql"](spark, awkward_dir))
    assert "ReadSchema: struct<year:int,temperature:string,usaf:string>" in plan
    assert "GreaterThanOrEqual(year,2016), LessThanOrEqual(year,2018)" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["parse_fixed_width", "temperature_readings", "implausible_values"]
)
def test_row_level_transforms_avoid_python_udfs_and_shuffles(spark, awkward_dir, name):
    assert not re.search(
        "Python|Arrow|Exchange", get_executed_plan(PLANS[name](spark, awkward_dir))
    )

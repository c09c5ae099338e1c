"""Tests for typical-year shuffle volume and robustness to malformed or skewed input."""

from datetime import datetime

import pytest

from skyledger.jobs.summaries import publish_typical_years
from skyledger.operators import skew
from skyledger.session import scoped_settings
from tests.building import (
    read_data_files,
    make_dataframe,
    make_observation,
    collect_row_counts,
    make_series,
)
from tests.inspecting import recorded_stages

START_TIME = datetime(2018, 1, 1)


def test_typical_month_rows_are_shuffled_once(spark, tmp_path):
    rows = [
        row
        for n in range(5)
        for row in make_series(START_TIME, range(20 * 24), station=f"{n}-1")
    ]
    observations = make_dataframe(spark, "observations", rows).checkpoint()
    with recorded_stages(spark) as stages:
        result_df = publish_typical_years(observations, str(tmp_path / "typical"))
    assert 1 <= sum(stage.shuffleWriteRecords() for stage in stages) / len(rows) < 1.2
    assert result_df.count() == len(rows)
    assert len(read_data_files(tmp_path / "typical", ".parquet")) == 5


def test_skewed_station_is_aggregated_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    rows = make_series(START_TIME, range(20), 24) * 200 + make_series(
        START_TIME, range(20), 24, station="2-1"
    )
    observations = make_dataframe(spark, "observations", rows).coalesce(4).checkpoint()
    with recorded_stages(spark) as stages:
        result_df = publish_typical_years(observations, str(tmp_path / "typical"))
    assert max(stage.shuffleWriteRecords() for stage in stages) < len(rows) / 10
    assert collect_row_counts(result_df, "usaf") == {("010010",): 20, ("2",): 20}


@pytest.mark.parametrize("as_if_large", [False, True])
def test_typical_month_handles_duplicate_and_malformed_rows(
    spark, tmp_path, monkeypatch, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    valid_rows = make_series(START_TIME, [5] * 20, 24, station="1-1", dew=1)
    # Inject duplicates, unparsable values, unusual number formats, invalid times and null/empty keys.
    rows = valid_rows * 2 + [
        row | {"usaf": usaf} for row in valid_rows for usaf in (None, "")
    ]
    rows += [
        valid_rows[0] | {column: None, "temperature": "99"}
        for column in ("year", "day", "loaded_at")
    ]
    rows += [
        make_observation(
            (2018, 1, 2, 0), " +007", "1-1", datetime(2020, 1, 1), dew="junk"
        ),
        make_observation((2018, 1, 3, 0), "-09999", "1-1", datetime(2020, 1, 1), dew=2),
        make_observation((2018, 1, 4, 1), None, "1-1", dew=3),
        make_observation((2018, 1, 5, 24), 99, "1-1"),
    ]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = publish_typical_years(
            make_dataframe(spark, "observations", rows), str(tmp_path / "typical")
        )
    values_by_station_day = {
        (usaf, day): (5, 1) for usaf in ("1", "") for day in range(1, 21)
    }
    values_by_station_day |= {("1", 2): (7, 1), ("1", 3): (5, 2)}
    columns = (
        "usaf",
        "day",
        "temperature",
        "dew",
        "source_year",
        "month",
        "hour",
        "score",
    )
    expected = {
        (*key, *values, 2018, 1, 0, 0.0): 1
        for key, values in values_by_station_day.items()
    }
    assert collect_row_counts(result_df, *columns) == expected

"""Tests that the reading history shuffles narrow rows and preserves measure values exactly."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.summaries import publish_reading_history
from skyledger.operators import history, skew
from skyledger.operators.merging import cast_measures
from skyledger.schema import MEASURES, STATION_YEAR
from tests.building import (
    make_dataframe,
    make_observation,
    collect_row_counts,
    make_series,
)
from tests.inspecting import recorded_stages

START_TIME = datetime(2018, 1, 1)


def test_history_shuffles_fewer_bytes_than_full_row_repartition(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        row | {name: str(rng.randrange(300)) for name in MEASURES[:5]}
        for row in make_series(START_TIME, [0] * 5_000)
    ]
    observations_df = (
        make_dataframe(spark, "observations", rows).coalesce(1).checkpoint()
    )
    with recorded_stages(spark) as baseline:
        observations_df.repartition(1, *STATION_YEAR).write.format("noop").mode(
            "append"
        ).save()
    with recorded_stages(spark) as actual:
        publish_reading_history(observations_df, str(tmp_path / "history"))
    baseline, actual = (
        sum(stage.shuffleWriteBytes() for stage in stages)
        for stages in (baseline, actual)
    )
    assert actual < 0.9 * baseline


@pytest.mark.parametrize("case", ["ordinary", "crowded", "typed"])
def test_history_preserves_versions_of_malformed_readings(
    spark, tmp_path, monkeypatch, case
):
    if case == "crowded":
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    # Inject malformed values into each measure, all measures at once, and the keys. Duplicate every row.
    malformed_values = [None, "", "|", "1|2", " 007\t", "\0", "é\n雨", "remark " * 500]
    overrides = [{name: value} for name in MEASURES for value in malformed_values]
    overrides += [dict.fromkeys(MEASURES, value) for value in malformed_values]
    overrides += [
        {name: None} for name in ("usaf", "wban", "year", "hour", "loaded_at")
    ]
    rows = [
        make_observation(START_TIME, 5, loaded_at=datetime(2019 + n, 1, 1)) | override
        for n, override in enumerate(overrides)
    ]
    observations_df = make_dataframe(spark, "observations", rows * 2).checkpoint()
    if case == "typed":
        observations_df = cast_measures(observations_df)
    history_df = publish_reading_history(observations_df, str(tmp_path / "history"))
    assert collect_row_counts(history_df) == collect_row_counts(
        history.reading_versions(observations_df)
    )

"""Tests that grouping records by station keeps task size bounded as the station network grows."""

from skyledger.models import normals, patterns
from skyledger.operators import skew
from tests.inspecting import recorded_stages
from tests.test_repairs import make_meridian_network_dfs


def test_record_grouping_task_count_scales_with_row_count(spark, monkeypatch):
    daily_df, stations_df = make_meridian_network_dfs(
        spark, [40 + n / 200 for n in range(100)]
    )
    daily_df, normals_df = (
        daily_df.checkpoint(),
        normals.regional_normals(daily_df, stations_df).checkpoint(),
    )
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    with recorded_stages(spark) as stages:
        patterns.assign_station_blocks(daily_df, normals_df, 50)
    assert max(stages, key=lambda stage: stage.shuffleReadRecords()).numTasks() >= 20

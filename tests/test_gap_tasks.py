"""Tests that long-gap detection keeps task size bounded as the station network grows."""

from pyspark.sql.functions import spark_partition_id

from skyledger.models import reconstruction
from skyledger.operators import skew
from tests.building import collect_row_counts
from tests.test_repairs import make_meridian_network_dfs


def test_gap_detection_task_count_scales_with_row_count(spark, monkeypatch):
    daily_df = make_meridian_network_dfs(spark, [40.0] * 100)[0].filter(
        "obs_date NOT BETWEEN '2018-01-11' AND '2018-01-20'"
    )
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 250)
    gaps_df = reconstruction.find_long_gaps(daily_df.checkpoint(), min_days=3)
    partition_sizes = collect_row_counts(
        gaps_df.withColumn("task", spark_partition_id()), "task"
    )
    assert partition_sizes.total() == 100 * 10 and len(partition_sizes) > 15

"""Tests that model inference keeps task size bounded as the station network grows."""

from pyspark.sql.functions import spark_partition_id

from skyledger.models import patterns
from skyledger.operators import skew
from tests.building import collect_row_counts
from tests.test_repairs import make_meridian_network_dfs


def test_estimate_task_count_scales_with_row_count(spark, monkeypatch):
    daily_df, stations_df = make_meridian_network_dfs(
        spark, [40 + n / 200 for n in range(100)]
    )
    model = patterns.fit_patterns(daily_df, stations_df)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    partition_sizes = collect_row_counts(
        model.estimate(daily_df).withColumn("task", spark_partition_id()), "task"
    )
    assert partition_sizes.total() == daily_df.count() and len(partition_sizes) > 15

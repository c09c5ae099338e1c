"""Tests for appending new readings: input volume, partition balance and malformed rows."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.operators import skew
from skyledger.schema import READING_COLUMNS
from skyledger.sources.tables import read_observations
from skyledger.streaming.readings import append_new_readings, read_distinct_readings
from tests.building import (
    make_dataframe,
    make_observation,
    collect_row_counts,
    make_series,
    write_tables,
)
from tests.inspecting import recorded_stages

START_TIME = datetime(2018, 1, 31)


def test_append_scans_batch_and_affected_partitions_at_most_twice(spark, tmp_path):
    rows = [
        row
        for n in range(40)
        for row in make_series(START_TIME, range(48), station=f"{n}-1")
    ]
    table_path = str(tmp_path / "table")
    existing_rows = rows[::2]
    append_new_readings(
        make_dataframe(spark, "observations", existing_rows), table_path
    )
    batch_df = read_observations(
        spark, write_tables(tmp_path / "batch", observations=rows)
    )
    with recorded_stages(spark) as stages:
        append_new_readings(batch_df, table_path)
    assert sum(stage.inputRecords() for stage in stages) <= 2 * (
        len(rows) + len(existing_rows)
    )
    assert read_distinct_readings(spark, table_path).count() == len(rows)


@pytest.mark.parametrize("rows_per_task", [skew.ROWS_PER_TASK, 4, 1])
def test_malformed_readings_are_appended_exactly_once(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    # Synthetic malformed rows. Keys that differ only in the position of a null have the same hash.
    base_row = make_observation((1, 1, 1, 1), 5, station="1-1")
    rows = [base_row | {name: None} for name in READING_COLUMNS]
    rows += [
        base_row,
        base_row | {"usaf": ""},
        base_row | {"dew": ""},
        dict.fromkeys(base_row),
    ]
    for batch in ([], rows[::2] * 2, rows * 2):
        append_new_readings(make_dataframe(spark, "observations", batch), str(tmp_path))
    expected = Counter(tuple(row[name] for name in READING_COLUMNS) for row in rows)
    assert collect_row_counts(read_distinct_readings(spark, str(tmp_path))) == expected


def test_skewed_partitions_are_balanced_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2_000)
    # One folder holds half of the non-skewed rows, and another also holds a skewed station.
    df = spark.range(25_000).selectExpr(
        "if(id < 10000, 0, least(id, 19999) div 500) AS folder",
        "least(id, 20000) div 2 AS station",
    )
    sizes = skew.group_sizes(df, ["station"], "folder")
    groups = skew.split_skewed_groups(df, ["station"], sizes)
    balanced_df = skew.repartition_balanced(groups, sizes, ["folder"], ["station"])
    balanced_df = balanced_df.withColumn("partition", spark_partition_id())
    partition_sizes = collect_row_counts(balanced_df, "partition")
    assert (
        partition_sizes.total() == 20_000
        and len(partition_sizes) == 10
        and max(partition_sizes.values()) < 2_200
    )
    assert len(collect_row_counts(balanced_df, "folder", "partition")) < 21 + 10
    assert len(collect_row_counts(balanced_df, "station", "partition")) == 10_000

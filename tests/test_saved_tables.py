import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from skyledger.jobs import summaries
from skyledger.operators.yearly import monthly_extremes
from skyledger.sources import catalog, filesystem, keyed_table, scratch
from skyledger.sources.journal import ConcurrentWriteError, Journal
from skyledger.sources.keyed_table import KeyedTable
from tests.building import (
    read_data_files,
    make_dataframe,
    make_observation,
    collect_row_counts,
)
from tests.inspecting import get_executed_plan


def test_journal_entry_is_not_visible_until_committed(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    with pytest.raises(InterruptedError), journal.write(0) as entry:
        spark.range(5).write.parquet(entry.folder("rows"))
        raise InterruptedError
    with journal.write(0) as entry:
        spark.range(2).write.parquet(entry.folder("rows"))
        assert journal.entries() == []
    assert collect_row_counts(journal.read("rows", "id bigint", journal.entries())) == {
        (0, 0): 1,
        (1, 0): 1,
    }


def test_journal_rejects_conflicting_concurrent_commit(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), journal.write(0), journal.write(
        0
    ) as committed_entry:
        pass
    assert journal.entries() == [committed_entry]


def test_next_version_lists_only_recent_commit_markers(spark, tmp_path, monkeypatch):
    journal = Journal(spark, str(tmp_path))
    versions = [0, 499, 500, 1000, 9999, 10_000, 10_001]
    for version in versions:
        with journal.write(version):
            pass
    assert [entry.version for entry in journal.entries()] == versions
    assert [entry.version for entry in journal.entries(since=1000)] == versions[3:]
    monkeypatch.setattr(
        filesystem, "children", children_spy := Mock(wraps=filesystem.children)
    )
    assert (journal.next_version(), children_spy.call_count) == (10_002, 2)


def test_upsert_preserves_rows_when_versions_are_skipped(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    for expected_count, version in enumerate([1, 15, 40, 41], 1):
        table.upsert(spark.range(version, version + 1), version)
        assert table.read().count() == expected_count


def test_keyed_table_replaces_rows_by_key_and_reads_from_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 3)
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    assert table.read().count() == 0
    rows_by_key = {}
    for version, key in enumerate([1, 2, 1, 3, 2]):
        rows_by_key[key] = [(key, version), (key, version + 100)][: 1 + version % 2]
        table.upsert(spark.createDataFrame(rows_by_key[key], table.schema), version)
        assert sorted(collect_row_counts(table.read()).elements()) == sorted(
            sum(rows_by_key.values(), [])
        )
    table.upsert(spark.createDataFrame([(9, 9)], table.schema), 4)
    assert table.read().filter("key = 9").count() == 0
    assert {
        re.search("version=(.)", file)[1] for file in table.read().inputFiles()
    } == {"3", "4"}


def test_refresh_merges_each_load_once_regardless_of_order(spark, tmp_path):
    def make_loads_df(*days):
        rows = [
            make_observation((2018, 1, 1, 0), day, loaded_at=datetime(2019, 1, day))
            for day in days
        ]
        return make_dataframe(spark, "observations", rows * 2)

    table = summaries.yearly_max_table(spark, str(tmp_path))
    assert summaries.refresh_yearly_max(table, make_loads_df(2, 3))
    assert summaries.refresh_yearly_max(table, make_loads_df(1, 2))
    assert not summaries.refresh_yearly_max(table, make_loads_df(1, 3))
    assert collect_row_counts(table.read()) == {(2018, "010010", 3, 6): 1}
    assert summaries.get_merged_loads(table).count() == 3


def test_month_buckets_are_written_without_limiting_read_parallelism(spark, tmp_path):
    observations = make_dataframe(
        spark,
        "observations",
        [make_observation((2018, m, 1, 0), m) for m in range(1, 13)],
    )
    table_dir = str(tmp_path / "table")
    extremes_df = monthly_extremes(
        summaries.publish_month_buckets(observations, "by_month", table_dir)
    )
    description = dict(
        spark.sql("DESCRIBE EXTENDED by_month").drop("comment").collect()
    )
    assert (description["Num Buckets"], description["Provider"]) == ("12", "orc")
    assert "by_month" in catalog.available_names(spark)
    assert "Bucketed: false" in get_executed_plan(extremes_df)
    assert collect_row_counts(extremes_df) == collect_row_counts(
        monthly_extremes(observations)
    )


def test_daily_table_is_partitioned_by_year(spark, tmp_path):
    observations = make_dataframe(
        spark,
        "observations",
        [make_observation((year, 1, 1, 0), 5) for year in (2017, 2018)],
    )
    summaries.publish_daily_summaries(observations, str(tmp_path / "daily"))
    partition_dirs = {
        path.split("/")[0] for path in read_data_files(tmp_path / "daily", ".parquet")
    }
    assert partition_dirs == {"year=2017", "year=2018"}


def test_scratch_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert len(set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints) == 1
    assert scratch.new_folder(spark, "store").startswith(f"{checkpoint_dir}/store-")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))

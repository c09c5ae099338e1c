"""Scalability tests for layouts with one directory or file per station and year."""

import pytest
from skyledger.jobs.convert import convert
from skyledger.sources import filesystem
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.store import Store
from tests.building import (
    make_dataframe,
    make_raw_line,
    make_raw_line_rows,
    make_observation,
    collect_row_counts,
    write_files,
)
from tests.inspecting import recorded_stages


@pytest.fixture
def untuned(spark):
    """Return a session with Spark's default settings."""
    return spark.newSession()


@pytest.fixture
def stations(spark):
    """Return enough station IDs to exceed both the core count and Spark's parallel listing threshold."""
    return [f"{n}-1" for n in range(33 + spark.sparkContext.defaultParallelism)]


def make_one_observation_per_station(spark, stations):
    return make_dataframe(
        spark,
        "observations",
        [make_observation((2018, 1, 1, 0), 1, station_id) for station_id in stations],
    )


def get_max_task_count(stages):
    return max(stage.numTasks() for stage in stages)


def test_store_listing_avoids_one_task_per_directory(untuned, tmp_path, stations):
    store = Store(untuned, str(tmp_path))
    store.append(make_one_observation_per_station(untuned, stations))
    with recorded_stages(untuned) as stages:
        assert store.read().count() == len(stations)
    assert get_max_task_count(stages) < len(stations)


def test_raw_file_listing_skips_block_locations(untuned, tmp_path, monkeypatch):
    conf_key = "spark.sql.sources.ignoreDataLocality"
    recorded_values = []
    original_scan = filesystem.scan

    def spy_scan(reader, paths):
        recorded_values.append(untuned.conf.get(conf_key))
        return original_scan(reader, paths)

    monkeypatch.setattr(filesystem, "scan", spy_scan)
    assert (
        RawFolder(untuned, write_files(tmp_path, {"1-1-2018": [make_raw_line()]}))
        .read()
        .count()
        == 1
    )
    assert (recorded_values, untuned.conf.get(conf_key)) == (["true"], "false")


def test_conversion_avoids_one_task_per_file(untuned, tmp_path, stations):
    raw_dir = write_files(
        tmp_path / "raw", {f"2018/{name}-2018": [make_raw_line()] for name in stations}
    )
    untuned.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    with recorded_stages(untuned) as stages:
        convert(
            untuned, [2018], stations, raw_dir, str(tmp_path / "store"), regroup=False
        )
    assert get_max_task_count(stages) < len(stations)
    assert Store(untuned, str(tmp_path / "store")).read().count() == len(stations)


def test_local_store_write_avoids_one_process_per_station(spark, tmp_path):
    stations = [f"{n}-1" for n in range(500)]
    store = Store(spark, str(tmp_path))
    df = make_one_observation_per_station(spark, stations)
    # Hadoop monitors each subprocess from a new thread, so sequential thread IDs bound the process count.
    initial_thread_id = spark._jvm.java.lang.Thread().getId()
    store.append(df)
    assert spark._jvm.java.lang.Thread().getId() - initial_thread_id < len(stations)
    assert store.read().count() == len(stations)


def test_many_small_files_are_opened_by_tasks_in_same_scan_as_multipart_files(
    spark, tmp_path
):
    small_files = {
        f"2018/{n}-1-2018": [make_raw_line(temperature=n)] for n in range(1_000)
    }
    lines_df = make_dataframe(
        spark,
        "raw_lines",
        make_raw_line_rows(small_files | {"2018/long-1-2018": [make_raw_line()] * 4}),
    )
    raw = RawFolder(spark, str(tmp_path))
    raw.write(lines_df, lines_per_part=2)
    (scan_df,) = raw.scans(raw.probe(lines_df.select("file_path").distinct()))
    assert len(scan_df.inputFiles()) == 2
    assert collect_row_counts(scan_df) == collect_row_counts(
        lines_df, "file_path", "line"
    )


def test_probe_uses_default_parallelism(spark, tmp_path, stations):
    requested_df = make_dataframe(
        spark, "raw_files", [{"file_path": name} for name in stations]
    ).coalesce(1)
    probed_df = RawFolder(spark, str(tmp_path)).probe(requested_df)
    assert probed_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism

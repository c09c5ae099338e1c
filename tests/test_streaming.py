"""Tests for streaming jobs on synthetic input batches, with a query restart after each batch."""

import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.jobs.summaries import yearly_max_table
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.loads import LoadLog
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.store import Store
from skyledger.streaming import daily, readings, temperatures
from skyledger.streaming.conversion import start_conversion
from skyledger.streaming.running import read_observation_stream
from tests import awkward
from tests.building import (
    make_dataframe,
    make_raw_line,
    make_observation,
    collect_row_counts,
    write_files,
    write_tables,
)
from tests.comparing import assert_matches_sql

DAY = datetime(2018, 3, 1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, output):
    def run_batch(job, rows, output_dir=output):
        input_dir = str(tmp_path / "inbox")
        make_dataframe(spark, "observations", rows).write.mode("append").parquet(
            input_dir
        )
        query = job(read_observation_stream(spark, input_dir), output_dir)
        query.awaitTermination()
        return query

    return run_batch


def wrap_with_failure_after(func):
    def call_then_fail(*args, **kwargs):
        func(*args, **kwargs)
        raise InterruptedError

    return call_then_fail


@pytest.mark.parametrize(
    ("plan", "job", "table"),
    [
        ("stream_yearly_max", temperatures.start_yearly_max, yearly_max_table),
        (
            "stream_latest_temperature",
            temperatures.start_latest_temperature,
            temperatures.latest_temperature_table,
        ),
        (
            "stream_reporting_periods",
            readings.start_reporting_periods,
            readings.reporting_periods_table,
        ),
    ],
)
def test_out_of_order_and_replayed_batches_do_not_change_results(
    spark, tmp_path, deliver, output, monkeypatch, plan, job, table
):
    rows = awkward.generate_observations(random.Random(2))
    deliver(job, rows[0::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", wrap_with_failure_after(KeyedTable.upsert))
        deliver(job, rows[1::3])
    deliver(job, rows[2::3])
    data_dir = write_tables(tmp_path / "data", observations=rows)
    assert_matches_sql(table(spark, output).read(), plan, data_dir)


def test_deduplication_has_no_time_limit(spark, deliver, output):
    reading = make_observation(DAY, None, loaded_at=DAY)
    deliver(readings.start_distinct_readings, [reading, reading])
    late_load = {"loaded_at": DAY + timedelta(days=3000)}
    deliver(
        readings.start_distinct_readings,
        [reading | late_load, reading | late_load | {"temperature": ""}],
    )
    result_df = readings.read_distinct_readings(spark, output)
    assert collect_row_counts(result_df, "temperature") == {(None,): 1, ("",): 1}


def test_deduplication_is_stateless_and_prunes_month_partitions(spark, deliver, output):
    deliver(
        readings.start_distinct_readings,
        [make_observation((2018, month, 1, 0)) for month in (1, 2)],
    )
    # Corrupt the January file so that any batch that reads it fails.
    (january_file,) = Path(output).glob("year=2018/month=1/*/*.parquet")
    original_bytes = january_file.read_bytes()
    january_file.write_bytes(bytes(len(original_bytes)))
    query = deliver(
        readings.start_distinct_readings,
        [make_observation((2018, 2, d, 0)) for d in (1, 2)],
    )
    january_file.write_bytes(original_bytes)
    assert query.lastProgress.stateOperators == []
    result_df = readings.read_distinct_readings(spark, output)
    assert collect_row_counts(result_df, "month", "day") == {
        (1, 1): 1,
        (2, 1): 1,
        (2, 2): 1,
    }


def test_deduplication_recovers_from_partially_written_batch(
    spark, deliver, output, monkeypatch
):
    rows = [make_observation(DAY, n % 4) for n in range(8)]
    original_append = readings.append_new_readings
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        failing_append = wrap_with_failure_after(
            lambda batch_df, output_dir: original_append(batch_df.limit(2), output_dir)
        )
        patch.setattr(readings, "append_new_readings", failing_append)
        deliver(readings.start_distinct_readings, rows)
    deliver(readings.start_distinct_readings, [])
    result_df = readings.read_distinct_readings(spark, output)
    assert collect_row_counts(result_df, "temperature") == {
        (value,): 1 for value in "0123"
    }


def test_file_backlog_is_converted_in_bounded_batches(spark, tmp_path):
    raw_folder = RawFolder(
        spark,
        write_files(
            tmp_path / "raw", {f"{n}-1-2018": [make_raw_line()] for n in range(5)}
        ),
    )
    store = Store(spark, f"{tmp_path}/store")
    quarantine = Quarantine(spark, f"{tmp_path}/bad")
    query = start_conversion(
        raw_folder.stream(2), store, quarantine, f"{tmp_path}/progress"
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 1]
    assert store.read().count() == 5


def test_daily_windows_close_by_load_time_not_future_event_time(
    spark, tmp_path, deliver, output
):
    cutoff = DAY + timedelta(days=14)
    future_row = make_observation((2081, 1, 1, 0), 1, loaded_at=DAY)
    batches = [
        [make_observation(DAY, 10, loaded_at=DAY), future_row],
        [future_row | {"loaded_at": cutoff - timedelta(hours=1)}],
        [make_observation(DAY, 20, loaded_at=cutoff - timedelta.resolution)],
        [
            make_observation(DAY, 99, loaded_at=cutoff),
            make_observation(DAY, -9999, loaded_at=cutoff),
        ],
        *[
            [make_observation((2018, 6, 1, 0), 5, loaded_at=datetime(2018, 6, day))]
            for day in (1, 2)
        ],
    ]
    for rows in batches:
        query = deliver(daily.start_daily_temperature, rows)
    daily_df = daily.read_daily_temperature(spark, output)
    published = collect_row_counts(daily_df, "obs_date", "readings", "max_temperature")
    assert {(str(day), *rest) for day, *rest in published} == {
        ("2018-03-01", 2, 20),
        ("2018-06-01", 2, 5),
        ("2081-01-01", 2, 1),
    }
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1

    deliver(daily.start_late_rows, [], str(tmp_path / "late"))
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "late")), "temperature"
    ) == {("99",): 1}


def test_alerts_are_emitted_exactly_once(spark, deliver, output, monkeypatch):
    rows = [
        make_observation(DAY, value, loaded_at=DAY + timedelta(days=index))
        for index, value in enumerate([-9999, 50, 50, 99, 60, 121, 130, 125])
    ]
    deliver(temperatures.start_record_alerts, rows[:4])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", wrap_with_failure_after(KeyedTable.upsert))
        deliver(temperatures.start_record_alerts, rows[4:7])
    deliver(temperatures.start_record_alerts, rows[7:])
    alerts_df = temperatures.read_record_alerts(spark, output)
    assert collect_row_counts(alerts_df, "previous_max", "new_max") == {
        (50, 99): 1,
        (99, 121): 1,
        (121, 130): 1,
    }


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (LoadLog, "begin"),
        (Store, "append"),
        (Quarantine, "append"),
        (LoadLog, "finish"),
    ],
)
def test_lines_are_converted_exactly_once_after_failure_at_any_step(
    spark, tmp_path, monkeypatch, owner, step
):
    # Synthetic files with duplicate and truncated lines.
    lines = [make_raw_line(), make_raw_line(), "cut", "cut"]
    raw_folder = RawFolder(
        spark, write_files(tmp_path / "raw", {"2018/010010-99999-2018": lines})
    )
    store = Store(spark, str(tmp_path / "store"))
    quarantine = Quarantine(spark, str(tmp_path / "bad"))
    start_query = partial(
        start_conversion,
        raw_folder.stream(),
        store,
        quarantine,
        str(tmp_path / "progress"),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, step, wrap_with_failure_after(getattr(owner, step)))
        start_query().awaitTermination()
    write_files(tmp_path / "raw", {"2018/re-sent/010010-99999-2018": lines})
    start_query().awaitTermination()
    assert (store.read().count(), quarantine.read().count()) == (4, 4)


def test_job_with_trigger_interval_keeps_running(spark, tmp_path, output):
    (tmp_path / "inbox").mkdir()
    stream_df = read_observation_stream(spark, str(tmp_path / "inbox"))
    query = temperatures.start_yearly_max(stream_df, output, every="100 milliseconds")
    try:
        for count, value in enumerate([99, 121], 1):
            batch_df = make_dataframe(
                spark, "observations", [make_observation(DAY, value)]
            )
            batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
            query.processAllAvailable()
            result_df = yearly_max_table(spark, output).read()
            assert collect_row_counts(result_df) == {(2018, "010010", value, count): 1}
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

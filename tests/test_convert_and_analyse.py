"""End-to-end tests of the convert and analyse jobs, from synthetic text files to yearly maxima."""

import gzip
import os
from datetime import datetime
from pathlib import Path

import pytest
from pyarrow import orc
from pyspark.errors import PySparkException

from skyledger.jobs.analyse import analyse, run_sql
from skyledger.jobs.convert import convert
from skyledger.jobs.export import OVERFLOW_TABLE, export
from skyledger.session import scoped_settings
from skyledger.sources.catalog import available_names
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.store import Store
from tests.building import (
    read_data_files,
    make_dataframe,
    make_raw_line,
    make_observation,
    collect_row_counts,
    write_files,
)

STATIONS = ["010010-99999", "010014-99999", "010020-99999", "A00001-00001"]
FILES = {
    "2017/010010-99999-2017": [
        make_raw_line(2017, 1, 1, 0, -30),
        make_raw_line(2017, 7, 2, 12, 121),
    ],
    "2018/010010-99999-2018": [
        make_raw_line(2018, 1, 1, 0, -52),
        make_raw_line(2018, 2, 31, 23, 99),
        make_raw_line(2018, 13, 1, 0, 500),
        make_raw_line(2018, 1, 1, 24, 600),
        make_raw_line(2018, 1, 1, 5, -9999),
        make_raw_line(2017, 12, 31, 23, 99),
    ],
    "2018/010014-99999-2018": [make_raw_line(2018, temperature=-9999), "cut off"],
    "2018/010020-99999-2018": [],
    "2018/A00001-00001-2018": [
        make_raw_line(2018, temperature=7),
        make_raw_line(2016, temperature="12.5"),
    ],
    "2018/777777-99999-2018": [make_raw_line(2018, temperature=900)],
}


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("raw"), FILES)


@pytest.fixture(scope="module")
def store_dir(spark, raw_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("store"))
    convert(spark, [2017, 2018], STATIONS, raw_dir, output_dir)
    return output_dir


def test_convert_writes_uncompressed_orc_partitioned_by_record_year(store_dir):
    files = read_data_files(store_dir)
    assert sorted(os.path.dirname(name) for name in files) == [
        "year=2016/usaf=A00001",
        "year=2017/usaf=010010",
        "year=2018/usaf=010010",
        "year=2018/usaf=010014",
        "year=2018/usaf=A00001",
    ]
    assert {orc.ORCFile(Path(store_dir, name)).compression for name in files} == {
        "UNCOMPRESSED"
    }


def test_convert_reports_missing_files_and_stores_or_quarantines_every_line(
    spark, raw_dir, tmp_path, caplog
):
    output_dir = str(tmp_path / "store")
    quarantine_dir = str(tmp_path / "rejected")
    report = convert(
        spark,
        [2017, 2018],
        STATIONS * 2,
        raw_dir,
        output_dir,
        quarantine_dir=quarantine_dir,
    )
    assert (report.usable_files, report.absent_files) == (5, 3)
    assert set(collect_row_counts(report.absent)) == {
        (f"2017/{name}-2017",) for name in STATIONS[1:]
    }
    assert "skipping 3 absent files" in caplog.text
    assert Store(spark, output_dir).read().count() == 9
    reason_counts = collect_row_counts(
        Quarantine(spark, quarantine_dir).read(), "reason"
    )
    assert reason_counts == {("month",): 1, ("hour",): 1, ("short_line",): 1}


def test_convert_without_shuffle_writes_same_rows(spark, raw_dir, store_dir, tmp_path):
    convert(spark, [2017, 2018], STATIONS, raw_dir, str(tmp_path), regroup=False)
    partitions = [
        set(map(os.path.dirname, read_data_files(directory)))
        for directory in (tmp_path, store_dir)
    ]
    assert partitions[0] == partitions[1]
    assert collect_row_counts(Store(spark, str(tmp_path)).read()) == collect_row_counts(
        Store(spark, store_dir).read()
    )


def test_convert_appends_on_rerun(spark, raw_dir, tmp_path):
    convert(spark, [2017], STATIONS, raw_dir, str(tmp_path))
    files_before = read_data_files(tmp_path)
    convert(spark, [2017], STATIONS, raw_dir, str(tmp_path))
    assert files_before.items() < read_data_files(tmp_path).items()
    assert set(collect_row_counts(Store(spark, str(tmp_path)).read()).values()) == {2}


@pytest.mark.parametrize(
    ("years", "stations"), [([1999], STATIONS), ([], STATIONS), ([2018], [])]
)
def test_convert_writes_nothing_without_usable_files(
    spark, raw_dir, tmp_path, years, stations
):
    assert (
        convert(spark, years, stations, raw_dir, str(tmp_path / "store")).usable_files
        == 0
    )
    assert not (tmp_path / "store").exists()


def test_convert_writes_nothing_when_failing_on_short_line(spark, raw_dir, tmp_path):
    with pytest.raises(PySparkException, match="short line in 2018/010014-99999-2018"):
        convert(
            spark, [2018], STATIONS, raw_dir, str(tmp_path), fail_on_short_line=True
        )
    assert not read_data_files(tmp_path)


def test_analyse_lists_only_requested_year_partitions(spark, store_dir):
    (file,) = analyse(spark, store_dir, 2017, 2017).maxima.inputFiles()
    assert "/year=2017/" in file


def test_analyse_returns_no_maxima_for_missing_store(spark, tmp_path):
    maxima_df = analyse(spark, str(tmp_path / "absent"), 2018, 2018).maxima
    assert maxima_df.dtypes == [
        ("year", "int"),
        ("usaf", "string"),
        ("max_temperature", "int"),
    ]
    assert maxima_df.count() == 0


def test_strict_mode_rejects_non_integers_but_allows_missing_value_sentinel(
    spark, store_dir
):
    assert analyse(spark, store_dir, 2017, 2018, strict=True).maxima.count() == 3
    with pytest.raises(PySparkException, match="temperature is no integer: '12.5'"):
        analyse(spark, store_dir, 2016, 2018, strict=True).maxima.collect()


def test_run_sql_registers_both_views_and_binds_parameters_as_literals(
    spark, store_dir
):
    readings_df = Store(spark, store_dir).read()
    statement = "SELECT count(*) FROM stored_readings WHERE usaf = :usaf"
    assert run_sql(readings_df, statement, {"usaf": "010010"}).first()[0] == 6
    assert run_sql(readings_df, statement, {"usaf": "' OR '' = '"}).first()[0] == 0
    assert (
        run_sql(readings_df, "SELECT sum(temperature) FROM valid_temperatures").first()[
            0
        ]
        == 244
    )
    assert {"stored_readings", "valid_temperatures"} <= set(available_names(spark))


@pytest.mark.parametrize("mounted", [False, True])
def test_corrupt_gzip_files_are_reported_and_skipped(spark, tmp_path, mounted):
    valid_gzip = gzip.compress(
        "".join(f"{make_raw_line(temperature=n)}\n" for n in range(5_000)).encode()
    )
    # Simulated corruption: truncated transfer, bad checksum, non-gzip content and zero-byte file.
    corrupt_files = {
        "half": valid_gzip[: len(valid_gzip) // 2],
        "sum": valid_gzip[:-8] + bytes(8),
        "text": b"x",
        "no": b"",
    }
    (tmp_path / "raw/2018").mkdir(parents=True)
    for name, content in (
        corrupt_files | {"whole": valid_gzip, "empty": gzip.compress(b"")}
    ).items():
        (tmp_path / f"raw/2018/{name}-1-2018.gz").write_bytes(content)
    stations = [f"{name}-1" for name in [*corrupt_files, "whole", "empty", "absent"]]
    input_path = "viewfs://transfers/raw" if mounted else str(tmp_path / "raw")
    with scoped_settings(
        spark, {"fs.viewfs.mounttable.transfers.link./raw": f"file:{tmp_path}/raw"}
    ):
        report = convert(
            spark, [2018], stations, input_path, str(tmp_path / "store"), gzipped=True
        )
    assert (report.usable_files, report.absent_files, report.unreadable_files) == (
        2,
        1,
        4,
    )
    assert set(collect_row_counts(report.unreadable)) == {
        (f"2018/{name}-1-2018",) for name in corrupt_files
    }
    assert collect_row_counts(Store(spark, str(tmp_path / "store")).read(), "usaf") == {
        ("whole",): 5_000
    }


def test_export_preserves_implausible_values_and_reports_field_overflow(
    spark, tmp_path
):
    values = dict(
        dew=-99_999, sea_level=1_000_000, wind_speed=999_999, six_hr_prep=1_234_567
    )
    observations_df = make_dataframe(
        spark, "observations", [make_observation((2018, 1, 1, 0), 999, **values)]
    )
    export_dir = export(observations_df, str(tmp_path / "exported")).path
    convert(spark, [2018], STATIONS, export_dir, str(tmp_path / "store"))
    reimported_counts = collect_row_counts(
        Store(spark, str(tmp_path / "store")).read(), "temperature", *values
    )
    assert reimported_counts == {("999", "-99999", "-9999", "999999", "1234567"): 1}
    overflow_counts = collect_row_counts(
        spark.read.parquet(f"{export_dir}/{OVERFLOW_TABLE}")
    )
    assert overflow_counts == {
        ("010010", "99999", datetime(2018, 1, 1), "sea_level", 1_000_000): 1
    }

"""Tests for resuming a conversion from its saved progress."""

from pathlib import Path

import pytest

from skyledger.jobs.resume import ResumableConversion
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.store import Store
from tests.building import read_data_files, make_raw_line, write_files

# Synthetic files with duplicate lines, both within a file and between a file and its backup.
FILES = {
    "2017/010010-99999-2017": [
        make_raw_line(2017),
        make_raw_line(2017),
        make_raw_line(2018),
    ],
    "2018/010010-99999-2018": [
        make_raw_line(2018),
        make_raw_line(2018),
        make_raw_line(2017),
        "cut off",
    ],
    "2018/010010-99999-2018.bak": [make_raw_line(2018), make_raw_line(2018, hour=1)],
    "2018/no_station": [make_raw_line()],
}


@pytest.fixture
def job(spark, tmp_path):
    raw_folder = RawFolder(spark, write_files(tmp_path / "raw", FILES))
    store = Store(spark, str(tmp_path / "store"))
    return lambda **options: ResumableConversion(
        raw_folder, store, str(tmp_path / "progress"), **options
    )


def test_rerun_skips_processed_files_and_converts_new_files(job):
    assert job().run() == 1
    files_before = read_data_files(job().store.path)
    raw_dir = Path(job().raw.path.removeprefix("file:"))
    write_files(raw_dir, {path: [make_raw_line(1999)] for path in FILES})
    assert job().run() == 0
    assert read_data_files(job().store.path) == files_before

    write_files(raw_dir, {"2016/010010-99999-2016": [make_raw_line(2016)]})
    assert job().run() == 1
    assert job().store.years() == [2016, 2017, 2018]

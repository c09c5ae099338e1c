import gzip
import os
from datetime import UTC, datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from skyledger.session import scoped_settings
from skyledger.sources import raw_folder
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.tables import read_table
from tests.building import (
    make_dataframe,
    make_raw_line,
    make_raw_line_rows,
    collect_row_counts,
    write_files,
)

FILES = {
    "2017/010010-99999-2017": [make_raw_line(2017)],
    "2018/010010-99999-2018": [make_raw_line(hour=hour) for hour in range(24)],
    "2018/010020-99999-2018": [],
}


def make_raw_files_df(spark, *paths):
    return make_dataframe(spark, "raw_files", [{"file_path": path} for path in paths])


def union_scans(raw, probed_df, max_by_name=100):
    return reduce(DataFrame.unionByName, raw.scans(probed_df, max_by_name))


def test_arbitrary_paths_and_lines_round_trip(spark, tmp_path, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "raw_lines")
    raw = RawFolder(spark, str(tmp_path / "raw [files] 100%"))
    raw.write(lines_df)
    assert collect_row_counts(raw.read_numbered()) == collect_row_counts(lines_df)
    assert collect_row_counts(raw.read_files(raw.files())) == collect_row_counts(
        lines_df, "file_path", "line"
    )
    assert collect_row_counts(raw.names()) == collect_row_counts(
        raw.files(), "file_path", "name"
    )
    assert os.listdir(tmp_path) == ["raw [files] 100%"]


def test_name_exceeding_filesystem_limit_round_trips(spark, tmp_path):
    lines_df = make_dataframe(
        spark,
        "raw_lines",
        make_raw_line_rows({f"2018/{'é._' * 90}-1-2018": [make_raw_line()]}),
    )
    raw = RawFolder(spark, str(tmp_path))
    raw.write(lines_df)
    assert collect_row_counts(
        union_scans(raw, raw.probe(lines_df))
    ) == collect_row_counts(lines_df, "file_path", "line")


@pytest.mark.parametrize(
    "paths", [("a.b", "a.b/c+d", "a.b/e/f"), ("a.b/e/f", "a.b/e", "a.b")]
)
def test_file_path_can_be_parent_of_another(spark, tmp_path, paths):
    lines_df = make_dataframe(
        spark, "raw_lines", make_raw_line_rows({path: [path] for path in paths})
    )
    raw = RawFolder(spark, str(tmp_path))
    for batch_df in (
        lines_df.filter(lines_df.file_path == paths[0]),
        lines_df,
        lines_df,
    ):
        raw.write(batch_df)
    assert collect_row_counts(raw.read()) == collect_row_counts(
        lines_df, "file_path", "line"
    )
    assert collect_row_counts(
        union_scans(raw, raw.probe(lines_df))
    ) == collect_row_counts(raw.read())


def test_probes_and_reads_filesystem_configured_only_in_session(spark, tmp_path):
    files = FILES | {"2018/a 100%+é#?-1-2018": [make_raw_line()]}
    mount_conf = {
        "fs.viewfs.mounttable.deliveries.link./raw": f"file:{write_files(tmp_path, files)}"
    }
    with scoped_settings(spark, mount_conf):
        raw = RawFolder(spark, "viewfs://deliveries/raw")
        probed_df = raw.probe(make_raw_files_df(spark, *files, "2018/absent"))
        assert set(collect_row_counts(probed_df.filter("found"), "file_path")) == {
            (path,) for path in files
        }
        assert union_scans(raw, probed_df, max_by_name=2).count() == 26
        assert raw.names().count() == 3


def test_file_batches_are_bounded_and_ordered(spark):
    files_df = spark.range(0, 25, 1, 4).selectExpr(
        "string(124 - id) AS file_path", "file_path AS name"
    )
    batches = [
        sorted(int(row.name) for row in batch_df.collect())
        for batch_df in raw_folder.iter_file_batches(files_df, 10)
    ]
    assert batches == [
        list(range(100, 110)),
        list(range(110, 120)),
        list(range(120, 125)),
    ]


def test_regular_files_are_written_with_original_names(spark, tmp_path):
    lines_df = make_dataframe(spark, "raw_lines", make_raw_line_rows(FILES)[::-1])
    RawFolder(spark, str(tmp_path)).write(lines_df, make_raw_files_df(spark, *FILES))
    files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {
        str(p.relative_to(tmp_path)): p.read_text().splitlines() for p in files
    } == FILES


def test_existing_file_is_not_overwritten(spark, tmp_path):
    raw = RawFolder(spark, write_files(tmp_path, {"2018/a-b-2018": ["first"]}))
    raw.write(
        make_dataframe(
            spark, "raw_lines", make_raw_line_rows({"2018/a-b-2018": ["second"]})
        )
    )
    assert (tmp_path / "2018/a-b-2018").read_text() == "first\n"


def test_long_file_is_written_in_parts_and_read_as_one(spark, tmp_path):
    lines_df = make_dataframe(spark, "raw_lines", make_raw_line_rows(FILES))
    raw = RawFolder(spark, str(tmp_path))
    raw.write(lines_df, make_raw_files_df(spark, *FILES), lines_per_part=10)
    assert len(os.listdir(tmp_path / "2018/010010-99999-2018")) == 3
    assert collect_row_counts(raw.read_numbered()) == collect_row_counts(lines_df)
    assert raw.read_files(raw.probe(make_raw_files_df(spark, *FILES))).count() == 25


def test_lines_are_numbered_across_splits(spark, tmp_path):
    raw = RawFolder(spark, write_files(tmp_path, FILES))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert collect_row_counts(raw.read_numbered()) == collect_row_counts(
            make_dataframe(spark, "raw_lines", make_raw_line_rows(FILES))
        )


def test_probe_distinguishes_empty_from_missing_files(spark, tmp_path):
    raw = RawFolder(spark, write_files(tmp_path / "raw", FILES))
    write_files(tmp_path, {"outside": ["x"]})
    missing_paths = [
        "2016/010010-99999-2016",
        "2018/*",
        "../outside",
        "2017/010010-99999-2017/below",
    ]
    found_by_path = dict(
        raw.probe(make_raw_files_df(spark, *FILES, *missing_paths))
        .select("file_path", "found")
        .collect()
    )
    assert found_by_path == dict.fromkeys(FILES, True) | dict.fromkeys(
        missing_paths, False
    )


def test_probe_treats_directory_as_file_only_if_it_contains_parts(spark, tmp_path):
    files = ["in-parts/part-0", "in-parts/_SUCCESS", "re-sent/010010-99999-2018"]
    raw = RawFolder(
        spark, write_files(tmp_path, dict.fromkeys(files, [make_raw_line()]))
    )
    probed_df = raw.probe(make_raw_files_df(spark, "in-parts", "re-sent"))
    assert collect_row_counts(probed_df, "file_path", "found") == {
        ("in-parts", True): 1,
        ("re-sent", False): 1,
    }


def test_scan_switches_to_task_reader_above_file_count_limit(spark, tmp_path):
    raw = RawFolder(
        spark, write_files(tmp_path, FILES | {"2018/other-1-2018": [make_raw_line()]})
    )
    probed_df = raw.probe(
        make_raw_files_df(spark, "2018/010010-99999-2018", "2019/010010-99999-2019")
    )
    text_reader_df = union_scans(raw, probed_df)
    task_reader_df = union_scans(raw, probed_df, max_by_name=0)
    assert (len(text_reader_df.inputFiles()), len(task_reader_df.inputFiles())) == (
        1,
        0,
    )
    assert text_reader_df.count() == 24
    assert collect_row_counts(task_reader_df) == collect_row_counts(text_reader_df)


def test_task_reader_splits_lines_like_spark_text_reader(spark, tmp_path):
    # Synthetic contents covering all line endings, byte order marks and invalid UTF-8.
    contents = [
        b"",
        b"\n",
        b"a\r\nb\rc\n\nd",
        b"\xef\xbb\xbf" * 2 + b"\x0b\x0c\x1c\xc2\x85\xff\n",
    ]
    for index, content in enumerate(contents):
        (tmp_path / str(index)).write_bytes(content)
    raw = RawFolder(spark, str(tmp_path))
    probed_df = raw.probe(make_raw_files_df(spark, *os.listdir(tmp_path)))
    text_reader_counts, task_reader_counts = (
        collect_row_counts(
            union_scans(raw, probed_df, limit).selectExpr(
                "file_path", "hex(line) AS bytes"
            )
        )
        for limit in (len(contents), 0)
    )
    assert task_reader_counts == text_reader_counts
    assert text_reader_counts.total() == 7


def test_large_files_use_text_reader_even_above_file_count_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_folder, "SMALL_FILE_BYTES", 100)
    files = FILES | {"2018/large-1-2018": [make_raw_line()] * 2}
    lines_df = make_dataframe(spark, "raw_lines", make_raw_line_rows(files))
    raw = RawFolder(spark, str(tmp_path))
    raw.write(lines_df, lines_per_part=10)
    result_df = union_scans(
        raw, raw.probe(make_raw_files_df(spark, *files)), max_by_name=0
    )
    assert len(result_df.inputFiles()) == 4
    assert collect_row_counts(result_df) == collect_row_counts(
        lines_df, "file_path", "line"
    )


def test_gzip_files_are_listed_and_read(spark, tmp_path):
    path = tmp_path / "010010-99999-2018.gz"
    path.write_bytes(gzip.compress(f"{make_raw_line()}\r\n".encode()))
    modified_at = datetime(2019, 7, 1, 12)
    os.utime(path, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    raw = RawFolder(spark, str(tmp_path))
    assert list(collect_row_counts(raw.files(), "file_path", "modified_at")) == [
        (path.name, modified_at)
    ]
    assert list(collect_row_counts(raw.read_files(raw.files()))) == [
        (path.name, make_raw_line())
    ]


def test_missing_directory_is_treated_as_empty(spark, tmp_path):
    raw = RawFolder(spark, str(tmp_path / "absent"))
    assert raw.files().count() == raw.read().count() == raw.read_numbered().count() == 0
    assert raw.names().count() == 0

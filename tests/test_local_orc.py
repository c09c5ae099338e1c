"""Tests that ORC files written by tasks to local disk match the output of Spark's native writer."""

import os
import stat
from datetime import datetime

import pytest
from pyarrow import orc
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, format_string, lit, raise_error, when

from skyledger.session import scoped_settings
from skyledger.sources import local_orc
from skyledger.sources.store import Store
from tests.building import (
    read_data_files,
    make_dataframe,
    make_observation,
    collect_row_counts,
    write_files,
)

PARTITION_KEYS = ("year", "usaf")
SCHEMA = "year int, usaf string, text binary, small int, large bigint, loaded_at timestamp_ntz"


def make_sequential_df(spark, num_rows, tasks=1):
    """Build a DataFrame with an increasing ``id``, assigned round-robin to three stations."""
    ids_df = spark.range(0, num_rows, 1, tasks)
    return ids_df.selectExpr("2018 AS year", "string(id % 3) AS usaf", "id")


@pytest.mark.parametrize("codec", ["none", "snappy", "zlib", "zstd"])
def test_partition_layout_schema_and_rows_match_spark_writer(spark, tmp_path, codec):
    # Synthetic partition values that need path escaping, and text that includes invalid UTF-8.
    partition_values = [
        "010010",
        "",
        None,
        "..",
        "a b+é",
        "\"#%'*/:=?\\{}[]^\x01\n\x7f",
        "%2F",
    ]
    payloads = [
        (b"-52", -(2**31), 2**63 - 1, datetime(2019, 3, 10, 2, 30, 0, 1)),
        (b"\xff\x00", 2**31 - 1, -(2**63), datetime(1500, 1, 1)),
        (b"", 0, 0, datetime(1969, 12, 31, 23, 59, 59, 999_999)),
        (None, None, None, None),
    ]
    rows = [
        (year, usaf, *payload)
        for payload in payloads
        for usaf in partition_values
        for year in (-1, None)
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumn(
        "text", col("text").cast("string")
    )
    actual_dir = tmp_path / "ours"
    expected_dir = tmp_path / "sparks"
    local_orc.append(df.coalesce(2), str(actual_dir), PARTITION_KEYS, codec)
    df.coalesce(2).write.orc(
        str(expected_dir), partitionBy=list(PARTITION_KEYS), compression=codec
    )

    def describe_output(output_dir):
        output_df = spark.read.orc(str(output_dir))
        files = sorted(
            (os.path.dirname(name), orc.ORCFile(output_dir / name).compression)
            for name in read_data_files(output_dir)
        )
        return (
            files,
            output_df.dtypes,
            collect_row_counts(output_df.withColumn("text", F.hex("text"))),
        )

    assert describe_output(actual_dir) == describe_output(expected_dir)
    assert {path.name for path in actual_dir.glob("_*")} == {"_SUCCESS"}


def test_writes_one_file_per_partition_preserving_row_order(spark, tmp_path):
    df = make_sequential_df(spark, 100).sortWithinPartitions(desc("id"))
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        local_orc.append(df, str(tmp_path), PARTITION_KEYS, "none")
    (file,) = tmp_path.glob("year=2018/usaf=1/*.orc")
    assert orc.read_table(file)["id"].to_pylist() == list(range(97, 0, -3))


def test_checksum_detects_file_corruption(spark, tmp_path):
    df = make_sequential_df(spark, 3_000).withColumn(
        "text", format_string("row %d", "id")
    )
    local_orc.append(df, str(tmp_path), PARTITION_KEYS, "none")
    assert collect_row_counts(
        spark.read.orc(str(tmp_path)), "text"
    ) == collect_row_counts(df, "text")
    # Corrupt a value while keeping the file valid ORC.
    (file,) = tmp_path.glob("year=2018/usaf=0/*.orc")
    file.write_bytes(file.read_bytes().replace(b"row 300", b"row 301"))
    with pytest.raises(Exception, match="Checksum error"):
        spark.read.schema(df.schema).orc(str(tmp_path)).collect()


def test_task_failure_commits_no_files(spark, tmp_path):
    local_orc.append(
        make_sequential_df(spark, 3), str(tmp_path), PARTITION_KEYS, "none"
    )
    files_before = read_data_files(tmp_path)
    fail_on_last_row = when(col("id") < 39, col("id")).otherwise(
        raise_error(lit("stopped"))
    )
    df = make_sequential_df(spark, 40, tasks=20).withColumn("id", fail_on_last_row)
    with pytest.raises(PySparkException, match="stopped"):
        local_orc.append(df, str(tmp_path), PARTITION_KEYS, "none")
    assert files_before.items() <= read_data_files(tmp_path).items()
    assert spark.read.orc(str(tmp_path)).count() == 3


def test_files_from_unreported_task_attempt_are_not_committed(
    spark, tmp_path, monkeypatch
):
    original_write = local_orc._TaskWriter.write

    def write_twice(writer, batches):
        batches = list(batches)
        list(original_write(writer, batches))
        yield from original_write(writer, batches)

    monkeypatch.setattr(local_orc._TaskWriter, "write", write_twice)
    local_orc.append(
        make_sequential_df(spark, 12, tasks=2), str(tmp_path), PARTITION_KEYS, "none"
    )
    assert collect_row_counts(
        spark.read.orc(str(tmp_path)), "id"
    ) == collect_row_counts(spark.range(12))
    assert len(read_data_files(tmp_path)) == 6


def test_move_contents_merges_directories_and_is_idempotent(tmp_path):
    write_files(
        tmp_path, {"new/a/x/2.orc": [], "new/a/y/3.orc": [], "store/a/x/1.orc": []}
    )
    for _ in range(2):
        local_orc._move_contents(tmp_path / "new", tmp_path / "store")
    assert set(read_data_files(tmp_path)) == {
        "store/a/x/1.orc",
        "store/a/x/2.orc",
        "store/a/y/3.orc",
    }


def test_permissions_respect_session_umask(spark, tmp_path):
    with scoped_settings(spark, {"fs.permissions.umask-mode": "027"}):
        local_orc.append(
            make_sequential_df(spark, 3), str(tmp_path), PARTITION_KEYS, "none"
        )
    created_paths = [tmp_path / "year=2018", *(tmp_path / "year=2018").rglob("*")]
    modes = {
        (path.is_dir(), stat.S_IMODE(path.stat().st_mode)) for path in created_paths
    }
    assert modes == {(True, 0o750), (False, 0o640)}


def test_store_supports_other_filesystems_codecs_and_types(spark, tmp_path):
    df = make_dataframe(spark, "observations", [make_observation((2018, 1, 1, 0), 1)])
    store_dir = str(tmp_path / "store")
    with scoped_settings(
        spark, {"fs.viewfs.mounttable.stores.link./all": f"file:{tmp_path}"}
    ):
        Store(spark, "viewfs://stores/all/store").append(df)
    Store(spark, store_dir, compression="lzo").append(df)
    Store(spark, store_dir).append(df.withColumn("weight", lit(0.5)))
    assert collect_row_counts(
        Store(spark, store_dir).read("weight double"), "weight"
    ) == {(None,): 2, (0.5,): 1}

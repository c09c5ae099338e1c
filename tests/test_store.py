import shutil

import pytest
from pyarrow import orc
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error
from skyledger.operators.climate import daily_summaries
from skyledger.operators.yearly import yearly_max
from skyledger.plans.yearly import yearly_max_from_footers
from skyledger.schema import READING_COLUMNS
from skyledger.sources import filesystem
from skyledger.sources.store import Layout, Store
from skyledger.sources.tables import read_observations
from tests.building import (
    make_dataframe,
    make_raw_line,
    make_raw_line_rows,
    make_observation,
    collect_row_counts,
)

STORED_OBSERVATIONS = [
    make_observation((2017, 1, 1, 0), 1, "999999-00001"),
    make_observation((2018, 1, 1, 0), 2, "999999-00001"),
    make_observation((2018, 1, 1, 0), 3, "999999-00001"),
    make_observation((2018, 1, 1, 1), 4, "999999-00001"),
    make_observation((2018, 1, 1, 0), 5, "999999-00002"),
    make_observation((2018, 1, 1, 0), 6, "010010-99999"),
]
INCOMING_FILES = {
    "2018/999999-00001-2018": [
        make_raw_line(hour=0, temperature=7),
        make_raw_line(hour=2, temperature=8),
    ]
}


@pytest.fixture(params=Layout)
def store(spark, tmp_path, request):
    store = Store(spark, str(tmp_path / "store"), request.param)
    store.append(make_dataframe(spark, "observations", STORED_OBSERVATIONS))
    return store


def make_raw_lines_df(spark, files=INCOMING_FILES):
    return make_dataframe(spark, "raw_lines", make_raw_line_rows(files))


def collect_temperatures(df):
    return sorted(int(row.temperature) for row in df.collect())


def read_temperatures_from_orc(store):
    """Return sorted temperatures read directly from the ORC year partitions."""
    partition_dirs = [f"{store.path}/year={year}" for year in store.years()]
    return sorted(
        value
        for path in partition_dirs
        for value in collect_temperatures(store.spark.read.orc(path))
    )


def inject_failure_after_moves(patch, max_moves):
    """Make a rewrite fail after `max_moves` moves, or just before it is marked as finished."""
    finish_moves = filesystem.finish_moves
    create_marker = filesystem.create_marker
    remaining = [max_moves]

    def failing_finish_moves(spark, moves):
        moves = list(moves)
        finish_moves(spark, moves[: remaining[0]])
        remaining[0] -= len(moves)
        if remaining[0] < 0:
            raise InterruptedError

    def failing_create_marker(spark, path):
        if "/finished/" in path:
            raise InterruptedError
        create_marker(spark, path)

    patch.setattr(filesystem, "finish_moves", failing_finish_moves)
    patch.setattr(filesystem, "create_marker", failing_create_marker)


def test_write_failure_during_replace_leaves_store_unchanged(store):
    failing_df = store.read().withColumn("dew", raise_error(col("usaf")).cast("string"))
    with pytest.raises(PySparkException):
        store.replace_station_years(failing_df)
    assert collect_temperatures(store.read()) == [1, 2, 3, 4, 5, 6]


def test_read_observations_supports_store_in_data_dir(spark, store, tmp_path):
    observations = read_observations(spark, str(tmp_path))
    assert observations.columns == [*READING_COLUMNS, "loaded_at"]
    assert collect_row_counts(observations) == collect_row_counts(
        make_dataframe(spark, "observations", STORED_OBSERVATIONS)
    )

"""Helpers for building small synthetic test inputs."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import MEASURES, TIME_FIELDS
from skyledger.sources.tables import TABLE_SCHEMAS

DEFAULT_LOADED_AT = datetime(2019, 1, 1)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = map(str.split, TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_observation(
    observed_at,
    temperature=None,
    station="010010-99999",
    loaded_at=DEFAULT_LOADED_AT,
    **measures,
) -> dict:
    """Build an observation row in which unspecified measures are missing.

    ``observed_at`` is a datetime or a (year, month, day, hour) tuple.
    """
    time_parts = (
        observed_at.timetuple()[:4]
        if isinstance(observed_at, datetime)
        else observed_at
    )
    usaf, wban = station.split("-")
    values = dict.fromkeys(MEASURES, -9999) | measures | {"temperature": temperature}
    string_values = {
        name: None if value is None else str(value) for name, value in values.items()
    }
    return dict(
        zip(TIME_FIELDS, time_parts),
        **string_values,
        usaf=usaf,
        wban=wban,
        loaded_at=loaded_at,
    )


def make_series(
    start: datetime, temperatures, step_hours: int = 1, **kwargs
) -> list[dict]:
    step = timedelta(hours=step_hours)
    return [
        make_observation(start + i * step, value, **kwargs)
        for i, value in enumerate(temperatures)
    ]


def make_station(
    station_id: str, latitude, longitude, country: str | None = "XA"
) -> dict:
    return dict(
        station_id=station_id, latitude=latitude, longitude=longitude, country=country
    )


def make_raw_line(
    year=2018,
    month=1,
    day=1,
    hour=0,
    temperature=50,
    rest=(10, -9999, 350, 60, 4, 0, 0),
):
    measures = "".join(f"{value:>6}" for value in (temperature, *rest))
    return f"{year:>4} {month:>2} {day:>2} {hour:>2}{measures}"


def make_raw_line_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        dict(file_path=path, line_no=line_no, line=line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, for order-independent comparison."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def read_data_files(folder: str | Path, suffix: str = ".orc") -> dict[str, bytes]:
    files = Path(folder).rglob(f"*{suffix}")
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}

"""The raw fixed-width record layout and the column definitions shared by all jobs."""

from typing import NamedTuple


class Field(NamedTuple):
    """A field's 1-based start position and width in a raw line, in characters."""

    start: int
    width: int | None


# The fixed-width format of one hourly record. The last field runs to the end of the line.
LINE_LAYOUT = {
    "year": Field(1, 4),
    "month": Field(6, 2),
    "day": Field(9, 3),
    "hour": Field(12, 2),
    "temperature": Field(14, 6),
    "dew": Field(20, 6),
    "sea_level": Field(26, 6),
    "wind_direction": Field(32, 6),
    "wind_speed": Field(38, 6),
    "sky_coverage": Field(44, 6),
    "one_hr_prep": Field(50, 6),
    "six_hr_prep": Field(56, None),
}

# A line must be long enough to contain every fixed-width field.
MIN_LINE_LENGTH = 55

# Sentinel value that stations report for a missing measurement.
MISSING = -9999

TIME_FIELDS = ["year", "month", "day", "hour"]
MEASURES = [name for name in LINE_LAYOUT if name not in TIME_FIELDS]

STATION = ["usaf", "wban"]
YEAR_USAF = ["year", "usaf"]
STATION_YEAR = ["year", *STATION]
STATION_HOUR = [*STATION, *TIME_FIELDS]
STORE_ORDER = [*STATION_YEAR, "month", "day", "hour"]
READING_COLUMNS = [*TIME_FIELDS, *MEASURES, *STATION]

# The camelCase column names that legacy stores use for multi-word measures.
LEGACY_COLUMN_NAMES = {
    "sea_level": "seaLevel",
    "wind_direction": "windDirection",
    "wind_speed": "windSpeed",
    "sky_coverage": "skyCoverage",
    "one_hr_prep": "oneHrPrep",
    "six_hr_prep": "sixHrPrep",
}


def reading_schema(measure_type: str = "string") -> str:
    """Return the reading schema as DDL. Measures are strings except in typed stores."""
    time_columns = [f"{name} int" for name in TIME_FIELDS]
    measure_columns = [f"{name} {measure_type}" for name in MEASURES]
    return ", ".join([*time_columns, *measure_columns, "usaf string", "wban string"])


# A raw file's logical path and its physical name in the raw folder.
FILE_SCHEMA = "file_path string, name string"

# An observation is a reading plus the timestamp at which it was appended to the store.
LOADED_AT = "loaded_at timestamp_ntz"
OBSERVATION_SCHEMA = f"{reading_schema()}, {LOADED_AT}"

"""Expressions for station identifiers and the raw file names that encode them."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, substring_index, upper

from skyledger.functions.text import strip_padding


def station_id() -> Column:
    """Build the ``<usaf>-<wban>`` id used in the station register and the station list."""
    return concat("usaf", lit("-"), "wban")


def parse_station_ids(file_path: Column) -> dict[str, Column]:
    """Extract usaf and wban from the file name's first two dash-separated parts; empty if absent."""
    file_name = concat(substring_index(file_path, "/", -1), lit("-"))
    prefix = substring_index(file_name, "-", 2)
    return {
        "usaf": substring_index(prefix, "-", 1),
        "wban": substring_index(prefix, "-", -1),
    }


def raw_file_path(year: Column, station: Column) -> Column:
    """Build a station-year's path relative to the raw folder: ``<year>/<station>-<year>``."""
    year_str = year.cast("string")
    return concat(year_str, lit("/"), station, lit("-"), year_str)


def normalize_country_code(country: Column) -> Column:
    """Trim and uppercase a manually entered country code, returning null if it is blank."""
    return nullif(upper(strip_padding(country)), lit(""))

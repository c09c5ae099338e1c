"""Expressions for the eight measures. Values are not rescaled: temperature 215 is 21.5 degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    exp,
    format_string,
    lit,
    nullif,
    raise_error,
    typeof,
    when,
)

from skyledger.functions.text import parse_integer
from skyledger.schema import MISSING

# Inclusive physical range of each measure, in its stored unit. -1 means trace precipitation.
PLAUSIBLE_RANGES = {
    "temperature": (-900, 600),
    "dew": (-900, 600),
    "sea_level": (8600, 10900),
    "wind_direction": (0, 360),
    "wind_speed": (0, 900),
    "sky_coverage": (0, 19),
    "one_hr_prep": (-1, 9000),
    "six_hr_prep": (-1, 9000),
}

# Coefficients of the Magnus formula (Alduchov and Eskridge, 1996), for tenths of a degree.
_MAGNUS_A = 17.625
_MAGNUS_B = 2430.4


def parse_measure(measure: str, *, strict: bool = False) -> Column:
    """Parse a measure as an integer, returning null for the missing sentinel or malformed input.

    With ``strict``, non-integer text fails the job instead of being treated as missing. For a
    typed store, the optimizer eliminates the parsing.
    """
    raw_value = col(measure)
    value = when(
        typeof(raw_value) == "int", nullif(raw_value.cast("int"), lit(MISSING))
    )
    if strict:
        message = format_string(f"{measure} is no integer: '%s'", raw_value)
        value = value.when(parse_integer(raw_value).isNull(), raise_error(message))
    return value.otherwise(parse_integer(raw_value, unless=MISSING))


def is_plausible(measure: str) -> Column:
    """Return whether a numeric measure column is within its physical range."""
    return col(measure).between(*PLAUSIBLE_RANGES[measure])


def null_if_implausible(measure: str) -> Column:
    """Return a numeric measure column with values outside its physical range set to null."""
    return when(is_plausible(measure), col(measure))


def relative_humidity(temperature: Column, dew_point: Column) -> Column:
    """Compute relative humidity in percent, capped at 100."""
    saturation_exponent = _MAGNUS_A * temperature / (_MAGNUS_B + temperature)
    actual_exponent = _MAGNUS_A * dew_point / (_MAGNUS_B + dew_point)
    return when(dew_point > temperature, 100.0).otherwise(
        100 * exp(actual_exponent - saturation_exponent)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)

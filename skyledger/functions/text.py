"""Trimming and number parsing for fixed-width fields."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, when

# Padding is any character up to U+0020, including tabs and control characters but not
# non-breaking spaces.
_PADDING = "".join(map(chr, range(0x21)))

_BARE_INTEGER = r"\A[+-]?[0-9]+\z"
_PADDED_INTEGER = r"\A[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"


def strip_padding(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return btrim(text, lit(_PADDING))


def is_printable_ascii(text: Column) -> Column:
    """Return whether the text is printable ASCII: one byte per character and only space padding."""
    return text.rlike(r"\A[ -~]*\z")


def parse_integer(
    text: Column, *, padded: bool = True, unless: int | None = None
) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer, returning null for other text.

    The sentinel value ``unless`` also maps to null. The regex is checked first because a failed
    cast throws inside the JVM, which is 100x slower for a station that sends only malformed values.
    """
    text = text.cast("string")
    is_integer = text.rlike(_PADDED_INTEGER if padded else _BARE_INTEGER)
    if unless is None:
        return when(is_integer, text.try_cast("int"))
    return when(
        (text != str(unless)) & is_integer, nullif(text.try_cast("int"), lit(unless))
    )

"""Tests for parsing and cleaning raw lines. All lines, including malformed ones, are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skyledger.functions.text import parse_integer
from tests.building import make_dataframe, make_raw_line, make_raw_line_rows

PATH = "2018/010010-99999-2018"
PADDING_CHARS = "".join(map(chr, range(0x21)))

EXPECTED_REJECTION_REASONS = {
    make_raw_line(hour=0): None,
    make_raw_line(hour=23): None,
    make_raw_line(month=2, day=31): None,
    make_raw_line(year="-001"): None,
    make_raw_line(month="07", day="+9"): None,
    make_raw_line(temperature="12.5"): None,
    make_raw_line()[:55]: None,
    make_raw_line() + " and a remark": None,
    make_raw_line()[:54]: "short_line",
    "": "short_line",
    make_raw_line(year="ABCD", month=13): "year",
    make_raw_line(year="20.0"): "year",
    make_raw_line(month=0): "month",
    make_raw_line(month=13, day=0): "month",
    make_raw_line(day=0): "day",
    make_raw_line(day=32, hour=24): "day",
    make_raw_line(hour=24): "hour",
    make_raw_line(hour=-1): "hour",
    make_raw_line(hour=""): "hour",
}


def make_raw_lines_df(spark, lines, path=PATH):
    return make_dataframe(spark, "raw_lines", make_raw_line_rows({path: list(lines)}))


def parse_int_reference(text):
    text = text.strip(PADDING_CHARS)
    is_int32 = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_int32 else None


number_like_strings = st.text(
    "0123456789" * 3 + "+-. \t\n\x00\x7f\x85\u00a0\u0663eL", max_size=12
)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        number_like_strings | st.integers(-(2**32), 2**32).map(str),
        min_size=50,
        max_size=100,
    )
)
def test_parse_integer_matches_reference_implementation(spark, texts):
    parsed_df = make_raw_lines_df(spark, texts).select(
        "line", parse_integer(col("line"))
    )
    assert dict(parsed_df.collect()) == {
        text: parse_int_reference(text) for text in texts
    }


measures = st.integers(-99999, 999999)
records = st.tuples(
    st.integers(-999, 9999),
    st.integers(1, 12),
    st.integers(1, 31),
    st.integers(0, 23),
    measures,
)

"""Tests for rare edge cases in inputs and settings. The malformed values are synthetic."""

import pytest
from tests.support import values
from touchline.functions.numbers import parse_int
from touchline.operators.other_tables import build_extra_league_season_tables
from touchline.operators.profiling import profile_extra_columns
from touchline.queries import quality

VALID_INT_STRINGS = {
    "2.0": 2,
    " +3. ": 3,
    "-0e-999": 0,
    "1.5e1": 15,
    "1200e-2": 12,
    ".07E+2": 7,
    "2147483647": 2**31 - 1,
}
INVALID_INT_STRINGS = [
    "0.99999999999999999",
    "2.0000000000000001",
    "1e-400",
    "1250e-2",
    "2147483648",
    "1e99999999999",
]

JSON_MEMBERS = '"season":"2018","avg>2.5":2,"avg<2.5":3'
MALFORMED_JSON = [
    f"{{{JSON_MEMBERS}}}{suffix}"
    for suffix in (',"x":1', '},{"z":{}', "}]", "]", ",0]", ",0", " {}", "\x00")
]


def test_parse_int_accepts_only_exact_32_bit_integers(spark):
    df = spark.createDataFrame(
        [(text,) for text in (*VALID_INT_STRINGS, *INVALID_INT_STRINGS)], "text string"
    )
    assert dict(
        df.selectExpr("text", parse_int("text")).collect()
    ) == VALID_INT_STRINGS | dict.fromkeys(INVALID_INT_STRINGS)

"""Tests for archive repairs, with a pure-Python reference implementation and manually calculated cases."""

import json
import re
from datetime import date
from tests.support import values
from touchline.functions.calendar import normalise_date
from touchline.plans import tables
from touchline.sources.inputs import RAW_MATCHES

NORMALISED_DATES = {
    "14/08/93": "14/08/1993",
    " 1/2/69 ": "01/02/2069",
    "1.12.70": "01/12/1970",
    "2024-02-29": "29/02/2024",
    "5/5/0093": "05/05/0093",
    "10/10/1582": "10/10/1582",
}
UNCHANGED_DATES = [
    "2023-02-29",
    "31/02/20",
    "01/01/0000",
    "1/2.2020",
    "1-2-2020",
    "1/2/202",
    "1/2/20\t",
    "",
    None,
]


def reference_normalise_date(text):
    iso_match = re.fullmatch(r" *(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d) *", text or "")
    parts = iso_match or re.fullmatch(
        r" *(?P<d>\d\d?)([./])(?P<m>\d\d?)\2(?P<y>\d\d|\d{4}) *", text or ""
    )
    try:
        year = int(parts["y"]) + (len(parts["y"]) == 2) * (
            1900 if parts["y"] >= "70" else 2000
        )
        return f"{date(year, int(parts['m']), int(parts['d'])):%d/%m}/{year:04}"
    except (TypeError, ValueError):
        return text


def test_normalises_only_valid_dates(spark):
    df = spark.createDataFrame(
        [(text,) for text in (*NORMALISED_DATES, *UNCHANGED_DATES)], "text string"
    )
    actual = dict(df.selectExpr("text", normalise_date("text")).collect())
    assert actual == NORMALISED_DATES | {text: text for text in UNCHANGED_DATES}

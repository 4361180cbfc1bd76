"""Tests for the data that maintenance jobs write, beyond the summaries their queries return."""

import pytest

from tests.support import landed, create_landing_df, values
from touchline.operators.other_tables import build_extra_league_season_tables
from touchline.plans import tables
from touchline.sources.inputs import RAW_MATCHES

OVER_UNDER = ("bts_over_2_5", "bts_under_2_5")


@pytest.fixture
def rows(spark, awkward_dir):
    return RAW_MATCHES.read(spark, awkward_dir)


def test_numeric_season_label_preserves_original_format(spark):
    expected_labels = {
        '{"season": 2018}': "2018",
        '{"season": 2018.0}': "2018.0",
        '{"before": {"season": 1}, "season": 19.20}': "19.20",
        '{"season": [2018]}': "unknown",
    }
    landing_df = create_landing_df(
        spark,
        *(
            landed(text, "B", 1, 0, season_code="all", _extra_columns=text)
            for text in expected_labels
        )
    )
    assert (
        dict(
            values(
                build_extra_league_season_tables(landing_df).filter("position = 1"),
                "team",
                "season_label",
            )
        )
        == expected_labels
    )

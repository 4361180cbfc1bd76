"""Tests for staging a large landing table without shuffling rows whose key is unique."""

import pytest

from tests.support import (
    assert_same_rows,
    day,
    expected_rows,
    landed,
    create_landing_df,
    records,
    get_shuffles,
)
from touchline.operators import groups
from touchline.operators.sides import team_matches
from touchline.plans import tables
from touchline.queries import modelling

FIRST_LOAD = [
    *(landed(f"Club {i}", "Alder", 1, 0) for i in range(200)),
    landed("Corrected", "Alder", 5, 0),
    landed("Tied", "Alder", 1, 0, avga=2.5),
    landed("Undated", "Alder", 5, 0, loaded_at=None),
    *[landed("Doubled", "Alder", 5, 0)] * 2,
]
SECOND_LOAD = [
    landed("Corrected", "Alder", 2, 0, loaded_at=day(2)),
    landed("Tied", "Alder", 1, 0, avga=3.5),
    landed("Undated", "Alder", 2, 0),
    landed("Doubled", "Alder", 2, 0, loaded_at=day(2)),
]


@pytest.fixture
def moved_rows(monkeypatch) -> list[int]:
    """Force in-place staging for small inputs and record how many full rows each staging run shuffles."""
    original_keep_first = groups.keep_first_packed
    shuffled_counts = []

    def spy_keep_first(df, *args):
        shuffled_counts.append(df.count())
        return original_keep_first(df, *args)

    monkeypatch.setattr(groups, "keep_first_packed", spy_keep_first)
    monkeypatch.setattr(groups, "_PACKED_ROWS", range(10**6))
    monkeypatch.setattr(groups, "_RANGE_ROWS", 2000)
    monkeypatch.setattr(
        "touchline.operators.staging._IN_PLACE_ROWS", range(10**6), raising=False
    )
    monkeypatch.setattr("touchline.operators.staging._ROWS_TOGETHER", 1, raising=False)
    return shuffled_counts


def test_in_place_staging_preserves_style_clusters(spark, small_dir, request):
    expected = records(modelling.team_style_clusters(spark, small_dir))
    shuffled_counts = request.getfixturevalue("moved_rows")
    assert_same_rows(modelling.team_style_clusters(spark, small_dir), expected)
    assert expected and 10 * sum(shuffled_counts) < len(
        expected_rows(small_dir, "played_rows")
    )

"""Tests for the shuffle behaviour of match anomaly detection."""

from tests.support import (
    assert_same_rows,
    landed,
    create_landing_df,
    records,
    get_shuffles,
)
from touchline.models.anomalies import detect_anomalous_matches
from touchline.operators.staging import stage_matches


def test_metrics_are_not_shuffled_when_baselines_exceed_broadcast_limit(
    spark, monkeypatch
):
    rows = [landed("A", f"B{n}", n % 3, n % 2) for n in range(60)]
    matches_df = stage_matches(create_landing_df(spark, *rows, landed("A", "C", 90, 0)))
    expected = records(detect_anomalous_matches(matches_df))
    monkeypatch.setattr("touchline.runtime.MAX_BROADCAST_BYTES", 0)
    actual_df = detect_anomalous_matches(matches_df)
    assert get_shuffles(actual_df) and not any(
        "points" in shuffle for shuffle in get_shuffles(actual_df)
    )
    assert [row["away_team"] for row in expected] == ["C"]
    assert_same_rows(actual_df, expected)

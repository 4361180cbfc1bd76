"""Tests for the intermediate data written by the match result forecast."""

from tests.support import landed, create_landing_df, parquet_writes, values
from touchline.models.results import predict_match_results
from touchline.operators.staging import stage_matches


def test_match_id_is_stored_only_for_predicted_matches(spark):
    row_with_odds = landed("B", "A", 0, 0, "21/08/24", avgh=2.0, avgd=3.2, avga=4.0)
    matches_df = stage_matches(
        create_landing_df(
            spark,
            landed("A", "B", 1, 0),
            landed("A", "B", 0, 1, "14/08/24"),
            row_with_odds,
        )
    )
    with parquet_writes() as writes:
        predictions_df = predict_match_results(matches_df).predictions
    (intermediate_df,) = writes.values()
    assert values(intermediate_df.filter("match_id IS NULL"), "result_ft") == [("H",)]
    assert values(predictions_df, "match_id") == values(
        matches_df.filter("result_ft != 'H'"), "match_id"
    )

"""Tests for model accuracy on held-out matches and for leakage of future data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, landed, create_landing_df, records, values
from touchline.models.anomalies import detect_anomalous_matches
from touchline.models.forecasts import CUTOFF_DATE
from touchline.models.goals import predict_goals_from_shots, predict_match_goals
from touchline.models.results import predict_match_results
from touchline.operators.sides import team_matches
from touchline.operators.staging import LAST_ODDS_COLUMN, stage_matches
from touchline.queries import modelling
from touchline.queries.shared import read_matches
from touchline.runtime import checkpoint

PROBABILITY_COLUMNS = ["p_home", "p_draw", "p_away"]
GOAL_COLUMNS = ["home_goals_ft", "away_goals_ft"]
EXPECTED_GOAL_COLUMNS = ["expected_home_goals", "expected_away_goals"]


@pytest.fixture(scope="module")
def matches(spark, medium_dir):
    return checkpoint(read_matches(spark, medium_dir, LAST_ODDS_COLUMN))


def split_at_cutoff(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    dated_pdf = pdf.dropna(subset="match_date")
    return (
        dated_pdf[dated_pdf.match_date < CUTOFF_DATE],
        dated_pdf[dated_pdf.match_date >= CUTOFF_DATE],
    )


def replace_values_where(df, condition: str, **replacements):
    return df.withColumns(
        {
            name: F.expr(f"if({condition}, {value}, {name})")
            for name, value in replacements.items()
        }
    )


def test_result_forecasts_beat_class_frequency_baseline(matches):
    train_pdf, holdout_pdf = split_at_cutoff(matches.toPandas())
    forecast = predict_match_results(matches)
    predictions_pdf = forecast.predictions.toPandas()
    assert sorted(predictions_pdf.match_id) == sorted(holdout_pdf.match_id)

    labelled_pdf = predictions_pdf[predictions_pdf.result_ft.isin(list("HDA"))]
    log_loss = -np.log(
        labelled_pdf[PROBABILITY_COLUMNS].to_numpy()[
            np.arange(len(labelled_pdf)), labelled_pdf.result_ft.map("HDA".index)
        ]
    ).mean()
    class_priors = train_pdf.result_ft[
        train_pdf.result_ft.isin(list("HDA"))
    ].value_counts(normalize=True)
    baseline_log_loss = -np.log(labelled_pdf.result_ft.map(class_priors)).mean()
    assert log_loss <= 0.99 * baseline_log_loss
    assert (forecast.error, forecast.baseline_error) == pytest.approx(
        (log_loss, baseline_log_loss), rel=1e-4
    )


def test_goal_forecasts_beat_mean_baseline(matches):
    train_pdf, holdout_pdf = split_at_cutoff(matches.toPandas())
    forecast = predict_match_goals(matches)
    predictions_pdf = forecast.predictions.toPandas()
    assert sorted(predictions_pdf.match_id) == sorted(holdout_pdf.match_id)

    labelled_pdf = predictions_pdf.dropna()
    mse = (
        (
            labelled_pdf[GOAL_COLUMNS].to_numpy()
            - labelled_pdf[EXPECTED_GOAL_COLUMNS].to_numpy()
        )
        ** 2
    ).mean()
    baseline_mse = (
        (
            labelled_pdf[GOAL_COLUMNS] - train_pdf[GOAL_COLUMNS].dropna().mean()
        ).to_numpy()
        ** 2
    ).mean()
    assert mse <= 0.99 * baseline_mse
    assert (forecast.error, forecast.baseline_error) == pytest.approx(
        (mse, baseline_mse)
    )


def test_forecasts_have_no_leakage_from_current_or_future_outcomes(matches):
    (as_of_date,) = (
        matches.where(f"match_date >= '{CUTOFF_DATE}'")
        .selectExpr("percentile_approx(match_date, 0.7)")
        .first()
    )
    modified_df = replace_values_where(
        matches,
        f"match_date >= '{as_of_date}'",
        home_goals_ft=0,
        away_goals_ft=9,
        result_ft="'A'",
    )
    as_of_df = matches.where(f"match_date <= '{as_of_date}'")

    def run_forecasts(df):
        results_df = predict_match_results(df).predictions
        joined_df = results_df.join(predict_match_goals(df).predictions, "match_id")
        return joined_df.join(as_of_df, "match_id", "semi").select(
            "match_id", *PROBABILITY_COLUMNS, *EXPECTED_GOAL_COLUMNS
        )

    assert_same_rows(run_forecasts(modified_df), run_forecasts(matches), tolerance=1e-6)


def test_forecasts_are_valid_for_edge_case_rows(spark, awkward_dir):
    probabilities = (
        modelling.predict_match_results(spark, awkward_dir)
        .toPandas()[PROBABILITY_COLUMNS]
        .to_numpy()
    )
    assert len(probabilities) and ((probabilities > 0) & (probabilities < 1)).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1, atol=1e-9)
    goals = (
        modelling.predict_match_goals(spark, awkward_dir)
        .toPandas()[EXPECTED_GOAL_COLUMNS]
        .to_numpy()
    )
    assert len(goals) == len(probabilities) and (np.isfinite(goals) & (goals > 0)).all()


def test_forecasts_use_defaults_without_history(spark):
    first_match_df = stage_matches(
        create_landing_df(
            spark, landed("A", "B", 1, 0, "01/07/2024", hs=9, hst=3, hc=4)
        )
    )
    assert values(
        predict_match_results(first_match_df).predictions, *PROBABILITY_COLUMNS
    ) == [pytest.approx((1 / 3,) * 3)]
    assert values(
        predict_match_goals(first_match_df).predictions, *EXPECTED_GOAL_COLUMNS
    ) == [(1.0, 1.0)]
    assert values(
        predict_goals_from_shots(team_matches(first_match_df)).predictions,
        "expected_goals",
    ) == [(0.0,)]


def test_detects_injected_anomalies_with_few_false_positives(matches):
    candidates_df = (
        matches.dropna()
        .where("home_shots_on_target = 2 AND home_goals_ft = 1")
        .orderBy("match_id")
    )
    odds_outlier_id, goals_outlier_id, cards_outlier_id = (
        row.match_id for row in candidates_df.take(3)
    )
    # Inject synthetic anomalies.
    corrupted_df = replace_values_where(
        matches, f"match_id = '{odds_outlier_id}'", odds_draw_avg="10 * odds_draw_avg"
    )
    corrupted_df = replace_values_where(
        corrupted_df, f"match_id = '{goals_outlier_id}'", home_goals_ft=11
    )
    corrupted_df = replace_values_where(
        corrupted_df, f"match_id = '{cards_outlier_id}'", home_yellows=45
    )

    reasons = {
        row["match_id"]: row["main_reason"]
        for row in records(detect_anomalous_matches(corrupted_df))
    }
    assert reasons[odds_outlier_id] == "market_margin"
    assert reasons[goals_outlier_id] == "home_goals_against_shots"
    assert reasons[cards_outlier_id] == "cards_against_fouls"
    assert len(reasons) < 0.005 * matches.count()


def test_anomaly_detection_uses_per_league_baselines(spark):
    rows = [
        landed(f"Team {n}", "Guests", goals + n % 2, n % 3 // 2, league_code=league)
        for league, goals in (("Tight", 0), ("Wild", 12))
        for n in range(200)
    ]
    rows.append(landed("Rout", "Guests", 12, 0, league_code="Tight"))
    anomalies_df = detect_anomalous_matches(
        stage_matches(create_landing_df(spark, *rows))
    )
    assert values(anomalies_df, "home_team", "main_reason") == [("Rout", "total_goals")]

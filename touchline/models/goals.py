"""Goal forecasts based on pre-match team strengths or in-match shot statistics."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import exprs, literal
from touchline.models.forecasts import (
    CUTOFF_DATE,
    Forecast,
    evaluate_forecast,
    split_train_test,
)
from touchline.operators.groups import window
from touchline.operators.sides import team_matches
from touchline.operators.staging import VENUES
from touchline.runtime import broadcast_if_small, checkpoint

# Half-life of the exponential time decay applied to match weights.
HALF_LIFE_DAYS = 730

# Prior weights: the sample size at which a league's scoring rate, or a team's strength, is shrunk halfway to the mean.
_PRIOR_MATCHES = 200
_PRIOR_GOALS = 20

_MIN_GOAL_RATE = 0.01

# Weights are powers of two relative to the cutoff date. Clamping the exponent keeps them finite for mistyped years.
_MAX_HALF_LIVES = 500

_IS_SCORED = "home_goals_ft IS NOT NULL AND away_goals_ft IS NOT NULL"


def predict_match_goals(
    matches: DataFrame, cutoff_date: date = CUTOFF_DATE
) -> Forecast:
    """Predict both teams' goals for every match on or after ``cutoff_date``, using only past scores.

    Expected goals are the product of the league's home or away scoring rate, the team's attack and the opponent's
    defence (Maher, 1982). Rates are fitted before the cutoff. Attack and defence use each team's results up to the
    day before the match. Unseen teams and leagues default to the average. The metric is mean squared error over
    both sides.
    """
    train, test = split_train_test(matches, cutoff_date)
    labelled = train.filter(_IS_SCORED)
    means = labelled.selectExpr(
        *(f"coalesce(avg({venue}_goals_ft), 1D) AS {venue}" for venue in VENUES)
    ).first()
    default_rates = {
        f"{venue}_rate": max(means[venue], _MIN_GOAL_RATE) for venue in VENUES
    }

    def league_rate_expr(venue: str) -> str:
        prior_goals = literal(_PRIOR_MATCHES * default_rates[f"{venue}_rate"])
        return f"(sum(greatest({venue}_goals_ft, 0)) + {prior_goals}) / (count(*) + {_PRIOR_MATCHES}) AS {venue}_rate"

    rates = broadcast_if_small(
        checkpoint(
            labelled.groupBy("league_code").agg(*exprs(*map(league_rate_expr, VENUES)))
        )
    )
    train, test = (
        df.join(rates, "league_code", "left").fillna(default_rates)
        for df in (train, test)
    )

    strengths = _compute_team_strengths(
        team_matches(train.unionByName(test), *default_rates), cutoff_date
    )
    for venue in VENUES:
        side_strengths = strengths.withColumnsRenamed(
            {name: f"{venue}_{name}" for name in ("team", "attack", "defence")}
        )
        test = test.join(side_strengths, ["league_code", f"{venue}_team", "match_date"])
    predictions = test.selectExpr(
        "match_id",
        "home_goals_ft",
        "away_goals_ft",
        "home_rate * home_attack * away_defence AS expected_home_goals",
        "away_rate * away_attack * home_defence AS expected_away_goals",
    )
    return evaluate_forecast(
        "Squared error of predicted goals",
        predictions,
        loss=_squared_error("expected_home_goals", "expected_away_goals"),
        baseline_loss=_squared_error(literal(means.home), literal(means.away)),
        shown=predictions.columns,
    )


def predict_goals_from_shots(
    sides: DataFrame, cutoff_date: date = CUTOFF_DATE
) -> Forecast:
    """Predict each side's goals on or after ``cutoff_date`` from its shots, shots on target, corners and venue.

    Fits a weighted linear regression in one pass, after aggregating training rows with identical features. The
    metric is mean squared error.
    """
    stat_cols = ("shots", "shots_on_target", "corners")
    output_cols = ["match_id", "venue", "team", "goals_scored"]
    train, test = split_train_test(
        sides.select(*output_cols, "match_date", *stat_cols).dropna(), cutoff_date
    )
    aggregated = train.groupBy("venue", *stat_cols).agg(
        *exprs("avg(goals_scored) AS label", "count(*) AS weight")
    )
    weighted_train = checkpoint(aggregated)
    mean_goals, has_label_variance = weighted_train.selectExpr(
        "coalesce(sum(weight * label) / sum(weight), 0D)", "min(label) < max(label)"
    ).first()

    prediction_expr = literal(mean_goals)
    if has_label_variance:
        feature_exprs = [
            *(f"double({name})" for name in stat_cols),
            "if(venue = 'home', 1D, 0D)",
        ]
        assembled = weighted_train.withColumn(
            "features", array_to_vector(F.array(*exprs(*feature_exprs)))
        )
        model = LinearRegression(
            weightCol="weight", solver="normal", regParam=1e-6
        ).fit(assembled)
        terms = (
            f"{literal(float(coef))} * {expr}"
            for coef, expr in zip(model.coefficients, feature_exprs, strict=True)
        )
        prediction_expr = " + ".join([literal(model.intercept), *terms])
    return evaluate_forecast(
        "Squared error of goals from shots",
        test.selectExpr("*", f"greatest({prediction_expr}, 0D) AS expected_goals"),
        loss="pow(goals_scored - expected_goals, 2)",
        baseline_loss=f"pow(goals_scored - {literal(mean_goals)}, 2)",
        shown=[*output_cols, "expected_goals"],
    )


def _squared_error(predicted_home: str, predicted_away: str) -> str:
    return f"(pow(home_goals_ft - {predicted_home}, 2) + pow(away_goals_ft - {predicted_away}, 2)) / 2"


def _compute_team_strengths(sides: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute each team's ``attack`` and ``defence`` as of the start of each match date on or after the cutoff.

    Both are time-decayed ratios of actual to league-average goals, shrunk towards 1. Each team has one row per
    date, so the number of dates bounds the size of its window partition.
    """
    goal_exprs = {
        "scored": "greatest(goals_scored, 0)",
        "conceded": "greatest(goals_conceded, 0)",
        "usual_scored": "if(venue = 'home', home_rate, away_rate)",
        "usual_conceded": "if(venue = 'home', away_rate, home_rate)",
    }
    sums = (
        f"sum({expr}) FILTER (WHERE goal_difference IS NOT NULL) AS {name}"
        for name, expr in goal_exprs.items()
    )
    half_lives = f"datediff(match_date, DATE '{cutoff_date}') / {HALF_LIFE_DAYS}"
    weight = (
        f"pow(2, least(greatest({half_lives}, -{_MAX_HALF_LIVES}), {_MAX_HALF_LIVES}))"
    )
    daily_totals = sides.groupBy("league_code", "team", "match_date").agg(
        *exprs(f"{weight} AS weight", *sums)
    )

    history_window = f"{window(['league_code', 'team'], ['match_date'])} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def decayed_sum_expr(name: str) -> str:
        return f"(coalesce(sum(weight * {name}) OVER ({history_window}), 0) / weight + {_PRIOR_GOALS})"

    strengths = daily_totals.selectExpr(
        "league_code",
        "team",
        "match_date",
        f"{decayed_sum_expr('scored')} / {decayed_sum_expr('usual_scored')} AS attack",
        f"{decayed_sum_expr('conceded')} / {decayed_sum_expr('usual_conceded')} AS defence",
    )
    return broadcast_if_small(
        checkpoint(strengths.filter(f"match_date >= DATE '{cutoff_date}'"))
    )

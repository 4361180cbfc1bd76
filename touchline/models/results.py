"""Home, draw and away probabilities by multinomial logistic regression.

Market odds carry most of the signal. For matches without odds, the model falls back on both teams' records from
the previous football year, which ended before the match and so cannot leak its result.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.matches import RESULT_CODES
from touchline.functions.odds import are_valid_odds, booksum
from touchline.functions.sql import exprs, literal, sql_literals
from touchline.models.forecasts import (
    CUTOFF_DATE,
    Forecast,
    evaluate_forecast,
    split_train_test,
)
from touchline.operators.sides import team_matches
from touchline.operators.staging import VENUES
from touchline.runtime import COMPRESSION, materialize_to_parquet

_OUTCOMES = ("home", "draw", "away")
_ODDS_SOURCES = ("avg", "pinnacle", "b365")

# A booksum outside this range indicates mistyped odds, so the next source is tried.
_PLAUSIBLE_BOOKSUM = (0.97, 1.3)

# Each team's record is smoothed with this many extra draws, which shrinks small samples towards zero.
_PRIOR_MATCHES = 8

_MIN_PROBABILITY = 1e-6

_FEATURES = (
    "coalesce(ln(odds.away / odds.home), 0)",
    "coalesce(ln(odds.home / odds.draw) + ln(odds.away / odds.draw), 0)",
    "if(odds IS NULL, 1D, 0D)",
    "if(odds IS NULL, coalesce(home_record, 0) - coalesce(away_record, 0), 0D)",
)


def predict_match_results(
    matches: DataFrame, cutoff_date: date = CUTOFF_DATE
) -> Forecast:
    """Train on matches before ``cutoff_date`` and predict probabilities from that date on. The metric is log loss."""
    train, test = split_train_test(_with_features(matches, cutoff_date), cutoff_date)
    # Add one all-zero row per outcome so the model has all three classes, however small the training set.
    zero_features = f"array_repeat(0D, {len(_FEATURES)}) AS inputs"
    prior = matches.sparkSession.range(len(RESULT_CODES), numPartitions=1).selectExpr(
        "int(id) AS label", zero_features
    )
    labelled = (
        train.filter("label IS NOT NULL").select("label", "inputs").unionByName(prior)
    )

    features = array_to_vector(F.col("inputs"))
    regression = LogisticRegression(family="multinomial", regParam=1e-4, tol=1e-5)
    model = regression.fit(labelled.withColumn("features", features))
    predictions = model.transform(test.withColumn("features", features)).withColumn(
        "p", vector_to_array("probability")
    )

    class_counts = dict(labelled.groupBy("label").count().collect())
    class_priors = sql_literals(
        class_counts[label] / sum(class_counts.values())
        for label in sorted(class_counts)
    )
    probs = [
        f"{literal(1 - 3 * _MIN_PROBABILITY)} * p[{i}] + {literal(_MIN_PROBABILITY)}"
        for i in range(3)
    ]
    return evaluate_forecast(
        "Log loss of predicted results",
        predictions,
        loss=f"-ln(get(array({', '.join(probs)}), label))",
        baseline_loss=f"-ln(get(array({class_priors}), label))",
        shown=[
            "match_id",
            "result_ft",
            *(f"{p} AS p_{name}" for p, name in zip(probs, _OUTCOMES, strict=True)),
        ],
    )


def _with_features(matches: DataFrame, cutoff_date: date) -> DataFrame:
    """Build each match's label and features. Only matches from ``cutoff_date`` on are output, so only they keep their ID."""
    odds_exprs = []
    for source in _ODDS_SOURCES:
        odds = home, draw, away = [f"odds_{outcome}_{source}" for outcome in _OUTCOMES]
        is_valid = f"{are_valid_odds(*odds)} AND {booksum(*odds)} BETWEEN {' AND '.join(map(literal, _PLAUSIBLE_BOOKSUM))}"
        odds_exprs.append(
            f"if({is_valid}, struct({home} AS home, {draw} AS draw, {away} AS away), NULL)"
        )

    df = materialize_to_parquet(
        matches.selectExpr(
            f"if(match_date >= DATE '{cutoff_date}', match_id, NULL) AS match_id",
            "league_code",
            "season_code",
            "match_date",
            *(
                f"{venue}_{column}"
                for venue in VENUES
                for column in ("team", "goals_ft")
            ),
            "result_ft",
            f"coalesce({', '.join(odds_exprs)}) AS odds",
            "year(add_months(match_date, -6)) AS football_year",
        ),
        COMPRESSION,
    )
    prev_year_records = (
        team_matches(df, "football_year")
        .groupBy(*exprs("league_code", "team", "football_year + 1 AS football_year"))
        .agg(
            *exprs(
                f"sum(goal_difference) / (count(goal_difference) + {_PRIOR_MATCHES}) AS record"
            )
        )
    )
    without_odds = df.filter("odds IS NULL")
    for venue in VENUES:
        side_records = prev_year_records.withColumnsRenamed(
            {"team": f"{venue}_team", "record": f"{venue}_record"}
        )
        without_odds = without_odds.join(
            side_records, ["league_code", f"{venue}_team", "football_year"], "left"
        )
    return without_odds.unionByName(
        df.filter("odds IS NOT NULL"), allowMissingColumns=True
    ).selectExpr(
        "match_id",
        "match_date",
        "result_ft",
        f"int(nullif(array_position(array({sql_literals(RESULT_CODES)}), result_ft), 0)) - 1 AS label",
        f"array({', '.join(_FEATURES)}) AS inputs",
    )

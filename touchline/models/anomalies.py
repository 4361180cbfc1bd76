"""Detect matches whose odds, score and statistics are mutually inconsistent.

Each match yields a set of features, most of which have a predictor: shots on target for goals, fouls for cards,
the odds for the goal difference. A linear baseline and residual standard deviation are fitted for every feature
per league and era, then refitted without outliers so that the anomalies do not inflate the variance. A match is
flagged when its combined z-scores are too large to be due to chance, adjusting for the number of features it
has. Outright contradictions need no model and are left to the score consistency audit.
"""

from pyspark.sql import DataFrame

from touchline.functions.odds import are_valid_odds
from touchline.functions.sql import evaluate_once, exprs, literal, sql_literals
from touchline.runtime import (
    COMPRESSION,
    broadcast_if_small,
    checkpoint,
    materialize_to_parquet,
)

ERA_YEARS = 5
ANOMALY_THRESHOLD = 4.0

# Number of pseudo-observations that shrink each league and era's fit towards the global fit.
POOLED_PRIOR_WEIGHT = 10

# Observations with an absolute z-score above this are excluded from the second fit.
_OUTLIER_CUTOFF = 4

# Floor on the residual standard deviation, since rounding of the odds limits precision.
_MIN_STDDEV = 0.02

_ODDS_SOURCES = ("avg", "b365", "pinnacle", "max")
_OUTCOMES = ("home", "draw", "away")


def _anscombe_transform(count: str) -> str:
    """Return SQL for the variance-stabilising transform of a count (Anscombe, 1948)."""
    return f"sqrt(abs({count} + 0.375D))"


def _stabilised_total(stat: str) -> str:
    return _anscombe_transform(f"double(home_{stat}) + away_{stat}")


def _log_overround(source: str) -> str:
    return (
        "ln(" + " + ".join(f"{outcome}_chance_{source}" for outcome in _OUTCOMES) + ")"
    )


def _log_home_away_ratio(source: str) -> str:
    return f"ln(home_chance_{source} / away_chance_{source})"


def _inverse_odds(outcome: str, source: str) -> str:
    """Return SQL for the implied probability. Invalid odds map to 1 so that they show up as outliers."""
    odds = f"odds_{outcome}_{source}"
    return (
        f"if(NOT {are_valid_odds(odds)}, 1D, 1 / {odds}) AS {outcome}_chance_{source}"
    )


# Feature name -> (response expression, predictor expression or None).
FEATURES = {
    "market_margin": (_log_overround("avg"), None),
    **{
        f"{source}_margin": (_log_overround(source), None)
        for source in _ODDS_SOURCES[1:]
    },
    **{
        f"{source}_against_market": (
            _log_home_away_ratio(source),
            _log_home_away_ratio("avg"),
        )
        for source in _ODDS_SOURCES[1:]
    },
    "score_against_odds": (
        "double(home_goals_ft) - away_goals_ft",
        _log_home_away_ratio("avg"),
    ),
    "total_goals": (_stabilised_total("goals_ft"), None),
    "half_time_against_full_time": (
        _stabilised_total("goals_ht"),
        _stabilised_total("goals_ft"),
    ),
    "home_goals_against_shots": (
        _anscombe_transform("home_goals_ft"),
        _anscombe_transform("home_shots_on_target"),
    ),
    "away_goals_against_shots": (
        _anscombe_transform("away_goals_ft"),
        _anscombe_transform("away_shots_on_target"),
    ),
    "home_shot_accuracy": (
        _anscombe_transform("home_shots_on_target"),
        _anscombe_transform("home_shots"),
    ),
    "away_shot_accuracy": (
        _anscombe_transform("away_shots_on_target"),
        _anscombe_transform("away_shots"),
    ),
    "corners_against_shots": (_stabilised_total("corners"), _stabilised_total("shots")),
    "total_fouls": (_stabilised_total("fouls"), None),
    "cards_against_fouls": (_stabilised_total("yellows"), _stabilised_total("fouls")),
}

_OUTPUT_COLUMNS = (
    "match_id",
    "league_code",
    "season_code",
    "match_date",
    "home_team",
    "away_team",
)
_GROUP_KEYS = ["league_code", "era"]

# Sufficient statistics for least squares. They are additive, so leagues can be pooled afterwards.
_REGRESSION_SUMS = {
    "n": "1D",
    "x": "x",
    "y": "y",
    "xx": "x * x",
    "xy": "x * y",
    "yy": "y * y",
}

# Standardised residual from the baseline; null if the match is missing the feature.
_Z_SCORE = "(point.y - intercept[reading_no] - slope[reading_no] * point.x) / spread[reading_no]"


def detect_anomalous_matches(
    matches: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the staged matches whose ``score`` exceeds ``threshold``, each with its most anomalous feature.

    The score is an approximate z-score. ``era`` is the era's start year, or 0 for undated matches.
    """
    era = f"coalesce(int(year(match_date) DIV {ERA_YEARS}) * {ERA_YEARS}, 0)"
    with_era = materialize_to_parquet(
        matches.selectExpr("*", f"{era} AS era"), COMPRESSION
    )

    initial_fit = _explode_features(
        with_era.join(_fit_baselines(_explode_features(with_era)), _GROUP_KEYS)
    )
    baselines = _fit_baselines(
        initial_fit, is_usable=f"abs({_Z_SCORE}) <= {_OUTLIER_CUTOFF}"
    )

    z_scores = f"transform(points, (point, reading_no) -> {_Z_SCORE}) AS deviations"
    with_z_scores = evaluate_once(
        _with_features(with_era.join(baselines, _GROUP_KEYS)).selectExpr(
            *_OUTPUT_COLUMNS, "era", z_scores
        ),
        readings="size(array_compact(deviations))",
        squares="aggregate(deviations, 0D, (total, deviation) -> total + coalesce(deviation * deviation, 0))",
    )
    # The cube root of a reduced chi-squared statistic is approximately normal (Wilson and Hilferty, 1931).
    variance = "try_divide(2, 9 * readings)"
    scored = with_z_scores.selectExpr(
        *_OUTPUT_COLUMNS,
        "era",
        "readings",
        f"(cbrt(try_divide(squares, readings)) - 1 + {variance}) / sqrt({variance}) AS score",
        "array_max(transform(deviations, (deviation, i) -> struct(abs(deviation), i, deviation))) AS worst",
    )
    return scored.filter(f"score > {literal(threshold)}").selectExpr(
        "* EXCEPT (worst)",
        f"get(array({sql_literals(FEATURES)}), worst.i) AS main_reason",
        "worst.deviation AS main_deviation",
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add the features. They are several times the size of their inputs, so they are never persisted or shuffled."""
    with_probs = df.selectExpr(
        "*",
        *(
            _inverse_odds(outcome, source)
            for source in _ODDS_SOURCES
            for outcome in _OUTCOMES
        ),
    )
    points = ", ".join(
        f"struct({predictor or '0D'} AS x, {response} AS y)"
        for response, predictor in FEATURES.values()
    )
    return evaluate_once(with_probs, points=f"array({points})")


def _explode_features(df: DataFrame) -> DataFrame:
    return (
        _with_features(df)
        .selectExpr("*", "posexplode(points) AS (reading_no, point)")
        .selectExpr("*", "point.*")
    )


def _fit_baselines(
    features: DataFrame, is_usable: str = "x + y IS NOT NULL"
) -> DataFrame:
    """Fit intercepts, slopes and residual standard deviations per league and era, as arrays in feature order."""
    flagged = features.selectExpr(
        *_GROUP_KEYS, "reading_no", "x", "y", f"{is_usable} AS is_usable"
    )
    sums = (
        f"sum({term}) FILTER (WHERE is_usable) AS {name}"
        for name, term in _REGRESSION_SUMS.items()
    )
    group_stats = checkpoint(
        flagged.groupBy(*_GROUP_KEYS, "reading_no").agg(*exprs(*sums))
    )
    means = (
        f"try_divide(sum({name}), sum(n)) AS usual_{name}" for name in _REGRESSION_SUMS
    )
    pooled_means = broadcast_if_small(
        group_stats.groupBy("reading_no").agg(*exprs(*means)), count=len(FEATURES)
    )
    smoothed_sums = (
        f"coalesce({name}, 0) + {POOLED_PRIOR_WEIGHT} * usual_{name} AS {name}"
        for name in _REGRESSION_SUMS
    )
    smoothed_stats = group_stats.join(pooled_means, "reading_no").selectExpr(
        *_GROUP_KEYS, "reading_no", *smoothed_sums
    )

    slope = "if(xx - x * x / n > 1e-9 * n, (xy - x * y / n) / (xx - x * x / n), 0)"
    residual_sum_squares = f"yy - y * y / n - {slope} * (xy - x * y / n)"
    stddev = f"sqrt(greatest(({residual_sum_squares}) / greatest(n - 2, 1), {literal(_MIN_STDDEV**2)}))"
    baseline = f"struct((y - {slope} * x) / n AS intercept, {slope} AS slope, {stddev} AS spread)"

    baseline_array = f"sort_array(collect_list(struct(reading_no, {baseline} AS norm))).norm AS norms"
    baselines = smoothed_stats.groupBy(*_GROUP_KEYS).agg(*exprs(baseline_array))
    flattened = checkpoint(
        baselines.select(*_GROUP_KEYS, "norms.intercept", "norms.slope", "norms.spread")
    )
    return broadcast_if_small(flattened, row_bytes=32 * len(FEATURES))

"""Betting odds analytics for bookmakers, markets and teams.

Staging keeps the odds of only two bookmakers, so the functions that compare all six take ``deduped_landing``:
the landing data deduplicated to one row per match. The others take staged matches or team-match rows.
"""

from pyspark.sql import DataFrame

from touchline.functions.matches import RESULT_CODES, is_result_code
from touchline.functions.odds import are_valid_odds, booksum, implied_probability
from touchline.functions.sql import evaluate_once, exprs, literal
from touchline.operators.groups import (
    split_by_group_size,
    top_n_per_group,
    window_by_group,
)
from touchline.operators.sides import POINTS_FOR_DRAW, POINTS_FOR_WIN
from touchline.runtime import checkpoint
from touchline.schemas import BOOKMAKERS, LEAGUE_SEASON, TEAM_SEASON

# Inclusive lower bounds of odds bands 1 to 8. Anything lower falls in band 0.
BAND_EDGES = (1.25, 1.5, 2.0, 2.5, 3.0, 4.0, 6.0, 10.0)

# Just under 1, so that rounding error in a fair book does not cause a false positive.
ARBITRAGE_BOOKSUM = 0.999999

UPSETS_PER_LEAGUE = 10

_OUTCOMES = ("home", "draw", "away")
_RESULT_CODE_BY_OUTCOME = dict(zip(_OUTCOMES, RESULT_CODES, strict=True))
_ODDS_COLUMNS_BY_BOOKMAKER = {
    bookmaker: tuple(bookmaker + outcome[0] for outcome in _OUTCOMES)
    for bookmaker in BOOKMAKERS
}


def unpivot_bookmaker_odds(deduped_landing: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per match and ``bookmaker`` with valid ``home``, ``draw`` and ``away`` odds."""
    stack_args = ", ".join(
        f"'{bookmaker}', {', '.join(columns)}"
        for bookmaker, columns in _ODDS_COLUMNS_BY_BOOKMAKER.items()
    )
    unpivoted = deduped_landing.selectExpr(
        *id_columns,
        f"stack({len(BOOKMAKERS)}, {stack_args}) AS (bookmaker, home, draw, away)",
    )
    return unpivoted.filter(are_valid_odds(*_OUTCOMES))


def compute_bookmaker_margins(deduped_landing: DataFrame) -> DataFrame:
    """Compute the mean, exact median and range of each bookmaker's booksum per league season.

    Spark's median holds a group's values in memory, so very large seasons instead use distributed row
    numbering to select the middle values.
    """
    group_keys = [*LEAGUE_SEASON, "bookmaker"]

    def compute_booksums(matches: DataFrame) -> DataFrame:
        return unpivot_bookmaker_odds(matches, *LEAGUE_SEASON).selectExpr(
            *group_keys, f"{booksum(*_OUTCOMES)} AS booksum"
        )

    def aggregate_booksums(booksums: DataFrame, median_expr: str) -> DataFrame:
        agg_exprs = exprs(
            "count(*) AS quotes",
            "avg(booksum) AS avg_booksum",
            f"{median_expr} AS median_booksum",
            "min(booksum) AS min_booksum",
            "max(booksum) AS max_booksum",
        )
        return booksums.groupBy(*group_keys).agg(*agg_exprs)

    odds = checkpoint(
        deduped_landing.selectExpr(
            *LEAGUE_SEASON,
            *(
                column
                for columns in _ODDS_COLUMNS_BY_BOOKMAKER.values()
                for column in columns
            ),
        )
    )
    small_seasons, large_seasons = split_by_group_size(odds, LEAGUE_SEASON)
    margins = aggregate_booksums(
        compute_booksums(small_seasons.repartition(*LEAGUE_SEASON)), "median(booksum)"
    )
    if large_seasons is None:
        return margins
    distributed_median_expr = (
        "avg(if(abs(2 * row_no - group_rows - 1) <= 1, booksum, NULL))"
    )
    return margins.unionByName(
        aggregate_booksums(
            window_by_group(compute_booksums(large_seasons), group_keys, ["booksum"]),
            distributed_median_expr,
        )
    )


def compute_bookmaker_accuracy(deduped_landing: DataFrame) -> DataFrame:
    """Compute each bookmaker's log loss, Brier score and number of winning favourites per league."""
    winning_odds = "CASE ftr WHEN 'H' THEN home WHEN 'D' THEN draw ELSE away END"
    settled_quotes = unpivot_bookmaker_odds(
        deduped_landing.filter(is_result_code("ftr")), "league_code", "ftr"
    ).selectExpr("*", f"{winning_odds} AS paid")
    favourite_won = " AND ".join(
        f"(ftr = '{code}' OR paid < {outcome})"
        for outcome, code in _RESULT_CODE_BY_OUTCOME.items()
    )
    squared_errors = " + ".join(
        f"pow({implied_probability(outcome, _OUTCOMES)} - int(ftr = '{code}'), 2)"
        for outcome, code in _RESULT_CODE_BY_OUTCOME.items()
    )
    agg_exprs = exprs(
        "count(*) AS quotes",
        f"count_if({favourite_won}) AS favourite_wins",
        f"avg(-ln({implied_probability('paid', _OUTCOMES)})) AS log_loss",
        f"avg({squared_errors}) AS brier_score",
    )
    return settled_quotes.groupBy("league_code", "bookmaker").agg(*agg_exprs)


def find_arbitrage_matches(deduped_landing: DataFrame) -> DataFrame:
    """Find matches whose best odds across bookmakers indicate an arbitrage opportunity or a data entry error.

    All odds for a match are in the same row, so comparing them requires no shuffle.
    """

    def build_valid_odds_expr(bookmaker: str, outcome: str) -> str:
        return f"if({bookmaker}_quotes, {bookmaker}{outcome[0]}, NULL)"

    def build_best_bookmaker_expr(outcome: str) -> str:
        when_clauses = (
            f"WHEN {build_valid_odds_expr(bookmaker, outcome)} THEN '{bookmaker}'"
            for bookmaker in sorted(BOOKMAKERS)
        )
        return (
            f"CASE best_{outcome} {' '.join(when_clauses)} END AS {outcome}_bookmaker"
        )

    best_odds = {
        f"best_{outcome}": f"greatest({', '.join(build_valid_odds_expr(bookmaker, outcome) for bookmaker in BOOKMAKERS)})"
        for outcome in _OUTCOMES
    }
    with_validity_flags = deduped_landing.selectExpr(
        "*",
        *(
            f"{are_valid_odds(*columns)} AS {bookmaker}_quotes"
            for bookmaker, columns in _ODDS_COLUMNS_BY_BOOKMAKER.items()
        ),
    )
    return (
        evaluate_once(with_validity_flags, **best_odds)
        .selectExpr(
            "match_id",
            "league_code",
            *best_odds,
            *map(build_best_bookmaker_expr, _OUTCOMES),
            f"{booksum(*best_odds)} AS booksum",
        )
        .filter(f"booksum < {literal(ARBITRAGE_BOOKSUM)}")
    )


def compute_odds_calibration(matches: DataFrame) -> DataFrame:
    """Compare the probabilities implied by average market odds with observed frequencies, by outcome and odds band."""
    odds_columns = tuple(f"odds_{outcome}_avg" for outcome in _OUTCOMES)
    stack_args = ", ".join(
        f"'{code}', {column}"
        for code, column in zip(RESULT_CODES, odds_columns, strict=True)
    )
    settled_matches = matches.filter(
        f"{is_result_code('result_ft')} AND {are_valid_odds(*odds_columns)}"
    )
    outcome_odds = settled_matches.selectExpr(
        "result_ft", *odds_columns, f"stack(3, {stack_args}) AS (outcome, odds)"
    )
    band_expr = " + ".join(f"int(odds >= {literal(edge)})" for edge in BAND_EDGES)
    agg_exprs = exprs(
        "count(*) AS offers",
        "count_if(outcome = result_ft) AS hits",
        "count_if(outcome = result_ft) / count(*) AS hit_share",
        f"avg({implied_probability('odds', odds_columns)}) AS avg_implied",
    )
    return outcome_odds.groupBy(*exprs("outcome", f"{band_expr} AS band")).agg(
        *agg_exprs
    )


def compute_flat_stake_returns(matches: DataFrame) -> DataFrame:
    """Compute returns per league season from staking one unit on every home team, draw, away team, favourite or outsider."""
    home, draw, away = (f"odds_{outcome}_b365" for outcome in _OUTCOMES)
    picks = {
        **{outcome: f"'{code}'" for outcome, code in _RESULT_CODE_BY_OUTCOME.items()},
        "favourite": f"CASE WHEN {home} < {away} THEN 'H' WHEN {home} > {away} THEN 'A' END",
        "outsider": f"CASE WHEN {home} > {away} THEN 'H' WHEN {home} < {away} THEN 'A' END",
    }
    stack_args = ", ".join(f"'{strategy}', {pick}" for strategy, pick in picks.items())
    bets = (
        matches.filter(
            f"{is_result_code('result_ft')} AND {are_valid_odds(home, draw, away)}"
        )
        .selectExpr("*", f"stack({len(picks)}, {stack_args}) AS (strategy, pick)")
        .filter("pick IS NOT NULL")
    )
    payout = f"if(pick = result_ft, CASE pick WHEN 'H' THEN {home} WHEN 'D' THEN {draw} ELSE {away} END, 0)"
    agg_exprs = exprs(
        "count(*) AS bets",
        "count_if(pick = result_ft) AS bets_won",
        f"sum({payout}) AS returned",
        f"sum({payout}) / count(*) AS return_per_bet",
    )
    return bets.groupBy(*LEAGUE_SEASON, "strategy").agg(*agg_exprs)


def find_biggest_upsets(
    team_matches_df: DataFrame, top_n: int = UPSETS_PER_LEAGUE
) -> DataFrame:
    """Return the ``top_n`` outsider wins in each league, ranked by highest average odds."""
    upsets = team_matches_df.filter(
        f"result = 'W' AND {are_valid_odds('odds_win_avg', 'odds_lose_avg')} AND odds_win_avg > odds_lose_avg"
    )
    order_by = ["odds_win_avg DESC", "match_date NULLS LAST", "match_id"]
    output_columns = (
        "match_id",
        "season_code",
        "match_date",
        "team",
        "opponent",
        "venue",
        "odds_win_avg",
    )
    return top_n_per_group(upsets, ["league_code"], order_by, top_n, "rank").selectExpr(
        "league_code", "rank AS upset_rank", *output_columns
    )


def compute_market_expected_points(team_matches_df: DataFrame) -> DataFrame:
    """Compare each team's actual points in a season with the expected points implied by average market odds."""
    odds_columns = win_odds, draw_odds, _ = (
        "odds_win_avg",
        "odds_draw_avg",
        "odds_lose_avg",
    )
    expected_points = f"{POINTS_FOR_WIN} * {implied_probability(win_odds, odds_columns)} + {POINTS_FOR_DRAW} * {implied_probability(draw_odds, odds_columns)}"
    agg_exprs = exprs(
        "count(*) AS priced_matches",
        "sum(points) AS actual_points",
        f"sum({expected_points}) AS expected_points",
        f"try_divide(sum(points), sum({expected_points})) AS points_ratio",
    )
    return (
        team_matches_df.filter(
            f"result IS NOT NULL AND {are_valid_odds(*odds_columns)}"
        )
        .groupBy(*TEAM_SEASON)
        .agg(*agg_exprs)
    )

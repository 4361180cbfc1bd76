"""Team-season aggregates. All measures are computed in a single aggregation, so only one shuffle is needed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.numbers import percentage
from touchline.functions.sql import exprs
from touchline.schemas import TEAM_SEASON

_RECORD_MEASURES = (
    "count(*) AS played",
    "count_if(result = 'W') AS wins",
    "count_if(result = 'D') AS draws",
    "count_if(result = 'L') AS losses",
    "sum(points) AS total_points",
    "sum(goals_scored) AS goals_for",
    "sum(goals_conceded) AS goals_against",
    # Can differ from goals_for - goals_against: a match with one null score has a null goal difference.
    "sum(goal_difference) AS goal_difference",
)
_GOAL_RATE_MEASURES = tuple(
    f"round(avg({name}), 2) AS avg_{name}"
    for name in ("goals_scored", "goals_conceded")
)
_VENUE_MEASURES = (
    "count_if(venue = 'home' AND result = 'W') AS home_wins",
    "count_if(venue = 'away' AND result = 'W') AS away_wins",
    "sum(if(venue = 'home', goals_scored, 0)) AS home_goals_for",
    "sum(if(venue = 'away', goals_scored, 0)) AS away_goals_for",
)
STYLE_MEASURES = tuple(
    f"round(avg({name}), 1) AS avg_{name}"
    for name in ("shots", "shots_on_target", "corners", "fouls")
)
_DISCIPLINE_AND_DEFENCE_MEASURES = (
    "sum(yellows) AS total_yellows",
    "sum(reds) AS total_reds",
    "count_if(goals_conceded = 0) AS clean_sheets",
)
# Spark treats NaN as greater than any number, so NaN opponent odds would otherwise mark the team as favourite.
_IS_FAVOURED = "odds_win_avg < odds_lose_avg AND NOT isnan(odds_lose_avg)"
_FAVOURITE_MEASURES = (
    f"count_if({_IS_FAVOURED} AND result = 'W') AS times_favoured_and_won",
    f"count_if({_IS_FAVOURED}) AS times_favoured",
)
_DATE_RANGE_MEASURES = (
    "min(match_date) AS season_start_date",
    "max(match_date) AS season_end_date",
)


def aggregate_team_records(
    team_match_rows: DataFrame, keys: Sequence[str] = TEAM_SEASON, *extra_measures: str
) -> DataFrame:
    """Aggregate team-match rows by ``keys`` into the results, points and goals needed for a league table.

    ``extra_measures`` are additional aggregate expressions.
    """
    return team_match_rows.groupBy(*keys).agg(
        *exprs(*_RECORD_MEASURES, *extra_measures)
    )


def team_seasons(team_match_rows: DataFrame) -> DataFrame:
    """Aggregate results, goals, home/away splits, statistics and record as favourite per team, league and season.

    Sums and averages ignore nulls and are null if all values are null. Counts are never null.
    """
    measures = (
        *_RECORD_MEASURES,
        *_GOAL_RATE_MEASURES,
        *_VENUE_MEASURES,
        *STYLE_MEASURES,
        *_DISCIPLINE_AND_DEFENCE_MEASURES,
        *_FAVOURITE_MEASURES,
        *_DATE_RANGE_MEASURES,
    )
    season_stats = team_match_rows.groupBy("team", "league_code", "season_code").agg(
        *exprs(*measures)
    )
    return season_stats.selectExpr(
        "*",
        "round(total_points / played, 2) AS points_per_game",
        f"{percentage('wins', 'played')} AS win_pct",
        f"{percentage('times_favoured_and_won', 'times_favoured')} AS favourite_conversion_pct",
    )

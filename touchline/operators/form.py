"""Rolling form, streaks and standings by round from each team's match history. Undated matches are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.sql import exprs
from touchline.operators.groups import deduplicate, window_by_group
from touchline.operators.standings import rank_teams
from touchline.runtime import checkpoint
from touchline.schemas import LEAGUE_SEASON, TEAM_SEASON

FORM_MATCHES = 5
MATCH_ORDER = ("match_date", "match_id", "venue")

STREAK_KINDS = {
    "winning": "result = 'W'",
    "unbeaten": "result IN ('W', 'D')",
    "losing": "result = 'L'",
    "clean_sheet": "goals_conceded = 0",
}


def _checkpoint_dated_matches(
    team_matches_df: DataFrame, group: Sequence[str], *columns: str
) -> DataFrame:
    return checkpoint(
        team_matches_df.filter("match_date IS NOT NULL").selectExpr(
            *group, *MATCH_ORDER, *columns
        )
    )


def compute_team_form(
    team_matches_df: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """Compute each team's rest days, and its points, goals and results over the season's previous ``window_size`` matches."""
    trailing_window = (
        f"OVER ({{window}} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    )
    lagged_results = ", ".join(
        f"lag(result, {offset}) OVER ({{window}})"
        for offset in range(window_size, 0, -1)
    )
    form_exprs = {
        "form_matches": f"count(*) {trailing_window}",
        "form_points": f"coalesce(sum(points) {trailing_window}, 0)",
        "form_goals_for": f"coalesce(sum(goals_scored) {trailing_window}, 0)",
        "form_goals_against": f"coalesce(sum(goals_conceded) {trailing_window}, 0)",
        "form": f"concat_ws('', {lagged_results})",
        "rest_days": "datediff(match_date, lag(match_date) OVER ({window}))",
    }
    dated_matches = _checkpoint_dated_matches(
        team_matches_df,
        TEAM_SEASON,
        "points",
        "goals_scored",
        "goals_conceded",
        "coalesce(result, '?') AS result",
    )
    with_form = window_by_group(
        dated_matches, TEAM_SEASON, MATCH_ORDER, nearby=form_exprs, reach=window_size
    )
    return with_form.select("match_id", "venue", "team", "match_date", *form_exprs)


def compute_team_streaks(team_matches_df: DataFrame) -> DataFrame:
    """Return each team's longest streak of each kind within a league, across seasons. Ties go to the earliest.

    Uses gaps and islands: rows in a streak share a running count of breaks, so one ordered pass covers all kinds.
    """
    team_key = ("league_code", "team")
    break_flags = {
        f"{kind}_breaks": f"if({condition}, 0, 1)"
        for kind, condition in STREAK_KINDS.items()
    }
    with_break_counts = window_by_group(
        _checkpoint_dated_matches(
            team_matches_df, team_key, "result", "goals_conceded"
        ),
        team_key,
        MATCH_ORDER,
        totals=break_flags,
    )

    stack_args = ", ".join(
        f"'{kind}', if({condition}, {kind}_breaks, NULL)"
        for kind, condition in STREAK_KINDS.items()
    )
    streak_matches = with_break_counts.selectExpr(
        "*", f"stack({len(STREAK_KINDS)}, {stack_args}) AS (kind, run)"
    ).filter("run IS NOT NULL")
    streaks = streak_matches.groupBy(*team_key, "kind", "run").agg(
        *exprs(
            "count(*) AS matches",
            "min(match_date) AS start_date",
            "max(match_date) AS end_date",
            "bool_or(row_no = group_rows) AS is_ongoing",
        )
    )
    return deduplicate(streaks, [*team_key, "kind"], ["matches DESC", "run"]).drop(
        "run"
    )


def compute_standings_by_round(team_matches_df: DataFrame) -> DataFrame:
    """Compute each team's running totals after its n-th match of a season, and its rank among teams with an n-th match."""
    running_total_inputs = {
        "total_points": "points",
        "goal_difference": "coalesce(margin, 0)",
        "goals_for": "coalesce(goals_scored, 0)",
    }
    dated_matches = _checkpoint_dated_matches(
        team_matches_df,
        TEAM_SEASON,
        "points",
        "goal_difference AS margin",
        "goals_scored",
    )
    round_totals = window_by_group(
        dated_matches, TEAM_SEASON, MATCH_ORDER, totals=running_total_inputs
    ).selectExpr(
        *TEAM_SEASON, "int(row_no) AS round_no", "match_date", *running_total_inputs
    )
    return rank_teams(round_totals, [*LEAGUE_SEASON, "round_no"]).drop(
        "teams_in_league"
    )

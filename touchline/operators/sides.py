"""Reshape matches into one row per team per match."""

from pyspark.sql import DataFrame

from touchline.operators.staging import STATISTIC_NAMES

POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1

_ODDS_SOURCES = ("b365", "pinnacle", "avg")


def _team_and_opponent_exprs(
    team_alias: str, opponent_alias: str, home_col: str, away_col: str
) -> list[str]:
    return [
        f"if(at_home, {home_col}, {away_col}) AS {team_alias}",
        f"if(at_home, {away_col}, {home_col}) AS {opponent_alias}",
    ]


def team_matches(matches: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each staged match into a home row and an away row, each with that team's result and points.

    The result is derived from the result code, never from the goals; an unknown code yields a null result and zero
    points. Statistics, odds and the referee are included when present in ``matches``, and ``passthrough_columns``
    are copied unchanged. The input is scanned once, and unused columns are pruned.
    """
    input_columns = set(matches.columns)
    is_win = "result_ft = if(at_home, 'H', 'A')"
    is_loss = "result_ft = if(at_home, 'A', 'H')"
    is_draw = "result_ft = 'D'"
    columns = [
        "match_id",
        "match_date",
        "league_code",
        "season_code",
        *_team_and_opponent_exprs("team", "opponent", "home_team", "away_team"),
        "if(at_home, 'home', 'away') AS venue",
        *_team_and_opponent_exprs(
            "goals_scored", "goals_conceded", "home_goals_ft", "away_goals_ft"
        ),
        """if(at_home, try_subtract(home_goals_ft, away_goals_ft), try_subtract(away_goals_ft, home_goals_ft))
            AS goal_difference""",
        f"CASE WHEN {is_win} THEN 'W' WHEN {is_draw} THEN 'D' WHEN {is_loss} THEN 'L' END AS result",
        f"CASE WHEN {is_win} THEN {POINTS_FOR_WIN} WHEN {is_draw} THEN {POINTS_FOR_DRAW} ELSE 0 END AS points",
    ]
    for name in STATISTIC_NAMES:
        if f"away_{name}" in input_columns:
            columns += _team_and_opponent_exprs(
                name, f"{name}_against", f"home_{name}", f"away_{name}"
            )
    for source in _ODDS_SOURCES:
        if f"odds_away_{source}" in input_columns:
            win_odds, lose_odds = _team_and_opponent_exprs(
                *(
                    f"odds_{outcome}_{source}"
                    for outcome in ("win", "lose", "home", "away")
                )
            )
            columns += [win_odds, f"odds_draw_{source}", lose_odds]
    if "referee" in input_columns:
        columns.append("referee")
    return matches.selectExpr("*", "explode(array(true, false)) AS at_home").selectExpr(
        *columns, *passthrough_columns
    )

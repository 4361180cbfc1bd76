"""Alternative league tables: home/away, head-to-head, all-time and extra-league seasons."""

from pyspark.sql import DataFrame

from touchline.functions.calendar import ALL_SEASONS
from touchline.functions.json_text import json_members, member_as_written
from touchline.functions.sql import exprs
from touchline.operators.groups import window, window_by_group, with_group_aggregates
from touchline.operators.seasons import aggregate_team_records
from touchline.operators.sides import team_matches
from touchline.operators.staging import LEAGUE_YEAR, clean_matches, get_latest_rows
from touchline.operators.standings import rank_teams
from touchline.runtime import broadcast_if_small, checkpoint
from touchline.schemas import LEAGUE_SEASON, TEAM_SEASON

_TOTALS = ("total_points", "goal_difference", "goals_for")


def _sum_exprs(*columns: str) -> list[str]:
    return [f"sum({name}) AS {name}" for name in columns]


def build_home_away_tables(team_match_rows: DataFrame) -> DataFrame:
    """Build separate home and away tables for each league season, including each team's overall position."""
    by_venue = aggregate_team_records(team_match_rows, [*TEAM_SEASON, "venue"])
    with_overall = by_venue.selectExpr(
        "* EXCEPT (venue)", "explode(array(venue, 'overall')) AS venue"
    )
    records = with_overall.groupBy(*LEAGUE_SEASON, "venue", "team").agg(
        *exprs(*_sum_exprs("played", *_TOTALS))
    )
    ranked = rank_teams(records, [*LEAGUE_SEASON, "venue"]).drop("teams_in_league")
    overall_position = (
        f"max(if(venue = 'overall', position, NULL)) OVER ({window(TEAM_SEASON)})"
    )
    return ranked.selectExpr("*", f"{overall_position} AS overall_position").filter(
        "venue != 'overall'"
    )


def apply_head_to_head_tiebreak(team_match_rows: DataFrame) -> DataFrame:
    """Build league tables that break ties on points using head-to-head results.

    Only pairs of teams that actually played each other are evaluated, regardless of how many teams are tied.
    """
    pairings = checkpoint(
        aggregate_team_records(team_match_rows, [*TEAM_SEASON, "opponent"]).select(
            *TEAM_SEASON, "opponent", *_TOTALS
        )
    )
    records = pairings.groupBy(*TEAM_SEASON).agg(*exprs(*_sum_exprs(*_TOTALS)))
    standings = checkpoint(
        rank_teams(records).select(*TEAM_SEASON, "total_points", "position")
    )

    tie_keys = [*LEAGUE_SEASON, "total_points"]
    tied_pairings = (
        pairings.filter("team != opponent")
        .withColumnRenamed("total_points", "points")
        .join(standings, list(TEAM_SEASON))
        .join(
            standings.withColumnRenamed("team", "opponent"),
            [*tie_keys, "opponent"],
            "semi",
        )
    )
    head_to_head = tied_pairings.groupBy(*TEAM_SEASON).agg(
        *exprs(*_sum_exprs("points", "goal_difference"))
    )
    with_tie_counts = with_group_aggregates(
        standings, tie_keys, "count(*) AS tied_teams"
    )
    with_tiebreakers = with_tie_counts.join(
        head_to_head, list(TEAM_SEASON), "left"
    ).selectExpr(
        *standings.columns,
        "tied_teams",
        "coalesce(points, 0) AS mini_points",
        "coalesce(goal_difference, 0) AS mini_goal_difference",
    )
    order = [
        "total_points DESC",
        "mini_points DESC",
        "mini_goal_difference DESC",
        "position",
    ]
    reranked = window_by_group(checkpoint(with_tiebreakers), LEAGUE_SEASON, order)
    return reranked.selectExpr(
        *with_tiebreakers.columns, "int(row_no) AS tiebreak_position"
    )


def build_all_time_tables(standings: DataFrame) -> DataFrame:
    """Build each league's all-time table with title and relegation counts, excluding ``ALL_SEASONS`` rows."""
    measures = exprs(
        "count(*) AS seasons",
        *_sum_exprs("played", "wins", *_TOTALS),
        "count_if(position = 1) AS titles",
        "count_if(zone = 'Relegation') AS relegation_finishes",
        "min(position) AS best_position",
    )
    records = (
        standings.filter(f"season_code != '{ALL_SEASONS}'")
        .groupBy("league_code", "team")
        .agg(*measures)
    )
    return rank_teams(records, ["league_code"]).selectExpr(
        *records.columns, "position AS all_time_position"
    )


def build_extra_league_season_tables(landing: DataFrame) -> DataFrame:
    """Build tables per season and division for leagues delivered as a single file covering all seasons.

    The season is read from the 'season' field of ``_extra_columns`` and defaults to 'unknown'.
    """
    # Pre-filter by league only, because a row with another season code may supersede one of these leagues' rows.
    is_extra = f"season_code = '{ALL_SEASONS}'"
    extra_leagues = checkpoint(
        landing.filter(is_extra).select("league_code").distinct()
    )
    candidates = landing.join(broadcast_if_small(extra_leagues), "league_code", "semi")
    latest = get_latest_rows(candidates, cluster_by=LEAGUE_YEAR)
    extra_rows = latest.filter(is_extra).selectExpr(
        "*", f"{json_members('_extra_columns')} AS members"
    )

    season_label = member_as_written("_extra_columns", "members", "season")
    matches = clean_matches(
        extra_rows,
        f"coalesce({season_label}, 'unknown') AS season_label",
        "coalesce(div, '') AS division",
    )
    group_keys = ["league_code", "season_label", "division"]
    records = aggregate_team_records(
        team_matches(matches, "season_label", "division"), [*group_keys, "team"]
    )
    team_totals = records.select(
        *group_keys, "team", "played", "total_points", "goals_for", "goal_difference"
    )
    return rank_teams(team_totals, group_keys).drop("teams_in_league")

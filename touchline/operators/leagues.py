"""Comparisons across leagues, countries and tiers."""

from pyspark.sql import DataFrame

from touchline.functions.calendar import season_start_year
from touchline.functions.matches import is_result_code
from touchline.functions.numbers import sum_home_away
from touchline.functions.sql import exprs
from touchline.operators.groups import deduplicate, window, rollup_with_levels

_GOALS = sum_home_away("home_goals_ft", "away_goals_ft")


def summarize_by_country_and_tier(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Compute average goals and outcome shares per country and tier, per country and overall.

    Matches are pre-aggregated per league before the join. Unmatched leagues default to country 'unknown' and tier 0.
    """
    outcomes = {"home_win": "H", "draw": "D", "away_win": "A"}
    per_league = matches.groupBy("league_code").agg(
        *exprs(
            "count(*) AS matches",
            f"sum({_GOALS}) AS goals",
            f"count({_GOALS}) AS scored_matches",
            *(
                f"count_if(result_ft = '{code}') AS {name}s"
                for name, code in outcomes.items()
            ),
        )
    )
    enriched = per_league.join(leagues, "league_code", "left").fillna(
        {"country": "unknown", "tier": 0}
    )
    measures = (
        "count(league_code) AS leagues",
        "coalesce(sum(matches), 0) AS matches",
        "try_divide(sum(goals), sum(scored_matches)) AS avg_goals",
        *(f"sum({name}s) / sum(matches) AS {name}_share" for name in outcomes),
    )
    return rollup_with_levels(
        enriched, {"country": "country", "tier": "tier"}, measures
    )


def compute_half_time_full_time(matches: DataFrame) -> DataFrame:
    """Summarize full-time outcomes per league and half-time result, based on the result codes."""
    measures = exprs(
        "count(*) AS matches",
        "count_if(result_ft = 'H') AS ended_home",
        "count_if(result_ft = 'D') AS ended_draw",
        "count_if(result_ft = 'A') AS ended_away",
        "count_if(result_ft = result_ht) / count(*) AS held_share",
        f"avg({_GOALS} - {sum_home_away('home_goals_ht', 'away_goals_ht')}) AS avg_second_half_goals",
    )
    valid_matches = matches.filter(
        f"{is_result_code('result_ht')} AND {is_result_code('result_ft')}"
    )
    return valid_matches.groupBy("league_code", "result_ht").agg(*measures)


def find_promotions_and_relegations(
    standings: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Find teams that changed tier within a country between consecutive seasons.

    A team that appears in several leagues in the same year is assigned to the one where it played the most matches.
    """
    enriched = (
        standings.selectExpr("*", f"{season_start_year('season_code')} AS start_year")
        .filter("start_year IS NOT NULL")
        .join(leagues.filter("country IS NOT NULL AND tier IS NOT NULL"), "league_code")
    )
    team_years = deduplicate(
        enriched,
        ["country", "team", "start_year"],
        ["played DESC", "league_code", "season_code"],
    )
    team_window = window(["country", "team"], ["start_year"])
    with_previous = team_years.selectExpr(
        "*",
        f"lag(struct(start_year, tier, league_code, position, zone)) OVER ({team_window}) AS was",
    )
    return with_previous.filter(
        "was.start_year = start_year - 1 AND was.tier != tier"
    ).selectExpr(
        "country",
        "team",
        "start_year",
        "if(tier < was.tier, 'promoted', 'relegated') AS movement",
        "was.league_code AS from_league",
        "was.position AS from_position",
        "was.zone AS from_zone",
        "league_code AS to_league",
        "position AS to_position",
    )

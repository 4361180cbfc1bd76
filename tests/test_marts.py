"""Tests for the analytics marts against manually calculated results."""

import math
from collections import Counter

import pytest

from tests.support import day, landed, create_landing_df, values
from touchline.operators.seasons import team_seasons
from touchline.operators.sides import team_matches
from touchline.operators.staging import stage_matches
from touchline.operators.standings import ZoneRule, assign_zones, league_tables


@pytest.fixture(scope="module")
def matches(spark):
    first_match_fields = {
        "hy": 1,
        "ay": 2,
        "avgh": 1.5,
        "avga": 6.0,
        "referee": "R One",
    }
    rows = [
        landed("Alder", "Birch", 1, 0, **first_match_fields),
        landed("Alder", "Birch", 2, 0, **first_match_fields, loaded_at=day(2)),
        landed(
            "Birch ",
            "Alder",
            1,
            1,
            "21/08/1993",
            hy=3,
            avgh=4.0,
            avga=1.9,
            referee=" R One",
        ),
        landed(
            "Cedar",
            "Alder",
            3,
            1,
            "28/08/93",
            hy=0,
            ay=2,
            avgh=2.5,
            avga=2.5,
            referee="R One",
        ),
        landed("Birch", "Cedar", 0, None, "31/02/1994", referee=" "),
        landed("Cedar", "Alder", None, None, "28/08/93", loaded_at=day(2)),
        landed(None, "Birch", 1, 0, "04/09/93"),
    ]
    return stage_matches(create_landing_df(spark, *rows))


def build_team_matches(spark, rows):
    return team_matches(stage_matches(create_landing_df(spark, *rows)))


def test_league_table(matches):
    standings_df = league_tables(team_seasons(team_matches(matches)))
    assert values(
        standings_df,
        "position",
        "team",
        "played",
        "wins",
        "draws",
        "losses",
        "total_points",
    ) == [
        (1, "Alder", 3, 1, 1, 1, 4),
        (2, "Cedar", 2, 1, 0, 0, 3),
        (3, "Birch", 3, 0, 1, 1, 1),
    ]
    goal_columns = ("goals_for", "goals_against", "goal_difference")
    assert values(
        standings_df, "position", *goal_columns, "clean_sheets", "times_favoured"
    ) == [
        (1, 4, 4, 0, 1, 2),
        (2, 3, 1, 2, 1, 0),
        (3, 1, 3, -2, 0, 0),
    ]
    assert values(
        standings_df,
        "position",
        "favourite_conversion_pct",
        "points_per_game",
        "win_pct",
    ) == [
        (1, 50.0, 1.33, 33.3),
        (2, None, 1.5, 50.0),
        (3, None, 0.33, 0.0),
    ]


def test_season_ratios_round_half_up(spark):
    draws = [landed("Drawers", f"Guest {n}", 0, int(n >= 23)) for n in range(40)]
    wins = [
        landed("Winners", f"Guest {n}", int(n < 23), int(n >= 23)) for n in range(80)
    ]
    seasons_df = team_seasons(build_team_matches(spark, draws + wins)).filter(
        "played >= 40"
    )
    assert values(seasons_df, "team", "points_per_game", "win_pct") == [
        ("Drawers", 0.58, 0.0),
        ("Winners", 0.86, 28.8),
    ]


def test_no_favourite_when_opponent_odds_are_nan(spark):
    seasons_df = team_seasons(
        build_team_matches(spark, [landed("A", "B", 1, 0, avgh=1.5, avga=math.nan)])
    )
    assert values(seasons_df, "times_favoured") == [(0,), (0,)]


@pytest.mark.parametrize(
    ("league", "places"),
    [
        (
            "E0",
            {
                "Champions League": 4,
                "Europa League": 2,
                "Mid-table": 3,
                "Relegation": 3,
            },
        ),
        ("N1", {"Champions League": 3, "Mid-table": 6, "Relegation": 3}),
        ("E1", {"Mid-table": 9, "Relegation": 3}),
    ],
)
def test_assigns_zones_in_twelve_team_league(spark, league, places):
    ranked_df = spark.range(1, 13).selectExpr(
        f"'{league}' AS league_code", "id AS position", "12 AS teams_in_league"
    )
    assert [
        zone for _, zone in values(assign_zones(ranked_df), "position", "zone")
    ] == list(Counter(places).elements())


def test_assigns_zones_with_custom_rules(spark):
    ranked_df = spark.range(1, 4).selectExpr(
        "'X' AS league_code", "id AS position", "3 AS teams_in_league"
    )
    zones_df = assign_zones(
        ranked_df,
        [
            ZoneRule("Winners' Cup", top=1),
            ZoneRule("Play-off", bottom=1, leagues=("X",)),
        ],
    )
    assert values(zones_df, "position", "zone") == [
        (1, "Winners' Cup"),
        (2, "Mid-table"),
        (3, "Play-off"),
    ]

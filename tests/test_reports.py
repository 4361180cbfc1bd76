"""Tests for the betting and analysis reports, using small inputs and hand-calculated expected values."""

import math
from datetime import date

import pytest

from tests import awkward_data
from tests.support import landed, values
from touchline.queries import analysis, betting, quality


def make_odds_columns(**sources) -> dict:
    return {
        source + code: float(odds)
        for source, prices in sources.items()
        for code, odds in zip("hda", prices)
    }


# Final standings: B, A (three points each), then D, C (one point each).
SEASON_MATCHES = [
    landed("A", "B", 1, 0, "01/08/93", hthg=0, htag=0, htr="D")
    | make_odds_columns(avg=(2, 4, 4), b365=(2, 4, 4)),
    landed("B", "C", 5, 0, "08/08/93", hthg=2, htag=0, htr="H")
    | make_odds_columns(avg=(4, 4, 2), b365=(4, 2, 2)),
    landed("C", "D", 1, 1, "11/08/93", hthg=1, htag=0, htr="H")
    | make_odds_columns(avg=(2.5, 5, 2.5), b365=(2, 2, 2)),
]
SEASON_MATCHES[0] |= make_odds_columns(bw=(1.6, 4, 4))
SEASON_MATCHES[1] |= make_odds_columns(bw=(2, 5, 2.5))

# A plays every other day: two wins, a draw, a loss, a match with no result code, then two more wins.
SCORES = [(1, 0), (2, 0), (0, 0), (0, 3), (1, None), (2, 1), (4, 0)]
STREAK_MATCHES = [
    landed("A", f"Guest {n}", *score, f"{2 * n + 1:02}/08/93")
    for n, score in enumerate(SCORES)
]

LEAGUES = [
    {"league_code": f"E{n}", "country": "Ardland", "tier": n + 1} for n in (0, 1)
]


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs a query on landing rows and collects it without the league, season and match keys."""

    def run_query(query, rows=SEASON_MATCHES, where="true"):
        result_df = query(
            spark,
            awkward_data.write_tables(
                tmp_path, {"raw_matches": rows, "leagues": LEAGUES}
            ),
        )
        actual = values(
            result_df.filter(where).drop("league_code", "season_code", "match_id"), "*"
        )
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in actual
        ]

    return run_query


def august_date(day: int) -> date:
    return date(1993, 8, day)


def test_bookmaker_margins(report):
    assert report(betting.bookmaker_margins) == [
        ("b365", 3, 1.25, 1.25, 1, 1.5),
        ("bw", 2, 1.1125, 1.1125, 1.1, 1.125),
    ]


def test_bookmaker_accuracy(report):
    log_loss = math.log(2 * 5 * 3) / 3
    brier_score = (0.375 + 0.96 + 2 / 3) / 3
    assert report(betting.bookmaker_accuracy, where="bookmaker = 'b365'") == [
        ("b365", 3, 1, log_loss, brier_score)
    ]


def test_arbitrage_matches(report):
    assert report(betting.arbitrage_matches) == [(4, 5, 2.5, "b365", "bw", "bw", 0.85)]


def test_odds_calibration(report):
    assert report(betting.odds_calibration, where="outcome != 'A'") == [
        ("D", 6, 3, 1, 1 / 3, 0.7 / 3),
        ("H", 3, 1, 1, 1, 0.5),
        ("H", 4, 1, 0, 0, 0.4),
        ("H", 6, 1, 1, 1, 0.25),
    ]


def test_flat_stake_returns(report):
    assert report(betting.flat_stake_returns) == [
        ("away", 3, 0, 0, 0),
        ("draw", 3, 1, 2, 2 / 3),
        ("favourite", 2, 1, 2, 1),
        ("home", 3, 2, 6, 2),
        ("outsider", 2, 1, 4, 2),
    ]


def test_biggest_upsets(report):
    assert report(betting.biggest_upsets) == [(1, august_date(8), "B", "C", "home", 4)]


def test_market_expected_points(report):
    assert report(betting.market_expected_points) == [
        ("A", 1, 3, 1.75, 3 / 1.75),
        ("B", 2, 3, 2, 1.5),
        ("C", 2, 1, 3.15, 1 / 3.15),
        ("D", 1, 1, 1.4, 1 / 1.4),
    ]


def test_extra_league_season_tables(report):
    labels = ['{"season": 2018}', '{"season": "2018"}', '{"season": true}']
    rows = [
        row | {"season_code": "all", "_extra_columns": label}
        for row, label in zip(SEASON_MATCHES, labels)
    ]
    assert report(analysis.extra_league_season_tables, rows) == [
        ("2018", "", "A", 1, 3, 1, 1, 2),
        ("2018", "", "B", 2, 3, 5, 4, 1),
        ("2018", "", "C", 1, 0, 0, -5, 3),
        ("unknown", "", "C", 1, 1, 1, 0, 1),
        ("unknown", "", "D", 1, 1, 1, 0, 2),
    ]


def test_home_away_tables(report):
    assert report(analysis.home_away_tables) == [
        ("away", "B", 1, 0, -1, 0, 2, 1),
        ("away", "C", 1, 0, -5, 0, 3, 4),
        ("away", "D", 1, 1, 0, 1, 1, 3),
        ("home", "A", 1, 3, 1, 1, 2, 2),
        ("home", "B", 1, 3, 5, 5, 1, 1),
        ("home", "C", 1, 1, 0, 1, 3, 4),
    ]


def test_head_to_head_tiebreak(report):
    assert report(analysis.head_to_head_tiebreak) == [
        ("A", 3, 2, 2, 3, 1, 1),
        ("B", 3, 1, 2, 0, -1, 2),
        ("C", 1, 4, 2, 1, 0, 4),
        ("D", 1, 3, 2, 1, 0, 3),
    ]


def test_all_time_tables(report):
    rows = [
        row | {"league_code": "E1"}
        for row in (
            *SEASON_MATCHES,
            landed("C", "A", 0, 2, "01/08/94", season_code="9495"),
        )
    ]
    assert report(analysis.all_time_tables, rows) == [
        ("A", 2, 2, 2, 6, 3, 3, 1, 2, 1, 1),
        ("B", 1, 2, 1, 3, 4, 5, 1, 0, 1, 2),
        ("C", 2, 3, 0, 1, -7, 1, 0, 2, 2, 4),
        ("D", 1, 1, 0, 1, 0, 1, 0, 1, 3, 3),
    ]


def test_country_tier_summary(report):
    rows = [
        row | {"league_code": code}
        for row, code in zip(SEASON_MATCHES, ("E0", "E1", "ZZ"))
    ]
    assert report(analysis.country_tier_summary, rows) == [
        ("country", "Ardland", None, 2, 2, 3, 1, 0, 0),
        ("country", "unknown", None, 1, 1, 2, 0, 1, 0),
        ("tier", "Ardland", 1, 1, 1, 1, 1, 0, 0),
        ("tier", "Ardland", 2, 1, 1, 5, 1, 0, 0),
        ("tier", "unknown", 0, 1, 1, 2, 0, 1, 0),
        ("total", None, None, 3, 3, 8 / 3, 2 / 3, 1 / 3, 0),
    ]


def test_promotions_and_relegations(report):
    rows = [
        landed("Up", "Stays", 1, 0, "01/08/99", league_code="E1", season_code="9900"),
        landed("Skips", "Down", 1, 0, "01/08/99", season_code="9900"),
        landed("New", "Up", 1, 0, "01/08/00", season_code="0001"),
        landed("Down", "Stays", 1, 0, "01/08/00", league_code="E1", season_code="0001"),
        landed(
            "Skips", "Stays", 1, 0, "01/08/01", league_code="E1", season_code="0102"
        ),
    ]
    assert report(analysis.promotions_and_relegations, rows) == [
        ("Ardland", "Down", 2000, "relegated", "E0", 2, "Champions League", "E1", 1),
        ("Ardland", "Up", 2000, "promoted", "E1", 1, "Relegation", "E0", 2),
    ]


def test_half_time_full_time(report):
    assert report(analysis.half_time_full_time) == [
        ("D", 1, 1, 0, 0, 0, 1),
        ("H", 2, 1, 1, 0, 0.5, 2),
    ]


def test_team_form(report):
    assert report(
        analysis.team_form,
        STREAK_MATCHES,
        "team = 'A' AND day(match_date) IN (1, 5, 13)",
    ) == [
        ("home", "A", august_date(1), 0, 0, 0, 0, "", None),
        ("home", "A", august_date(5), 2, 6, 3, 0, "WW", 2),
        ("home", "A", august_date(13), 5, 7, 5, 4, "WDL?W", 2),
    ]


def test_team_streaks(report):
    assert report(analysis.team_streaks, STREAK_MATCHES, "team = 'A'") == [
        ("A", "clean_sheet", 3, august_date(1), august_date(5), False),
        ("A", "losing", 1, august_date(7), august_date(7), False),
        ("A", "unbeaten", 3, august_date(1), august_date(5), False),
        ("A", "winning", 2, august_date(1), august_date(3), False),
    ]


def test_standings_by_round(report):
    assert report(analysis.standings_by_round) == [
        ("A", 1, august_date(1), 3, 1, 1, 1),
        ("B", 1, august_date(1), 0, -1, 0, 3),
        ("B", 2, august_date(8), 3, 4, 5, 1),
        ("C", 1, august_date(8), 0, -5, 0, 4),
        ("C", 2, august_date(11), 1, -5, 1, 2),
        ("D", 1, august_date(11), 1, 0, 1, 2),
    ]


def test_unreadable_dates(report):
    rows = [
        landed("A", "B", 1, 0, date_str)
        for date_str in ("1993-08-14", "1993-02-30", "31/02/93", "14/08/93", None)
    ]
    actual = report(quality.unreadable_dates, rows * 2)
    assert [row[1:] for row in actual] == [
        ("99/99/99", 1, 0, "31/02/93"),
        ("9999-99-99", 2, 1, "1993-02-30"),
    ]

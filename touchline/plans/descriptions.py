"""Column descriptions for the published datasets, as shown by ``DESCRIBE``."""

from touchline.operators.staging import STAGED_TO_RAW_COLUMNS, STATISTIC_NAMES, VENUES
from touchline.schemas import STATISTIC_COLUMNS

_STATISTICS = dict(
    zip(
        STATISTIC_NAMES,
        (
            "Shots taken",
            "Shots put on target",
            "Fouls committed",
            "Corners won",
            "Bookings got",
            "Red cards got",
        ),
        strict=True,
    )
)
_ODDS_SOURCE_LABELS = {
    "b365": "Bet365's",
    "bw": "Bwin's",
    "iw": "Interwetten's",
    "ps": "Pinnacle's",
    "wh": "William Hill's",
    "vc": "BetVictor's",
    "max": "The market's highest",
    "avg": "The market's mean",
}

RAW_MATCHES = {
    "league_code": "Short code of the league, taken from the file's address.",
    "season_code": "The season's two years, as in 9900, or 'all' where one file holds every year. Not in time order.",
    "source_url": "Address of the file that the line came from.",
    "loaded_at": "When that file was fetched, in UTC. Of several loads of a match, the latest counts.",
    "div": "Division or regional group, as the file names it.",
    "date": "Day of the match as written, usually DD/MM/YY or DD/MM/YYYY.",
    "time": "Kick-off as written, usually HH:MM.",
    "hometeam": "The hosts' name as written.",
    "awayteam": "The visitors' name as written.",
    "fthg": "Goals of the home side at full time; null if the match was not played.",
    "ftag": "Goals of the away side at full time.",
    "ftr": "Outcome at full time: H for a home win, D for a draw, A for an away win.",
    "hthg": "Goals of the home side at half time.",
    "htag": "Goals of the away side at half time.",
    "htr": "Who led at half time: H for the home side, A for the away side, D for neither.",
    "referee": "Name of the official in charge, as written.",
    **dict(
        zip(
            STATISTIC_COLUMNS,
            (
                f"{label} by the {venue} side."
                for label in _STATISTICS.values()
                for venue in VENUES
            ),
            strict=True,
        )
    ),
    **{
        source + code: f"{label} decimal odds on {outcome}."
        for source, label in _ODDS_SOURCE_LABELS.items()
        for code, outcome in {
            "h": "a home win",
            "d": "a draw",
            "a": "an away win",
        }.items()
    },
    "bts_over_2_5": "Decimal odds on three goals or more. Loads leave it null; the backfill job fills it.",
    "bts_under_2_5": "Decimal odds on two goals or fewer. Loads leave it null; the backfill job fills it.",
    "_extra_columns": "The line's other fields as a JSON object, or null if it has none.",
}

LEAGUES = {
    "league_code": "Short code by which files and matches name the league.",
    "league_name": "What the league is called. Names repeat across countries.",
    "country": "Where the league is played.",
    "tier": "Level in the country's pyramid; 1 is the top.",
}

STAGE_MATCHES = {
    name: RAW_MATCHES[raw]
    for name, raw in STAGED_TO_RAW_COLUMNS.items()
    if raw in RAW_MATCHES
} | {
    "match_id": "MD5 of the league, the date and both team names as they were written. The season is no part of it.",
    "match_date": "Day of the match; null if it could not be read.",
    "home_team": "The hosts' name without outer spaces.",
    "away_team": "The visitors' name without outer spaces.",
    "referee": "Name of the official in charge, without outer spaces.",
}

_LEAGUE_SEASON = {name: RAW_MATCHES[name] for name in ("league_code", "season_code")}

TEAM_MATCHES = {
    **{name: STAGE_MATCHES[name] for name in ("match_id", "match_date", "referee")},
    **_LEAGUE_SEASON,
    "team": "The side from whose view the row tells the match.",
    "opponent": "The other side.",
    "venue": "Where the team played: home or away.",
    "goals_scored": "The team's goals at full time.",
    "goals_conceded": "The opponent's goals at full time.",
    "goal_difference": "Goals scored less goals conceded; null if either is unknown.",
    "result": "W, D or L by the file's result code, not by the goals; null for an unknown code.",
    "points": "3 for a win, 1 for a draw and otherwise 0.",
    **{name: f"{label} by the team." for name, label in _STATISTICS.items()},
    **{
        f"{name}_against": f"{label} by the opponent."
        for name, label in _STATISTICS.items()
    },
    **{
        f"odds_{name}_{source}": f"{_ODDS_SOURCE_LABELS[prefix]} decimal odds on {outcome}."
        for source, prefix in {"b365": "b365", "pinnacle": "ps", "avg": "avg"}.items()
        for name, outcome in {
            "win": "the team winning",
            "draw": "a draw",
            "lose": "the team losing",
        }.items()
    },
}

TEAM_SEASONS = {
    "team": "The club whose season the row sums up.",
    **_LEAGUE_SEASON,
    "played": "Matches with a home score, including those whose result code is unknown.",
    "wins": "Matches won.",
    "draws": "Matches drawn.",
    "losses": "Matches lost.",
    "total_points": "Three for each win and one for each draw.",
    "goals_for": "Goals scored in all matches.",
    "goals_against": "Goals conceded in all matches.",
    "goal_difference": "Sum of the margins of the matches in which both scores are known.",
    "avg_goals_scored": "Goals scored per match.",
    "avg_goals_conceded": "Goals conceded per match.",
    "home_wins": "Matches won as hosts.",
    "away_wins": "Matches won as visitors.",
    "home_goals_for": "Goals scored as hosts.",
    "away_goals_for": "Goals scored as visitors.",
    **{
        f"avg_{name}": f"{_STATISTICS[name]} per match that has the figure."
        for name in STATISTIC_NAMES[:4]
    },
    **{
        f"total_{name}": f"{_STATISTICS[name]}; null if no match has the figure."
        for name in STATISTIC_NAMES[4:]
    },
    "clean_sheets": "Matches without a goal conceded.",
    "times_favoured_and_won": "Matches won as the market's favourite.",
    "times_favoured": "Matches in which the mean odds on the team were shorter than those on its opponent.",
    "season_start_date": "Day of the team's first dated match.",
    "season_end_date": "Day of the team's last dated match.",
    "points_per_game": "Points divided by matches played.",
    "win_pct": "Percentage of matches won.",
    "favourite_conversion_pct": "Percentage of matches as favourite that were won; null if there were none.",
}

LEAGUE_TABLES = TEAM_SEASONS | {
    "position": "Place by points, goal difference, goals and then name. No two teams share one.",
    "teams_in_league": "Number of teams in the league that season.",
    "zone": "What the place means: Champions League, Europa League, Mid-table or Relegation.",
}

HEAD_TO_HEAD = {
    "team_1": "The club whose name sorts first.",
    "team_2": "The club whose name sorts last.",
    "league_code": RAW_MATCHES["league_code"],
    "total_meetings": "Matches between the two, at either ground.",
    "team_1_wins": "Meetings that the first club won.",
    "team_2_wins": "Meetings that the second club won.",
    "draws": "Meetings that were drawn or have no valid result code.",
    "team_1_total_goals": "Goals of the first club in all meetings.",
    "team_2_total_goals": "Goals of the second club in all meetings.",
    "avg_goals_per_match": "Goals of both clubs per meeting.",
    "first_meeting": "Day of the earliest dated meeting.",
    "last_meeting": "Day of the latest dated meeting.",
    "seasons_as_rivals": "Number of season codes under which they met.",
}

REFEREE_STATS = {
    "referee": STAGE_MATCHES["referee"],
    "matches_officiated": "Played matches that name the referee.",
    "leagues": "Number of leagues worked in.",
    "seasons": "Number of season codes worked under.",
    "first_match": "Day of the earliest dated match.",
    "last_match": "Day of the latest dated match.",
    "avg_goals_per_match": "Goals of both sides per match.",
    **{
        f"avg_{name}_per_match": f"{_STATISTICS[name]} per match, in all."
        for name in ("yellows", "reds", "fouls")
    },
    **{
        f"total_{name}": f"{_STATISTICS[name]} by both sides, where both are known."
        for name in ("yellows", "reds")
    },
    "home_win_pct": "Percentage of the matches that the hosts won.",
    "draw_pct": "Percentage of the matches that were drawn.",
    "away_win_pct": "Percentage of the matches that the visitors won.",
}

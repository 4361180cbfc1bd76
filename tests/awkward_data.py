"""Small synthetic input tables in which nearly every row contains an edge case."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.schemas import ODDS_COLUMNS, STATISTIC_COLUMNS
from touchline.sources.inputs import INPUT_TABLES

TEAMS = ["Alder", "Birch", "Cedar", "Elm", "Fir", "Oak"]
EDGE_CASE_TEAMS = [
    None,
    "",
    " ",
    "Draw",
    " Alder",
    "alder",
    "Aldr",
    "Birch\t",
    "Fir\u00a0",
    "Ёлка",
    "\uffff",
    "🌲",
    "Oak'",
]
EDGE_CASE_DATES = [
    None,
    "",
    "31/02/20",
    "2020-08-01",
    "1/8/2020",
    "01/08/20 ",
    "01/08/20\n",
    "01/01/0000",
    "01/01/69",
]
EDGE_CASE_RESULTS = [None, "", "h", "H ", "X", "H", "A"]
REFEREES = [None, "", " ", "R One", " R One", "r one", "R Two", "R Three", "TBA", "TBA"]
EDGE_CASE_ODDS = [None, 0.0, 1.0, -2.0, 45.0, math.nan, math.inf]
EXTRA_COLUMNS_VALUES = [
    None,
    "",
    "not json",
    "[1, 2]",
    '{"season": "2018/2019"',
    '{"season": "2018/2019"} and more',
    '{"season": "2018/2019", "avg>2.5": 1.8, "avg<2.5": 2}',
    '{"season": 2018, "avg>2.5": "1.9", "avg<2.5": "1.95", "notes": "caf\\u00e9 \\ud83c\\udf32"}',
    '{"season": true, "avg>2.5": 1, "avg<2.5": 2.2, "b365>2.5": 1.7, "b365<2.5": 2.1}',
    '{"season": null, "avg>2.5": 1.5, "b365<2.5": 2.5, "attendance": 12e3}',
    '{"nested": {"season": 1999}, "avg>2.5": "x", "avg<2.5": [2], "": "nameless"}',
]
SEASONS = {
    "E0": ["9900", "0001", "0102", "2425"],
    "E1": ["9900", "0001", "0102", "cup", ""],
    "N1": ["0001", "2425"],
    "AMA": ["all", "all", "all", "0001"],
    "e0": ["0001"],
}


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = [_generate_match(rng) for _ in range(900)]
    history += [_generate_reloaded_match(rng, rng.choice(history)) for _ in range(700)]
    # Two distinct team pairs whose concatenated keys collide.
    history += [
        history[0] | {"hometeam": "A-B", "awayteam": "C"},
        history[0] | {"hometeam": "A", "awayteam": "B-C"},
    ]
    history += [_generate_reloaded_match(rng, history[1]) for _ in range(120)]
    updates = [_generate_match(rng) for _ in range(80)]
    updates += [
        _generate_reloaded_match(rng, rng.choice(history + updates)) for _ in range(300)
    ]
    return {
        "raw_matches": history,
        "raw_match_updates": [
            {"batch_no": rng.choice([-1, 2, 7])} | row for row in updates + updates[:40]
        ],
        "match_files": [_generate_download(rng, file_id) for file_id in range(160)],
        "leagues": [
            {
                "league_code": "E0",
                "league_name": ' The "Top", League ',
                "country": "Ardland",
                "tier": 1,
            },
            {"league_code": "E1", "league_name": "", "country": "Ardland", "tier": 2},
            {"league_code": "N1", "league_name": "\\N", "country": None, "tier": 1},
            {
                "league_code": "AMA",
                "league_name": None,
                "country": "unknown",
                "tier": None,
            },
            {
                "league_code": "#idle",
                "league_name": "Две\nстроки\\",
                "country": " ",
                "tier": -3,
            },
            {"league_code": "", "league_name": "NULL", "country": '""', "tier": 0},
        ],
        "league_feeds": [
            {"league_code": code, "feed": feed, "feed_label": "Ardland - League"}
            for code, feed in [
                ("E0", "main"),
                ("AMA", "extra"),
                ("N1", "Main"),
                ("ZZ", "main"),
            ]
        ],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in INPUT_TABLES:
        data = pa.Table.from_pylist(
            rows_by_table.get(table.name, []), to_arrow_schema(table.schema)
        )
        pq.write_table(data, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.08
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_load_time(rng: random.Random) -> datetime:
    minutes = rng.choice([0, 30, 60, 90.01, 200])
    return datetime(2025, 6, 1) + timedelta(
        days=rng.choice([-200, -1, 0, 30]), minutes=minutes
    )


def _source_url(league: str, season: str) -> str:
    return f"https://feed.example/{'new' if season == 'all' else 'seasons/' + season}/{league}.csv"


def _generate_match(rng: random.Random) -> dict:
    league = rng.choice([*SEASONS, "E0", "AMA", "AMA"])
    season = rng.choice(SEASONS[league])
    year = {"9900": "1999", "0102": "2001", "2425": "2024"}.get(season, "2000")
    home_goals = rng.randrange(4)
    away_goals = rng.randrange(3)
    return {
        "league_code": league,
        "season_code": season,
        "source_url": _source_url(league, season),
        "loaded_at": _random_load_time(rng),
        "div": rng.choice([None, "", "North", "South"]),
        "date": _maybe_edge_case(
            rng,
            f"{rng.randint(1, 9):02}/08/{year[rng.choice([0, 2]):]}",
            EDGE_CASE_DATES,
        ),
        "time": rng.choice([None, "15:00"]),
        "hometeam": _maybe_edge_case(rng, rng.choice(TEAMS), EDGE_CASE_TEAMS, 0.2),
        "awayteam": _maybe_edge_case(rng, rng.choice(TEAMS), EDGE_CASE_TEAMS, 0.2),
        "fthg": _maybe_edge_case(rng, home_goals, [None, -1, 12]),
        "ftag": _maybe_edge_case(rng, away_goals, [None]),
        "ftr": _maybe_edge_case(
            rng,
            "DHA"[(home_goals > away_goals) - (home_goals < away_goals)],
            EDGE_CASE_RESULTS,
        ),
        "hthg": rng.choice([None, 0, 0, 1]),
        "htag": rng.choice([None, 0, 0, 1]),
        "htr": rng.choice([None, "H", "D", "D", "A", "d"]),
        "referee": _maybe_edge_case(
            rng, rng.choice(REFEREES), [f"Rare {n}" for n in range(12)], 0.15
        ),
        **{
            name: _maybe_edge_case(rng, rng.randrange(9), [None, None, -1])
            for name in STATISTIC_COLUMNS
        },
        **{
            name: _maybe_edge_case(
                rng, rng.choice([1.25, 2.0, 2.5, 3.1, 4.0]), EDGE_CASE_ODDS
            )
            for name in ODDS_COLUMNS
        },
        "bts_over_2_5": _maybe_edge_case(rng, None, [1.5]),
        "bts_under_2_5": _maybe_edge_case(rng, None, [0.5]),
        "_extra_columns": rng.choice(EXTRA_COLUMNS_VALUES),
    }


def _generate_reloaded_match(rng: random.Random, row: dict) -> dict:
    """Return a copy of the match, often with the same load time, with up to three other non-key values changed."""
    other = _generate_match(rng)
    non_key_columns = [
        name
        for name in row
        if name not in ("league_code", "date", "hometeam", "awayteam")
    ]
    changed_columns = rng.sample(
        non_key_columns + ["fthg", "season_code", "referee"] * 8, rng.randrange(4)
    )
    return row | {
        name: other[name] for name in changed_columns + ["loaded_at"] * rng.randrange(2)
    }


HEADERS = [
    "Date",
    "HomeTeam",
    "AwayTeam",
    "FTHG",
    "FTAG",
    "FTR",
    " AS ",
    "AvgH",
    "Referee",
]
EDGE_CASE_HEADERS = [
    "",
    " ",
    "fthg",
    "Home",
    "HG",
    "Res",
    "Avg>2.5",
    '"Kick, ""Off"""',
    "NA",
    "as_",
    "\tÉTÉ  1\xa0",
    "[x]",
]
FIELDS = {
    "Date": ["14/08/93", "21/08/1993"],
    "HomeTeam": ["Alder", '"Birch, Old Boys"', "Cedar "],
    "AwayTeam": ['Elm "B"', "Fir", "Oak"],
    "FTR": ["H", "D", "A"],
}
EDGE_CASE_FIELDS = [
    *["", " ", "NA", '"NULL"', "na", '""'],
    *["x", "-", '"1,85"', "5/2", "2.0", " 3 ", "2.5", "+1", "-0", "007", ".5", "5."],
    *[
        "1e2",
        "1e999",
        "2147483648",
        "-2147483648",
        "0x1F",
        "1d",
        "Infinity",
        "\t1",
        "١",
        '"two\r\nlines"',
        "a\rb",
    ],
    *['"a""b"', '"closed"early', 'ends"', "\\", '"]"', '"1\n"'],
]


def _generate_download(rng: random.Random, file_id: int) -> dict:
    header = rng.sample(HEADERS, rng.randint(6, 9)) + rng.choices(
        EDGE_CASE_HEADERS, k=rng.randrange(5)
    )
    rng.shuffle(header)
    lines = [",".join(header)]
    for _ in range(rng.choice([0, 3, 12])):
        fields = [
            _maybe_edge_case(
                rng, rng.choice(FIELDS.get(name, "0123")), EDGE_CASE_FIELDS, 0.3
            )
            for name in header
        ]
        lines.append(
            ",".join(
                _maybe_edge_case(
                    rng,
                    fields,
                    [fields[:2], [*fields, ""], [], ["", "NA"], ['""']],
                    0.2,
                )
            )
        )
    newline = rng.choice(["\n", "\r\n"])
    body = (
        _maybe_edge_case(rng, "", ["\ufeff", "\n"], 0.3)
        + newline.join(lines)
        + rng.choice(["", newline])
    ).encode()
    corrupt_bodies = [
        None,
        b"",
        b"<html>\n</html>",
        body + b'\n1,"cut off',
        body.replace(b"Fir", b"F\xe9r\xf0\x9f"),
    ]
    league = rng.choice(["E0", "E1", "AMA"])
    return {
        "file_id": file_id,
        "source_url": _maybe_edge_case(
            rng,
            _source_url(league, rng.choice(SEASONS[league])),
            ["E0.csv", "x/9394/E0.txt"],
        ),
        "fetched_at": _random_load_time(rng),
        "http_status": _maybe_edge_case(rng, 200, [404, 500, None], 0.15),
        "content": _maybe_edge_case(rng, body, corrupt_bodies, 0.25),
    }

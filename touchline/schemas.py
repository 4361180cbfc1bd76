"""Schema definitions for the warehouse's input tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Source column names for home and away shots, shots on target, fouls, corners, yellow cards and red cards.
STATISTIC_COLUMNS = (
    "hs",
    "as_",
    "hst",
    "ast",
    "hf",
    "af",
    "hc",
    "ac",
    "hy",
    "ay",
    "hr",
    "ar",
)

# Odds column names combine a bookmaker (or the market maximum or average) with a home, draw or away suffix.
BOOKMAKERS = ("b365", "bw", "iw", "ps", "wh", "vc")
ODDS_COLUMNS = tuple(
    source + outcome for source in (*BOOKMAKERS, "max", "avg") for outcome in "hda"
)

# Results file fields that map to a dedicated landing column.
FILE_COLUMNS: dict[str, DataType] = {
    "div": TEXT,
    "date": TEXT,
    "time": TEXT,
    "hometeam": TEXT,
    "awayteam": TEXT,
    "fthg": INT,
    "ftag": INT,
    "ftr": TEXT,
    "hthg": INT,
    "htag": INT,
    "htr": TEXT,
    "referee": TEXT,
    **dict.fromkeys(STATISTIC_COLUMNS, INT),
    **dict.fromkeys(ODDS_COLUMNS, DOUBLE),
}

LANDING_SCHEMA = _build_schema(
    {
        "league_code": TEXT,
        "season_code": TEXT,
        "source_url": TEXT,
        "loaded_at": TIMESTAMP,
        **FILE_COLUMNS,
        "bts_over_2_5": DOUBLE,
        "bts_under_2_5": DOUBLE,
        "_extra_columns": TEXT,
    }
)
LANDING_COLUMNS = tuple(LANDING_SCHEMA.names)

UPDATES_SCHEMA = StructType([StructField("batch_no", INT), *LANDING_SCHEMA.fields])

DOWNLOADS_SCHEMA = _build_schema(
    {
        "file_id": LONG,
        "source_url": TEXT,
        "fetched_at": TIMESTAMP,
        "http_status": INT,
        "content": BinaryType(),
    }
)

LEAGUES_SCHEMA = _build_schema(
    {"league_code": TEXT, "league_name": TEXT, "country": TEXT, "tier": INT}
)

FEEDS_SCHEMA = _build_schema({"league_code": TEXT, "feed": TEXT, "feed_label": TEXT})

LEAGUE_SEASON = ("league_code", "season_code")
TEAM_SEASON = (*LEAGUE_SEASON, "team")

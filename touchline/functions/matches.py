"""SQL expressions for match keys and landing row validation."""

from touchline.functions.calendar import parse_match_date
from touchline.functions.sql import sql_literals

# Home win, draw, away win.
RESULT_CODES = ("H", "D", "A")


def concat_key(*parts: str) -> str:
    """Concatenate key parts with '-', replacing nulls with a placeholder to preserve their position."""
    null_safe_parts = ", ".join(
        f"coalesce(cast({part} AS STRING), '<null>')" for part in parts
    )
    return f"concat_ws('-', {null_safe_parts})"


def surrogate_key(*parts: str) -> str:
    """Return the MD5 hash of the key built by ``concat_key``."""
    return f"md5({concat_key(*parts)})"


def is_result_code(code: str) -> str:
    """Check that a value is exactly H, D or A; return false for null."""
    return f"({code} IS NOT NULL AND {code} IN ({sql_literals(RESULT_CODES)}))"


# The key uses the raw landing values and excludes the season, because the same match can reappear in the
# next season's file.
_KEY_PARTS = ("league_code", "date", "hometeam", "awayteam")
MATCH_KEY = concat_key(*_KEY_PARTS)
MATCH_ID = surrogate_key(*_KEY_PARTS)

HAS_TEAMS = "(hometeam IS NOT NULL AND awayteam IS NOT NULL)"
IS_PLAYED = f"({HAS_TEAMS} AND fthg IS NOT NULL)"

# Reason a landing row does not count as a played match; null for played matches.
UNPLAYED_REASON = (
    f"CASE WHEN NOT {HAS_TEAMS} THEN 'no_team' WHEN fthg IS NULL THEN 'no_score' END"
)

HAS_BAD_DATE = f"({parse_match_date('date')} IS NULL)"
HAS_BAD_RESULT = f"(NOT {is_result_code('ftr')})"

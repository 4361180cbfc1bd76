"""SQL expressions for match dates and season codes."""

# Season code for leagues that publish all seasons in a single file.
ALL_SEASONS = "all"

# Two-digit years at or above the pivot are 19xx; lower ones are 20xx.
CENTURY_PIVOT = "70"


def _four_digit_year(year: str) -> str:
    return f"lpad({year}, 4, if({year} >= '{CENTURY_PIVOT}', '19', '20'))"


def parse_match_date(text: str) -> str:
    """Strictly parse a DD/MM/YYYY or DD/MM/YY date; return null for other formats and invalid dates."""
    year = _four_digit_year(f"substr({text}, 7)")
    return rf"""CASE WHEN {text} RLIKE r'^\d\d/\d\d/(?!0000)(\d\d)?\d\d\z'
        THEN try_cast(concat_ws('-', {year}, substr({text}, 4, 2), substr({text}, 1, 2)) AS DATE) END"""


def parse_date_lenient(text: str) -> str:
    """Parse a date on a best-effort basis, allowing ISO order, dots, dashes, unpadded parts and outer whitespace."""
    day_first = rf"regexp_replace({text}, r'^\s*(\d{{4}})[-./](\d\d?)[-./](\d\d?)\s*\z', '$3/$2/$1')"
    day, month, year = (
        rf"regexp_extract({day_first}, r'^\s*(\d\d?)[-./](\d\d?)[-./]((?:[1-9]\d)?\d\d)\s*\z', {group_index})"
        for group_index in (1, 2, 3)
    )
    return f"try_cast(concat_ws('-', {_four_digit_year(year)}, {month}, {day}) AS DATE)"


def normalise_date(text: str) -> str:
    """Reformat a valid YYYY-MM-DD, D/M/Y or D.M.Y date as DD/MM/YYYY, ignoring surrounding spaces.

    Other values are returned unchanged.
    """
    day_first = (
        rf"regexp_replace(trim({text}), r'^(\d{{4}})-(\d\d)-(\d\d)\z', '$3/$2/$1')"
    )
    day, month, year = (
        rf"regexp_extract({day_first}, r'^(\d\d?)([./])(\d\d?)\2((?!0000)(?:\d\d)?\d\d)\z', {group_index})"
        for group_index in (1, 3, 4)
    )
    parts = [f"lpad({day}, 2, '0')", f"lpad({month}, 2, '0')", _four_digit_year(year)]
    is_valid_date = (
        f"try_cast(concat_ws('-', {', '.join(reversed(parts))}) AS DATE) IS NOT NULL"
    )
    # Fast path: nearly all dates need at most a century prefix, so they skip the more expensive regexes.
    return f"""CASE WHEN {parse_match_date(text)} IS NOT NULL
            THEN concat(left({text}, 6), {_four_digit_year(f"substr({text}, 7)")})
        WHEN {is_valid_date} THEN concat_ws('/', {", ".join(parts)}) ELSE {text} END"""


def season_code(start_year: str) -> str:
    """Return the season code for a start year, e.g. '9900' for 1999."""
    return f"format_string('%02d%02d', {start_year} % 100, ({start_year} + 1) % 100)"


def season_start_year(code: str) -> str:
    """Return the start year of a four-digit season code, or null for any other code."""
    year = _four_digit_year(f"substr({code}, 1, 2)")
    return rf"CASE WHEN {code} RLIKE r'^\d\d\d\d\z' THEN try_cast({year} AS INT) END"


def feed_type(code: str) -> str:
    """Return 'extra' for leagues published as a single file and 'main' for those with one file per season."""
    return f"if({code} = '{ALL_SEASONS}', 'extra', 'main')"

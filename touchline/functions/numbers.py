"""Strict number parsing, and arithmetic that behaves the same with ANSI mode on or off."""

# Spark's cast also accepts 'NaN', 'Infinity', '1d' and hexadecimal, none of which is a valid number in a source file.
_NUMERIC_PATTERN = r"r'^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z'"

# Fast path: nearly all values match these patterns. They cannot overflow, so they skip the more expensive checks.
_SHORT_INTEGER_PATTERN = r"r'^\d{1,9}+\z'"
_SHORT_DECIMAL_PATTERN = r"r'^\d{1,9}+\.?+\d{0,9}+\z'"

INFINITY = "double('inf')"


def parse_double(text: str) -> str:
    """Parse a decimal string as a double, ignoring surrounding spaces; return null on invalid input or overflow."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"""CASE WHEN {text} RLIKE {_SHORT_DECIMAL_PATTERN} OR ({text} RLIKE {_NUMERIC_PATTERN} AND abs({value}) < {INFINITY})
        THEN {value} END"""


def parse_int(text: str) -> str:
    """Parse like ``parse_double``, but accept only integral values that fit an int: '2.0' is 2 and '2.5' is null.

    A value is integral if its exponent puts the decimal point after its last non-zero digit. This is checked on
    the string because a double lacks the precision.
    """
    mantissa = rf"regexp_extract({text}, r'[\d.]+', 0)"
    digits = f"trim(TRAILING '0' FROM replace({mantissa}, '.', ''))"
    exponent = (
        rf"coalesce(try_cast(regexp_extract({text}, r'[eE]([+-]?\d+)') AS DOUBLE), 0)"
    )
    is_integral = f"({digits} = '' OR length({digits}) <= length(substring_index({mantissa}, '.', 1)) + {exponent})"
    return f"""CASE WHEN {text} RLIKE {_SHORT_INTEGER_PATTERN} THEN try_cast({text} AS INT)
        WHEN {text} RLIKE {_NUMERIC_PATTERN} AND {is_integral} THEN try_cast(try_cast({text} AS DOUBLE) AS INT) END"""


def sum_home_away(home: str, away: str) -> str:
    """Sum the home and away values as a bigint; return null if either is null."""
    return f"(bigint({home}) + {away})"


def percentage(numerator: str, denominator: str) -> str:
    """Return a percentage rounded to one decimal place, or null if the denominator is zero.

    Multiplying before dividing keeps exact halves free of floating-point error, so they round up correctly.
    """
    return f"round(try_divide(100 * {numerator}, {denominator}), 1)"

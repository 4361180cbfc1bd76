"""SQL expressions for parsing CSV text stored in a column, which Spark's CSV reader cannot read.

``from_csv`` needs one record per row and one schema for all rows, while every results file has its own
header. Every repeated group in the patterns is possessive, so matching takes linear time and constant stack
space regardless of field length.
"""

from touchline.functions.sql import sql_literals

# Values treated as null in results files, in addition to the empty string.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_RECORD_PARTS = (
    r'[^"\r\n]+',  # unquoted text and commas
    rf'(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"',  # a quoted field, which may span lines
    r'(?<=[^,\n])"',  # a literal quote inside a field
    r"\r(?!\n)",  # a carriage return that is not part of a CRLF
)
_RECORD_PATTERN = rf"\G(?:\r?\n)*+((?:{'|'.join(_RECORD_PARTS)})*+)(?=\r?\n|\z)"
_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}")?+[^,]*)'
_QUOTED_PREFIX_PATTERN = rf'^"({_QUOTED_CONTENT_PATTERN})"'


def decode_text(content: str) -> str:
    """Decode bytes as UTF-8, stripping the byte-order mark and replacing invalid bytes with U+FFFD."""
    without_bom = (
        f"if(substr({content}, 1, 3) = X'EFBBBF', substr({content}, 4), {content})"
    )
    return f"make_valid_utf8(cast({without_bom} AS STRING))"


def split_records(text: str) -> str:
    """Split CSV text into records, skipping empty lines; return null if a quoted field is unterminated.

    Each match must start where the last one ended, and only the end of the text matches as an empty record.
    """
    return f"""transform(array(regexp_extract_all({text}, r'{_RECORD_PATTERN}')),
        found -> CASE WHEN try_element_at(found, -1) = '' THEN array_remove(found, '') END)[0]"""


def split_fields(record: str) -> str:
    """Split a record into fields, unquoting them without trimming whitespace."""
    unquoted = f"""concat(replace(regexp_extract(written, r'{_QUOTED_PREFIX_PATTERN}'), '""', '"'),
        regexp_replace(written, r'{_QUOTED_PREFIX_PATTERN}', ''))"""
    return f"""if(contains({record}, '"'),
        transform(regexp_extract_all(concat(',', {record}), r'{_FIELD_PATTERN}'),
            written -> if(startswith(written, '"'), {unquoted}, written)),
        split({record}, ','))"""


def has_value(field: str) -> str:
    """Check that a field is neither empty nor a null marker; return null for a missing field."""
    return f"({field} != '' AND {field} NOT IN ({sql_literals(NULL_MARKERS)}))"


def field_text(field: str) -> str:
    """Return the untrimmed field, or null if it is missing, empty or a null marker."""
    return f"CASE WHEN {has_value(field)} THEN {field} END"

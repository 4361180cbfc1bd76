"""Pure-Python, character-by-character reference implementation for testing the Spark CSV loader."""

import math
import re
from dataclasses import dataclass, field
from decimal import Decimal

import pyarrow.parquet as pq

from touchline.functions.csv_text import NULL_MARKERS
from touchline.schemas import DOUBLE, FILE_COLUMNS, INT, LANDING_COLUMNS


@dataclass
class ParsedFile:
    download: dict
    status: str
    league_code: str | None = None
    season_code: str | None = None
    header: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    kept: list[dict[str, str]] = field(default_factory=list)
    long_rows: int = 0
    blank_rows: int = 0

    @property
    def file_id(self) -> int:
        return self.download["file_id"]

    def landing_rows(self) -> list[dict]:
        """Return rows keyed by landing column, with ``_extra_columns`` as a dict of strings."""
        lineage = [
            self.league_code,
            self.season_code,
            self.download["source_url"],
            self.download["fetched_at"],
        ]
        rows = []
        for record in self.kept:
            typed_values = [cast_value(name, record.get(name)) for name in FILE_COLUMNS]
            extra_columns = {
                name: text for name, text in record.items() if name not in FILE_COLUMNS
            }
            rows.append(
                dict(
                    zip(
                        LANDING_COLUMNS,
                        [*lineage, *typed_values, None, None, extra_columns or None],
                        strict=True,
                    )
                )
            )
        return rows


def parse_records(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if a quoted field is unterminated."""
    rows = []
    fields = [""]
    state = "line start"
    pos = 0
    while pos < len(text):
        char, pos = text[pos], pos + 1
        if state == "quoted":
            if char != '"':
                fields[-1] += char
            elif text[pos : pos + 1] == '"':
                fields[-1], pos = fields[-1] + '"', pos + 1
            else:
                state = "plain"
        elif char == "\r" and text[pos : pos + 1] == "\n":
            continue
        elif char == "\n":
            rows += [] if state == "line start" else [fields]
            fields, state = [""], "line start"
        elif char == ",":
            fields, state = [*fields, ""], "field start"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + char, "plain"
    if state == "quoted":
        return None
    return rows if state == "line start" else [*rows, fields]


def cast_value(column: str, text: str | None):
    if text is None or FILE_COLUMNS[column] not in (INT, DOUBLE):
        return text
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    ):
        return None
    if FILE_COLUMNS[column] == DOUBLE:
        return float(text) if math.isfinite(float(text)) else None
    number = Decimal(text)
    return int(number) if -(2**31) <= number < 2**31 and number == int(number) else None


def parse(download: dict, aliases: dict[str, str] | None = None) -> ParsedFile:
    url_match = re.fullmatch(r".*/([^/]+)/([^/]+)\.csv", download["source_url"])
    if download["http_status"] == 404:
        return ParsedFile(download, "missing")
    if download["http_status"] != 200 or download["content"] is None or not url_match:
        return ParsedFile(download, "failed")
    rows = parse_records(
        download["content"].decode("utf-8", "replace").removeprefix("\ufeff")
    )
    if not rows:
        return ParsedFile(download, "unreadable" if rows is None else "empty")

    normalised = [
        raw_name.strip().lower().replace(" ", "_") or f"unnamed:_{i}"
        for i, raw_name in enumerate(rows[0])
    ]
    normalised = ["as_" if name == "as" else name for name in normalised]
    names = [
        f"{name}.{normalised[:i].count(name)}" if name in normalised[:i] else name
        for i, name in enumerate(normalised)
    ]
    applicable_aliases = {
        old: new for old, new in (aliases or {}).items() if new not in names
    }
    names = [applicable_aliases.get(name, name) for name in names]

    parsed = ParsedFile(
        download,
        "empty",
        url_match[2],
        "all" if url_match[1] == "new" else url_match[1],
        rows[0],
        names,
    )
    for fields in rows[1:]:
        record = {
            name: text
            for name, text in zip(names, fields)
            if text and text not in NULL_MARKERS
        }
        if len(fields) > len(names):
            parsed.long_rows += 1
        elif not record:
            parsed.blank_rows += 1
        else:
            parsed.kept.append(record)
            parsed.status = "loaded"
    return parsed


def parse_all(data_dir: str, aliases: dict[str, str] | None = None) -> list[ParsedFile]:
    return [
        parse(row, aliases)
        for row in pq.read_table(f"{data_dir}/match_files.parquet").to_pylist()
    ]


def landing_rows(data_dir: str, aliases: dict[str, str] | None = None) -> list[dict]:
    return [row for file in parse_all(data_dir, aliases) for row in file.landing_rows()]

"""Parse downloaded results files, using each file's own header.

Each download is one row, so a single task must find its record boundaries. The records are then repartitioned
in blocks, which distributes the expensive work of splitting, validating and casting fields across the cluster
regardless of file size skew. A bad file is reported through its status and never fails the job.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from touchline.functions.calendar import ALL_SEASONS
from touchline.functions.csv_text import (
    decode_text,
    field_text,
    has_value,
    split_fields,
    split_records,
)
from touchline.functions.json_text import json_string, json_value
from touchline.functions.numbers import parse_double, parse_int
from touchline.functions.sql import evaluate_once, exprs, sql_literals
from touchline.schemas import FILE_COLUMNS
from touchline.sources.headers import apply_aliases, normalize_headers
from touchline.sources.manifest import EXTRA_FOLDER

RECORDS_PER_BLOCK = 1000

# Columns that uniquely identify a download.
DOWNLOAD_KEY = ("file_id", "source_url", "fetched_at")

_FILE_METADATA_COLUMNS = (*DOWNLOAD_KEY, "league_code", "season_code")
_URL_PATTERN = r"r'/([^/]+)/([^/]+)\.csv\z'"
_KNOWN_COLUMNS_SQL = sql_literals(FILE_COLUMNS)

# Expressions over a block's ``records`` and column ``names``, and over one record's ``fields``.
_PARSED_ROWS_EXPR = f"transform(records, record -> {split_fields('record')})"
_HAS_TOO_MANY_FIELDS = "size(fields) > size(names)"
_IS_VALID_ROW = (
    f"NOT {_HAS_TOO_MANY_FIELDS} AND exists(fields, field -> {has_value('field')})"
)
_VALID_ROWS_EXPR = f"filter({_PARSED_ROWS_EXPR}, fields -> {_IS_VALID_ROW})"

_PARSERS = {"string": field_text, "int": parse_int, "double": parse_double}
_COLUMNS_BY_TYPE = {
    dtype: [
        name
        for name, column_type in FILE_COLUMNS.items()
        if column_type.simpleString() == dtype
    ]
    for dtype in _PARSERS
}


def tag_lineage(downloads: DataFrame) -> DataFrame:
    """Add ``league_code`` and ``season_code`` from a URL ending in /FOLDER/NAME.csv; both are null for other URLs."""
    folder, file_stem = (
        f"nullif(regexp_extract(source_url, {_URL_PATTERN}, {group}), '')"
        for group in (1, 2)
    )
    season_expr = f"if({folder} = '{EXTRA_FOLDER}', '{ALL_SEASONS}', {folder})"
    return downloads.selectExpr(
        "*", f"{file_stem} AS league_code", f"{season_expr} AS season_code"
    )


def split_into_record_blocks(
    downloads: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Split each download into numbered blocks of unparsed ``records`` and repartition the blocks evenly.

    Each block includes its file's column ``names``. A file without records yields one empty block, with the
    failure reason in ``fault`` if it could not be read.
    """
    last_block_expr = f"greatest(array_size(records) - 2, 0) DIV {records_per_block}"
    block_expr = f"coalesce(slice(records, 2 + n * {records_per_block}, {records_per_block}), array())"
    return (
        _split_files(downloads)
        .selectExpr(
            *_FILE_METADATA_COLUMNS,
            "fault",
            "records",
            f"{normalize_headers('header')} AS names",
        )
        .selectExpr(
            *_FILE_METADATA_COLUMNS,
            "fault",
            "names",
            f"posexplode(transform(sequence(0, int({last_block_expr})), n -> {block_expr})) AS (block_no, records)",
        )
        .repartition("file_id", "block_no")
    )


def summarize_file_status(blocks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each file's load status and its counts of records that are valid, have too many fields or are blank.

    ``status`` is 'missing', 'failed', 'unreadable', 'empty' or 'loaded'. ``extra_columns`` lists additional
    file-level columns to include.
    """
    outcome_expr = f"CASE WHEN {_HAS_TOO_MANY_FIELDS} THEN 'long' WHEN {_IS_VALID_ROW} THEN 'kept' ELSE 'blank' END"
    group_columns = (*_FILE_METADATA_COLUMNS, "fault", *extra_columns)
    outcomes = ("kept", "long", "blank")
    classified_df = blocks.selectExpr(
        *group_columns,
        f"transform({_PARSED_ROWS_EXPR}, fields -> {outcome_expr}) AS fates",
    )
    counts_by_block = classified_df.selectExpr(
        *group_columns,
        *(
            f"size(filter(fates, fate -> fate = '{outcome}')) AS {outcome}"
            for outcome in outcomes
        ),
    )
    counts_by_file = counts_by_block.groupBy(*group_columns).agg(
        *exprs(*(f"sum({outcome}) AS {outcome}_rows" for outcome in outcomes))
    )
    status_expr = "coalesce(fault, if(kept_rows > 0, 'loaded', 'empty')) AS status"
    return counts_by_file.selectExpr(
        *_FILE_METADATA_COLUMNS,
        status_expr,
        *(f"{outcome}_rows" for outcome in outcomes),
        *extra_columns,
    )


def landing_rows(
    blocks: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse valid records into the landing schema.

    Fields are mapped to columns by name, applying ``aliases`` if given. Unparsable numbers become null,
    and unmapped fields are stored in the JSON object ``_extra_columns``.
    """
    extra_fields_expr = _filter_header_fields_expr(
        f"name NOT IN ({_KNOWN_COLUMNS_SQL})"
    )
    aliased_df = blocks.selectExpr(
        *_FILE_METADATA_COLUMNS,
        "records",
        f"{apply_aliases('names', aliases or {})} AS names",
    )
    indexed_df = aliased_df.selectExpr(
        "*",
        *(
            f"transform(array({sql_literals(names)}), name -> int(array_position(names, name)) - 1) AS {dtype}_places"
            for dtype, names in _COLUMNS_BY_TYPE.items()
        ),
        f"transform({extra_fields_expr}, other -> struct(other.place, {json_string('other.name')} AS key)) AS others",
    )

    # One loop per type, rather than 48 expressions, keeps the generated code small enough for the JIT compiler.
    value_expr = "get(fields, other.place)"
    json_member_expr = f"CASE WHEN {has_value(value_expr)} THEN concat(other.key, ': ', {json_value(value_expr)}) END"
    typed_df = indexed_df.selectExpr(
        "*", f"explode({_VALID_ROWS_EXPR}) AS fields"
    ).selectExpr(
        *_FILE_METADATA_COLUMNS,
        *(
            f"transform({dtype}_places, place -> {parse('get(fields, place)')}) AS {dtype}_values"
            for dtype, parse in _PARSERS.items()
        ),
        f"concat_ws(', ', transform(others, other -> {json_member_expr})) AS members",
    )
    column_exprs = {
        name: f"{dtype}_values[{i}]"
        for dtype, names in _COLUMNS_BY_TYPE.items()
        for i, name in enumerate(names)
    }
    return typed_df.selectExpr(
        "league_code",
        "season_code",
        "source_url",
        "fetched_at AS loaded_at",
        *(f"{column_exprs[name]} AS {name}" for name in FILE_COLUMNS),
        "double(NULL) AS bts_over_2_5",
        "double(NULL) AS bts_under_2_5",
        "if(members = '', NULL, concat('{', members, '}')) AS _extra_columns",
    )


def extract_loaded_headers(downloads: DataFrame) -> DataFrame:
    """Return the raw ``header`` and normalized column ``names`` of each file with at least one valid record.

    Field splitting stops at the first valid record.
    """
    is_valid_expr = (
        f"exists(array({split_fields('record')}), fields -> {_IS_VALID_ROW})"
    )
    readable_files = evaluate_once(
        _split_files(downloads).filter("fault IS NULL"),
        names=normalize_headers("header"),
    )
    loaded_files = readable_files.filter(
        f"exists(slice(records, 2, size(records)), record -> {is_valid_expr})"
    )
    return loaded_files.select(*_FILE_METADATA_COLUMNS, "header", "names")


def build_header_mapping(downloads: DataFrame) -> DataFrame:
    """Return one row per header field of each loaded file, with its normalized column name."""
    headers = extract_loaded_headers(downloads)
    fields = headers.selectExpr(
        "file_id", "posexplode(arrays_zip(header, names)) AS (field_no, field)"
    )
    return fields.selectExpr(
        "file_id",
        "field_no",
        "field.header AS raw_name",
        "field.names AS column_name",
        f"field.names IN ({_KNOWN_COLUMNS_SQL}) AS is_known",
    )


def extract_extra_column_values(blocks: DataFrame) -> DataFrame:
    """Return every value that has no landing column, by file, record and column name."""
    return _extract_field_values(blocks, f"name NOT IN ({_KNOWN_COLUMNS_SQL})")


def find_unparsable_numbers(blocks: DataFrame) -> DataFrame:
    """Return values that fail numeric parsing and load as null, with their count and first record number."""
    int_columns = sql_literals(_COLUMNS_BY_TYPE["int"])
    double_columns = sql_literals(_COLUMNS_BY_TYPE["double"])
    is_unparsable_expr = f"""if(column_name IN ({int_columns}),
        {parse_int('field_value')} IS NULL, {parse_double('field_value')} IS NULL)"""
    unparsable_df = _extract_field_values(
        blocks, f"name IN ({int_columns}, {double_columns})"
    ).filter(is_unparsable_expr)
    return (
        unparsable_df.withColumnRenamed("field_value", "raw_value")
        .groupBy("file_id", "column_name", "raw_value")
        .agg(*exprs("count(*) AS cells", "min(record_no) AS first_record_no"))
    )


def _split_files(downloads: DataFrame) -> DataFrame:
    """Return one row per download with its ``records``, ``header`` fields and failure reason (``fault``), if any."""
    fetch_error_expr = """CASE WHEN http_status = 404 THEN 'missing'
        WHEN NOT http_status <=> 200 OR content IS NULL OR league_code IS NULL THEN 'failed' END"""
    tagged_df = tag_lineage(downloads).selectExpr("*", f"{fetch_error_expr} AS fault")
    records_expr = (
        f"CASE WHEN fault IS NULL THEN {split_records(decode_text('content'))} END"
    )
    return evaluate_once(tagged_df, records=records_expr).selectExpr(
        *_FILE_METADATA_COLUMNS,
        "coalesce(fault, if(records IS NULL, 'unreadable', NULL)) AS fault",
        f"{split_fields('get(records, 0)')} AS header",
        "records",
    )


def _filter_header_fields_expr(condition: str) -> str:
    """Build an expression for the index (``place``) and ``name`` of each header field matching ``condition``."""
    return f"array_compact(transform(names, (name, place) -> if({condition}, struct(place, name), NULL)))"


def _extract_field_values(blocks: DataFrame, condition: str) -> DataFrame:
    """Return non-null values of the fields matching ``condition``, numbering valid records from 1 within each file."""
    indexed_df = blocks.selectExpr(
        "*", f"{_filter_header_fields_expr(condition)} AS wanted"
    )
    valid_rows = indexed_df.selectExpr(
        "file_id",
        "block_no",
        "wanted",
        f"posexplode({_VALID_ROWS_EXPR}) AS (offset, fields)",
    )
    field_values = (
        valid_rows.selectExpr("*", "inline(wanted)")
        .selectExpr(
            "file_id",
            "block_no",
            "offset",
            "name AS column_name",
            "get(fields, place) AS field_value",
        )
        .filter(has_value("field_value"))
    )
    block_offsets = blocks.selectExpr(
        "file_id", "block_no", f"size({_VALID_ROWS_EXPR}) AS kept"
    ).selectExpr(
        "file_id",
        "block_no",
        "sum(kept) OVER (PARTITION BY file_id ORDER BY block_no) - kept + 1 AS start",
    )
    return field_values.join(block_offsets, ["file_id", "block_no"]).selectExpr(
        "file_id", "start + offset AS record_no", "column_name", "field_value"
    )

"""Chunked reading of results files that are too large for a single task.

Quoted fields can span lines, so record boundaries cannot be determined from a chunk alone. Each chunk is therefore
parsed twice, starting outside and inside quotes. A pass over just the two resulting flags resolves each chunk's
final quote state, and a chunk that ends inside quotes is concatenated with the next.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.csv_text import split_fields, split_records
from touchline.functions.sql import exprs
from touchline.runtime import broadcast_if_small, checkpoint, materialize_to_parquet
from touchline.sources.downloads import FILE_SIZE, FILE_URI
from touchline.sources.folders import escape_glob
from touchline.sources.headers import normalize_headers
from touchline.sources.match_files import (
    RECORDS_PER_BLOCK,
    DOWNLOAD_KEY,
    split_into_record_blocks,
    tag_lineage,
)

MAX_WHOLE_FILE_BYTES = 32 * 2**20


def read_folder_blocks(
    downloads: DataFrame,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    chunk_lines: int = RECORDS_PER_BLOCK,
) -> DataFrame:
    """Split files from ``read_download_folder`` into record blocks without loading a whole large file in one task.

    Records match ``split_into_record_blocks``, except that a carriage return ending a large file is a line terminator.
    """
    small_file_blocks = split_into_record_blocks(
        downloads.filter(f"{FILE_SIZE} <= {max_whole_bytes}")
    )
    large_files = checkpoint(
        tag_lineage(
            downloads.filter(f"{FILE_SIZE} > {max_whole_bytes}").drop("content")
        )
    )
    paths = [row.source_url for row in large_files.select("source_url").collect()]
    if not paths:
        return small_file_blocks

    blocks = materialize_to_parquet(
        _assemble_records(
            materialize_to_parquet(
                _read_line_chunks(downloads.sparkSession, paths, chunk_lines)
            )
        )
    )
    header_aggs = exprs(
        "min(block_no) AS first_block", "min_by(records[0], block_no) AS first_record"
    )
    headers = blocks.filter("size(records) > 0").groupBy(FILE_URI).agg(*header_aggs)
    files = large_files.join(headers, FILE_URI, "left").selectExpr(
        "*", f"{split_fields('first_record')} AS header"
    )
    files = files.selectExpr("*", f"{normalize_headers('header')} AS names")
    large_file_blocks = blocks.join(
        broadcast_if_small(files, len(paths), row_bytes=2**14), FILE_URI
    ).selectExpr(
        *DOWNLOAD_KEY,
        "league_code",
        "season_code",
        "CASE WHEN league_code IS NULL THEN 'failed' WHEN never_closes THEN 'unreadable' END AS fault",
        "names",
        "block_no",
        """CASE WHEN league_code IS NULL THEN array()
            WHEN block_no = first_block THEN slice(records, 2, size(records)) ELSE records END AS records""",
    )
    return small_file_blocks.unionByName(large_file_blocks)


def _read_line_chunks(
    spark: SparkSession, paths: list[str], chunk_lines: int
) -> DataFrame:
    """Read the ``text`` of each ``chunk`` and flag whether it ends inside quotes for each initial quote state."""
    lines = spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n"
    ).selectExpr(
        f"_metadata.file_path AS {FILE_URI}",
        "_metadata.file_block_start AS range_start",
        "monotonically_increasing_id() AS line_no",
        "value",
    )
    chunk_expr = f"struct(range_start, line_no DIV {chunk_lines} AS chunk_no) AS chunk"
    text_expr = r"make_valid_utf8(array_join(sort_array(collect_list(struct(line_no, value))).value, '\n')) || '\n' AS text"
    chunks = lines.groupBy(FILE_URI, *exprs(chunk_expr)).agg(*exprs(text_expr))
    split_unquoted = split_records("text")
    split_quoted = split_records("""'"' || text""")
    return chunks.selectExpr(
        "*",
        f"{split_unquoted} IS NULL AS opens",
        f"{split_quoted} IS NULL AS stays_open",
    )


def _assign_block_numbers(chunks: DataFrame) -> DataFrame:
    """Assign each chunk a ``block_no`` so blocks end outside quotes, except in files flagged ``never_closes``.

    A chunk preserves the quote state, toggles it, or resets it to a fixed value. Its final state is therefore the
    value of the most recent reset, inverted once for each toggle since.
    """
    running_window = (
        f"OVER (PARTITION BY {FILE_URI} ORDER BY chunk ROWS UNBOUNDED PRECEDING)"
    )
    last_reset_expr = (
        f"last(if(opens = stays_open, opens != flipped, NULL), true) {running_window}"
    )
    return (
        chunks.selectExpr(
            "*",
            f"count_if(opens AND NOT stays_open) {running_window} % 2 = 1 AS flipped",
        )
        .selectExpr("*", f"int(flipped = coalesce({last_reset_expr}, false)) AS closed")
        .selectExpr(
            "*",
            f"max_by(closed, chunk) OVER (PARTITION BY {FILE_URI}) = 0 AS never_closes",
        )
        .selectExpr(
            "*",
            f"if(never_closes, 0, int(sum(closed) {running_window}) - closed) AS block_no",
        )
        .select(FILE_URI, "chunk", "never_closes", "block_no")
    )


def _assemble_records(chunks: DataFrame) -> DataFrame:
    """Combine chunks into blocks of ``records``. A file with an unterminated quote yields a single empty block."""
    numbered_chunks = chunks.join(
        _assign_block_numbers(chunks).hint("merge"), [FILE_URI, "chunk"]
    )
    text_expr = "array_join(sort_array(collect_list(if(never_closes, NULL, struct(chunk, text)))).text, '') AS text"
    blocks = numbered_chunks.groupBy(FILE_URI, "never_closes", "block_no").agg(
        *exprs(text_expr)
    )
    return blocks.selectExpr("* EXCEPT (text)", f"{split_records('text')} AS records")

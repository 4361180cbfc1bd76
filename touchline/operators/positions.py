"""Flag Parquet rows by file position, using broadcast bitmaps to avoid shuffling the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import exprs
from touchline.runtime import COMPRESSION, fits_broadcast, materialize_to_parquet

POSITION_COLUMNS = ("_file", "_row")
POSITION_EXPRS = ("_metadata.file_path AS _file", "_metadata.row_index AS _row")

# Number of 64-bit words per bitmap. Each bitmap covers a contiguous range of rows in one file.
_WORDS_PER_BITMAP = 128
_BITMAP_INDEX_EXPR = f"_row DIV {64 * _WORDS_PER_BITMAP} AS _run"
_WORD_INDEX_EXPR = f"int(_row DIV 64 % {_WORDS_PER_BITMAP})"
_BIT_MASK_EXPR = "shiftleft(1L, int(_row % 64))"


def with_position_flags(
    rows: DataFrame, positions: DataFrame, **flags: str
) -> DataFrame | None:
    """Add a boolean column per flag, or return None if the bitmaps are too large to broadcast.

    A flag is true if ``positions`` has a row with the same ``POSITION_COLUMNS`` that satisfies the flag's condition.
    """
    word_exprs = (
        f"bit_or(if({condition}, {_BIT_MASK_EXPR}, 0L)) AS {name}"
        for name, condition in flags.items()
    )
    words = positions.groupBy(
        "_file", *exprs(_BITMAP_INDEX_EXPR, f"{_WORD_INDEX_EXPR} AS _at")
    ).agg(*exprs(*word_exprs))
    sparse_exprs = (
        f"map_from_entries(collect_list((_at, {name}))) AS {name}" for name in flags
    )
    sparse_bitmaps = words.groupBy("_file", "_run").agg(*exprs(*sparse_exprs))
    dense_exprs = (
        f"transform(sequence(0, {_WORDS_PER_BITMAP - 1}), n -> coalesce({name}[n], 0L)) AS {name}"
        for name in flags
    )
    bitmaps = materialize_to_parquet(
        sparse_bitmaps.selectExpr("_file", "_run", *dense_exprs), COMPRESSION
    )
    if not fits_broadcast(
        bitmaps.count(), row_bytes=8 * _WORDS_PER_BITMAP * len(flags) + 256
    ):
        return None
    with_bitmaps = rows.selectExpr("*", _BITMAP_INDEX_EXPR).join(
        F.broadcast(bitmaps), ["_file", "_run"], "left"
    )
    flag_exprs = (
        f"(coalesce({name}[{_WORD_INDEX_EXPR}], 0L) & {_BIT_MASK_EXPR}) != 0 AS {name}"
        for name in flags
    )
    return with_bitmaps.selectExpr(*rows.columns, *flag_exprs)

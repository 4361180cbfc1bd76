"""Utilities for running NumPy code on text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

BATCH_BYTES = 6 * 10**6
SLICE_BYTES = 2**20
ROW_BYTES = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Batches:
    """Slice batches to roughly ``max_bytes`` of a string or binary column each. Values are never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        for start, end in pairwise(run_offsets(np.cumsum(sizes) // max_bytes)):
            yield batch.slice(start, end - start)


def groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Batches]]:
    """Stream groups from batches sorted by an integer column, without buffering a whole group in memory."""
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(run_offsets(batch[column].to_numpy()))
    )
    return groupby(runs, key=lambda run: run[column][0].as_py())


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split an array at the given offsets and return each segment's raw bytes as a binary value."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes to Unicode code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")


def map_characters(
    characters: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map a Python function over code points, calling it once per distinct character."""
    counts = np.bincount(characters)
    lookup = np.zeros(len(counts), dtype)
    lookup[counts > 0] = [
        func(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return lookup.take(characters)


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitise_text() -> Column:
    """Replace invalid UTF-8 in ``text`` with U+FFFD. Spark strings allow invalid bytes, but Python strings do not."""
    return F.make_valid_utf8("text").alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase name until it does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit suited to wide rows, such as whole documents."""
    _limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(partial(_run_and_release_memory, func), schema)


def with_computed_columns(
    df: DataFrame, compute: Callable[[Batches], Batches], schema: str, **inputs: Column
) -> DataFrame:
    """Add or replace the columns in ``schema`` using ``compute``, which must return one row per input row.

    Only the named inputs are sent to Python. The results are expanded with a generator so that Spark does not
    re-evaluate ``compute`` for a downstream filter on them.
    """
    _limit_batch_bytes(df.sparkSession)
    output_schema = StructType.fromDDL(schema)

    @F.arrow_udf(output_schema)
    def computed(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _run_and_release_memory(
            compute, map(pa.RecordBatch.from_struct_array, arrays)
        ):
            yield batch.to_struct_array()

    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in output_schema.names
    ]
    input_struct = F.struct(*(value.alias(name) for name, value in inputs.items()))
    return df.select(*passthrough_cols, F.inline(F.array(computed(input_struct))))


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless already configured, since each batch has several off-heap copies."""
    if spark.conf.get(MAX_BATCH_BYTES, None) is None:
        spark.conf.set(MAX_BATCH_BYTES, BATCH_BYTES)


def _run_and_release_memory(
    func: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run ``func``, then release unused Arrow memory that the Python worker would otherwise retain across tasks."""
    yield from func(batches)
    pa.default_memory_pool().release_unused()

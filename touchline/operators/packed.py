"""Shuffle wide rows as compressed columnar blocks.

Spark's row-based shuffle format uses eight bytes per field, making a match record over six times larger than it is
in Parquet. This module batches rows by target partition and encodes each batch in a columnar format.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchline.operators.positions import POSITION_COLUMNS
from touchline.runtime import COMPRESSION

_ArrowTransform = Callable[[pa.Table], pa.Table]

# Amount of data a map task buffers before splitting it into blocks.
_BUFFER_BYTES = 96 * 2**20
_BATCH_ROWS = 8192


def keep_first_packed(
    rows: DataFrame,
    task: str,
    num_partitions: int,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Keep the first row of each group, partitioned by the partition ID column ``task`` and sorted by group.

    ``task`` must be constant within a group, and each partition must fit in memory. ``group`` and ``order`` list
    column names; those in ``order`` may be followed by `` DESC``.
    """
    pre_shuffle = partial(_deduplicate_arrow_table, group=[task, *group], order=order)
    return _shuffle(
        rows,
        task,
        num_partitions,
        pre_shuffle,
        partial(_deduplicate_arrow_table, group=group, order=order),
        rows.schema,
    )


def find_superseded_or_tied_positions(
    rows: DataFrame, task: str, num_partitions: int, key_col: str, version_col: str
) -> DataFrame:
    """Return the ``POSITION_COLUMNS`` of every row that is not the unique latest version of its key.

    ``_is_tied`` is true for rows tied for the latest version and false for superseded rows. ``version_col`` is a
    timestamp or integer column in which nulls sort lowest; ``key_col`` must not contain nulls. Partitioning is the
    same as in ``keep_first_packed``.
    """

    def compare_versions(table: pa.Table) -> pa.Table:
        key_ids = table[key_col].combine_chunks().dictionary_encode().indices.to_numpy()
        version_ranks = pc.rank(
            table[version_col], null_placement="at_start", tiebreaker="dense"
        ).to_numpy()
        max_ranks = np.zeros_like(version_ranks)
        np.maximum.at(max_ranks, key_ids, version_ranks)
        is_latest = version_ranks == max_ranks[key_ids]
        is_unique_latest = is_latest & (np.bincount(key_ids[is_latest])[key_ids] == 1)
        return (
            table.select(POSITION_COLUMNS)
            .append_column("_is_tied", pa.array(is_latest))
            .filter(~is_unique_latest)
        )

    # Keys and row indexes have high cardinality, so dictionary encoding would only add overhead.
    file_col, row_col = POSITION_COLUMNS
    encoding = {
        "use_dictionary": [task, version_col, file_col],
        "column_encoding": {row_col: "DELTA_BINARY_PACKED"},
    }
    projected = rows.select(task, key_col, version_col, *POSITION_COLUMNS)
    schema = f"{file_col} string, {row_col} bigint, _is_tied boolean"
    return _shuffle(
        projected,
        task,
        num_partitions,
        lambda table: table.sort_by(task),
        compare_versions,
        schema,
        **encoding,
    )


def _shuffle(
    rows: DataFrame,
    task: str,
    num_partitions: int,
    pre_shuffle: _ArrowTransform,
    post_shuffle: _ArrowTransform,
    schema: StructType | str,
    **encoding,
) -> DataFrame:
    """Apply ``pre_shuffle`` to each input chunk, shuffle the result, and apply ``post_shuffle`` to each partition.

    ``pre_shuffle`` must return rows sorted by ``task``.
    """
    buffer_bytes = _BUFFER_BYTES

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := _read_next_chunk(batches, buffer_bytes):
            chunk = pre_shuffle(chunk)
            partition_ids, offsets, sizes = np.unique(
                chunk[task].to_numpy(), return_index=True, return_counts=True
            )
            blocks = [
                _serialize_block(chunk.slice(offset, size), **encoding)
                for offset, size in zip(offsets, sizes, strict=True)
            ]
            yield pa.record_batch(
                {
                    task: pa.array(partition_ids, pa.int32()),
                    "_block": pa.array(blocks, pa.binary()),
                }
            )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if blocks := [block.as_py() for batch in batches for block in batch["_block"]]:
            yield from post_shuffle(
                pa.concat_tables(map(_deserialize_block, blocks)).combine_chunks()
            ).to_batches(_BATCH_ROWS)

    packed = rows.mapInArrow(write_blocks, f"{task} int, _block binary")
    return packed.repartitionById(num_partitions, task).mapInArrow(read_blocks, schema)


def _read_next_chunk(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> pa.Table | None:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            break
    return pa.Table.from_batches(buffer).combine_chunks() if buffer else None


def _deduplicate_arrow_table(
    rows: pa.Table, group: Sequence[str], order: Sequence[str]
) -> pa.Table:
    """Keep the first row of each group using Spark's ordering, where null sorts lowest and NaN highest.

    By default, Arrow sorts both last regardless of direction.
    """
    sort_keys = [(rows[name], "ascending") for name in group]
    for sort_expr in order:
        values = rows[sort_expr.removesuffix(" DESC")]
        if not sort_expr.endswith(" DESC"):
            sort_keys += [(pc.is_valid(values), "ascending"), (values, "ascending")]
        elif pa.types.is_floating(values.type):
            sort_keys += [(pc.is_nan(values), "descending"), (values, "descending")]
        else:
            sort_keys.append((values, "descending"))
    sort_table = pa.table({str(i): values for i, (values, _) in enumerate(sort_keys)})
    sorted_indices = pc.sort_indices(
        sort_table, [(str(i), direction) for i, (_, direction) in enumerate(sort_keys)]
    )
    ranked = (
        rows.select(group)
        .take(sorted_indices)
        .append_column("_place", pa.array(np.arange(len(rows))))
    )
    min_ranks = ranked.group_by(group, use_threads=False).aggregate(
        [("_place", "min")]
    )["_place_min"]
    return rows.take(sorted_indices.take(np.sort(min_ranks.to_numpy())))


def _serialize_block(rows: pa.Table, **encoding) -> bytes:
    """Serialize rows to a compressed Parquet block.

    The block is compressed as a whole, so even small blocks benefit from values repeated across columns.
    """
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, COMPRESSION) as stream:
        pq.write_table(
            rows,
            stream,
            compression="none",
            write_statistics=False,
            store_schema=False,
            **encoding,
        )
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: bytes) -> pa.Table:
    parquet_bytes = pa.CompressedInputStream(pa.BufferReader(block), COMPRESSION).read()
    return pq.ParquetFile(pa.BufferReader(parquet_bytes)).read(use_threads=False)

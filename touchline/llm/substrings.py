"""Substring deduplication: remove passages that already occur earlier in the corpus.

Every sliding window of a fixed number of words gets a Rabin-Karp hash. Windows are shuffled by hash, every occurrence
after the first is marked as a repeat, and each document's repeats are merged into maximal spans.

A corpus has about as many windows as words, so they are shuffled in compressed blocks, at about ten bytes per window.
Repeats within one slice of text are resolved map-side, so a very common passage sends only one window per slice to its
hash bucket. After the shuffle, a task keeps only the first occurrence of each hash in the current bucket, and the
number of buckets scales with the size of the corpus.

Windows are compared by hash only: a 64-bit hash, plus a second hash that selects the bucket. In 100 TB of text, about
one window in a billion is a false positive caused by a hash collision.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import (
    Batches,
    binary_array,
    sizes_to_offsets,
    groups,
    map_batches,
    run_offsets,
    slice_batches,
    unique_column_name,
    with_computed_columns,
)
from touchline.llm.words import MIX_MULTIPLIER_2, Words, mix64, rolling_hashes
from touchline.runtime import broadcast_if_small, materialize_to_parquet

# Row indices of the integer matrix that stores one window per column.
HASH, DOC, START = range(3)

# A block with null hashes holds confirmed repeats (``settled=True``), which are partitioned by document id.
BLOCKS_SCHEMA = "bucket long, hashes binary, places binary"
SPANS_SCHEMA = "doc_id long, spans array<struct<start: int, end: int>>"
TEXT_SLICE_BYTES = 3 * 2**20
CHUNK_WINDOWS = 2**20


def find_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    bucket_bytes: int = 4 * 2**20,
    max_fanout: int = 1024,
) -> DataFrame:
    """Return the ``spans`` of each ``doc_id`` with repeated text, as maximal word ranges [``start``, ``end``).

    A word is in a span if it is covered by a window that also occurs in a document with a smaller id, or earlier in
    the same document. Null texts, texts shorter than a window and rows with a null id are ignored. Rows that share
    an id share its spans; identical rows do not count as repeats of each other. The input must be materialized or
    checkpointed: it is read twice, and a retried task must see the rows in the same order.

    ``bucket_bytes`` and ``max_fanout`` only affect performance. Each bucket holds the windows of ``bucket_bytes`` of
    text. Shuffle fan-out is capped at ``max_fanout`` to keep blocks large; more buckets require another shuffle.
    """
    if window < 1 or max_fanout < 2:
        raise ValueError(
            "A window needs at least one word, and a shuffle at least two ways."
        )
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS long) AS doc_id", "text"
    )
    n_buckets = (
        2
        + (texts.selectExpr("sum(octet_length(text))").first()[0] or 0) // bucket_bytes
    )
    n_shuffles = math.ceil(math.log(n_buckets, max_fanout))
    fanout = math.ceil(n_buckets ** (1 / n_shuffles))

    def shuffle_blocks(blocks: DataFrame) -> DataFrame:
        for level in range(1, n_shuffles):
            blocks = map_batches(
                _repartition_by_bucket(blocks),
                partial(_rebucket_windows, level, fanout),
                BLOCKS_SCHEMA,
            )
        return _repartition_by_bucket(blocks)

    by_hash = shuffle_blocks(
        map_batches(texts, partial(_bucket_windows, window, fanout), BLOCKS_SCHEMA)
    )
    by_document = shuffle_blocks(
        map_batches(by_hash, partial(_find_repeats, fanout), BLOCKS_SCHEMA)
    )
    return map_batches(by_document, partial(_merge_repeats, window), SPANS_SCHEMA)


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, **layout: int
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, along with their trailing whitespace.

    Adds ``spans``, ``n_words`` (before removal) and ``n_removed``. All rows are kept, and a null text stays null.
    """
    spans = materialize_to_parquet(find_repeated_spans(docs, window, **layout))
    n_spans = spans.selectExpr("sum(size(spans))").first()[0] or 0
    join_key = unique_column_name(docs, "span_owner")
    spans = broadcast_if_small(spans.withColumnRenamed("doc_id", join_key), n_spans)
    joined = (
        docs.drop("spans")
        .join(spans, F.col("doc_id") == F.col(join_key), "left")
        .drop(join_key)
    )
    joined = joined.withColumn("spans", F.coalesce("spans", F.array()))
    result_schema = "text string, n_words long, n_removed long"
    return with_computed_columns(
        joined, _remove_spans, result_schema, text=F.col("text"), spans=F.col("spans")
    )


def _repartition_by_bucket(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("bucket").sortWithinPartitions("bucket")


def _bucket_windows(window: int, fanout: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, max_bytes=TEXT_SLICE_BYTES):
        words = Words(batch["text"])
        word_hashes = words.hashes()
        starts = words.window_starts(window)
        row_indices = words.owners[starts]
        hashes = rolling_hashes(word_hashes, window)[starts].view(np.int64)
        windows = np.stack(
            [
                hashes,
                batch["doc_id"].to_numpy()[row_indices],
                starts - words.bounds[row_indices],
            ]
        )
        buckets = _hash_partition_ids(
            rolling_hashes(word_hashes, window, MIX_MULTIPLIER_2)[starts], fanout
        )
        is_first, repeat_idx = _split_repeats(windows)
        yield _serialise_blocks(
            windows.compress(is_first, axis=1), buckets[is_first], settled=False
        )
        yield _serialise_blocks(
            windows[:, repeat_idx],
            _hash_partition_ids(windows[DOC, repeat_idx], fanout),
            settled=True,
        )


def _rebucket_windows(level: int, fanout: int, batches: Batches) -> Batches:
    for bucket, blocks in groups(batches, "bucket"):
        for candidates, repeats in _deserialise_blocks(blocks):
            sub_buckets = _hash_partition_ids(candidates[HASH] ^ level, fanout)
            yield _serialise_blocks(
                candidates, bucket * fanout + sub_buckets, settled=False
            )
            yield _serialise_blocks(
                repeats,
                bucket * fanout + _hash_partition_ids(repeats[DOC] ^ level, fanout),
                settled=True,
            )


def _find_repeats(fanout: int, batches: Batches) -> Batches:
    for _, blocks in groups(batches, "bucket"):
        first_occurrences = np.empty((3, 0), np.int64)
        for candidates, confirmed_repeats in _deserialise_blocks(blocks):
            windows = np.hstack([first_occurrences, candidates])
            is_first, repeat_idx = _split_repeats(windows)
            first_occurrences = windows.compress(is_first, axis=1)
            repeats = np.hstack([windows[:, repeat_idx], confirmed_repeats])
            yield _serialise_blocks(
                repeats, _hash_partition_ids(repeats[DOC], fanout), settled=True
            )


def _merge_repeats(window: int, batches: Batches) -> Batches:
    """Merge repeats chunk by chunk so that a task keeps only spans in memory, even if many rows share an id."""
    for _, blocks in groups(batches, "bucket"):
        merged = np.empty((3, 0), np.int64)
        for _, repeats in _deserialise_blocks(blocks):
            merged = _merge_intervals(
                *np.hstack(
                    [merged, [repeats[DOC], repeats[START], repeats[START] + window]]
                )
            )
        doc_ids, starts, ends = merged
        spans = pa.StructArray.from_arrays(
            [np.int32(starts), np.int32(ends)], ["start", "end"]
        )
        offsets = run_offsets(doc_ids)
        spans_per_doc = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
        yield pa.record_batch({"doc_id": doc_ids[offsets[:-1]], "spans": spans_per_doc})


def _merge_intervals(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge each document's overlapping or adjacent intervals and return them in sorted order.

    With starts and ends sorted independently, there is a gap exactly where an end is less than the next start.
    """
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order]
    ends = ends[order]
    ends = ends[np.lexsort((ends, doc_ids))]
    is_boundary = np.ones(len(doc_ids) + 1, dtype=bool)
    is_boundary[1:-1] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > ends[:-1])
    return np.stack(
        [doc_ids[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]]
    )


def _split_repeats(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the first occurrence of each hash, and the indices of occurrences at later positions."""
    order = np.argsort(windows[HASH])
    counts = np.diff(run_offsets(windows[HASH, order]))
    duplicate_idx = order[np.repeat(counts > 1, counts)]
    duplicate_idx = duplicate_idx[np.lexsort(windows[::-1, duplicate_idx])]
    counts = counts[counts > 1]
    first_idx = np.repeat(duplicate_idx[sizes_to_offsets(counts)[:-1]], counts)
    is_first = np.ones(windows.shape[1], dtype=bool)
    is_first[duplicate_idx] = duplicate_idx == first_idx
    return (
        is_first,
        duplicate_idx[(windows[:, duplicate_idx] != windows[:, first_idx]).any(axis=0)],
    )


def _hash_partition_ids(values: np.ndarray, fanout: int) -> np.ndarray:
    return ((mix64(values) >> np.uint64(32)) * np.uint64(fanout) >> np.uint64(32)).view(
        np.int64
    )


def _serialise_blocks(
    windows: np.ndarray, buckets: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Serialise windows to one row per bucket. Ids and starts are split into byte planes for better compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    windows = windows.take(order, axis=1)
    buckets = buckets[order]
    offsets = run_offsets(buckets)
    planes = windows[DOC:].view(np.uint8).reshape(2, len(buckets), 8).transpose(0, 2, 1)
    compress = zstandard.ZstdCompressor(level=1).compress
    positions = pa.array(
        (
            compress(planes[..., start:end].tobytes())
            for start, end in pairwise(offsets)
        ),
        pa.binary(),
    )
    hashes = (
        pa.nulls(len(positions), pa.binary())
        if settled
        else binary_array(windows[HASH], offsets)
    )
    return pa.record_batch(
        {"bucket": buckets[offsets[:-1]], "hashes": hashes, "places": positions}
    )


def _deserialise_blocks(blocks: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deserialise blocks into candidate windows and confirmed repeats, in chunks of bounded size."""
    decompress = zstandard.ZstdDecompressor().decompress
    empty = np.empty((3, 0), np.int64)
    candidates = [empty]
    repeats = [empty]
    n_buffered = 0
    for batch in blocks:
        for hashes, positions in zip(
            batch["hashes"].to_pylist(), batch["places"].to_pylist()
        ):
            planes = np.frombuffer(decompress(positions), np.uint8).reshape(2, 8, -1)
            windows = np.zeros((3, planes.shape[2]), np.int64)
            windows[DOC:].view(np.uint8).reshape(2, -1, 8)[:] = planes.transpose(
                0, 2, 1
            )
            if hashes is None:
                repeats.append(windows)
            else:
                windows[HASH] = np.frombuffer(hashes, np.int64)
                candidates.append(windows)
            n_buffered += windows.shape[1]
            if n_buffered >= CHUNK_WINDOWS:
                yield np.hstack(candidates), np.hstack(repeats)
                candidates = [empty]
                repeats = [empty]
                n_buffered = 0
    yield np.hstack(candidates), np.hstack(repeats)


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        spans = batch["spans"].flatten()
        span_offsets = sizes_to_offsets(pc.list_value_length(batch["spans"]).to_numpy())
        row_indices = np.repeat(np.arange(len(batch)), np.diff(span_offsets))
        span_starts, span_ends = (
            words.bounds[row_indices]
            + np.minimum(spans.field(field).to_numpy(), words.counts[row_indices])
            for field in ("start", "end")
        )
        word_starts = np.append(words.starts, len(words.data))
        ranges = np.minimum(
            word_starts[np.stack([span_starts, span_ends])],
            words.byte_bounds[row_indices + 1],
        )
        segment_sizes = np.diff(ranges.T.ravel(), prepend=0, append=len(words.data))
        output_bytes = words.data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        texts = binary_array(
            output_bytes,
            words.byte_bounds - sizes_to_offsets(ranges[1] - ranges[0])[span_offsets],
        )
        yield pa.record_batch(
            {
                "text": pc.if_else(
                    batch["text"].is_valid(), texts.view(pa.string()), None
                ),
                "n_words": words.counts,
                "n_removed": np.diff(
                    sizes_to_offsets(span_ends - span_starts)[span_offsets]
                ),
            }
        )

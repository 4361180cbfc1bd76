"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

Fingerprints are indexed in one hash table per bit mask. For any set of up to ``radius`` bits, at least one mask
excludes them all. Two fingerprints within that Hamming distance always share a bucket, so there are no false negatives.

Exact duplicates share a fingerprint and are indexed once. Oversized buckets, such as large clusters of near duplicates,
are split recursively on their unmasked bits. This preserves the guarantee and bounds the comparisons per bucket.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import Batches, run_offsets, unique_column_name
from touchline.llm.words import WORD_PATTERN
from touchline.models.components import connected_components, min_connected_nodes
from touchline.runtime import broadcast_if_small, materialize_to_parquet

BITS = 64
COMPARISON_BATCH_SIZE = 2**15


def compute_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Compute a 64-bit ``fingerprint`` per ``doc_id`` by bitwise majority vote over its shingles' XXH64 hashes.

    A shingle is ``shingle`` consecutive ASCII-lowercased words, or all words of a shorter text. Null texts and texts
    without words get fingerprint zero. Rows with a null id are dropped. Rows that share an id are aggregated as one
    document, so duplicating a document does not change its fingerprint.
    """
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")
    positions_expr = f"explode(sequence(0, greatest(size(words) - {shingle}, 0))) AS at"
    shingles = (
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", words)
        .selectExpr("*", positions_expr)
    )
    word_exprs = ", ".join(f"get(words, at + {i})" for i in range(shingle))
    hashes = shingles.selectExpr(
        "doc_id",
        f"if(size(words) = 0, 0L, xxhash64(concat_ws(' ', {word_exprs}))) AS h",
    )

    # Each sum packs two counters: bit i in the low 32 bits and bit i + 32 in the high 32 bits.
    low_bits = range(BITS // 2)
    sums = [
        F.expr(f"sum(shiftrightunsigned(h, {i}) & {2**32 + 1}) AS votes_{i}")
        for i in low_bits
    ]
    votes = hashes.groupBy("doc_id").agg(F.count("*").alias("n"), *sums)
    bit_counts = [f"(votes_{i} & {2**32 - 1})" for i in low_bits] + [
        f"shiftright(votes_{i}, 32)" for i in low_bits
    ]
    bits_expr = " | ".join(
        f"if(2 * {count} > n, shiftleft(1L, {bit}), 0L)"
        for bit, count in enumerate(bit_counts)
    )
    return votes.selectExpr("doc_id", f"{bits_expr} AS fingerprint")


def covering_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Build masks over the given bit positions such that any ``radius`` positions are all excluded by some mask.

    Each position is labelled with a non-zero vector of radius + 1 bits, and each such vector v selects the positions
    whose label has an odd dot product with it. Any ``radius`` labels span a proper subspace over GF(2), so some v is
    orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    labelled = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(bits)]
    return [
        sum(1 << bit for bit, label in labelled if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = 2, max_bucket: int = 512
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as all ``fingerprint`` pairs within ``radius``.

    The input must be materialized, with one row per fingerprint. Buckets larger than ``max_bucket`` are split, which
    does not affect the components.
    """
    if not 0 <= radius < BITS or max_bucket < 2**radius:
        raise ValueError(
            "The radius must be from 0 to 63, and a bucket must hold 2**radius fingerprints."
        )
    pending = fingerprints.selectExpr("fingerprint", "0L AS mask")
    masks = [0]
    buckets = []
    while masks:
        entries = pending.select(
            "fingerprint", F.explode(_refine_masks(masks, radius)).alias("mask")
        )
        entries = entries.selectExpr("*", "fingerprint & mask AS key")
        sizes = materialize_to_parquet(
            entries.groupBy("mask", "key").count().filter("count > 1")
        )
        small_buckets, large_buckets = sizes.filter(
            f"count <= {max_bucket}"
        ), sizes.filter(f"count > {max_bucket}")
        buckets.append(entries.join(small_buckets, ["mask", "key"], "left_semi"))
        masks = [row.mask for row in large_buckets.select("mask").distinct().collect()]
        if masks:
            buckets[-1] = materialize_to_parquet(buckets[-1])
            pending = materialize_to_parquet(
                entries.join(large_buckets, ["mask", "key"], "left_semi")
            )
    members = (
        reduce(DataFrame.union, buckets)
        .groupBy("mask", "key")
        .agg(F.collect_list("fingerprint").alias("all"))
    )
    return members.select("all").mapInArrow(
        partial(_link_buckets, radius), "a long, b long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 2, max_bucket: int = 512
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Texts without words are treated
    as duplicates of each other. See ``compute_fingerprints`` for the handling of null and duplicate ids.
    """
    fingerprints = materialize_to_parquet(compute_fingerprints(docs, shingle))
    distinct = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = materialize_to_parquet(
        build_fingerprint_edges(distinct, radius, max_bucket)
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    # Both sides of these joins are materialized so that adaptive query execution can split skewed partitions.
    connected = materialize_to_parquet(distinct.join(components, "fingerprint"))
    min_ids = materialize_to_parquet(
        connected.groupBy("component").agg(F.min("first_id").alias("leader"))
    )
    canonical_ids = connected.join(min_ids, "component").select("fingerprint", "leader")
    labels = distinct.join(canonical_ids, "fingerprint", "left")
    labels = materialize_to_parquet(
        labels.selectExpr("fingerprint", "coalesce(leader, first_id) AS component_id")
    )
    return fingerprints.join(labels.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each group of ``near_duplicate_groups``.

    Rows with a null id cannot be grouped and are always kept. If several rows share a retained id, only the one whose
    text sorts last is kept.
    """
    grouped = near_duplicate_groups(docs, shingle, radius)
    near_dups = grouped.filter("doc_id != component_id").selectExpr(
        "doc_id", "true AS is_copy"
    )
    dup_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .selectExpr("doc_id", "false AS is_copy")
    )
    flagged = materialize_to_parquet(
        near_dups.union(dup_ids)
        .groupBy("doc_id")
        .agg(F.max("is_copy").alias("is_copy"))
    )

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        join_key = unique_column_name(docs, "marked_id")
        ids = broadcast_if_small(ids.select(F.col("doc_id").alias(join_key)))
        return docs.join(ids, F.col("doc_id") == F.col(join_key), how)

    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    ranked = filter_docs(flagged.filter("NOT is_copy"), "left_semi").withColumn(
        rank_col, F.row_number().over(window)
    )
    return filter_docs(flagged, "left_anti").union(
        ranked.filter(F.col(rank_col) == 1).drop(rank_col)
    )


def _refine_masks(masks: Sequence[int], radius: int) -> Column:
    """Return an array column that combines a row's ``mask`` with each covering mask of the bits it excludes."""
    entries = []
    for mask in masks:
        excluded_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
        refined_masks = (
            np.array(covering_masks(excluded_bits, radius), np.uint64).view(np.int64)
            | mask
        )
        entries.append(
            f"{mask}L, array({', '.join(f'{refined}L' for refined in refined_masks)})"
        )
    return F.expr(f"map({', '.join(entries)})[mask]")


def _link_buckets(radius: int, batches: Batches) -> Batches:
    """Verify the candidate pairs in each bucket and emit one edge per connected fingerprint instead of one per pair."""
    for batch in batches:
        sizes = batch["all"].value_lengths().to_numpy()
        for start, end in pairwise(
            run_offsets(np.cumsum(sizes) // COMPARISON_BATCH_SIZE)
        ):
            fingerprints = batch["all"][start:end].flatten().to_numpy()
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            left, right = _find_close_pairs(
                fingerprints.view(np.uint64), sizes[start:end], radius
            )
            roots = nodes[
                min_connected_nodes(len(nodes), node_indices[left], node_indices[right])
            ]
            yield pa.record_batch(
                {"a": roots[roots != nodes], "b": nodes[roots != nodes]}
            )


def _find_close_pairs(
    fingerprints: np.ndarray, sizes: np.ndarray, radius: int
) -> np.ndarray:
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    left, pairs = np.arange(len(fingerprints)), []
    for step in range(1, sizes.max()):
        left = left[left + step < bucket_ends[left]]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + step]) <= radius
        ]
        pairs.append(np.stack([matches, matches + step]))
    return np.hstack(pairs)

"""Pack tokenized documents into fixed-capacity sequences with sum-of-squares bin packing (Csirik et al., 2006).

Open sequences are counted by their gap, or remaining capacity. Each piece is placed to minimise the sum of the squared
counts, which keeps gaps of all sizes available for later pieces to fill exactly.

Pieces are hash-partitioned into shards that are packed independently, longest piece first. Each task streams its
pieces and keeps only the open sequences in memory.
"""

import zlib
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import (
    Batches,
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    groups,
    map_batches,
    slice_batches,
    sanitise_text,
)
from touchline.llm.bpe import make_text_encoder
from touchline.llm.vocabulary import TOKEN_ID_DTYPE

PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids binary"
)


class SumOfSquaresPacker:
    """A sum-of-squares bin packer that tracks the open sequences of one shard.

    By default, a new sequence is opened only when a piece fits in no existing one. With ``open_early``, one is also
    opened when that gives a smaller sum of squares. This suits unsorted input but wastes space on longest-first input.
    """

    def __init__(self, capacity: int, open_early: bool = False):
        self.capacity = capacity
        self.open_early = open_early
        self.n_sequences = 0
        self._counts = np.zeros(capacity, np.int64)
        self._by_gap: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence id and offset. Ties go to the smaller gap."""
        gap = self._best_gap(length)
        if gap == self.capacity:
            sequence_id = self.n_sequences
            self.n_sequences += 1
        else:
            sequence_id = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._by_gap.setdefault(gap - length, []).append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self.capacity - gap

    def _best_gap(self, length: int) -> int:
        (remainders,) = self._counts[length:].nonzero()
        if not len(remainders):
            return self.capacity
        # Placing a piece decrements the old gap's count and increments the new gap's. Full sequences are not counted.
        cost_deltas = (
            2 * (self._counts[remainders] - self._counts[remainders + length])
            + 1
            + (remainders > 0)
        )
        best = cost_deltas.argmin()
        if (
            self.open_early
            and 2 * self._counts[self.capacity - length] + 1 < cost_deltas[best]
        ):
            return self.capacity
        return int(remainders[best]) + length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 2048,
    eos_token_id: int = 0,
    with_tokens: bool = True,
    shard_docs: int = 2**13,
    open_early: bool = False,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its ``sequence_id`` and ``offset``.

    Each document is tokenized and terminated with ``eos_token_id``; null or empty text yields only that token. Only
    documents longer than ``capacity`` are split, into full-length pieces and a remainder. Each row has the piece index,
    the ``start``, ``length`` and CRC-32 of its token ids and, if ``with_tokens`` is set, the binary-encoded ids. Rows
    with a null or duplicate ``doc_id`` are packed too.

    Each shard holds the pieces of about ``shard_docs`` documents and leaves about one sequence unfilled.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), sanitise_text())
    pieces = map_batches(
        texts,
        partial(
            _split_into_pieces,
            make_text_encoder(tokenizer_path),
            capacity,
            eos_token_id,
        ),
        PIECES_SCHEMA,
    )
    if not with_tokens:
        pieces = pieces.drop("token_ids")
    n_shards = 1 + docs.count() // shard_docs
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), n_shards)
    )
    sorted_pieces = sharded.repartition("shard").sortWithinPartitions(
        "shard", F.desc("length"), "doc_id", "piece", "ids_crc32"
    )
    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return map_batches(
        sorted_pieces, partial(_pack_shards, capacity, open_early, n_shards), schema
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Group ``pack_documents`` output by sequence, concatenating ``token_ids`` and listing document ids and offsets."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (before, ids) -> concat(before, ids)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _split_into_pieces(
    encode: Callable[[pa.Array], pa.BinaryArray],
    capacity: int,
    eos_token_id: int,
    batches: Batches,
) -> Batches:
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(encode(batch["text"]))
        token_ids = np.insert(
            data.view(TOKEN_ID_DTYPE),
            offsets[1:] // TOKEN_ID_DTYPE.itemsize,
            eos_token_id,
        )
        doc_lengths = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = (
            np.arange(len(doc_indices)) - sizes_to_offsets(n_pieces)[doc_indices]
        )
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        offsets = sizes_to_offsets(piece_lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids_crc32": [
                    zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)
                ],
                "token_ids": binary_array(token_ids, offsets),
            }
        )


def _pack_shards(
    capacity: int, open_early: bool, n_shards: int, batches: Batches
) -> Batches:
    for shard, shard_batches in groups(batches, "shard"):
        packer = SumOfSquaresPacker(capacity, open_early)
        for batch in shard_batches:
            sequence_ids, offsets = np.array(
                [packer.place(length) for length in batch["length"].to_pylist()]
            ).T
            packed = batch.drop_columns("shard").append_column(
                "sequence_id", pa.array(sequence_ids * n_shards + shard)
            )
            yield packed.append_column("offset", pa.array(offsets))

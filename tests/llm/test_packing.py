import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from touchline.llm import queries
from touchline.llm.packing import (
    SumOfSquaresPacker,
    pack_documents,
    build_training_sequences,
)
from touchline.llm.queries import WORD_TOKENIZER
from touchline.llm.vocabulary import TOKEN_ID_DTYPE, resolve_tokenizer_path


def reference_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    chunks = Counter()
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            chunks[doc_id, start // capacity, start, len(chunk), zlib.crc32(chunk)] += 1
    return chunks


def sequence_lengths(rows):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@pytest.mark.parametrize("open_early", [False, True])
def test_each_placement_minimizes_sum_of_squares(open_early):
    rng, packer, gaps = Random(0), SumOfSquaresPacker(24, open_early), []

    def compute_placement_cost(sequence, length):
        new_gaps = [gap - length * (i == sequence) for i, gap in enumerate([*gaps, 24])]
        return sum(count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < 24)

    for length in rng.choices(range(1, 25), k=400):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        candidates += [len(gaps)] * (open_early or not candidates)
        sequence, offset = packer.place(length)
        assert sequence in candidates
        assert compute_placement_cost(sequence, length) == min(
            compute_placement_cost(candidate, length) for candidate in candidates
        )
        gaps += [24] * (sequence == len(gaps))
        assert offset == 24 - gaps[sequence]
        gaps[sequence] -= length


def test_packs_corpus_into_near_optimal_sequence_count(spark, medium_dir):
    rows = queries.packed_documents(spark, medium_dir).collect()
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]
    assert Counter(tuple(row[:5]) for row in rows) == reference_pieces(docs, 2048)
    lengths = sequence_lengths(rows)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_packs_edge_case_rows_across_shards_and_assembles_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        "a " * 31,
        "twin",
        "twin",
        generate_text(1, 5000),
    ]
    ids = [None, *range(len(texts) - 4), 77, 77, -1]
    docs = with_conflicting_columns(documents(spark, texts, ids), "token_ids", "offset")
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), capacity=16, shard_docs=4
    )
    rows = packed_df.collect()
    assert Counter(tuple(row[:5]) for row in rows) == reference_pieces(
        zip(ids, texts), 16
    )
    assert max(sequence_lengths(rows)) == 16
    sequences = {
        row.sequence_id: row for row in build_training_sequences(packed_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert (
            zlib.crc32(
                np.frombuffer(sequence.token_ids, TOKEN_ID_DTYPE)[
                    row.offset : row.offset + row.length
                ]
            )
            == row.ids_crc32
        )
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )

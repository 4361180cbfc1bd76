from random import Random

import duckdb
import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from touchline.llm import queries, substrings
from touchline.llm.substrings import remove_repeated_spans


def reference_deduplicated_words(texts, window):
    seen, results = set(), []
    for words in map(words_of, texts):
        removed = set()
        for i in range(len(words) - window + 1):
            ngram = tuple(words[i : i + window])
            if ngram in seen:
                removed.update(range(i, i + window))
            seen.add(ngram)
        results.append([word for i, word in enumerate(words) if i not in removed])
    return results


def test_repeated_passages_matches_duckdb(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall())
    assert [
        tuple(row) for row in sort_by_id(queries.repeated_passages(spark, medium_dir))
    ] == expected
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected) / 2


@pytest.mark.parametrize(
    ("window", "layout"),
    [(20, {}), (1, {}), (9, {"bucket_bytes": 30_000, "max_fanout": 4})],
)
def test_matches_brute_force_across_bucket_layouts(spark, monkeypatch, window, layout):
    monkeypatch.setattr(substrings, "CHUNK_WINDOWS", 500)
    monkeypatch.setattr(substrings, "TEXT_SLICE_BYTES", 2_000)
    rng = Random(window)
    passage = generate_text(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "echo " * 3000,
        generate_text(1, 100_000),
        f"{generate_text(1, 700)} end",
    ]
    texts += [
        f"{generate_text(seed, 5)} {passage} {generate_text(-seed, 5)}"
        for seed in range(10, 50)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(30)]
    ids = [(i - 40) * 2**55 for i in range(len(texts))]
    actual = sort_by_id(
        remove_repeated_spans(documents(spark, texts, ids), window, **layout)
    )
    expected = reference_deduplicated_words(texts, window)
    assert [words_of(row.text) for row in actual] == expected
    assert [row.n_words for row in actual] == [len(words_of(text)) for text in texts]
    assert [row.n_words - row.n_removed for row in actual] == [
        len(words) for words in expected
    ]


def test_merges_adjacent_windows_and_preserves_other_whitespace(spark):
    docs_df = documents(
        spark, ["a b c - d e f", " new\ta b\nc d e f  kept\n\na b c ", None]
    )
    first, second, null_text_row = actual = sort_by_id(
        remove_repeated_spans(with_conflicting_columns(docs_df, "spans", "N_WORDS"), 3)
    )
    assert (first.text, first.spans) == ("a b c - d e f", [])
    assert (second.text, [tuple(span) for span in second.spans]) == (
        " new\tkept\n\n",
        [(1, 7), (8, 11)],
    )
    assert (null_text_row.text, null_text_row.n_words, null_text_row.n_removed) == (
        None,
        0,
        0,
    )
    assert conflicting_columns_preserved(actual)


def test_preserves_rows_with_null_id_or_sharing_lowest_id(spark):
    actual = sort_by_id(
        remove_repeated_spans(
            documents(spark, ["a b c"] * 5, ids=[None, 1, 1, 2, 2]), 3
        )
    )
    assert [row.text for row in actual] == ["a b c", "a b c", "a b c", "", ""]


@pytest.mark.parametrize("chunk_windows", [1, 50, 10**6])
def test_merge_repeats_is_independent_of_chunk_size(monkeypatch, chunk_windows):
    monkeypatch.setattr(substrings, "CHUNK_WINDOWS", chunk_windows)
    repeats = np.random.default_rng(0).integers([[1], [4], [900]], size=(3, 600))
    blocks = [
        substrings._serialise_blocks(part, np.zeros(20, np.int64), settled=True)
        for part in np.hsplit(repeats, 30)
    ]
    (merged,) = substrings._merge_repeats(5, iter(blocks))
    assert merged["doc_id"].to_pylist() == [0, 1, 2, 3]
    for doc_id, spans in enumerate(merged["spans"].to_pylist()):
        covered = {
            start + offset
            for _, doc, start in repeats.T
            if doc == doc_id
            for offset in range(5)
        }
        boundaries = [
            pos for pos in range(1000) if (pos in covered) != (pos - 1 in covered)
        ]
        assert [boundary for span in spans for boundary in span.values()] == boundaries


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []

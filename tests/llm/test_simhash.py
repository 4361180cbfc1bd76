from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    conflicting_columns_preserved,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from touchline.llm import queries
from touchline.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)


def plain_fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_groups(fingerprints, radius=2):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return reference_components(fingerprints, edges)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    masks = covering_masks(range(64), radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_corpus_groups_match_all_pairs_comparison(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_table_rows(medium_dir, "documents")
    }
    groups = reference_groups(fingerprints)
    actual = sort_by_id(queries.near_duplicate_groups(spark, medium_dir))
    assert [tuple(row) for row in actual] == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_groups_near_duplicates_with_different_fingerprints(spark):
    texts = [
        f"{generate_text(1, 2000)} {generate_text(seed, 3)}" for seed in range(2, 30)
    ] + [generate_text(99, 2000)]
    actual = sort_by_id(near_duplicate_groups(documents(spark, texts), max_bucket=4))
    assert len({row.fingerprint for row in actual}) > 5
    assert [row.component_id for row in actual] == [0] * 28 + [28]


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 512), (2, 8), (3, 64)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, max_bucket
):
    rng = Random(radius)
    base_fingerprint = rng.getrandbits(64)
    variants = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(34, 64), rng.randint(2, 6)))
        for _ in range(500)
    }
    fingerprints = {value - 2**63: value - 2**63 for value in variants}
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    expected = reference_groups(fingerprints, radius)
    assert (
        reference_components(
            fingerprints, build_fingerprint_edges(df, radius, max_bucket).collect()
        )
        == expected
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "two words", "a b c d", generate_text(1, 30_000)]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    actual = sort_by_id(
        near_duplicate_groups(
            with_conflicting_columns(documents(spark, texts), "fingerprint")
        )
    )
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == reference_groups(
        fingerprints
    )
    assert [row.component_id for row in actual[:3]] == [0, 0, 0]


def test_deduplication_keeps_one_row_per_group(spark):
    first = generate_text(1, 50)
    second = generate_text(2, 50)
    docs = documents(
        spark,
        [first, first.upper(), first, second, second, first],
        ids=[7, 3, 7, 5, 5, None],
    )
    actual = sort_by_id(drop_near_duplicates(with_conflicting_columns(docs)))
    assert [(row.doc_id, row.text) for row in actual] == [
        (None, first),
        (3, first.upper()),
        (5, second),
    ]
    assert conflicting_columns_preserved(actual)


def test_empty_input_produces_no_groups(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_merges_oversized_component_over_multiple_passes(spark, limit_groups):
    texts = [
        f"{generate_text(1, 300)} {generate_text(seed, 1)}" for seed in range(2, 60)
    ]
    expected = reference_groups(dict(enumerate(map(plain_fingerprint, texts))))
    limit_groups(8)
    result_df = near_duplicate_groups(documents(spark, texts))
    assert dict(result_df.select("doc_id", "component_id").collect()) == expected

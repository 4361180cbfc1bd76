import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import read_table_rows, with_conflicting_columns
from touchline.llm import queries
from touchline.llm.neighbours import CollisionIndex, SearchSettings, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(rows, vectors):
    """Validate the scores and their ranking, then return recall@5 against the exact nearest neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results = defaultdict(list)
    for row in sorted(rows):
        assert row.score == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-12
        )
        results[row.query_id].append((-row.score, row.vec_id))
    assert list(results) == list(range(0, len(vectors), 50))
    assert all(
        len(neighbours) == 5 and neighbours == sorted(neighbours)
        for neighbours in results.values()
    )
    expected = {
        query: np.argsort(-(unit_vectors @ unit_vectors[query]))[1:6]
        for query in results
    }
    return np.mean(
        [
            vec_id in expected[query]
            for query, neighbours in results.items()
            for _, vec_id in neighbours
        ]
    )


def test_embedding_search_meets_recall_threshold(spark, medium_dir):
    vectors = np.array(
        [row["embedding"] for row in read_table_rows(medium_dir, "embeddings")]
    )
    assert (
        compute_recall(queries.nearest_embeddings(spark, medium_dir).collect(), vectors)
        >= 0.95
    )


@pytest.mark.parametrize("width", [2, 64, 300])
def test_sharded_search_meets_recall_threshold(spark, width):
    vectors = (
        np.random.default_rng(width).normal(size=(2000, width))
        * np.arange(1, 2001)[:, None]
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    for settings in (
        SearchSettings(shard_rows=700),
        SearchSettings(shard_rows=10, task_values=30 * width),
    ):
        result_df = nearest_neighbours(
            df, df.filter("vec_id % 50 = 0"), settings=settings
        )
        assert compute_recall(result_df.collect(), vectors) >= 0.95


def test_collision_threshold_prunes_most_candidates():
    vectors = np.random.default_rng(0).normal(size=(8000, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    distances = np.linalg.norm(unit_vectors - unit_vectors[0], axis=1)
    index = CollisionIndex(np.arange(8000), vectors, SearchSettings())
    candidates = index.candidates(unit_vectors[0], np.sort(distances)[5])
    assert candidates[np.argsort(distances)[:6]].all() and candidates.mean() < 0.2


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 0.0]),
        (4, [1e300, 0.0]),
        (4, [1e300, 0.0]),
        (5, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])], SCHEMA
        )
    )
    actual = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10")).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 4, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 5, -1.0),
    ]
    assert (
        nearest_neighbours(df.limit(0), df).collect()
        == nearest_neighbours(df, df.limit(0)).collect()
        == []
    )


def test_returns_lowest_ids_among_duplicate_vectors(spark):
    df = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(900)], SCHEMA
    )
    actual = nearest_neighbours(
        df, df.filter("vec_id = 2"), settings=SearchSettings(shard_rows=32)
    ).collect()
    assert [row.vec_id for row in sorted(actual)] == [0, 1, 3, 4, 5]

"""Tests for packed shuffles (rows shuffled as compressed blocks) and the tables built with them."""

import math
from itertools import product

import pytest

from tests.support import assert_same_rows, records, get_shuffles, values
from touchline.operators.groups import deduplicate
from touchline.operators.packed import keep_first_packed
from touchline.queries import modelling


@pytest.mark.parametrize(
    "order", [["odds DESC", "name DESC", "id"], ["name", "odds", "id DESC"]]
)
def test_packed_deduplication_matches_spark_sort_order(
    spark, configure, monkeypatch, order
):
    monkeypatch.setattr("touchline.operators.packed._BUFFER_BYTES", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 101)
    sort_keys = list(
        product(
            [None, math.nan, math.inf, -0.0, 0.0, 2.5],
            [None, "", "a", "\uffff", "\U0001f600"],
        )
    )
    pairs = list(product(sort_keys, repeat=2))
    rows = [
        (n % 3, n or None, row_id, *pair[row_id])
        for row_id in (0, 1)
        for n, pair in enumerate(pairs)
    ]
    df = spark.createDataFrame(
        rows, "task int, pair int, id int, odds double, name string"
    )
    actual_df = keep_first_packed(df, "task", 4, ["pair"], order)
    assert values(actual_df, "pair", "id") == values(
        deduplicate(df, ["pair"], order), "pair", "id"
    )
    (shuffle,) = get_shuffles(actual_df)
    assert "odds" not in shuffle


def test_packed_shuffle_preserves_nearest_neighbours(spark, small_dir, request):
    expected = records(modelling.similar_team_seasons(spark, small_dir))
    packed_shuffles = request.getfixturevalue("packed_shuffles")
    assert_same_rows(modelling.similar_team_seasons(spark, small_dir), expected)
    assert expected and len(packed_shuffles) == 1


def test_packed_shuffle_preserves_style_clusters(spark, small_dir, request):
    expected = records(modelling.team_style_clusters(spark, small_dir))
    packed_shuffles = request.getfixturevalue("packed_shuffles")
    assert_same_rows(modelling.team_style_clusters(spark, small_dir), expected)
    assert expected and len(packed_shuffles) == 1

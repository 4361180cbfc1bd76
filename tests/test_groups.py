"""Tests for grouped operations on skewed data."""

from collections import Counter

import pytest

from tests.support import assert_same_rows, values
from touchline.operators.groups import (
    split_by_group_size,
    top_n_per_group,
    window_by_group,
    with_group_aggregates,
    rollup_with_levels,
)
from touchline.operators.sampling import bounded_sample
from touchline.runtime import checkpoint


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with many small groups and two hot keys that each hold a third of the rows."""
    columns = (
        "id",
        "if(id % 3 < 2, id % 3, 2 + id % 100) AS key",
        "nullif(hash(id) % 7, 0) AS score",
    )
    return checkpoint(spark.range(3000).selectExpr(*columns))


def test_split_isolates_only_oversized_groups(skewed, limit_groups):
    limit_groups(1000)
    assert split_by_group_size(skewed, ["key"])[1] is None
    limit_groups(999)
    small_df, large_df = split_by_group_size(skewed, ["key"])
    assert (small_df.count(), values(large_df.select("key").distinct(), "key")) == (
        1000,
        [(0,), (1,)],
    )


@pytest.mark.parametrize("limit", [1, 50, 10_000])
def test_window_by_group_matches_native_window_functions(skewed, limit_groups, limit):
    limit_groups(limit)
    offset_exprs = {
        "third_last": "lag(id, 3) OVER ({window})",
        "next": "lead(id) OVER ({window})",
    }
    actual_df = window_by_group(
        skewed,
        ["key"],
        ["score DESC", "id"],
        totals={"so_far": "id"},
        nearby=offset_exprs,
        reach=3,
    )
    window_spec = "PARTITION BY key ORDER BY score DESC, id"
    expected_df = skewed.selectExpr(
        "*",
        f"bigint(row_number() OVER ({window_spec})) AS row_no",
        "count(*) OVER (PARTITION BY key) AS group_rows",
        f"sum(id) OVER ({window_spec}) AS so_far",
        *(
            f"{expr.format(window=window_spec)} AS {name}"
            for name, expr in offset_exprs.items()
        ),
    )
    assert_same_rows(actual_df, expected_df)


def test_hot_key_row_numbering_spans_multiple_partitions(skewed, limit_groups):
    limit_groups(50)
    numbered_df = window_by_group(skewed, ["key"], ["id"]).selectExpr(
        "key", "spark_partition_id() AS task", "row_no"
    )
    assert (
        len(
            {partition_id for key, partition_id, _ in numbered_df.collect() if key == 0}
        )
        >= 3
    )


def test_hot_key_with_identical_rows_spans_multiple_partitions(spark, limit_groups):
    limit_groups(50)
    duplicates_df = checkpoint(spark.range(2000).selectExpr("1 AS key", "1 AS score"))
    numbered_rows = (
        window_by_group(duplicates_df, ["key"], ["score"])
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.row_no for row in numbered_rows) == list(range(1, 2001))
    assert max(Counter(row.task for row in numbered_rows).values()) <= 1000


def test_hot_key_aggregate_join_spans_multiple_partitions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("touchline.runtime.MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    df = checkpoint(
        spark.range(100_000, numPartitions=8).selectExpr(
            "id", "if(id % 20 = 0, id, 1) AS key"
        )
    )
    with_counts_df = with_group_aggregates(df, ["key"], "count(*) AS size").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    hot_key_pdf = with_counts_df.toPandas().query("key == 1")
    assert set(hot_key_pdf["size"]) == {95_000} and hot_key_pdf.task.nunique() >= 4


def test_top_n_per_group(skewed):
    top_df = top_n_per_group(skewed, ["key"], ["id DESC"], 2, "place")
    assert values(top_df.where("key = 0"), "place", "id") == [(1, 2997), (2, 2994)]


def test_rollup_returns_grand_total_for_empty_input(skewed):
    assert values(
        rollup_with_levels(skewed.limit(0), {"key": "group"}, ["count(id) AS n"]), "*"
    ) == [("total", None, 0)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = bounded_sample(spark.range(0, 10_000, 1, 7), 100, "id").collect()
    assert (
        len(sample) == 100
        and sample == bounded_sample(spark.range(0, 10_000, 1, 2), 100, "id").collect()
    )
    assert bounded_sample(spark.range(30), 100, "id").count() == 30

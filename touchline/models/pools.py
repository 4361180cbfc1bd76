"""Helpers for solving many small, independent problems in memory within Spark tasks.

The ``pool`` column identifies a group of rows that can be processed independently: a league, a season or a connected
component of teams. An iteration over such a group takes microseconds in NumPy, whereas Spark would need a shuffle.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.models.components import connected_components
from touchline.operators.groups import split_by_group_size
from touchline.runtime import (
    broadcast_if_small,
    checkpoint,
    get_max_group_rows,
    get_max_pool_rows,
)


def group_by_component(
    edges: DataFrame, node_cols: tuple[str, str], near: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame | None]:
    """Group checkpointed edges, whose endpoints are in ``node_cols``, by connected component.

    Returns the edges whose component (``pool``) fits in one task, and the remaining edges or None.
    """
    components = connected_components(
        edges.selectExpr(f"{node_cols[0]} AS a", f"{node_cols[1]} AS b", *near), near
    )
    labelled = checkpoint(
        edges.drop(*near).join(
            broadcast_if_small(components.toDF(node_cols[0], "pool")), node_cols[0]
        )
    )
    small, large = split_by_group_size(
        labelled, ["pool"], get_max_pool_rows(edges.sparkSession)
    )
    return small, None if large is None else checkpoint(large.drop("pool"))


def split_large_groups(
    edges: DataFrame, node_cols: tuple[str, str]
) -> tuple[DataFrame, DataFrame | None]:
    """Like ``group_by_component``, but for edges that already have a ``pool``: only large groups are split."""
    small, large = split_by_group_size(edges, ["pool"])
    if large is None:
        return small, None
    small_components, large_components = group_by_component(
        checkpoint(large.drop("pool")), node_cols
    )
    return small.unionByName(small_components), large_components


def apply_to_components(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Hash rows by ``pool`` into evenly sized buckets and apply ``func`` to each. Every group must fit in one task."""
    spark = df.sparkSession
    num_buckets = max(
        spark.sparkContext.defaultParallelism, df.count() // get_max_group_rows(spark)
    )
    bucketed = df.selectExpr(
        "* EXCEPT (pool)", f"int(pmod(xxhash64(pool), {num_buckets})) AS pack"
    )
    return (
        bucketed.repartitionById(num_buckets, "pack")
        .groupBy("pack")
        .applyInArrow(func, schema)
    )

"""Skew-tolerant group and window operations.

A standard window sorts each group in a single task. These helpers return the same results while limiting each task
to ``spark.touchline.maxGroupRows`` rows of a group, or to one evenly sized range partition of it.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import exprs, sql_literals
from touchline.operators.packed import (
    keep_first_packed,
    find_superseded_or_tied_positions,
)
from touchline.operators.positions import POSITION_COLUMNS, with_position_flags
from touchline.runtime import (
    COMPRESSION,
    broadcast_if_small,
    checkpoint,
    get_max_group_rows,
    materialize_to_parquet,
)

# Rows are counted per hash bucket, which detects skewed groups without collecting a count for every group.
_HASH_BUCKETS = 2**14
_RANGE_ROWS = 200_000

# Number of sub-buckets used to split a cluster that spans several partitions.
_SUB_BUCKETS = 32

# Row counts that use the packed shuffle. Smaller inputs don't benefit; larger ones fan out into too many tiny blocks.
_PACKED_ROWS = range(50_000, 800_000_000)


def window(group: Sequence[str], order: Sequence[str] = ()) -> str:
    """Build the SQL window specification for an ``OVER (...)`` clause."""
    return f"PARTITION BY {', '.join(group)}" + (
        f" ORDER BY {', '.join(order)}" if order else ""
    )


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group sends at most ``count`` rows per input task.
    """
    ranked = rows.selectExpr(
        "*", f"row_number() OVER ({window(group, order)}) AS {rank_col}"
    )
    return ranked.filter(f"{rank_col} <= {count}")


def deduplicate(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row of each group according to ``order``."""
    return top_n_per_group(rows, group, order, 1, "_rank").drop("_rank")


def deduplicate_by_range(
    rows: DataFrame,
    cluster_by: str,
    group: Sequence[str],
    order: Sequence[str],
    within: str = "0",
) -> DataFrame:
    """Deduplicate rows and partition the result into evenly sized ranges of ``cluster_by``.

    Groups too large for one task are deduplicated first. ``order`` lists columns, each optionally followed by
    `` DESC``. When a cluster spans several partitions, rows with the same value of the expression ``within`` are
    co-located where possible. Both ``cluster_by`` and ``within`` must be constant within a group.
    The input is scanned more than once, so it should be materialized.
    """
    return _repartition_and_deduplicate(
        _assign_range_partitions(rows, cluster_by, group, within),
        cluster_by,
        group,
        order,
    )


def deduplicate_by_file_position(
    rows: DataFrame, cluster_by: str, key: str, order: Sequence[str]
) -> DataFrame:
    """Deduplicate rows read directly from Parquet using their ``POSITION_COLUMNS``, which are then dropped.

    Only the non-null ``key`` and the first ``order`` column (a descending timestamp or integer) are shuffled for
    comparison. A row that is uniquely the latest stays in its partition; only ties go through ``deduplicate_by_range``.
    Falls back to a full shuffle if a key has too many rows for one task or the positions cannot be broadcast.
    """
    partitioning = _assign_range_partitions(rows, cluster_by, [key])
    if partitioning.total and partitioning.is_crowded is None:
        duplicate_positions = find_superseded_or_tied_positions(
            partitioning.rows,
            "_task",
            partitioning.tasks,
            key,
            order[0].removesuffix(" DESC"),
        )
        if (
            flagged := with_position_flags(
                rows, duplicate_positions, _is_rivalled="true", _is_tied="_is_tied"
            )
        ) is not None:
            columns = rows.drop(*POSITION_COLUMNS).columns
            tied = materialize_to_parquet(
                flagged.filter("_is_tied").select(columns), COMPRESSION
            )
            unique_latest = flagged.filter("NOT _is_rivalled").select(columns)
            return unique_latest.unionByName(
                deduplicate_by_range(tied, cluster_by, [key], order)
            )
    return _repartition_and_deduplicate(
        partitioning._replace(rows=partitioning.rows.drop(*POSITION_COLUMNS)),
        cluster_by,
        [key],
        order,
    )


def with_group_aggregates(
    rows: DataFrame, group: Sequence[str], *measures: str, having: str = "true"
) -> DataFrame:
    """Join each group's aggregates onto its rows, keeping only the groups that satisfy ``having``.

    The input must be materialized or checkpointed and have no null keys. The aggregates are checkpointed too,
    because Spark can only split a skewed join key across tasks when both sides come directly from a shuffle.
    """
    aggregates = checkpoint(rows.groupBy(*group).agg(*exprs(*measures)).filter(having))
    return rows.join(broadcast_if_small(aggregates, row_bytes=256), list(group))


def split_by_group_size(
    rows: DataFrame, group: Sequence[str], max_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into groups with at most ``max_rows`` rows and larger groups (None if there are none).

    Group sizes are counted eagerly, so the input should be materialized or checkpointed. Keys must not be null.
    """
    max_rows = max_rows or get_max_group_rows(rows.sparkSession)
    oversized = rows.groupBy(*group).count().filter(f"count > {max_rows}").drop("count")
    if oversized.isEmpty():
        return rows, None
    skewed_keys = broadcast_if_small(checkpoint(oversized))
    small_groups, large_groups = (
        rows.join(skewed_keys, list(group), how).select(rows.columns)
        for how in ("anti", "semi")
    )
    return small_groups, large_groups


def window_by_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    nearby: Mapping[str, str] | None = None,
    reach: int = 1,
) -> DataFrame:
    """Add ``row_no`` (1-based), ``group_rows`` and optional window columns to groups of any size.

    ``order`` lists columns, each optionally followed by `` DESC``. ``totals`` maps output columns to non-null
    expressions for running totals that include the current row. ``nearby`` maps output columns to window
    expressions that read at most ``reach`` preceding or following rows, such as ``lag(x) OVER ({window})``.
    The input is scanned more than once, so it should be materialized or checkpointed.
    """
    totals, nearby = totals or {}, nearby or {}
    small_groups, large_groups = split_by_group_size(rows, group)
    result = _add_sliding_windows(
        _add_running_totals(small_groups, group, order, totals), group, order, nearby
    )
    if large_groups is None:
        return result
    large_groups = _add_running_totals_by_range(large_groups, group, order, totals)
    if nearby:
        large_groups = _add_sliding_windows_by_block(large_groups, group, nearby, reach)
    return result.unionByName(large_groups)


def rollup_with_levels(
    rows: DataFrame, levels: Mapping[str, str], measures: Sequence[str]
) -> DataFrame:
    """Roll up by non-null key columns, labelling each row's aggregation level in ``level``.

    ``levels`` maps the keys, coarsest first, to their level names. The final level, 'total', is returned even
    for empty input. This relies on adding one all-null row, which ``measures`` must ignore.
    """
    keys = list(levels)
    padded = rows.unionByName(
        rows.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    level_names = sql_literals([*reversed(levels.values()), "total"])
    level_expr = f"array({level_names})[bit_count(grouping_id())] AS level"
    totals = padded.rollup(*keys).agg(*exprs(level_expr, *measures))
    other_columns = [name for name in totals.columns if name != "level"]
    return totals.filter(f"level = 'total' OR {keys[0]} IS NOT NULL").select(
        "level", *other_columns
    )


class _RangePartitioning(NamedTuple):
    """Rows tagged with a partition ID (``_task``), row and partition counts, and a predicate for any skewed groups."""

    rows: DataFrame
    total: int
    tasks: int
    is_crowded: Column | None


def _assign_range_partitions(
    rows: DataFrame, cluster_by: str, group: Sequence[str], within: str = "0"
) -> _RangePartitioning:
    spark = rows.sparkSession
    group_hash = f"xxhash64({', '.join(group)})"
    sub_bucket = f"pmod(hash({within}), {_SUB_BUCKETS})"
    bucketed = rows.selectExpr(
        "*",
        f"pmod(xxhash64({cluster_by}), {_HASH_BUCKETS}) * {_SUB_BUCKETS} + {sub_bucket} AS _slot",
    )
    group_bucket = f"pmod({group_hash}, {_HASH_BUCKETS})"
    buckets = bucketed.selectExpr(
        f"stack(2, false, _slot, true, {group_bucket}) AS (of_group, _slot)"
    )
    counts = (
        buckets.groupBy("of_group", "_slot")
        .agg(*exprs("count(*) AS _size"))
        .toArrow()
        .sort_by("_slot")
    )
    skewed_buckets = counts.filter(
        pc.field("of_group") & (pc.field("_size") > get_max_group_rows(spark))
    )["_slot"].to_pylist()

    bucket_sizes = counts.filter(~pc.field("of_group")).drop_columns("of_group")
    if not (total_rows := pc.sum(bucket_sizes["_size"]).as_py()):
        return _RangePartitioning(rows, 0, 0, None)
    # Unlike the sampling in repartitionByRange, counting only needs to read the key columns.
    end_offsets = F.broadcast(
        spark.createDataFrame(
            bucket_sizes.append_column("_end", pc.cumulative_sum(bucket_sizes["_size"]))
        )
    )
    target_partitions = total_rows / _RANGE_ROWS
    num_partitions = math.ceil(
        max(
            target_partitions,
            min(20 * target_partitions, spark.sparkContext.defaultParallelism),
        )
    )
    partition_expr = f"int((_end - 1 - pmod({group_hash}, _size)) * {num_partitions} DIV {total_rows}) AS _task"
    assigned = bucketed.join(end_offsets, "_slot", "left").selectExpr(
        *rows.columns, partition_expr
    )
    return _RangePartitioning(
        assigned,
        total_rows,
        num_partitions,
        (
            F.expr(f"{group_bucket} IN ({sql_literals(skewed_buckets)})")
            if skewed_buckets
            else None
        ),
    )


def _repartition_and_deduplicate(
    partitioning: _RangePartitioning,
    cluster_by: str,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    rows, total_rows, num_partitions, is_skewed = partitioning
    if not total_rows:
        return deduplicate(rows, group, order)
    if is_skewed is not None:
        rows = rows.filter(~is_skewed).unionByName(
            deduplicate(rows.filter(is_skewed), group, order)
        )
    if total_rows in _PACKED_ROWS:
        return keep_first_packed(
            rows, "_task", num_partitions, [cluster_by, *group], order
        ).drop("_task")
    return deduplicate(
        rows.repartitionById(num_partitions, "_task"),
        [cluster_by, *group, "_task"],
        order,
    ).drop("_task")


def _add_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    window_spec = window(group, order)
    return rows.selectExpr(
        "*",
        f"bigint(row_number() OVER ({window_spec})) AS row_no",
        f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_rows",
        *(
            f"sum({expr}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, expr in totals.items()
        ),
    )


def _add_sliding_windows(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    nearby: Mapping[str, str],
) -> DataFrame:
    window_spec = window(group, order)
    return rows.selectExpr(
        "*",
        *(
            f"{template.format(window=window_spec)} AS {name}"
            for name, template in nearby.items()
        ),
    )


def _sort_column(sort_expr: str) -> Column:
    return (
        F.desc(sort_expr.removesuffix(" DESC"))
        if sort_expr.endswith(" DESC")
        else F.asc(sort_expr)
    )


def _add_running_totals_by_range(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Compute running totals per range partition, then offset them by the group's totals in earlier partitions."""
    # The source partition ID breaks ties, so even exact duplicates are distributed. Range boundaries are
    # sampled; the checkpoint keeps them consistent for both downstream reads and across task retries.
    tagged = rows.withColumn("_range", F.spark_partition_id())
    repartitioned = tagged.repartitionByRange(
        *map(_sort_column, [*group, *order, "_range"])
    )
    ranges = checkpoint(repartitioned.withColumn("_range", F.spark_partition_id()))
    range_keys = [*group, "_range"]
    total_exprs = {"row_no": "1", **totals}
    per_range = ranges.groupBy(*range_keys).agg(
        *exprs(*(f"sum({expr}) AS {name}" for name, expr in total_exprs.items()))
    )
    offsets = per_range.selectExpr(
        *range_keys,
        f"sum(row_no) OVER ({window(group)}) AS group_rows",
        *(
            f"sum({name}) OVER ({window(group, ['_range'])}) - {name} AS _before_{name}"
            for name in total_exprs
        ),
    )
    return (
        _add_running_totals(ranges, range_keys, order, totals)
        .drop("group_rows")
        .join(offsets.hint("merge"), range_keys)
        .withColumns({name: F.expr(f"{name} + _before_{name}") for name in total_exprs})
        .drop("_range", *(f"_before_{name}" for name in total_exprs))
    )


def _add_sliding_windows_by_block(
    numbered_rows: DataFrame,
    group: Sequence[str],
    nearby: Mapping[str, str],
    reach: int,
) -> DataFrame:
    """Evaluate window expressions in blocks of consecutive rows, with ``reach`` rows of overlap on each side."""
    block_size = max(get_max_group_rows(numbered_rows.sparkSession), reach)
    block_ids = f"sequence((row_no - {reach}) DIV {block_size}, (row_no + {reach}) DIV {block_size})"
    replicated = numbered_rows.selectExpr("*", f"explode({block_ids}) AS _block")
    windowed = _add_sliding_windows(replicated, [*group, "_block"], ["row_no"], nearby)
    return windowed.filter(f"_block = row_no DIV {block_size}").drop("_block")

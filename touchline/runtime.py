"""Spark session utilities for shared scratch space, checkpointing and size limits."""

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_GROUP_ROWS = "spark.touchline.maxGroupRows"
MAX_POOL_ROWS = "spark.touchline.maxPoolRows"
TABLE_BUCKETS = "spark.touchline.tableBuckets"

MAX_BROADCAST_BYTES = 64 * 2**20
MIN_BUCKETS, MAX_BUCKETS = 8, 4096

# Match IDs are hex strings, which Snappy does not compress.
COMPRESSION = "zstd"

# A match row is over 20x larger during a sort than in a Parquet file.
TASK_FILE_BYTES = 16 * 2**20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="touchline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/touchline-{uuid.uuid4().hex}"


def tune_partition_sizes(spark: SparkSession, file_bytes: int) -> None:
    """Size partitions so that each task can sort its share of ``file_bytes`` of match data in memory.

    The split size is only decreased and the shuffle partition count only increased, preserving finer settings.
    """
    split_size_key = "spark.sql.files.maxPartitionBytes"
    partitions_key = "spark.sql.shuffle.partitions"
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(split_size_key).lower()
    ).groups()
    if (
        int(size) * 1024 ** "bkmgtp".index(unit or "b") > TASK_FILE_BYTES
        and file_bytes > TASK_FILE_BYTES
    ):
        spark.conf.set(split_size_key, TASK_FILE_BYTES)
    if (target_partitions := 2 * file_bytes // TASK_FILE_BYTES) > int(
        spark.conf.get(partitions_key)
    ):
        spark.conf.set(partitions_key, target_partitions)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of ``checkpoint`` for wide rows or iterative self-joins.

    A checkpoint inherits Spark's size estimate. Each self-join squares that estimate, until query planning alone
    takes minutes. A Parquet scan uses the actual file size.
    """
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.parquet(scratch_path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed group is split across tasks to avoid stragglers."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def get_max_pool_rows(spark: SparkSession) -> int:
    """Return the row limit for solving a connected component in one task's memory. Larger ones shuffle at each step."""
    return int(spark.conf.get(MAX_POOL_ROWS, "2000000"))


def get_table_bucket_count(spark: SparkSession, target_buckets: int) -> int:
    """Return the bucket count for a merge target table. A merge rewrites only the affected buckets.

    Unless overridden in the session config, this is ``target_buckets`` clamped to a range that a catalog handles well.
    """
    return int(
        spark.conf.get(TABLE_BUCKETS, None)
        or min(max(target_buckets, MIN_BUCKETS), MAX_BUCKETS)
    )


def broadcast_if_small(
    df: DataFrame, count: int | None = None, row_bytes: int = 128
) -> DataFrame:
    """Add a broadcast join hint if ``df`` is small enough, or a sort-merge join hint otherwise.

    Omitting ``count`` triggers a count, so ``df`` should be materialized or checkpointed. Spark's own estimate uses
    compressed file sizes and can be far too low. The default ``row_bytes`` is ample for rows of key columns.
    """
    count = df.count() if count is None else count
    return F.broadcast(df) if fits_broadcast(count, row_bytes) else df.hint("merge")


def fits_broadcast(count: int, row_bytes: int = 128) -> bool:
    """Return whether ``count`` rows fit within the broadcast size limit."""
    return count * row_bytes <= MAX_BROADCAST_BYTES


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

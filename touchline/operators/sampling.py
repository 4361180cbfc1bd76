"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    rows: DataFrame, max_rows: int, *keys: str, total: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows, selected and ordered by key hash. Inputs within the limit are kept in full.

    Rows are filtered within their partitions first, so only about twice ``max_rows`` reach a single task.
    Pass the input row count as ``total`` to skip counting it.
    """
    stride = max((rows.count() if total is None else total) // (2 * max_rows), 1)
    key_hash = F.xxhash64(*keys)
    return rows.filter(F.pmod(key_hash, stride) == 0).orderBy(key_hash).limit(max_rows)

"""Read inbox folders as streaming file sources, and replay stored tables through them."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.runtime import new_scratch_path
from touchline.sources.folders import Folder

MAX_BYTES_PER_BATCH = 64 * 2**30

# By default, Spark ignores incoming files last modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder recursively. A backlog is processed in size-limited micro-batches."""
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_bytes_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay(
    df: DataFrame, num_batches: int, key_columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Replay ``df`` through a new inbox in ``num_batches`` batches, yielding the inbox stream after each.

    Rows are hash-partitioned into batches by ``key_columns``. Order is otherwise arbitrary, so many rows arrive
    late. The data is written once to a staging folder, and each batch is moved into the inbox with a single rename.
    """
    spark = df.sparkSession
    staging = Folder(spark, new_scratch_path(spark))
    inbox = Folder(spark, new_scratch_path(spark))
    batched_df = df.selectExpr(
        "*", f"pmod(xxhash64({', '.join(key_columns)}), {num_batches}) AS arrival"
    )
    batched_df.write.partitionBy("arrival").parquet(staging.uri)
    if any(name.startswith("arrival=") for name in staging.names()):
        inbox.create()
    else:
        # Write a file even for an empty table, so that the stream runs and creates its outputs.
        df.write.parquet(inbox.uri)
    for batch_no in range(num_batches):
        if staging.has(f"arrival={batch_no}"):
            staging.move(f"arrival={batch_no}", inbox, f"arrival-{batch_no}")
        yield read_inbox(spark, inbox.uri, df.schema)

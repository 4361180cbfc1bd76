"""Run a warehouse job on each micro-batch of a stream using ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.warehouse import Warehouse

# Spark sets this thread-local property to the query ID, which is stable across restarts from the same checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_foreach_batch_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_handler: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, load_id)`` for each micro-batch, checkpointing under ``job_name``.

    After a crash the last batch is replayed with the same ``load_id``, so ``batch_handler`` must be idempotent.
    ``every`` is the trigger interval, such as '1 minute'. If it is omitted, the query processes the available data
    and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        batch_handler(batch_df, f"{job_name}-{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root.uri}/progress/{job_name}"
    ).start()

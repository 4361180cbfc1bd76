"""Streaming jobs that run until all available input rows have been processed.

Jobs that must survive restarts receive their input in several batches. The stream is stopped after each batch
and resumed from its checkpoint. Results are read from the streams' sink tables.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.matches import IS_PLAYED
from touchline.functions.sql import exprs
from touchline.operators.staging import LAST_FULL_TIME_COLUMN
from touchline.plans import tables
from touchline.schemas import LEAGUE_SEASON
from touchline.sources.inbox import replay
from touchline.sources.inputs import (
    LEAGUES,
    MATCH_FILES,
    RAW_MATCH_UPDATES,
    RAW_MATCHES,
)
from touchline.sources.warehouse import Warehouse
from touchline.streaming import loading, monitoring

NUM_INPUT_BATCHES = 2

_LOAD_KEY = ("source_url", "loaded_at")


def stream_ingest_files(
    spark: SparkSession, data_dir: str, arrivals: int = NUM_INPUT_BATCHES
) -> DataFrame:
    """Stream downloads into the landing table and return summary metrics for each load."""
    warehouse = Warehouse.scratch(spark)
    for downloads in replay(MATCH_FILES.read(spark, data_dir), arrivals, ["file_id"]):
        loading.start_file_ingest(downloads, warehouse).awaitTermination()
    metrics = exprs(
        "count(*) AS landed_rows",
        f"count_if({IS_PLAYED}) AS played_rows",
        "coalesce(sum(fthg), 0) AS home_goals",
        "count(avgh) AS rows_with_odds",
        "count(_extra_columns) AS rows_with_extras",
    )
    return (
        warehouse.read(tables.LANDING).groupBy(*_LOAD_KEY, *LEAGUE_SEASON).agg(*metrics)
    )


def stream_quality_gate(
    spark: SparkSession, data_dir: str, arrivals: int = NUM_INPUT_BATCHES
) -> DataFrame:
    """Route incoming rows to the accepted or quarantine table, and count them by batch, league and verdict."""
    warehouse = Warehouse.scratch(spark)
    for updates in replay(RAW_MATCH_UPDATES.read(spark, data_dir), arrivals, _LOAD_KEY):
        loading.start_quality_gate(
            updates, LEAGUES.read(spark, data_dir), warehouse
        ).awaitTermination()
    accepted_df = warehouse.read(tables.ACCEPTED_ROWS).selectExpr(
        "*", f"'{loading.ACCEPTED}' AS verdict"
    )
    combined_df = accepted_df.unionByName(warehouse.read(tables.QUARANTINE))
    return combined_df.groupBy("batch_no", "league_code", "verdict").agg(
        *exprs("count(*) AS row_count")
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load volume and invalid row counts per hour and feed."""
    warehouse = Warehouse.scratch(spark)
    monitoring.start_load_monitor(
        RAW_MATCHES.read_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(tables.HOURLY_LOADS)


def stream_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of landing rows into load sessions per league."""
    warehouse = Warehouse.scratch(spark)
    monitoring.start_load_sessions(
        RAW_MATCHES.read_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(tables.LOAD_SESSIONS)


def stream_score_conflicts(
    spark: SparkSession, data_dir: str, arrivals: int = NUM_INPUT_BATCHES
) -> DataFrame:
    """Return one alert per pair of conflicting scores for a match, across the match and update streams."""
    warehouse = Warehouse.scratch(spark)
    for updates in replay(RAW_MATCH_UPDATES.read(spark, data_dir), arrivals, _LOAD_KEY):
        combined_df = RAW_MATCHES.read_stream(spark, data_dir).unionByName(
            updates.drop("batch_no")
        )
        monitoring.start_score_conflicts(combined_df, warehouse).awaitTermination()
    return warehouse.read(tables.SCORE_CONFLICTS)

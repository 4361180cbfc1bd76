"""Streaming jobs that ingest data into the warehouse and keep its tables up to date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.matches import HAS_BAD_DATE, HAS_BAD_RESULT, UNPLAYED_REASON
from touchline.plans import tables
from touchline.plans.ingest import load_downloads
from touchline.plans.refresh import CurrentMatches
from touchline.runtime import broadcast_if_small, run_concurrently
from touchline.sources.warehouse import Warehouse
from touchline.streaming.batches import start_foreach_batch_query

ACCEPTED = "accepted"


def start_file_ingest(
    downloads_df: DataFrame,
    warehouse: Warehouse,
    aliases: Mapping[str, str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each incoming download exactly once, into the same landing table and load log as a batch load."""

    def ingest_batch(batch_df: DataFrame, load_id: str) -> None:
        load_downloads(warehouse, batch_df, aliases, load_id)

    return start_foreach_batch_query(
        downloads_df, warehouse, "file_ingest", ingest_batch, every
    )


def start_match_merge(
    landing_df: DataFrame, matches: CurrentMatches, every: str | None = None
) -> StreamingQuery:
    """Merge incoming landing rows into the stored matches and refresh the downstream marts.

    The stored table is the only state, so a late correction can update a match of any age.
    """
    return start_foreach_batch_query(
        landing_df,
        matches.warehouse,
        "match_merge",
        lambda df, _: matches.merge(df),
        every,
    )


def with_verdict(landing_df: DataFrame, leagues_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each landing row's first rejection reason, or 'accepted' if it is valid."""
    known_leagues_df = broadcast_if_small(
        leagues_df.selectExpr("league_code", "true AS is_listed")
    )
    verdict_sql = f"""coalesce({UNPLAYED_REASON}, CASE
        WHEN {HAS_BAD_DATE} THEN 'bad_date'
        WHEN {HAS_BAD_RESULT} THEN 'bad_result'
        WHEN is_listed IS NULL THEN 'unknown_league'
        ELSE '{ACCEPTED}' END)"""
    return landing_df.join(known_leagues_df, "league_code", "left").selectExpr(
        *landing_df.columns, f"{verdict_sql} AS verdict"
    )


def start_quality_gate(
    landing_df: DataFrame,
    leagues_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each incoming row exactly once, either to the accepted table or, with its verdict, to quarantine."""

    def route_batch(batch_df: DataFrame, load_id: str) -> None:
        classified_df = with_verdict(batch_df, leagues_df)
        accepted_df = classified_df.filter(f"verdict = '{ACCEPTED}'").drop("verdict")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(tables.ACCEPTED_ROWS, accepted_df, load_id),
            lambda: warehouse.append(
                tables.QUARANTINE,
                classified_df.filter(f"verdict != '{ACCEPTED}'"),
                load_id,
            ),
        )

    return start_foreach_batch_query(
        landing_df, warehouse, "quality_gate", route_batch, every
    )

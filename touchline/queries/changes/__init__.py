"""Incremental loads: merging updates, refreshing affected tables and reporting changes."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.sql import exprs
from touchline.operators.staging import (
    LAST_FULL_TIME_COLUMN,
    LAST_ODDS_COLUMN,
    LAST_STATISTIC_COLUMN,
    stage_matches,
)
from touchline.operators.standings import compute_standings
from touchline.plans import tables
from touchline.queries.shared import read_updates
from touchline.runtime import run_concurrently
from touchline.sources.inputs import RAW_MATCH_UPDATES, RAW_MATCHES
from touchline.sources.warehouse import Table, Warehouse

AUDIT_MOMENT = datetime(2025, 6, 1)

# Tables maintained by a refresh, each mapped to a column whose sum changes when a match is corrected.
_VALUE_COLUMN_BY_TABLE = {
    tables.TEAM_MATCHES: "goals_scored",
    tables.TEAM_SEASONS: "goals_for",
    tables.LEAGUE_TABLES: "total_points",
    tables.HEAD_TO_HEAD: "team_1_total_goals",
    tables.REFEREE_STATS: "total_yellows",
}


def _get_batch_numbers(updates_df: DataFrame) -> list[int]:
    return sorted(
        row.batch_no for row in updates_df.select("batch_no").distinct().collect()
    )

"""Queries that build the warehouse's data marts, individually or together."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.sql import literal
from touchline.operators import seasons, standings
from touchline.operators.staging import (
    LAST_FULL_TIME_COLUMN,
    LEAGUE_YEAR,
    LAST_ODDS_COLUMN,
    LAST_STATISTIC_COLUMN,
)
from touchline.plans import tables
from touchline.queries.shared import read_team_matches, read_updates
from touchline.runtime import checkpoint
from touchline.sources.inputs import LEAGUES, MATCH_FILES, RAW_MATCHES
from touchline.sources.warehouse import Warehouse

_REBUILT_TABLES = (
    tables.TEAM_MATCHES,
    tables.TEAM_SEASONS,
    tables.LEAGUE_TABLES,
    tables.HEAD_TO_HEAD,
    tables.REFEREE_STATS,
)


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per team and match, with result and points."""
    return Warehouse.scratch(spark).replace(
        tables.TEAM_MATCHES,
        read_team_matches(spark, data_dir, LAST_ODDS_COLUMN, LEAGUE_YEAR),
    )


def team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one summary row per team season."""
    team_seasons_df = seasons.team_seasons(
        read_team_matches(spark, data_dir, LAST_ODDS_COLUMN, LEAGUE_YEAR)
    )
    return Warehouse.scratch(spark).replace(tables.TEAM_SEASONS, team_seasons_df)


def league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the final standings for every league and season, with positions and zones."""
    standings_df = standings.league_tables(
        seasons.team_seasons(
            read_team_matches(spark, data_dir, LAST_ODDS_COLUMN, LEAGUE_YEAR)
        )
    )
    return Warehouse.scratch(spark).replace(tables.LEAGUE_TABLES, standings_df)


def _create_warehouse_with_landing(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(tables.LANDING, RAW_MATCHES.path(data_dir), RAW_MATCHES.schema)
    return warehouse

"""Data quality checks and audits. Each lists or counts violations without modifying the data."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import audits
from touchline.operators.seasons import aggregate_team_records
from touchline.operators.sides import team_matches
from touchline.operators.staging import (
    LAST_FULL_TIME_COLUMN,
    LAST_STATISTIC_COLUMN,
    clean_matches,
)
from touchline.operators.standings import league_tables
from touchline.queries.shared import read_latest_rows, read_matches, read_team_matches
from touchline.runtime import checkpoint
from touchline.schemas import LEAGUE_SEASON, TEAM_SEASON
from touchline.sources.inputs import RAW_MATCHES
from touchline.sources.warehouse import Warehouse


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate match keys in the landing table."""
    return audits.find_duplicate_match_keys(RAW_MATCHES.read(spark, data_dir))


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's unparsable date formats and how many of the dates are repairable."""
    return audits.find_unparsable_dates(
        read_latest_rows(spark, data_dir, through="date")
    )


def near_duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches staged twice because of inconsistent date formats or team name spellings."""
    return audits.find_near_duplicate_matches(
        read_matches(spark, data_dir, LAST_FULL_TIME_COLUMN)
    )


def season_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches listed in multiple season files, and the season each is assigned to."""
    return audits.find_season_overlaps(RAW_MATCHES.read(spark, data_dir))


def score_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches with inconsistent scores, result codes or statistics."""
    return audits.check_score_consistency(
        read_matches(spark, data_dir, LAST_STATISTIC_COLUMN)
    )


def fixture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each league season's completeness against a full double round robin."""
    return audits.check_fixture_completeness(
        read_matches(spark, data_dir, LAST_FULL_TIME_COLUMN)
    )


def _build_datasets_to_check(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Build the four datasets to validate, omitting statistics and odds because no check uses them."""
    matches_df = checkpoint(read_matches(spark, data_dir, LAST_FULL_TIME_COLUMN))
    team_matches_df = team_matches(matches_df)
    standings_df = league_tables(aggregate_team_records(team_matches_df))
    team_seasons_df = standings_df.drop("position", "teams_in_league", "zone")
    return {
        "stage_matches": matches_df,
        "team_matches": team_matches_df,
        "team_seasons": team_seasons_df,
        "league_tables": standings_df,
    }

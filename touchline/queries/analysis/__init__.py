"""Reports on leagues, teams and referees."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import form, leagues, other_tables
from touchline.operators.staging import (
    LAST_FULL_TIME_COLUMN,
    LAST_HALF_TIME_COLUMN,
    LAST_STATISTIC_COLUMN,
)
from touchline.queries.shared import read_matches, read_team_matches, read_standings
from touchline.sources.inputs import LEAGUES, RAW_MATCHES


def extra_league_season_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by actual season and division for leagues delivered as a single multi-season file."""
    return other_tables.build_extra_league_season_tables(
        RAW_MATCHES.read(spark, data_dir)
    )


def home_away_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate home and away standings for each league season."""
    return other_tables.build_home_away_tables(
        read_team_matches(spark, data_dir, LAST_FULL_TIME_COLUMN)
    )


def head_to_head_tiebreak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build league tables that break ties on points by head-to-head record."""
    return other_tables.apply_head_to_head_tiebreak(
        read_team_matches(spark, data_dir, LAST_FULL_TIME_COLUMN)
    )


def all_time_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's teams across all seasons."""
    return other_tables.build_all_time_tables(read_standings(spark, data_dir))


def country_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize goals and home advantage by country and tier, with subtotals."""
    return leagues.summarize_by_country_and_tier(
        read_matches(spark, data_dir, LAST_FULL_TIME_COLUMN),
        LEAGUES.read(spark, data_dir),
    )


def promotions_and_relegations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams that actually changed tier, along with their assigned league table zone."""
    return leagues.find_promotions_and_relegations(
        read_standings(spark, data_dir), LEAGUES.read(spark, data_dir)
    )


def half_time_full_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitions from half-time to full-time results for each league."""
    return leagues.compute_half_time_full_time(
        read_matches(spark, data_dir, LAST_HALF_TIME_COLUMN)
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form and rest period before every match."""
    return form.compute_team_form(
        read_team_matches(spark, data_dir, LAST_FULL_TIME_COLUMN)
    )


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest winning, unbeaten, losing and clean-sheet streaks."""
    return form.compute_team_streaks(
        read_team_matches(spark, data_dir, LAST_FULL_TIME_COLUMN)
    )


def standings_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's cumulative points and position by number of matches played."""
    return form.compute_standings_by_round(
        read_team_matches(spark, data_dir, LAST_FULL_TIME_COLUMN)
    )

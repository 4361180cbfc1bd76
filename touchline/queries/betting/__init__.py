"""Reports on odds and bookmakers."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import betting
from touchline.operators.sketches import compute_odds_quantiles
from touchline.operators.staging import LAST_ODDS_COLUMN
from touchline.queries.shared import read_latest_rows, read_matches, read_team_matches


def bookmaker_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bookmaker's margin by league and season."""
    return betting.compute_bookmaker_margins(
        read_latest_rows(spark, data_dir, LAST_ODDS_COLUMN)
    )


def bookmaker_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each bookmaker's odds predict results in each league."""
    return betting.compute_bookmaker_accuracy(
        read_latest_rows(spark, data_dir, LAST_ODDS_COLUMN)
    )


def arbitrage_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches where the implied probabilities of the best odds across bookmakers sum to less than 1."""
    return betting.find_arbitrage_matches(
        read_latest_rows(spark, data_dir, LAST_ODDS_COLUMN)
    )


def approx_odds_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of every odds column by season."""
    return compute_odds_quantiles(read_latest_rows(spark, data_dir, LAST_ODDS_COLUMN))


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare implied probabilities with observed outcome frequencies across the range of odds."""
    return betting.compute_odds_calibration(
        read_matches(spark, data_dir, LAST_ODDS_COLUMN)
    )


def flat_stake_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest five simple flat-stake betting strategies."""
    return betting.compute_flat_stake_returns(
        read_matches(spark, data_dir, LAST_ODDS_COLUMN)
    )


def biggest_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten least likely wins in each league."""
    return betting.find_biggest_upsets(
        read_team_matches(spark, data_dir, LAST_ODDS_COLUMN)
    )


def market_expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's actual points with the expected points implied by market odds."""
    return betting.compute_market_expected_points(
        read_team_matches(spark, data_dir, LAST_ODDS_COLUMN)
    )

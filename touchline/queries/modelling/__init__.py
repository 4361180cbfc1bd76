"""Team ratings, graph analysis, playing style clustering, forecasting and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models import (
    anomalies,
    elo,
    goals,
    neighbours,
    results,
    schedule_ratings,
    simulation,
    styles,
    win_graph,
)
from touchline.operators.seasons import team_seasons
from touchline.operators.staging import (
    LAST_FULL_TIME_COLUMN,
    LEAGUE_YEAR,
    LAST_ODDS_COLUMN,
    LAST_STATISTIC_COLUMN,
)
from touchline.queries.shared import read_matches, read_team_matches


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's final Elo rating from its league's full match history."""
    return elo.compute_elo_ratings(read_matches(spark, data_dir, LAST_FULL_TIME_COLUMN))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season ratings adjusted for strength of schedule."""
    return schedule_ratings.compute_schedule_adjusted_ratings(
        read_team_matches(spark, data_dir, LAST_FULL_TIME_COLUMN)
    )


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams across divisions and seasons using the graph of wins between them."""
    return win_graph.compute_win_graph_rank(
        read_team_matches(spark, data_dir, LAST_FULL_TIME_COLUMN)
    )


def similar_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team season's five nearest neighbours by playing style, excluding the team's own seasons."""
    return neighbours.find_similar_team_seasons(_read_style_profiles(spark, data_dir))


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team seasons into five playing styles."""
    return styles.cluster_team_styles(_read_style_profiles(spark, data_dir))


def predict_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches from July 2024 onwards."""
    return results.predict_match_results(
        read_matches(spark, data_dir, LAST_ODDS_COLUMN, LEAGUE_YEAR)
    ).predictions


def predict_match_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected goals for matches from July 2024 onwards, using only earlier scores."""
    return goals.predict_match_goals(
        read_matches(spark, data_dir, LAST_FULL_TIME_COLUMN)
    ).predictions


def goals_from_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each team's goals from its shots and corners, for matches from July 2024 onwards."""
    return goals.predict_goals_from_shots(
        read_team_matches(spark, data_dir, LAST_STATISTIC_COLUMN)
    ).predictions


def simulate_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate seasons from the odds to estimate title, European qualification and relegation probabilities."""
    return simulation.simulate_seasons(
        read_matches(spark, data_dir, LAST_ODDS_COLUMN, LEAGUE_YEAR)
    )


def unusual_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect matches whose combined odds, score and statistics are anomalous for their league and era."""
    return anomalies.detect_anomalous_matches(
        read_matches(spark, data_dir, LAST_ODDS_COLUMN, LEAGUE_YEAR)
    )


def _read_style_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return styles.build_style_profiles(
        team_seasons(read_team_matches(spark, data_dir, LAST_ODDS_COLUMN, LEAGUE_YEAR))
    )

"""Input readers shared by the queries. ``through`` is the last landing column that the caller needs."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.sides import team_matches
from touchline.operators.staging import (
    LAST_FULL_TIME_COLUMN,
    get_latest_rows,
    stage_matches,
)
from touchline.operators.standings import compute_standings
from touchline.sources.inputs import RAW_MATCH_UPDATES, RAW_MATCHES


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all incremental update batches as landing rows, without ``batch_no``."""
    return RAW_MATCH_UPDATES.read(spark, data_dir).drop("batch_no")


def read_latest_rows(spark: SparkSession, data_dir: str, through: str) -> DataFrame:
    """Return the latest landing row for each played match."""
    return get_latest_rows(RAW_MATCHES.read(spark, data_dir), through)


def read_matches(
    spark: SparkSession, data_dir: str, through: str, cluster_by: str | None = None
) -> DataFrame:
    """Read the landing table and return the staged matches."""
    return stage_matches(
        RAW_MATCHES.read(spark, data_dir), through, cluster_by, is_stored=True
    )


def read_team_matches(
    spark: SparkSession, data_dir: str, through: str, cluster_by: str | None = None
) -> DataFrame:
    """Return two rows per staged match, one for each team."""
    return team_matches(read_matches(spark, data_dir, through, cluster_by))


def read_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league tables with results, points and goals only."""
    return compute_standings(read_matches(spark, data_dir, LAST_FULL_TIME_COLUMN))

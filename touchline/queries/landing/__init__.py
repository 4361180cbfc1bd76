"""Profiling and maintaining the landing table."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.matches import IS_PLAYED
from touchline.functions.sql import exprs
from touchline.operators import profiling
from touchline.operators.sketches import estimate_counts
from touchline.operators.staging import get_latest_rows, stage_matches_with_counts
from touchline.queries.shared import read_updates
from touchline.runtime import COMPRESSION, run_concurrently, materialize_to_parquet
from touchline.schemas import LEAGUE_SEASON
from touchline.sources.inputs import RAW_MATCHES
from touchline.sources.warehouse import Warehouse


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded per file, per feed and overall."""
    return profiling.load_summary(RAW_MATCHES.read(spark, data_dir))


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which statistics and odds columns are populated for each league and season."""
    return profiling.compute_column_coverage(RAW_MATCHES.read(spark, data_dir))


def extra_columns_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in ``_extra_columns`` to identify candidates for dedicated columns."""
    return profiling.profile_extra_columns(RAW_MATCHES.read(spark, data_dir))

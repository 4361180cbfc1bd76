"""Ingestion queries, from the league list and downloaded files to the landing table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.calendar import ALL_SEASONS
from touchline.functions.matches import IS_PLAYED
from touchline.functions.sql import exprs
from touchline.operators import profiling
from touchline.operators.staging import LAST_FULL_TIME_COLUMN, stage_matches
from touchline.plans.tables import LANDING
from touchline.runtime import new_scratch_path
from touchline.schemas import LEAGUE_SEASON
from touchline.sources import manifest, match_files
from touchline.sources.inputs import LEAGUE_FEEDS, LEAGUES, MATCH_FILES, RAW_MATCHES
from touchline.sources.leagues import write_leagues_csv
from touchline.sources.warehouse import Warehouse


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source file that a full load should download."""
    return manifest.build_source_manifest(LEAGUE_FEEDS.read(spark, data_dir))


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest with loaded files and download attempts to identify missing files."""
    return manifest.compute_manifest_coverage(
        source_manifest(spark, data_dir),
        RAW_MATCHES.read(spark, data_dir),
        MATCH_FILES.read(spark, data_dir),
    )


def read_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and row counts that a load would produce for each downloaded file."""
    file_status_df = match_files.summarize_file_status(
        _read_record_blocks(spark, data_dir)
    )
    return file_status_df.select(
        "file_id", "status", "kept_rows", "long_rows", "blank_rows"
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the header fields of each loaded file to landing columns."""
    return match_files.build_header_mapping(MATCH_FILES.read(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added to or removed from a league's files between seasons."""
    return profiling.detect_header_drift(
        match_files.extract_loaded_headers(MATCH_FILES.read(spark, data_dir))
    )


def extra_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the values of source columns that are not in the landing schema."""
    return match_files.extract_extra_column_values(_read_record_blocks(spark, data_dir))


def unparsable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in numeric columns that fail to parse and are loaded as null."""
    return match_files.find_unparsable_numbers(_read_record_blocks(spark, data_dir))


def _read_record_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_files.split_into_record_blocks(MATCH_FILES.read(spark, data_dir))

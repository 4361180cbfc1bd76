"""Input table definitions. Each is a Parquet file or folder named ``<name>.parquet`` in the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.runtime import tune_partition_sizes
from touchline.schemas import (
    DOWNLOADS_SCHEMA,
    FEEDS_SCHEMA,
    LANDING_SCHEMA,
    LEAGUES_SCHEMA,
    UPDATES_SCHEMA,
)
from touchline.sources.folders import Folder
from touchline.sources.inbox import read_inbox


@dataclass(frozen=True)
class InputTable:
    """An input table with its declared schema."""

    name: str
    schema: StructType
    holds_matches: bool = False

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with an explicit schema to avoid a schema inference job."""
        if self.holds_matches:
            tune_partition_sizes(spark, Folder(spark, self.path(data_dir)).size())
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table's files in place, including files added later."""
        # A streaming source accepts a single file only as a glob pattern, so wrap the name in braces.
        return read_inbox(spark, f"{data_dir}/{{{self.name}.parquet}}", self.schema)


RAW_MATCHES = InputTable("raw_matches", LANDING_SCHEMA, holds_matches=True)
RAW_MATCH_UPDATES = InputTable("raw_match_updates", UPDATES_SCHEMA, holds_matches=True)
MATCH_FILES = InputTable("match_files", DOWNLOADS_SCHEMA)
LEAGUES = InputTable("leagues", LEAGUES_SCHEMA)
LEAGUE_FEEDS = InputTable("league_feeds", FEEDS_SCHEMA)

INPUT_TABLES = (RAW_MATCHES, RAW_MATCH_UPDATES, MATCH_FILES, LEAGUES, LEAGUE_FEEDS)

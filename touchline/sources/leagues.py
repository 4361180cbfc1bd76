"""Read and write the manually maintained league CSV. An empty field is null, and "" is an empty string."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import LEAGUES_SCHEMA

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_leagues_csv(leagues: DataFrame, folder: str) -> None:
    """Write the league list with a header into a new folder."""
    leagues.select(LEAGUES_SCHEMA.names).write.options(**_CSV_OPTIONS).csv(folder)


def read_leagues_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the league list with its declared schema, failing on a header mismatch or malformed line."""
    # Spark would also read "" as null, so read it as a unique sentinel and then restore the empty string.
    sentinel = uuid.uuid4().hex
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": True,
        "emptyValue": sentinel,
    }
    return (
        spark.read.schema(LEAGUES_SCHEMA)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(path)
        .replace(sentinel, "")
    )

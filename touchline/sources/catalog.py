"""DDL helpers for registering tables and their comments in the Spark catalog."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from touchline.functions.sql import literal

FOLDER_PARTITION_COLUMN = "_folder"


def build_comment_clause(comment: str | None) -> str:
    """Build a COMMENT clause, or return an empty string if there is no comment."""
    return f" COMMENT {literal(comment)}" if comment else ""


def build_column_ddl(types: Mapping[str, str], comments: Mapping[str, str]) -> str:
    """Build column definitions with their comments. Pass empty type strings for view columns."""
    return ", ".join(
        f"`{name}` {dtype}{build_comment_clause(comments.get(name))}"
        for name, dtype in types.items()
    )


def view_text(spark: SparkSession, name: str) -> str | None:
    """Return a view's SQL definition, or None if the view does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]).get(
        "view_text"
    )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {literal(location)}")


def add_partitions(
    spark: SparkSession, table_name: str, root: str, folders: Iterable[str]
) -> None:
    """Register the given folders under ``root`` as partitions of an external table."""
    partition_specs = [
        f"PARTITION ({FOLDER_PARTITION_COLUMN} = {literal(folder)}) LOCATION {literal(f'{root}/{folder}')}"
        for folder in folders
    ]
    if partition_specs:
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )

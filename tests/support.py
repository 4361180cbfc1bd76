"""Test helpers for building small inputs and comparing results."""

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.queries.cross_checks import duckdb_sql
from touchline.schemas import DOWNLOADS_SCHEMA, LANDING_SCHEMA
from touchline.sources.inputs import INPUT_TABLES
from touchline.sources.warehouse import Table, Warehouse


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def landed(home, away, home_goals, away_goals, date="14/08/93", **overrides) -> dict:
    """Build a landing row, deriving the result code from the goals unless ``ftr`` overrides it."""
    has_score = home_goals is not None and away_goals is not None
    return {
        "league_code": "E0",
        "season_code": "9394",
        "source_url": "https://feed.example/seasons/9394/E0.csv",
        "loaded_at": day(1),
        "date": date,
        "hometeam": home,
        "awayteam": away,
        "fthg": home_goals,
        "ftag": away_goals,
        "ftr": (
            "DHA"[(home_goals > away_goals) - (home_goals < away_goals)]
            if has_score
            else None
        ),
    } | overrides


def download(
    file_id: int, content: bytes | None, url_path="seasons/9394/E0.csv", **overrides
) -> dict:
    return {
        "file_id": file_id,
        "source_url": f"https://feed.example/{url_path}",
        "fetched_at": day(1),
        "http_status": 200,
        "content": content,
    } | overrides


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_landing_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, LANDING_SCHEMA, rows)


def downloads(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, DOWNLOADS_SCHEMA, rows)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)


def expected_rows(data_dir: str, statement: str) -> list[dict]:
    """Run one of the library's DuckDB statements and return its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(duckdb_sql(statement)).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict], tolerance=1e-9
) -> None:
    """Assert that both inputs have the same rows and column order, ignoring row order."""
    actual_sorted, expected_sorted = (
        sorted(
            records(data) if isinstance(data, DataFrame) else data,
            key=lambda row: _sort_key(row.values()),
        )
        for data in (actual, expected)
    )
    for left, right in zip(actual_sorted, expected_sorted):
        assert list(left) == list(right)
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_equal(left[name], right[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {left}"
    assert len(actual_sorted) == len(expected_sorted)


@contextmanager
def crash_before_publishing(table: Table) -> Iterator[None]:
    """Inject a failure between writing and publishing a table's files, and assert that the enclosed job raises it."""
    original_publish = Warehouse._publish

    def publish_or_crash(warehouse, written_table, version):
        if written_table == table and version.paths():
            raise RuntimeError("crashed on purpose")
        original_publish(warehouse, written_table, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="crashed on purpose"
    ):
        patch.setattr(Warehouse, "_publish", publish_or_crash)
        yield


@contextmanager
def storage_traffic() -> Iterator[tuple[dict[Table, set[str]], dict[Table, set[str]]]]:
    """Record the names of the partition directories that the enclosed job reads and writes, per table."""
    original_read = Warehouse.read
    original_publish = Warehouse._publish
    partitions_read = defaultdict(set)
    partitions_written = defaultdict(set)

    def spy_read(warehouse, table, partitions=None):
        df = original_read(warehouse, table, partitions)
        partitions_read[table] |= {file.split("/")[-2] for file in df.inputFiles()}
        return df

    def spy_publish(warehouse, table, version):
        partitions_written[table] |= {
            path.split("/")[-1]
            for path in version.paths()
            if int(path[:8]) == version.number
        }
        original_publish(warehouse, table, version)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "read", spy_read)
        patch.setattr(Warehouse, "_publish", spy_publish)
        yield partitions_read, partitions_written


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including each operator's input and arguments."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffles(df: DataFrame) -> list[str]:
    """Return the description of each shuffle (Exchange node) in the physical plan."""
    return [
        node
        for node in get_physical_plan(df).split("\n\n")
        if node.split()[1:2] == ["Exchange"]
    ]


@contextmanager
def parquet_writes() -> Iterator[dict[str, DataFrame]]:
    """Capture the DataFrames that the enclosed job writes as Parquet, keyed by output path."""
    original_write = DataFrameWriter.parquet
    writes = {}

    def spy_write(writer, path, **options):
        writes[path] = writer._df
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        yield writes


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def _sort_key(row: Iterable) -> list:
    """Build a sort key with floats last, so that rounding errors do not reorder rows."""
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (
            type(value).__name__,
            repr(value) if isinstance(value, float | dict) else value,
        )
        for value in floats_last
    ]

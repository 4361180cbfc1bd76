"""Versioned Parquet tables under one root folder, registered in the Spark catalog.

Overwriting a Parquet table in place deletes the old data before writing the new, so a job that fails in between leaves
nothing to read. Here every write goes to a new folder and is committed as the table's next version by writing a
numbered metadata file. Reads use the latest metadata file and have no side effects.

For SQL access, each table is a view over its current folders, which one statement switches to the next version.
Nothing is ever deleted; ``unused_folders`` lists the folders that a retention job can remove.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import lru_cache, partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.sql import exprs, literal, sql_literals
from touchline.runtime import (
    COMPRESSION,
    run_concurrently,
    new_scratch_path,
    get_table_bucket_count,
)
from touchline.sources import catalog
from touchline.sources.folders import Folder, escape_glob

PARTITION = "_partition"

WHOLE = "whole"
ADOPTED = "adopted"
PARTITIONED = "partitioned"
APPENDED = "appended"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme for a table whose partitions can be overwritten individually.

    Rows are bucketed by a hash of the first ``sort_by`` key, then split by ``period``, a non-null integer.
    All are SQL expressions. Files are sorted by ``sort_by`` so that filters on those keys benefit from data skipping.
    """

    sort_by: tuple[str, ...]
    period: str = "0"

    def partition(self, num_buckets: int) -> str:
        """Return the SQL expression for a row's partition ID. The ID modulo ``num_buckets`` is the bucket."""
        return f"{self.period} * {num_buckets} + pmod(xxhash64({self.sort_by[0]}), {num_buckets})"


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: its layer, name, partition layout, and table and column comments."""

    layer: str
    name: str
    layout: PartitionLayout | None = None
    description: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict, compare=False)


@dataclass(frozen=True)
class _TableVersion:
    """Metadata for a committed write. ``folders`` maps partition IDs to paths.

    An unpartitioned table is stored as one partition whose ID is the version number. An append-only table has one
    partition per version after the first, and lists only those whose default folder name was taken by a failed write.
    """

    number: int
    kind: str
    types: dict[str, str]
    folders: dict[str, str]
    buckets: int = 0
    load_id: str | None = None

    def paths(self, partitions: Collection[int] | None = None) -> list[str]:
        existing = self.partitions()
        selected = (
            existing
            if partitions is None
            else [number for number in partitions if number in existing]
        )
        return [
            self.folders.get(str(number), _format_version(number))
            for number in sorted(selected)
        ]

    def own_paths(self) -> list[str]:
        """Return the paths written by this version, excluding those inherited from earlier versions."""
        paths = self.paths(None if self.kind == PARTITIONED else [self.number])
        return [path for path in paths if path.startswith(_format_version(self.number))]

    def partitions(self) -> Collection[int]:
        return (
            range(2, self.number + 1)
            if self.kind == APPENDED
            else set(map(int, self.folders))
        )


def _format_version(version: int) -> str:
    return f"{version:08d}"


def _version_metadata_path(version: int) -> str:
    return f"_versions/{_format_version(version)}.json"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _scan(spark: SparkSession, columns: str, *paths: str) -> DataFrame:
    return spark.read.schema(columns).parquet(*map(escape_glob, paths))


class Warehouse:
    """Reads and writes the tables under ``root``. Each layer maps to the catalog database ``<name>_<layer>``.

    The default ``name`` is derived from ``root``. Each table supports one writer at a time. Writes with a
    ``load_id`` are idempotent: they are skipped if that ID has already been committed to the table.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self.name = name or f"touchline_{_digest(self.root.uri)[:12]}"
        # Committed folders are immutable, so the steps of a job can share a cached file listing.
        self._scan_own = lru_cache(maxsize=8)(partial(_scan, spark))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark))

    def catalog_name(self, table: Table) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"`{self.name}_{table.layer}`.`{table.name}`"

    def version(self, table: Table) -> int:
        """Return the latest version number, or 0 if there is none. Uses binary search to avoid a file listing."""
        folder, latest, step = self._folder(table), 0, 1
        while folder.has(_version_metadata_path(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * folder.has(_version_metadata_path(latest + step))
        return latest

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return self._folder(table).has(_version_metadata_path(1))

    def partitions(self, table: Table) -> Collection[int]:
        """Return the table's partition IDs. For an append-only table, these are the version numbers of its loads."""
        return self._latest(table).partitions()

    def buckets(self, table: Table) -> int:
        """Return the table's bucket count, or 0 if it does not exist or is not stored with its partition layout."""
        return self._latest(table).buckets if self.exists(table) else 0

    def size(self, table: Table) -> int:
        """Return the size of the table's files in bytes, including earlier versions."""
        latest = self._latest(table)
        return (
            Folder(self.spark, *latest.paths())
            if latest.kind == ADOPTED
            else self._folder(table)
        ).size()

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        latest = self._latest(table)
        schema_ddl = catalog.build_column_ddl(latest.types, {})
        paths = latest.paths(partitions)
        if latest.kind == ADOPTED:
            return _scan(self.spark, schema_ddl, *paths)
        return self._scan_own(
            schema_ddl, *(self._location(table, path) for path in paths)
        )

    def create(self, table: Table, schema: StructType) -> None:
        """Create an empty append-only table if it does not exist."""
        if not self.exists(table):
            self._publish(
                table,
                _TableVersion(
                    1,
                    APPENDED,
                    {col.name: col.dataType.simpleString() for col in schema},
                    {},
                ),
            )

    def adopt(self, table: Table, path: str, schema: StructType) -> None:
        """Register external Parquet data as the table's next version without copying it."""
        version = self.version(table) + 1
        types = {col.name: col.dataType.simpleString() for col in schema}
        self._publish(
            table,
            _TableVersion(
                version, ADOPTED, types, {str(version): Folder(self.spark, path).uri}
            ),
        )

    def append(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df`` atomically as a single load."""
        self.create(table, df.schema)
        if not self._has_load(table, load_id):
            latest = self._extended(table, APPENDED, df)
            version, folder = self._next_folder(table)
            df.write.parquet(self._location(table, folder), compression=COMPRESSION)
            overrides = (
                {} if folder == _format_version(version) else {str(version): folder}
            )
            self._publish(
                table,
                _TableVersion(
                    version,
                    APPENDED,
                    latest.types,
                    latest.folders | overrides,
                    load_id=load_id,
                ),
            )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself, and return the new snapshot.

        The partition layout requires a shuffle, so it is applied only if the table is already stored with it.
        """
        if self.buckets(table):
            self.replace_partitions(table, df)
        else:
            version, folder = self._next_folder(table)
            df.write.parquet(self._location(table, folder), compression=COMPRESSION)
            self._publish(
                table,
                _TableVersion(version, WHOLE, dict(df.dtypes), {str(version): folder}),
            )
        return self.read(table)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        load_id: str | None = None,
        pre_commit_jobs: Sequence[Callable[[], None]] = (),
        target_buckets: int = 0,
        clustered_df: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving the files of other partitions untouched.

        If ``partitions`` is omitted, the whole table is rewritten, by default with its current bucket count.
        ``pre_commit_jobs`` run concurrently with the write and must all succeed before it is committed.
        ``clustered_df`` holds additional rows that need no shuffle, as each task covers only a few table partitions.
        """
        if self._has_load(table, load_id):
            return
        if partitions is None:
            num_buckets = get_table_bucket_count(
                self.spark, target_buckets or self.buckets(table)
            )
            retained = {}
        else:
            latest = self._extended(table, PARTITIONED, df)
            replaced = set(map(str, partitions))
            num_buckets = latest.buckets
            retained = {
                k: path for k, path in latest.folders.items() if k not in replaced
            }
        version, folder = self._next_folder(table)
        # Rebalancing gives small partitions one file each and splits large ones over many tasks.
        partition_expr = F.expr(table.layout.partition(num_buckets))
        partitioned_df = df.withColumn(PARTITION, partition_expr).hint(
            "rebalance", PARTITION
        )
        if clustered_df is not None:
            partitioned_df = partitioned_df.unionByName(
                clustered_df.withColumn(PARTITION, partition_expr)
            )
        sorted_df = partitioned_df.sortWithinPartitions(
            PARTITION, *exprs(*table.layout.sort_by)
        )
        writer = sorted_df.write.option("compression", COMPRESSION).partitionBy(
            PARTITION
        )
        run_concurrently(
            self.spark,
            lambda: writer.parquet(self._location(table, folder)),
            *pre_commit_jobs,
        )
        written = {
            name.removeprefix(f"{PARTITION}="): f"{folder}/{name}"
            for name in Folder(self.spark, self._location(table, folder)).names()
            if name.startswith(f"{PARTITION}=")
        }
        if conflicting := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"Rows for {table.name} lie in partitions that are not being replaced: {conflicting}"
            )
        self._publish(
            table,
            _TableVersion(
                version,
                PARTITIONED,
                dict(df.dtypes),
                retained | written,
                num_buckets,
                load_id,
            ),
        )

    def replace_view(self, view: Table, query: str) -> DataFrame:
        """Create or replace a view, unless its SQL definition is unchanged, and return it as a DataFrame."""
        name = self.catalog_name(view)
        if catalog.view_text(self.spark, name) != query.strip():
            self._create_layer(view.layer)
            columns = catalog.build_column_ddl(
                dict.fromkeys(self.spark.sql(query).columns, ""), view.columns
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} ({columns}){catalog.build_comment_clause(view.description)} AS {query}"
            )
        return self.spark.table(name)

    def attach(self, table: Table) -> str:
        """Sync the table's catalog view with its latest version, if needed, and return the view name.

        Folders are first added as partitions of an external table that only the view reads. If any statement fails,
        the view still exposes either the earlier version or the latest one.
        """
        name = self.catalog_name(table)
        latest = self._latest(table)
        current_sql = catalog.view_text(self.spark, name)
        target_sql = self._view(table, latest)
        if current_sql == target_sql:
            return name
        external_table = self._create_file_table(table, latest)
        if latest.kind != ADOPTED:
            is_one_behind = latest.number > 1 and current_sql == self._view(
                table, self._read_note(table, latest.number - 1)
            )
            missing_paths = latest.own_paths() if is_one_behind else latest.paths()
            catalog.add_partitions(
                self.spark, external_table, self._location(table), missing_paths
            )
        self._create_layer(table.layer)
        ddl_prefix = (
            f"ALTER VIEW {name}"
            if current_sql
            else f"CREATE VIEW {name}{catalog.build_comment_clause(table.description)}"
        )
        self.spark.sql(f"{ddl_prefix} AS {target_sql}")
        return name

    def unused_folders(self, table: Table) -> list[str]:
        """Return the folders of superseded or failed writes that the latest version does not reference."""
        latest = self._latest(table)
        in_use = {path.split("/")[0] for path in latest.paths()}
        candidates = [
            name
            for name in self._folder(table).names()
            if name < _format_version(latest.number + 1)
        ]
        return [
            self._location(table, name)
            for name in candidates
            if name[0].isdigit() and name not in in_use
        ]

    def _location(self, table: Table, *path_parts: str) -> str:
        return "/".join((self.root.uri, table.layer, table.name, *path_parts))

    def _folder(self, table: Table) -> Folder:
        return Folder(self.spark, self._location(table))

    def _next_folder(self, table: Table) -> tuple[int, str]:
        version = self.version(table) + 1
        folder = self._folder(table)
        names = (
            (
                f"{_format_version(version)}-{attempt}"
                if attempt
                else _format_version(version)
            )
            for attempt in count()
        )
        return version, next(name for name in names if not folder.has(name))

    def _read_note(self, table: Table, version: int) -> _TableVersion:
        return _TableVersion(
            **json.loads(self._folder(table).read_text(_version_metadata_path(version)))
        )

    def _latest(self, table: Table) -> _TableVersion:
        if not (version := self.version(table)):
            raise LookupError(
                f"{table.layer}.{table.name} has not been stored under {self.root.uri}."
            )
        return self._read_note(table, version)

    def _extended(self, table: Table, kind: str, df: DataFrame) -> _TableVersion:
        """Return the latest version after validating that it matches ``kind`` and the schema of ``df``."""
        latest = self._latest(table)
        if latest.kind != kind:
            raise ValueError(
                f"{table.name} is stored as a {latest.kind} table, not a {kind} one."
            )
        if list(latest.types.items()) != df.dtypes:
            raise ValueError(
                f"{table.name} has the columns {latest.types}, not {dict(df.dtypes)}."
            )
        return latest

    def _has_load(self, table: Table, load_id: str | None) -> bool:
        """Return whether the load is already committed. If so, sync the catalog in case its update was interrupted."""
        if load_id is None or not self.exists(table):
            return False
        is_committed = load_id == self._latest(table).load_id or self._folder(
            table
        ).has(f"_loads/{_digest(load_id)}")
        if is_committed:
            self.attach(table)
        return is_committed

    def _publish(self, table: Table, version: _TableVersion) -> None:
        """Commit a version by writing its metadata file, then sync the catalog.

        Only the latest metadata file is checked for a load ID, so the previous ID is first saved to a marker file.
        """
        folder = self._folder(table)
        previous_load_id = (
            version.number > 1 and self._read_note(table, version.number - 1).load_id
        )
        if previous_load_id and not folder.has(
            marker := f"_loads/{_digest(previous_load_id)}"
        ):
            folder.write_text(marker, previous_load_id)
        folder.write_text(
            _version_metadata_path(version.number), json.dumps(asdict(version))
        )
        self.attach(table)

    def _create_layer(self, layer: str) -> None:
        catalog.create_database(
            self.spark, f"`{self.name}_{layer}`", f"{self.root.uri}/{layer}"
        )

    def _file_table(self, table: Table, version: _TableVersion) -> tuple[str, str]:
        """Return the name and DDL of the external table over a version's files. A schema change yields a new name."""
        storage_clause = f"PARTITIONED BY ({catalog.FOLDER_PARTITION_COLUMN} STRING) LOCATION {literal(self._location(table))}"
        if version.kind == ADOPTED:
            storage_clause = f"LOCATION {sql_literals(version.paths())}"
        definition = f"({catalog.build_column_ddl(version.types, table.columns)}) USING parquet {storage_clause}"
        return (
            self.catalog_name(
                Table("files", f"{table.name}_{_digest(definition)[:12]}")
            ),
            definition,
        )

    def _create_file_table(self, table: Table, version: _TableVersion) -> str:
        name, definition = self._file_table(table, version)
        self._create_layer("files")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
        return name

    def _view(self, table: Table, version: _TableVersion) -> str:
        columns = ", ".join(f"`{name}`" for name in version.types)
        query = f"SELECT {columns} FROM {self._file_table(table, version)[0]}"
        if version.kind == APPENDED:
            return f"{query} WHERE {catalog.FOLDER_PARTITION_COLUMN} < '{_format_version(version.number + 1)}'"
        if version.kind == ADOPTED:
            return query
        return f"{query} WHERE {catalog.FOLDER_PARTITION_COLUMN} IN ({sql_literals(version.paths() or [''])})"

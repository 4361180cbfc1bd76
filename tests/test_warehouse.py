from itertools import count
from pathlib import Path

import pytest

from tests.support import values
from touchline.sources.folders import Folder
from touchline.sources.warehouse import PartitionLayout, Table, Warehouse

UNPARTITIONED_TABLE = Table("layer", "whole")
PARTITIONED_TABLE = Table(
    "layer", "by_tens", PartitionLayout(("id DIV 10",), "id DIV 10")
)


def ids(df) -> list[int]:
    return [row_id for (row_id,) in values(df, "id")]


def write_and_read(warehouse, table, df):
    (warehouse.replace_partitions if table.layout else warehouse.replace)(table, df)
    return warehouse.read(table)


@pytest.fixture
def statements(spark, monkeypatch):
    """Record DDL statements, and simulate a crash on any statement after the first ``limit``."""

    class StatementLog(list):
        limit = None

    def spy_sql(statement):
        if statement.split()[0] in ("CREATE", "ALTER", "DROP"):
            if len(ddl_log) == ddl_log.limit:
                raise RuntimeError("crashed on purpose")
            ddl_log.append(statement)
        return original_sql(statement)

    ddl_log, original_sql = StatementLog(), spark.sql
    monkeypatch.setattr(spark, "sql", spy_sql)
    return ddl_log


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_replace_accepts_dataframe_read_from_same_table(spark, warehouse, table):
    stored_df = write_and_read(warehouse, table, spark.range(30))
    warehouse.replace(table, stored_df.filter("id < 3"))
    assert ids(spark.sql(f"SELECT * FROM {warehouse.name}_layer.{table.name}")) == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_empty_table_preserves_schema(spark, warehouse, table):
    stored_df = write_and_read(warehouse, table, spark.range(0))
    assert (stored_df.dtypes, stored_df.count()) == ([("id", "bigint")], 0)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(2))
    with pytest.raises(Exception, match="broken on purpose"):
        warehouse.replace(
            UNPARTITIONED_TABLE,
            spark.range(50).selectExpr(
                "if(id < 49, id, raise_error('broken on purpose')) AS id"
            ),
        )
    reopened = Warehouse(spark, warehouse.root.uri)
    assert ids(reopened.read(UNPARTITIONED_TABLE)) == [0, 1]
    assert ids(reopened.replace(UNPARTITIONED_TABLE, spark.range(3))) == [0, 1, 2]
    assert [
        Path(folder).name for folder in reopened.unused_folders(UNPARTITIONED_TABLE)
    ] == ["00000001", "00000002"]


def test_tables_can_be_reopened_without_catalog_entries(spark, warehouse):
    write_and_read(warehouse, PARTITIONED_TABLE, spark.range(8, 12))
    reopened = Warehouse(spark, warehouse.root.uri, name=f"{warehouse.name}_again")
    assert (
        ids(reopened.read(PARTITIONED_TABLE))
        == ids(spark.table(reopened.attach(PARTITIONED_TABLE)))
        == [8, 9, 10, 11]
    )


def test_reads_do_not_modify_catalog(spark, warehouse, statements):
    view = Table("layer", "view")
    for table in (UNPARTITIONED_TABLE, PARTITIONED_TABLE):
        write_and_read(warehouse, table, spark.range(12))
    warehouse.replace_view(view, " SELECT 1 AS id ")
    statements.clear()
    reader = Warehouse(spark, warehouse.root.uri)
    for table in (UNPARTITIONED_TABLE, PARTITIONED_TABLE):
        assert (
            reader.read(table).count()
            == spark.table(reader.attach(table)).count()
            == 12
        )
    reader.replace_view(view, " SELECT 1 AS id ")
    assert statements == []


@pytest.mark.parametrize(
    "write", [Warehouse.replace, Warehouse.replace_partitions, Warehouse.append]
)
def test_catalog_table_stays_readable_after_crash_at_any_ddl_statement(
    spark, warehouse, statements, write
):
    write(warehouse, PARTITIONED_TABLE, spark.range(1))
    for limit in count():
        ids_before = ids(warehouse.read(PARTITIONED_TABLE))
        statements.clear()
        statements.limit = limit
        try:
            write(warehouse, PARTITIONED_TABLE, spark.range(9, 12 + limit))
            break
        except RuntimeError:
            assert (
                ids(spark.table(warehouse.catalog_name(PARTITIONED_TABLE)))
                == ids_before
            )
        statements.limit = None
        assert (
            ids(spark.table(warehouse.attach(PARTITIONED_TABLE)))
            == ids(warehouse.read(PARTITIONED_TABLE))
            != ids_before
        )
    assert limit > 0 and ids(
        spark.table(warehouse.catalog_name(PARTITIONED_TABLE))
    ) == ids(warehouse.read(PARTITIONED_TABLE))


def test_append_does_not_list_or_reregister_earlier_loads(
    spark, warehouse, statements, monkeypatch, tmp_path
):
    monkeypatch.delattr(Folder, "names")
    for i in range(7):
        statements.clear()
        warehouse.append(
            UNPARTITIONED_TABLE, spark.range(i, i + 1, numPartitions=1), f"load {i}"
        )
    version_files = sorted(
        (tmp_path / "warehouse/layer/whole/_versions").glob("*.json")
    )
    assert len({path.stat().st_size for path in version_files[1:]}) == 1
    assert " ".join(statements).count("PARTITION (") == 1
    assert (
        ids(warehouse.read(UNPARTITIONED_TABLE))
        == ids(spark.table(warehouse.catalog_name(UNPARTITIONED_TABLE)))
        == list(range(7))
    )


def test_missing_table_error_includes_table_name(warehouse):
    assert not warehouse.exists(UNPARTITIONED_TABLE)
    with pytest.raises(LookupError, match="layer.whole"):
        warehouse.read(UNPARTITIONED_TABLE)


def test_append_is_idempotent_per_load_id(spark, warehouse):
    for load_id in ("first", "first", None, None, "first"):
        warehouse.append(UNPARTITIONED_TABLE, spark.range(1), load_id)
    assert ids(warehouse.read(UNPARTITIONED_TABLE)) == [0, 0, 0]
    assert ids(
        warehouse.read(
            UNPARTITIONED_TABLE, [min(warehouse.partitions(UNPARTITIONED_TABLE))]
        )
    ) == [0]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.create(UNPARTITIONED_TABLE, spark.range(0).schema)
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.append(
            UNPARTITIONED_TABLE, spark.range(1).selectExpr("string(id) AS id")
        )
    assert ids(warehouse.read(UNPARTITIONED_TABLE)) == []


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, warehouse):
    write_and_read(warehouse, PARTITIONED_TABLE, spark.range(9, 11))
    with pytest.raises(ValueError, match="not being replaced"):
        warehouse.replace_partitions(PARTITIONED_TABLE, spark.range(15, 16), [0])
    assert ids(warehouse.read(PARTITIONED_TABLE)) == [9, 10]


def test_root_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% a {folder}"))
    assert ids(write_and_read(warehouse, PARTITIONED_TABLE, spark.range(9, 11))) == [
        9,
        10,
    ]
    assert (
        ids(warehouse.replace(UNPARTITIONED_TABLE, spark.range(1)))
        == ids(spark.table(warehouse.catalog_name(UNPARTITIONED_TABLE)))
        == [0]
    )

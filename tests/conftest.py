import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from touchline.operators import groups
from touchline.runtime import CHECKPOINT_DIR, MAX_GROUP_ROWS, MAX_POOL_ROWS
from touchline.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def limit_groups(configure):
    """Lower the per-task row limits so small groups count as oversized, and disable AQE partition coalescing."""

    def set_limit(max_rows: int) -> None:
        configure(MAX_GROUP_ROWS, max_rows)
        configure(MAX_POOL_ROWS, max_rows)
        configure("spark.sql.adaptive.coalescePartitions.enabled", False)

    return set_limit


@pytest.fixture
def packed_shuffles(monkeypatch) -> list[int]:
    """Force packed shuffles with multiple blocks and tasks on small inputs, and record each shuffle's task count."""
    original_shuffle = groups.keep_first_packed
    task_counts = []

    def shuffle_spy(df, task, n_tasks, group, order):
        task_counts.append(n_tasks)
        return original_shuffle(df, task, n_tasks, group, order)

    monkeypatch.setattr(groups, "keep_first_packed", shuffle_spy)
    monkeypatch.setattr(groups, "_PACKED_ROWS", range(10**6))
    monkeypatch.setattr(groups, "_RANGE_ROWS", 5000)
    return task_counts

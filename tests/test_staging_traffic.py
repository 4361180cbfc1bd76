"""Tests for the sort, shuffle and storage behaviour of staging and its downstream jobs."""

import pytest
from touchline.plans import tables
from touchline.sources.inputs import RAW_MATCHES

SPLIT = "spark.sql.files.maxPartitionBytes"
PARTITIONS = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize(("split", "wanted"), [("128MB", "2048"), ("1k", "1k")])
def test_partition_settings_adapt_to_landing_table_size(
    spark, awkward_dir, configure, monkeypatch, split, wanted
):
    monkeypatch.setattr("touchline.runtime.TASK_FILE_BYTES", 2048)
    configure(SPLIT, split)
    configure(PARTITIONS, 2)
    RAW_MATCHES.read(spark, awkward_dir)
    assert spark.conf.get(SPLIT) == wanted and int(spark.conf.get(PARTITIONS)) > 2

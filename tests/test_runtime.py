import re

import pytest

from tests.support import values
from touchline.runtime import (
    CHECKPOINT_DIR,
    run_concurrently,
    new_scratch_path,
    materialize_to_parquet,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(CHECKPOINT_DIR, str(tmp_path))
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path and first_path.startswith(f"{tmp_path}/")


def test_materialization_bounds_size_estimate_across_repeated_self_joins(spark, capsys):
    df = spark.range(3).selectExpr("id", "1 AS value")
    for _ in range(5):
        df = materialize_to_parquet(
            df.join(df.toDF("id", "other"), "id").selectExpr(
                "id", "value + other AS value"
            )
        )
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)
    assert values(df, "value") == [(32,)] * 3


def test_job_failure_is_raised_after_other_jobs_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]

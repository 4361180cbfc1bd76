"""Streaming tests covering late data, restarts and mid-batch crashes."""

import os
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tests import plain_csv
from tests.support import (
    crash_before_publishing,
    day,
    download,
    downloads,
    create_df,
    landed,
    create_landing_df,
    storage_traffic,
    values,
)
from touchline.plans import tables
from touchline.queries import streams
from touchline.schemas import LEAGUES_SCHEMA
from touchline.sources.inbox import read_inbox
from touchline.sources.warehouse import Warehouse
from touchline.streaming.loading import start_file_ingest, start_quality_gate
from touchline.streaming.monitoring import (
    start_load_monitor,
    start_load_sessions,
    start_score_conflicts,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends a DataFrame to the test inbox and returns the inbox as a stream."""

    def append_to_inbox(df):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        return read_inbox(spark, str(tmp_path / "inbox"), df.schema)

    return append_to_inbox


def timestamp_at_minute(minute: float) -> datetime:
    return day(1) + timedelta(minutes=minute)


def test_streaming_ingest_matches_batch_load(spark, awkward_dir):
    expected = {}
    for row in plain_csv.landing_rows(awkward_dir):
        load_key = (
            row["source_url"],
            row["loaded_at"],
            row["league_code"],
            row["season_code"],
        )
        expected.setdefault(load_key, Counter()).update(
            landed=1,
            played=None not in (row["hometeam"], row["awayteam"], row["fthg"]),
            goals=row["fthg"] or 0,
            with_odds=row["avgh"] is not None,
            with_extras=row["_extra_columns"] is not None,
        )
    actual = values(streams.stream_ingest_files(spark, awkward_dir, arrivals=3), "*")
    assert actual == sorted(
        (*load_key, *counts.values()) for load_key, counts in expected.items()
    )


def test_ingest_is_idempotent_after_crash_before_load_log_write(
    spark, warehouse, arrive
):
    with crash_before_publishing(tables.LOAD_LOG):
        start_file_ingest(
            arrive(downloads(spark, download(1, b"HomeTeam\nA"))), warehouse
        ).awaitTermination()
    retry_df = downloads(
        spark, download(1, b"HomeTeam\nA"), download(2, b"HomeTeam\nB")
    )
    start_file_ingest(arrive(retry_df), warehouse).awaitTermination()
    assert values(warehouse.read(tables.LANDING), "hometeam") == [("A",), ("B",)]


def test_quality_gate_is_idempotent_after_crash_between_output_writes(
    spark, warehouse, arrive
):
    leagues_df = create_df(spark, LEAGUES_SCHEMA, [{"league_code": "E0"}])
    valid_row = landed("A", "B", 1, 0)
    with crash_before_publishing(tables.QUARANTINE):
        start_quality_gate(
            arrive(create_landing_df(spark, valid_row, valid_row | {"ftr": "h"})),
            leagues_df,
            warehouse,
        ).awaitTermination()
    unknown_league_row = valid_row | {"league_code": "ZZ"}
    start_quality_gate(
        arrive(create_landing_df(spark, valid_row, unknown_league_row)),
        leagues_df,
        warehouse,
    ).awaitTermination()
    assert warehouse.read(tables.ACCEPTED_ROWS).count() == 2
    assert values(warehouse.read(tables.QUARANTINE), "verdict") == [
        ("bad_result",),
        ("unknown_league",),
    ]


def test_running_monitor_counts_late_row_in_its_event_time_window(
    spark, warehouse, arrive
):
    row = landed("A", "B", 1, 0)
    stream = arrive(
        create_landing_df(
            spark,
            row | {"loaded_at": timestamp_at_minute(59.99)},
            row | {"loaded_at": datetime(2026, 1, 1)},
        )
    )
    query = start_load_monitor(stream, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        arrive(
            create_landing_df(
                spark,
                row | {"loaded_at": timestamp_at_minute(0), "fthg": None},
                row | {"loaded_at": timestamp_at_minute(60)},
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        warehouse.read(tables.HOURLY_LOADS),
        "window_start",
        "landed_rows",
        "unplayed_rows",
    ) == [
        (timestamp_at_minute(0), 2, 1),
        (timestamp_at_minute(60), 1, 0),
        (datetime(2026, 1, 1), 1, 0),
    ]


def test_new_file_with_old_modification_time_is_not_skipped(
    spark, warehouse, arrive, tmp_path
):
    landing_df = create_landing_df(spark, landed("A", "B", 1, 0))
    start_load_monitor(arrive(landing_df), warehouse).awaitTermination()
    stream = arrive(landing_df)
    for file in (tmp_path / "inbox").glob("*.parquet"):
        os.utime(file, (10**9, 10**9))
    start_load_monitor(stream, warehouse).awaitTermination()
    assert values(warehouse.read(tables.HOURLY_LOADS), "landed_rows") == [(2,)]


def test_late_row_merges_two_sessions(spark, warehouse, arrive):
    def sessionize_loads(*loads: tuple[str, float]) -> list[tuple]:
        rows = [
            landed(
                "A",
                "B",
                1,
                0,
                league_code=league,
                loaded_at=timestamp_at_minute(minute),
            )
            for league, minute in loads
        ]
        start_load_sessions(
            arrive(create_landing_df(spark, *rows)), warehouse
        ).awaitTermination()
        return values(
            warehouse.read(tables.LOAD_SESSIONS),
            "league_code",
            "first_loaded_at",
            "landed_rows",
        )

    unaffected_sessions = [
        ("E0", timestamp_at_minute(100.001), 1),
        ("E1", timestamp_at_minute(40), 1),
    ]
    initial_sessions = sessionize_loads(
        ("E0", 10), ("E0", 70), ("E0", 100.001), ("E1", 40)
    )
    assert initial_sessions == [
        ("E0", timestamp_at_minute(10), 1),
        ("E0", timestamp_at_minute(70), 1),
        *unaffected_sessions,
    ]
    assert sessionize_loads(("E0", 40)) == [
        ("E0", timestamp_at_minute(10), 3),
        *unaffected_sessions,
    ]


def test_score_conflicts_are_written_exactly_once_after_crash(spark, warehouse, arrive):
    def process_scores(*scores: tuple[int, int]) -> None:
        landing_df = create_landing_df(
            spark, *(landed("A", "B", *score) for score in scores)
        )
        start_score_conflicts(arrive(landing_df), warehouse).awaitTermination()

    process_scores((2, 0), (2, 0))
    assert warehouse.read(tables.SCORE_CONFLICTS).isEmpty()
    with crash_before_publishing(tables.REPORTED_SCORES):
        process_scores((1, 5))
    process_scores((1, 5), (2, 0), (10, 0))
    conflicts_df = warehouse.read(tables.SCORE_CONFLICTS).drop("match_id")
    assert values(conflicts_df, "*") == [(1, 5, 2, 0), (1, 5, 10, 0), (2, 0, 10, 0)]


def test_match_with_many_scores_is_paired_in_chunks(
    spark, warehouse, arrive, limit_groups
):
    limit_groups(50)
    scores = [(home, away) for home in range(6) for away in range(6)]
    for batch_scores in (scores[::2], scores):
        landing_df = create_landing_df(
            spark, *(landed("A", "B", *score) for score in batch_scores)
        )
        start_score_conflicts(arrive(landing_df), warehouse).awaitTermination()
    conflicts_df = warehouse.read(tables.SCORE_CONFLICTS).drop("match_id")
    assert values(conflicts_df, "*") == [
        (*lower, *higher) for lower, higher in combinations(scores, 2)
    ]


def test_replayed_batch_does_not_double_count_session_rows(
    spark, warehouse, arrive, monkeypatch
):
    for load_count in (1, 2):
        stream = arrive(create_landing_df(spark, landed("A", "B", 1, 0)))
        with monkeypatch.context() as patch, pytest.raises(Exception, match="attach"):
            patch.delattr(Warehouse, "attach")
            start_load_sessions(stream, warehouse).awaitTermination()
        start_load_sessions(stream, warehouse).awaitTermination()
        assert values(
            spark.table(warehouse.catalog_name(tables.LOAD_SESSIONS)), "landed_rows"
        ) == [(load_count,)]


@pytest.mark.parametrize("start", [start_load_sessions, start_score_conflicts])
def test_single_row_batch_reads_and_writes_one_partition(
    spark, warehouse, arrive, start
):
    history = [
        landed("A", "B", 1, 0, f"14/08/{1990 + n}", league_code=f"L{n}")
        for n in range(30)
    ]
    start(arrive(create_landing_df(spark, *history)), warehouse).awaitTermination()
    with storage_traffic() as (partitions_read, partitions_written):
        query = start(
            arrive(create_landing_df(spark, history[0] | {"fthg": 5})), warehouse
        )
        query.awaitTermination()
    (table,) = partitions_read
    assert (
        len(warehouse.partitions(table)) > 5 and not query.lastProgress.stateOperators
    )
    assert (
        len(partitions_read[table]) == 1
        and partitions_written[table] == partitions_read[table]
    )

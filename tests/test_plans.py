"""Tests for the physical plan properties that the core tables rely on to scale."""

import re

import pytest
from touchline.operators.seasons import team_seasons
from touchline.operators.staging import LAST_FULL_TIME_COLUMN, LAST_ODDS_COLUMN
from touchline.queries.shared import read_matches, read_team_matches
from touchline.runtime import broadcast_if_small
from touchline.sources.inputs import MATCH_FILES
from touchline.sources.match_files import (
    build_header_mapping,
    landing_rows,
    split_into_record_blocks,
)


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.debug.maxToStringFields", 1000)

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_staging_drops_superseded_rows_before_single_shuffle(spark, small_dir, plan_of):
    operators = get_plan_operators(
        plan_of(read_matches(spark, small_dir, LAST_ODDS_COLUMN))
    )
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_staging_pushes_down_filters_and_prunes_columns(spark, small_dir, plan_of):
    plan = plan_of(read_matches(spark, small_dir, LAST_FULL_TIME_COLUMN))
    assert (
        "PushedFilters: [IsNotNull(hometeam), IsNotNull(awayteam), IsNotNull(fthg)]"
        in plan
    )
    assert re.search(r"ReadSchema: .*ftr:string>", plan)


@pytest.mark.parametrize("mart", [team_seasons])
def test_mart_uses_one_scan_two_shuffles_and_no_joins(spark, small_dir, plan_of, mart):
    operators = get_plan_operators(
        plan_of(mart(read_team_matches(spark, small_dir, LAST_ODDS_COLUMN)))
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 2)
    assert not re.search("Join|Expand|Python|Arrow", " ".join(operators))


def test_files_are_decoded_once_and_parsed_in_the_jvm(spark, small_dir, plan_of):
    files_df = MATCH_FILES.read(spark, small_dir)
    for df, expected_shuffles in (
        (landing_rows(split_into_record_blocks(files_df)), 1),
        (build_header_mapping(files_df), 0),
    ):
        plan = plan_of(df)
        assert (
            plan.count("makeValid"),
            get_plan_operators(plan).count("Exchange"),
        ) == (1, expected_shuffles)
        assert not re.search("Python|Arrow", " ".join(get_plan_operators(plan)))


@pytest.mark.parametrize("own_limit", ["-1", "1t"])
def test_broadcasts_only_small_tables_regardless_of_auto_broadcast_threshold(
    spark, plan_of, configure, own_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", own_limit)
    for row_count, is_broadcast in ((10**3, True), (10**9, False)):
        joined_df = spark.range(10**10).join(
            broadcast_if_small(spark.range(row_count), row_count), "id"
        )
        assert (
            "BroadcastHashJoin" in get_plan_operators(plan_of(joined_df))
        ) == is_broadcast

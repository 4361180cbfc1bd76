"""Tests for playing-style clustering and for nearest neighbours, which are checked against brute-force distances."""

import numpy as np
import pandas as pd
import pytest

from tests.support import expected_rows, values
from touchline.models import styles
from touchline.models.neighbours import find_similar_team_seasons
from touchline.models.styles import (
    STYLE_FEATURES,
    build_style_profiles,
    cluster_team_styles,
)
from touchline.schemas import TEAM_SEASON

KEY_COLUMNS = list(TEAM_SEASON)
AVERAGE_COLUMNS = [f"avg_{feature}" for feature in STYLE_FEATURES]


def standardise_averages(seasons: pd.DataFrame) -> pd.DataFrame:
    averages = (
        seasons[seasons.played >= 10].set_index(KEY_COLUMNS)[AVERAGE_COLUMNS].dropna()
    )
    return ((averages - averages.mean()) / averages.std(ddof=0)).fillna(0)


def make_synthetic_seasons(teams: list[str], averages: np.ndarray) -> pd.DataFrame:
    keys = {
        "league_code": "E0",
        "season_code": [str(i) for i in range(len(teams))],
        "team": teams,
    }
    return pd.DataFrame(
        {
            **keys,
            "played": 10,
            **dict(zip(AVERAGE_COLUMNS, averages.round(1).T, strict=True)),
        }
    )


def assert_exact_neighbours(actual: pd.DataFrame, profiles: pd.DataFrame) -> None:
    points = profiles.to_numpy()
    teams = profiles.index.get_level_values("team").to_numpy()
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    distances[teams[:, None] == teams] = np.inf
    nearest_distances = np.sort(distances, axis=1)[:, :5]

    query_idx = profiles.index.get_indexer(
        pd.MultiIndex.from_frame(actual[KEY_COLUMNS])
    )
    neighbour_idx = profiles.index.get_indexer(
        pd.MultiIndex.from_frame(actual[[f"similar_{name}" for name in KEY_COLUMNS]])
    )
    assert len(actual) == np.isfinite(nearest_distances).sum()
    assert (
        len(actual)
        == len(set(zip(query_idx, neighbour_idx)))
        == len(set(zip(query_idx, actual.neighbour_rank)))
    )
    np.testing.assert_allclose(
        actual.distance, distances[query_idx, neighbour_idx], atol=1e-9
    )
    np.testing.assert_allclose(
        actual.distance,
        nearest_distances[query_idx, actual.neighbour_rank - 1],
        atol=1e-9,
    )


@pytest.fixture(scope="module")
def realistic_profiles(medium_dir) -> pd.DataFrame:
    return standardise_averages(pd.DataFrame(expected_rows(medium_dir, "team_seasons")))


def test_neighbours_with_skewed_profiles_and_teams_outlier_and_constant_feature(spark):
    rng = np.random.default_rng(5)
    averages = np.vstack(
        [
            rng.normal(10, 2, (200, 4)),
            rng.normal(14, 0.2, (200, 4)),
            np.full((200, 4), 9.0),
        ]
    )
    averages[0], averages[:, 3] = 500, 11
    seasons = make_synthetic_seasons(
        [f"Team {n % 40}" for n in range(200)] + ["Busy"] * 397 + ["X", "Y", "Y"],
        averages,
    )
    actual = find_similar_team_seasons(
        build_style_profiles(spark.createDataFrame(seasons)), cell_size=8
    )
    assert_exact_neighbours(actual.toPandas(), standardise_averages(seasons))


def test_fewer_candidates_than_neighbours(spark):
    seasons = make_synthetic_seasons(["A", "A", "B"], np.arange(12.0).reshape(3, 4))
    actual = find_similar_team_seasons(
        build_style_profiles(spark.createDataFrame(seasons))
    )
    assert_exact_neighbours(actual.toPandas(), standardise_averages(seasons))


def test_clusters_do_not_depend_on_partitioning(spark):
    seasons = spark.createDataFrame(
        make_synthetic_seasons(
            ["A"] * 300, np.random.default_rng(2).normal(10, 2, (300, 4))
        )
    )
    single_partition_df, multi_partition_df = (
        cluster_team_styles(build_style_profiles(seasons.repartition(n)))
        for n in (1, 7)
    )
    assert values(single_partition_df, "season_code", "style") == values(
        multi_partition_df, "season_code", "style"
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_profiles_each_get_their_own_cluster(spark, distinct):
    seasons = make_synthetic_seasons(
        ["A"] * 4 * distinct,
        np.tile(np.arange(4.0 * distinct).reshape(distinct, 4), (4, 1)),
    )
    actual = cluster_team_styles(
        build_style_profiles(spark.createDataFrame(seasons))
    ).toPandas()
    assert actual["style"].value_counts().tolist() == [4] * distinct
    np.testing.assert_allclose(actual.distance, 0, atol=1e-9)


@pytest.mark.parametrize(
    ("size", "draw"), [(size, draw) for size in (10, 50, 51, 500) for draw in range(3)]
)
def test_recovers_five_well_separated_clusters_at_every_size(
    spark, monkeypatch, size, draw
):
    monkeypatch.setattr(styles, "SEED_PROFILES", 100)
    labels = np.arange(size) % 5
    averages = 20 * np.eye(5, 4)[labels] + np.random.default_rng(draw).normal(
        10, 0.5, (size, 4)
    )
    profiles = build_style_profiles(
        spark.createDataFrame(make_synthetic_seasons(list(map(str, labels)), averages))
    )
    assignments = set(values(cluster_team_styles(profiles, seed=draw), "team", "style"))
    assert sorted(style for _, style in assignments) == [0, 1, 2, 3, 4]


def test_initially_empty_clusters_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        styles, "_fit_sample", lambda *_: (0, np.arange(20.0).reshape(5, 4) * 100)
    )
    seasons = make_synthetic_seasons(
        ["A"] * 30, np.random.default_rng(0).normal(10, 2, (30, 4))
    )
    actual = cluster_team_styles(build_style_profiles(spark.createDataFrame(seasons)))
    assert set(values(actual, "style")) == {(style,) for style in range(5)}

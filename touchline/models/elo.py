"""Exact Elo ratings, computed by replaying each league's matches in date order.

Updates are sequential, but only among teams that can affect each other. A league that fits in one task is
processed in memory. A larger league is split into connected components of teams. A component that is still too
large is split into date ranges, which are processed in order and split into components again. In the worst case
a range is a single date, whose matches are independent of each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.matches import is_result_code
from touchline.functions.sql import composite_key, exprs, literal
from touchline.models.components import index_nodes
from touchline.models.pools import (
    group_by_component,
    apply_to_components,
    split_large_groups,
)
from touchline.operators.staging import VENUES
from touchline.runtime import checkpoint, materialize_to_parquet

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
# A lead of this many rating points makes a team ten times as likely to win as to lose.
RATING_SCALE = 400.0

_STRETCHES = 4


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's final and peak rating per league. All matches on a date use the start-of-day ratings."""
    valid_matches = matches.filter(
        f"match_date IS NOT NULL AND home_team != away_team AND {is_result_code('result_ft')}"
    )
    games = checkpoint(
        valid_matches.selectExpr(
            "league_code",
            "home_team",
            "away_team",
            "unix_date(match_date) AS day",
            "CASE result_ft WHEN 'H' THEN 1D WHEN 'D' THEN 0.5D ELSE 0D END AS score",
        )
    )
    keyed_games = games.selectExpr(
        "league_code AS pool",
        *(
            f"{composite_key('league_code', f'{side}_team')} AS {side}"
            for side in VENUES
        ),
        "day",
        "score",
    )
    small, large = split_large_groups(keyed_games, VENUES)
    initial_rating = literal(INITIAL_RATING)
    ratings = _compute_elo_by_component(
        small.selectExpr(
            "*", *(f"{initial_rating} AS {side}_rating" for side in VENUES)
        )
    )
    if large is not None:
        initial_state = large.selectExpr(
            "explode(array(home, away)) AS node",
            f"{initial_rating} AS rating",
            f"{initial_rating} AS peak",
        )
        ratings = ratings.unionByName(
            _compute_elo_in_batches(large, checkpoint(initial_state.distinct()))
        )

    sides = games.selectExpr(
        "league_code", "explode(array(home_team, away_team)) AS team"
    )
    teams = sides.groupBy("league_code", "team").agg(*exprs("count(*) AS matches"))
    rated_teams = teams.selectExpr(
        "*", f"{composite_key('league_code', 'team')} AS node"
    ).join(ratings, "node")
    return rated_teams.selectExpr(*teams.columns, "rating", "peak AS peak_rating")


def _compute_elo_in_batches(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Update ``ratings`` one date range at a time, for ``games`` whose components are too large for one task."""
    first_day, last_day = games.selectExpr("min(day)", "max(day)").first()
    if first_day == last_day:
        return _upsert_ratings(
            ratings, _compute_elo_for_date(_join_ratings(games, ratings))
        )

    batch_days = (last_day - first_day) // _STRETCHES + 1
    for start_day in range(first_day, last_day + 1, batch_days):
        batch = games.filter(f"day >= {start_day} AND day < {start_day + batch_days}")
        if batch.isEmpty():
            continue
        small, large = group_by_component(batch, VENUES)
        ratings = _upsert_ratings(
            ratings, _compute_elo_by_component(_join_ratings(small, ratings))
        )
        if large is not None:
            ratings = _compute_elo_in_batches(large, ratings)
    return ratings


def _join_ratings(games: DataFrame, ratings: DataFrame) -> DataFrame:
    for side in VENUES:
        games = games.join(
            ratings.selectExpr(f"node AS {side}", f"rating AS {side}_rating"), side
        )
    return games


def _upsert_ratings(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    joined = ratings.join(
        updates.toDF("node", "new_rating", "new_peak"), "node", "left"
    )
    merged = joined.selectExpr(
        "node",
        "coalesce(new_rating, rating) AS rating",
        "greatest(peak, new_peak) AS peak",
    )
    return materialize_to_parquet(merged)


def _home_rating_delta(score, home_rating, away_rating):
    """Return the rating points transferred from the away team to the home team. Accepts Spark columns or NumPy arrays."""
    return K_FACTOR * (
        score - 1 / (1 + 10 ** ((away_rating - home_rating) / RATING_SCALE))
    )


def _compute_elo_for_date(games: DataFrame) -> DataFrame:
    deltas = games.withColumn(
        "gain", _home_rating_delta(games.score, games.home_rating, games.away_rating)
    )
    sides = deltas.selectExpr(
        "stack(2, home, home_rating, gain, away, away_rating, -gain) AS (node, before, change)"
    )
    updated_ratings = sides.groupBy("node").agg(
        *exprs("max(before) + sum(change) AS rating")
    )
    return updated_ratings.selectExpr("*", "rating AS peak")


def _compute_elo_by_component(games: DataFrame) -> DataFrame:
    return apply_to_components(
        games, _compute_elo_in_memory, "node string, rating double, peak double"
    )


def _compute_elo_in_memory(games: pa.Table) -> pa.Table:
    games = games.sort_by("day")
    nodes, home_idx, away_idx = index_nodes(games["home"], games["away"])
    score = games["score"].to_numpy()
    rating = np.empty(len(nodes))
    rating[home_idx], rating[away_idx] = (
        games["home_rating"].to_numpy(),
        games["away_rating"].to_numpy(),
    )
    peak = rating.copy()

    day_boundaries = np.flatnonzero(np.diff(games["day"].to_numpy())) + 1
    for start, end in zip(
        [0, *day_boundaries], [*day_boundaries, len(games)], strict=True
    ):
        home_teams = home_idx[start:end]
        away_teams = away_idx[start:end]
        delta = _home_rating_delta(
            score[start:end], rating[home_teams], rating[away_teams]
        )
        active_teams = np.concatenate([home_teams, away_teams])
        np.add.at(rating, active_teams, np.concatenate([delta, -delta]))
        peak[active_teams] = np.maximum(peak[active_teams], rating[active_teams])
    return pa.table({"node": nodes, "rating": rating, "peak": peak})

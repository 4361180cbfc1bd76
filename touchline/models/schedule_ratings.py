"""Season ratings adjusted for strength of schedule (Colley, 2002).

Each team has one equation: (2 + matches) * rating - its opponents' ratings = 1 + (wins - losses) / 2. The system
is sparse, symmetric and positive definite, so it is solved by Jacobi-preconditioned conjugate gradients: in memory
if a season or connected component fits in one task, and with a join per iteration otherwise. The matrix is
diagonally dominant by a margin of 2, so the error in any rating is at most half the largest residual.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.sql import composite_key, exprs, literal
from touchline.models.components import index_nodes
from touchline.models.pools import apply_to_components, split_large_groups
from touchline.operators.seasons import aggregate_team_records
from touchline.runtime import checkpoint
from touchline.schemas import LEAGUE_SEASON, TEAM_SEASON

MAX_RESIDUAL = 1e-10

_NODE = composite_key(*TEAM_SEASON)


def compute_schedule_adjusted_ratings(sides: DataFrame) -> DataFrame:
    """Compute each team's ``rating_index``, which averages 1.5 within each league and season."""
    valid_sides = sides.filter("result IS NOT NULL AND team != opponent")
    head_to_head = checkpoint(
        aggregate_team_records(valid_sides, [*TEAM_SEASON, "opponent"]).select(
            *TEAM_SEASON, "opponent", "played", "wins", "losses"
        )
    )
    # Solve for each rating's offset from 0.5, which makes the right-hand side (wins - losses) / 2.
    edges = head_to_head.selectExpr(
        f"{composite_key(*LEAGUE_SEASON)} AS pool",
        f"{_NODE} AS node",
        f"{composite_key(*LEAGUE_SEASON, 'opponent')} AS other",
        "played",
        "(wins - losses) / 2 AS surplus",
    )
    small, large = split_large_groups(edges, ("node", "other"))
    offsets = apply_to_components(small, _solve_in_memory, "node string, lead double")
    if large is not None:
        offsets = offsets.unionByName(_solve_with_joins(large))

    record_aggs = exprs(
        "sum(played) AS matches", "sum(wins) AS wins", "sum(losses) AS losses"
    )
    teams = head_to_head.groupBy(*TEAM_SEASON).agg(*record_aggs)
    rated_teams = teams.selectExpr("*", f"{_NODE} AS node").join(offsets, "node")
    return rated_teams.selectExpr(*teams.columns, "1.5D + lead AS rating_index")


def _solve_in_memory(edges: pa.Table) -> pa.Table:
    nodes, team_idx, opponent_idx = index_nodes(edges["node"], edges["other"])
    played = edges["played"].to_numpy()
    diagonal = 2 + np.bincount(team_idx, played)
    offset = np.zeros(len(nodes))
    residual = np.bincount(team_idx, edges["surplus"].to_numpy())
    direction = residual / diagonal
    while np.abs(residual).max() > MAX_RESIDUAL:
        matvec = diagonal * direction - np.bincount(
            team_idx, played * direction[opponent_idx]
        )
        residual_norm_sq = np.sum(residual**2 / diagonal)
        alpha = residual_norm_sq / np.sum(direction * matvec)
        offset = offset + alpha * direction
        residual = residual - alpha * matvec
        direction = (
            residual / diagonal
            + np.sum(residual**2 / diagonal) / residual_norm_sq * direction
        )
    return pa.table({"node": nodes, "lead": offset})


def _solve_with_joins(edges: DataFrame) -> DataFrame:
    teams = edges.groupBy("node").agg(
        *exprs("2 + sum(played) AS diagonal", "sum(surplus) AS residual")
    )
    state = checkpoint(
        teams.selectExpr("*", "0D AS lead", "residual / diagonal AS direction")
    )
    while True:
        opponent_directions = edges.join(
            state.selectExpr("node AS other", "direction"), "other"
        )
        off_diagonal_sums = opponent_directions.groupBy("node").agg(
            *exprs("sum(played * direction) AS pull")
        )
        joined = state.join(off_diagonal_sums, "node")
        state = checkpoint(
            joined.selectExpr(
                "* EXCEPT (pull)", "diagonal * direction - pull AS effect"
            )
        )
        stats = state.selectExpr(
            "max(abs(residual)) AS worst",
            "sum(residual * residual / diagonal) AS size",
            "sum(direction * effect) AS curvature",
            "sum(residual * effect / diagonal) AS overlap",
            "sum(effect * effect / diagonal) AS effect_size",
        ).first()
        if stats.worst <= MAX_RESIDUAL:
            return state.select("node", "lead")

        alpha = stats.size / stats.curvature
        # Derive the next residual's squared norm from these aggregates to avoid a second job per iteration.
        beta = (
            stats.size - 2 * alpha * stats.overlap + alpha**2 * stats.effect_size
        ) / stats.size
        residual = f"(residual - {literal(alpha)} * effect)"
        state = state.selectExpr(
            "node",
            "diagonal",
            f"{residual} AS residual",
            f"lead + {literal(alpha)} * direction AS lead",
            f"{residual} / diagonal + {literal(beta)} * direction AS direction",
        )

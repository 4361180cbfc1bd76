"""PageRank on the win graph, where each defeat is an edge from the loser to the winner.

Unbeaten teams are dangling nodes, whose score is distributed uniformly, like the teleport term. This only scales the
result, so it is enough to solve ``weight = 1 + 0.85 * incoming weight`` and normalise the weights to a mean of 1.
In this form, connected components are independent. Components that fit in one task are solved in memory, and larger
ones with one join per iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.sql import exprs, literal
from touchline.models.components import index_nodes
from touchline.models.pools import group_by_component, apply_to_components
from touchline.operators.groups import with_group_aggregates
from touchline.runtime import checkpoint

DAMPING = 0.85

# PageRank has converged when no weight's relative change in an iteration exceeds this value.
TOLERANCE = 1e-10

# The mean weight of a graph without dangling nodes. Starting from it speeds up convergence.
_INITIAL_WEIGHT = 1 / (1 - DAMPING)

_STEPS_PER_CHECKPOINT = 5


def compute_win_graph_rank(team_matches_df: DataFrame) -> DataFrame:
    """Return each team's wins, losses and PageRank ``score`` across all leagues and seasons. Scores average 1."""
    agg_exprs = exprs(
        "count_if(result = 'W' AND team != opponent) AS wins",
        "count_if(result = 'L' AND team != opponent) AS losses",
        "min(hash(league_code)) AS league",
    )
    head_to_head = checkpoint(
        team_matches_df.groupBy("team", "opponent").agg(*agg_exprs)
    )
    edges = head_to_head.filter("losses > 0").selectExpr(
        "team AS loser", "opponent AS winner", "losses", "league"
    )

    small_components, large_components = group_by_component(
        edges, ("loser", "winner"), near=["league"]
    )
    weights = apply_to_components(
        small_components, _pagerank_in_memory, "team string, weight double"
    )
    if large_components is not None:
        weights = weights.unionByName(_pagerank_with_joins(large_components))

    team_records = head_to_head.groupBy("team").agg(
        *exprs("sum(wins) AS wins", "sum(losses) AS losses")
    )
    teams = checkpoint(
        team_records.join(weights, "team", "left").fillna({"weight": 1.0})
    )
    (mean_weight,) = teams.selectExpr("coalesce(avg(weight), 1D)").first()
    return teams.selectExpr(
        *team_records.columns, f"weight / {literal(mean_weight)} AS score"
    )


def _pagerank_in_memory(edges: pa.Table) -> pa.Table:
    teams, loser_indices, winner_indices = index_nodes(edges["loser"], edges["winner"])
    losses = edges["losses"].to_numpy()
    edge_weights = DAMPING * losses / np.bincount(loser_indices, losses)[loser_indices]
    weights = np.full(len(teams), _INITIAL_WEIGHT)
    previous_weights = 0.0
    while (np.abs(weights - previous_weights) > TOLERANCE * weights).any():
        weights, previous_weights = (
            1
            + np.bincount(
                winner_indices, edge_weights * weights[loser_indices], len(teams)
            ),
            weights,
        )
    return pa.table({"team": teams, "weight": weights})


def _pagerank_with_joins(edges: DataFrame) -> DataFrame:
    edges_with_totals = with_group_aggregates(
        edges, ["loser"], "sum(losses) AS all_losses"
    )
    edge_weight_expr = f"{literal(DAMPING)} * losses / all_losses AS share"
    weighted_edges = checkpoint(
        edges_with_totals.selectExpr("loser AS team", "winner", edge_weight_expr)
    )
    base_weights = checkpoint(
        edges.selectExpr(
            "explode(array(loser, winner)) AS team", "1D AS weight"
        ).distinct()
    )

    def propagate_weights(weights: DataFrame) -> DataFrame:
        contributions = weighted_edges.join(weights, "team").selectExpr(
            "winner AS team", "share * weight AS weight"
        )
        return (
            contributions.unionByName(base_weights)
            .groupBy("team")
            .agg(*exprs("sum(weight) AS weight"))
        )

    weights = base_weights.selectExpr("team", f"{literal(_INITIAL_WEIGHT)} AS weight")
    while True:
        previous_weights = weights.withColumnRenamed("weight", "previous")
        for _ in range(_STEPS_PER_CHECKPOINT):
            weights = propagate_weights(weights)
        weights = checkpoint(weights)
        if (
            weights.join(previous_weights, "team")
            .filter(f"abs(weight - previous) > {literal(TOLERANCE)} * weight")
            .isEmpty()
        ):
            return weights

"""Exact k-nearest-neighbour search over style profiles, without a cross join.

A k-d tree partitions the feature space at medians into cells of a few hundred profiles. The first pass searches
within each cell for an upper bound on each profile's neighbour distance. The second replicates each profile to
only the cells within that radius. Splits are chosen from a sample, which affects load balance but never the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.models.styles import STYLE_FEATURES
from touchline.operators.groups import top_n_per_group
from touchline.runtime import checkpoint
from touchline.schemas import LEAGUE_SEASON, TEAM_SEASON

NUM_NEIGHBOURS = 5
CELL_SIZE = 512

# Together these cap the sample at about a million points and the tree at a megabyte.
_MAX_DEPTH = 16
_SAMPLE_PER_CELL = 16

_DISTANCE_BATCH_SIZE = 2**20


def find_similar_team_seasons(
    profiles: DataFrame, k: int = NUM_NEIGHBOURS, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each profile, excluding profiles with the same team name.

    The search runs once per distinct point. It retrieves ``2 * k`` candidates with at most ``k`` per team, so the
    ``k`` nearest remain available whichever team is then excluded.
    """
    per_team = top_n_per_group(
        profiles, [*STYLE_FEATURES, "team"], LEAGUE_SEASON, k, "_rank"
    ).drop("_rank")
    candidates = checkpoint(
        top_n_per_group(per_team, STYLE_FEATURES, TEAM_SEASON, 2 * k, "copy_no")
    )
    tree = _KDTree.learn(candidates, cell_size)
    feature_schema = ", ".join(f"{feature} double" for feature in STYLE_FEATURES)

    def assign_cells(batches):
        for batch in batches:
            row_idx, cell_ids = tree.within(
                _to_feature_matrix(batch), np.zeros(len(batch))
            )
            yield batch.take(row_idx).append_column("cell", pa.array(cell_ids))

    def route_queries(cell_candidates: pa.Table) -> pa.Table:
        queries = cell_candidates.filter(
            cell_candidates["copy_no"].to_numpy() == 1
        ).select(STYLE_FEATURES)
        radius = _compute_search_radius(queries, cell_candidates, k) + 1e-9
        row_idx, cell_ids = tree.within(_to_feature_matrix(queries), radius)
        return (
            queries.append_column("radius", pa.array(radius))
            .take(row_idx)
            .append_column("cell", pa.array(cell_ids))
        )

    def search_cell(queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        indices, distances = _find_nearest_neighbours(queries, cell_candidates, k)
        in_radius = np.isfinite(distances) & (
            distances <= queries["radius"].to_numpy()[:, None]
        )
        pairs = queries.select(STYLE_FEATURES).take(np.nonzero(in_radius)[0])
        for name in TEAM_SEASON:
            pairs = pairs.append_column(
                f"similar_{name}", cell_candidates[name].take(indices[in_radius])
            )
        return pairs.append_column("distance", pa.array(distances[in_radius]))

    with_cells = checkpoint(
        candidates.mapInArrow(assign_cells, f"{candidates.schema.toDDL()}, cell bigint")
    )
    routed_queries = with_cells.groupBy("cell").applyInArrow(
        route_queries, f"{feature_schema}, radius double, cell bigint"
    )
    neighbour_cols = [f"similar_{name}" for name in TEAM_SEASON]
    neighbours = (
        routed_queries.groupBy("cell")
        .cogroup(with_cells.groupBy("cell"))
        .applyInArrow(
            search_cell,
            f"{feature_schema}, {' string, '.join(neighbour_cols)} string, distance double",
        )
    )
    cross_team_pairs = profiles.join(neighbours, list(STYLE_FEATURES)).filter(
        "team != similar_team"
    )
    ranked = top_n_per_group(
        cross_team_pairs,
        TEAM_SEASON,
        ["distance", *neighbour_cols],
        k,
        "neighbour_rank",
    )
    return ranked.select(*TEAM_SEASON, "neighbour_rank", *neighbour_cols, "distance")


@dataclass(frozen=True)
class _KDTree:
    """A full k-d tree stored as a heap: node ``n`` has the children ``2n`` and ``2n + 1``, and leaves are cells."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def learn(cls, candidates: DataFrame, cell_size: int) -> _KDTree:
        count = max(candidates.count(), 1)
        depth = min(max(math.ceil(math.log2(count / cell_size)), 0), _MAX_DEPTH)
        sample = candidates.select(*STYLE_FEATURES).sample(
            min(_SAMPLE_PER_CELL * 2**depth / count, 1.0), seed=0
        )

        split_axis = np.zeros(2**depth, dtype=int)
        split_value = np.zeros(2**depth)
        points_by_node = {1: _to_feature_matrix(sample.toArrow())}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                split_axis[node] = points.var(axis=0).argmax()
                split_value[node] = np.median(points[:, split_axis[node]])
            is_left = points[:, split_axis[node]] <= split_value[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[is_left],
                points[~is_left],
            )
        return cls(depth, split_axis, split_value)

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every cell that may intersect its radius (only its own cell at radius 0)."""
        row_idx = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            offset = points[row_idx, self.axis[nodes]] - self.cut[nodes]
            visit_left = offset <= radius[row_idx]
            visit_right = offset > -radius[row_idx]
            row_idx = np.concatenate([row_idx[visit_left], row_idx[visit_right]])
            nodes = np.concatenate([2 * nodes[visit_left], 2 * nodes[visit_right] + 1])
        return row_idx, nodes


def _to_feature_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([table[feature].to_numpy() for feature in STYLE_FEATURES])


def _encode_teams(table: pa.Table) -> np.ndarray:
    return table["team"].combine_chunks().dictionary_encode().indices.to_numpy()


def _compute_search_radius(
    queries: pa.Table, candidates: pa.Table, k: int
) -> np.ndarray:
    """Return an upper bound on the distance to the ``k`` nearest neighbours of any team at each query point.

    Each query must also be a candidate. If it is the only candidate at its point, the team to exclude is known,
    so no extra neighbours are needed.
    """
    indices, distances = _find_nearest_neighbours(queries, candidates, k)
    team_ids = _encode_teams(candidates)[indices]
    other_team_distances = np.sort(
        np.where(team_ids == team_ids[:, :1], np.inf, distances), axis=1
    )
    return np.where(
        distances[:, 1] > 0, other_team_distances[:, k - 1], distances[:, -1]
    )


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, max_per_team: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``2 * max_per_team`` nearest candidates.

    Each team contributes at most ``max_per_team``. Distances are padded with infinity if there are too few candidates.
    """
    indices = np.zeros((len(queries), 2 * max_per_team), dtype=int)
    distances = np.full(indices.shape, np.inf)
    if not len(candidates):
        return indices, distances
    query_points = _to_feature_matrix(queries)
    candidate_points = _to_feature_matrix(candidates)
    team_ids = _encode_teams(candidates)
    for row_idx in np.array_split(
        np.arange(len(query_points)),
        len(query_points) * len(candidate_points) // _DISTANCE_BATCH_SIZE + 1,
    ):
        sq_dists = sum(
            (query_points[row_idx, axis, None] - candidate_points[:, axis]) ** 2
            for axis in range(len(STYLE_FEATURES))
        )
        local_idx = np.arange(len(row_idx))
        for rank in range(2 * max_per_team):
            nearest = sq_dists.argmin(axis=1)
            indices[row_idx, rank], distances[row_idx, rank] = nearest, np.sqrt(
                sq_dists[local_idx, nearest]
            )
            sq_dists[local_idx, nearest] = np.inf
            at_team_limit = (
                team_ids[indices[row_idx, : rank + 1]] == team_ids[nearest, None]
            ).sum(axis=1) == max_per_team
            sq_dists[at_team_limit] = np.where(
                team_ids == team_ids[nearest[at_team_limit], None],
                np.inf,
                sq_dists[at_team_limit],
            )
    return indices, distances

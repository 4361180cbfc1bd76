"""Approximate cosine nearest-neighbour search with query-aware locality-sensitive hashing (Huang et al., 2015).

The index holds one sorted array per random projection of the unit vectors. A vector collides with a query in an array
if it falls in a window centred on the query. Nearby vectors collide in most arrays, so only those that reach a
collision threshold are scored exactly. If too few are found, the search radius grows without rebuilding the index.

Vectors and queries are hashed by id into buckets of bounded size, so duplicate vectors cause no skew. Each task
searches one vector bucket for one query bucket, indexing one shard at a time. After the first shard the required
radius is known for each query, so later shards count collisions only once. Spark merges the results into a top k.
"""

import math
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.sql import exprs
from touchline.llm.batches import Batches, groups, map_batches
from touchline.runtime import broadcast_if_small, materialize_to_parquet

MAX_DISTANCE = 2.0
MIN_VECTOR_SHARDS = 8

# The ids and cosine similarities of a query's current top-k vectors, nearest first.
SearchResult = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchSettings:
    """Parameters for searching a shard. Radii are Euclidean distances between unit vectors.

    Windows are sized so that a vector at the search radius collides with probability ``collision_chance``. The
    threshold is set so that such a vector is missed with probability at most ``miss_chance``; closer vectors are
    missed far less often. Each vector or query bucket holds at most about ``task_values`` vector components.
    """

    projections: int = 128
    collision_chance: float = 0.75
    miss_chance: float = 0.05
    first_radius: float = 0.6
    growth: float = 1.3
    shard_rows: int = 2**12
    task_values: int = 2**22
    seed: int = 0

    @property
    def half_width(self) -> float:
        """Half the width of the collision window, per unit of radius."""
        return NormalDist().inv_cdf((1 + self.collision_chance) / 2)

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to become a candidate."""
        mean = self.projections * self.collision_chance
        return math.ceil(
            NormalDist(mean, math.sqrt(mean * (1 - self.collision_chance))).inv_cdf(
                self.miss_chance
            )
        )


class CollisionIndex:
    """A collision-counting index over the sorted random projections of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self.ids = ids
        self.vectors = vectors
        self.settings = settings
        self._half_width = settings.half_width
        self._threshold = settings.threshold
        self._norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))

        # Rows of a random rotation behave like Gaussian projections, with lower variance in the collision counts.
        size = max(settings.projections, vectors.shape[1])
        rotation, _ = np.linalg.qr(
            np.random.default_rng(settings.seed).normal(size=(size, vectors.shape[1]))
        )
        self._directions = rotation[: settings.projections] * math.sqrt(size)

        # Shift the arrays into disjoint ranges and concatenate them, so that one binary search covers them all.
        self._shifts = (
            np.arange(settings.projections)
            * 2
            * (math.sqrt(size) + MAX_DISTANCE * self._half_width)
        )
        projected = (
            self._directions @ (vectors / self._norms[:, None]).T
            + self._shifts[:, None]
        )
        order = projected.argsort(axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1).ravel()
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(
            self._places,
            order,
            np.arange(len(ids), dtype=self._places.dtype)[None],
            axis=1,
        )

    def candidates(self, unit_query: np.ndarray, radius: float) -> np.ndarray:
        """Return a boolean mask of the vectors that reach the collision threshold at this radius."""
        if radius >= MAX_DISTANCE:
            return np.ones(len(self.ids), dtype=bool)
        centres = (self._directions @ unit_query + self._shifts)[:, None]
        bounds = np.searchsorted(
            self._sorted, centres + np.array([-radius, radius]) * self._half_width
        )
        bounds = (bounds - len(self.ids) * np.arange(len(bounds))[:, None]).astype(
            self._places.dtype
        )
        # Unsigned subtraction wraps around, so positions before the window also fail this check.
        in_window = self._places - bounds[:, :1] < bounds[:, 1:] - bounds[:, :1]
        return (
            in_window.view(np.uint8).sum(axis=0, dtype=np.min_scalar_type(len(bounds)))
            >= self._threshold
        )

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None, top_k: SearchResult
    ) -> SearchResult:
        """Merge this shard's matches into ``top_k``, growing the radius until it contains k exactly scored vectors."""
        ids, cosines = top_k
        norm = math.sqrt(np.einsum("j,j", query, query))
        unvisited = self.ids != exclude_id
        radius = (
            _cosine_to_distance(cosines[-1])
            if len(ids) == k
            else self.settings.first_radius
        )
        while True:
            indices = np.flatnonzero(self.candidates(query / norm, radius) & unvisited)
            unvisited[indices] = False
            ids = np.append(ids, self.ids[indices])
            cosines = np.append(
                cosines,
                np.einsum("ij,j->i", self.vectors[indices], query)
                / (self._norms[indices] * norm),
            )
            top_indices = np.lexsort((ids, -cosines))[:k]
            ids = ids[top_indices]
            cosines = cosines[top_indices]
            required_radius = (
                _cosine_to_distance(cosines[-1]) if len(ids) == k else MAX_DISTANCE
            )
            if required_radius <= radius:
                return ids, cosines
            radius = min(radius * self.settings.growth, required_radius)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top-k neighbours of each ``query_id``, with ``rank``, ``vec_id`` and exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. With ``exclude_self``, a query never matches its own id.
    Ties go to the smaller id, and if there are fewer than k vectors, all are returned. Only vectors of the same
    dimension are compared. Rows are dropped if the id or vector is null, or if the vector is zero or contains a null,
    NaN or infinity. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    if k < 1 or settings.growth <= 1 or settings.first_radius <= 0:
        raise ValueError(
            "A search needs a positive k, and a positive radius that grows."
        )
    combined = (
        _prepare_vectors(vectors)
        .selectExpr("*", "0 AS is_query")
        .union(_prepare_vectors(queries).selectExpr("*", "1"))
    )
    cells = (
        _assign_cells(materialize_to_parquet(combined), settings)
        .repartition("cell")
        .sortWithinPartitions("cell", "is_query", "id")
    )
    matches = map_batches(
        cells,
        partial(_search_cells, k, exclude_self, settings),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    renamed = df.selectExpr("CAST(vec_id AS long) AS id", "embedding AS vector")
    is_finite = "forall(vector, x -> coalesce(abs(double(x)) < double('inf'), false))"
    valid = renamed.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return (
        valid.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("width", F.size("vector"))
    )


def _assign_cells(df: DataFrame, settings: SearchSettings) -> DataFrame:
    """Replicate rows so that each pair of a vector bucket and a query bucket of the same dimension forms a ``cell``.

    The ``stacks`` and ``blocks`` columns hold the number of vector buckets and query buckets respectively.
    """
    n_vectors = "count_if(is_query = 0)"
    buckets_per_row = f"width / {settings.task_values}"
    n_shards = f"ceil({n_vectors} / {settings.shard_rows})"
    bucket_counts = exprs(
        f"greatest(ceil({n_vectors} * {buckets_per_row}), least({n_shards}, {MIN_VECTOR_SHARDS})) AS stacks",
        f"ceil(sum(is_query) * {buckets_per_row}) AS blocks",
    )
    grid_sizes = materialize_to_parquet(
        df.groupBy("width").agg(*bucket_counts).filter("stacks > 0 AND blocks > 0")
    )
    joined = df.join(broadcast_if_small(grid_sizes), "width")
    joined = joined.selectExpr(
        "*", "explode(sequence(0, if(is_query = 1, stacks, blocks) - 1)) AS other"
    )
    vector_bucket = "if(is_query = 1, other, pmod(xxhash64(id), stacks))"
    query_bucket = "if(is_query = 1, pmod(xxhash64(id), blocks), other)"
    return joined.selectExpr(
        f"xxhash64(width, {vector_bucket}, {query_bucket}) AS cell",
        "is_query",
        "id",
        "vector",
    )


def _cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to distance between unit vectors, adding a rounding tolerance to include ties."""
    return math.sqrt(max(2 - 2 * cosine, 0)) + 1e-6


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two to prevent overflow without changing cosines."""
    vectors = (
        batch["vector"].flatten().cast(pa.float64()).to_numpy().reshape(len(batch), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _search_cells(
    k: int, exclude_self: bool, settings: SearchSettings, batches: Batches
) -> Batches:
    for _, cell_batches in groups(batches, "cell"):
        inputs = [
            pa.concat_batches(list(group))
            for _, group in groups(cell_batches, "is_query")
        ]
        if len(inputs) < 2:
            continue
        vectors, query_ids, queries = (
            inputs[0],
            inputs[1]["id"].to_numpy(),
            _to_scaled_matrix(inputs[1]),
        )
        results = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        for start in range(0, len(vectors), settings.shard_rows):
            shard = vectors.slice(start, settings.shard_rows)
            index = CollisionIndex(
                shard["id"].to_numpy(), _to_scaled_matrix(shard), settings
            )
            results = [
                index.search(query, k, query_id if exclude_self else None, top_k)
                for query_id, query, top_k in zip(query_ids, queries, results)
            ]
        ids, scores = map(np.concatenate, zip(*results))
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids, _ in results]
        )
        yield pa.record_batch(
            {"query_id": repeated_query_ids, "vec_id": ids, "score": scores}
        )

"""Cluster team seasons into playing styles by their shots, shots on target, corners and fouls."""

import math

import numpy as np
from pyspark.sql import DataFrame

from touchline.functions.sql import exprs, literal, sql_literals
from touchline.operators.sampling import bounded_sample
from touchline.runtime import COMPRESSION, checkpoint, materialize_to_parquet
from touchline.schemas import TEAM_SEASON

MIN_PLAYED = 10
NUM_STYLES = 5
STYLE_FEATURES = ("shots", "shots_on_target", "corners", "fouls")

# The initial centroids come from the best of several fits on at most this many distinct profiles.
SEED_PROFILES = 10_000
_INIT_ATTEMPTS = 10

# A fit has converged when an iteration reduces the sum of squared distances by less than this fraction.
_TOLERANCE = 1e-4


def build_style_profiles(seasons: DataFrame, min_played: int = MIN_PLAYED) -> DataFrame:
    """Standardise the style features to z-scores across team seasons with enough matches and all four averages."""
    has_all_features = " AND ".join(
        f"avg_{feature} IS NOT NULL" for feature in STYLE_FEATURES
    )
    # The averages have one decimal place. Summing them as decimals makes the scaling independent of row order.
    averages = materialize_to_parquet(
        seasons.filter(f"played >= {min_played} AND {has_all_features}").selectExpr(
            *TEAM_SEASON,
            *(
                f"cast(avg_{feature} AS DECIMAL(11, 1)) AS {feature}"
                for feature in STYLE_FEATURES
            ),
        ),
        COMPRESSION,
    )
    moment_exprs = (
        f"struct(count(*), sum(10 * {feature}), sum(100 * {feature} * {feature})) AS {feature}"
        for feature in STYLE_FEATURES
    )
    z_score_exprs = []
    for feature, (count, total, sum_of_squares) in (
        averages.selectExpr(*moment_exprs).first().asDict().items()
    ):
        scale = (
            math.sqrt(count * int(sum_of_squares) - int(total) ** 2) if count else 0.0
        )
        centred_expr = f"double({10 * count} * {feature} - {int(total or 0)})"
        z_score_exprs.append(f"{centred_expr} / {literal(scale or 1.0)} AS {feature}")
    return averages.selectExpr(*TEAM_SEASON, *z_score_exprs)


def cluster_team_styles(
    profiles: DataFrame, num_clusters: int = NUM_STYLES, seed: int = 0
) -> DataFrame:
    """Return each profile's k-means cluster as ``style``, with its ``distance`` from the cluster mean.

    Identical profiles are deduplicated and weighted by their count. Centroids are initialised with k-means++ on a
    bounded sample, then refined on all profiles until convergence. Sums use exact decimals, so the clusters are
    deterministic regardless of partitioning.
    """
    points = checkpoint(
        profiles.groupBy(*STYLE_FEATURES).agg(*exprs("count(*) AS weight"))
    )
    sample = np.array(bounded_sample(points, SEED_PROFILES, *STYLE_FEATURES).collect())
    if len(sample) <= 1:
        return profiles.selectExpr(*TEAM_SEASON, "0 AS style", "0D AS distance")

    rng = np.random.default_rng(seed)
    candidate_fits = (
        _fit_sample(sample[:, :-1], sample[:, -1], min(num_clusters, len(sample)), rng)
        for _ in range(_INIT_ATTEMPTS)
    )
    centroids, means = _fit_kmeans(
        points, min(candidate_fits, key=lambda fit: fit[0])[1]
    )
    squared_distance = " + ".join(
        f"pow({feature} - array({sql_literals(feature_means)})[style], 2)"
        for feature, feature_means in zip(STYLE_FEATURES, means.T)
    )
    assignments = profiles.selectExpr(
        "*", f"{_nearest_centroid_expr(centroids)}.style AS style"
    )
    return assignments.selectExpr(
        *TEAM_SEASON, "style", f"sqrt({squared_distance}) AS distance"
    )


def _fit_sample(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ (Arthur and Vassilvitskii, 2007) once and return the weighted inertia and the centroids."""

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, points.shape[1])), weights
    for _ in range(num_clusters):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * compute_squared_distances(centroids).min(axis=1)
    previous_cost = math.inf
    while (
        cost := weights
        @ (squared_distances := compute_squared_distances(centroids)).min(axis=1)
    ) < (1 - _TOLERANCE) * previous_cost:
        previous_cost = cost
        labels = squared_distances.argmin(axis=1)
        for cluster_id in np.unique(labels):
            centroids[cluster_id] = np.average(
                points[labels == cluster_id],
                axis=0,
                weights=weights[labels == cluster_id],
            )
    return cost, centroids


def _fit_kmeans(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means to convergence and return the final centroids and cluster means.

    An empty cluster is reinitialised at the point farthest from its assigned centroid.
    """
    sum_exprs = [
        f"sum(cast(weight * {value} AS DECIMAL(28, 12)))"
        for value in ("1", "squares", *STYLE_FEATURES)
    ]
    previous_cost = math.inf
    while True:
        assignments = points.selectExpr(
            "*", f"inline(array({_nearest_centroid_expr(centroids)}))"
        )
        totals = np.array(
            sorted(assignments.groupBy("style").agg(*exprs(*sum_exprs)).collect()),
            dtype=float,
        )
        cost = totals[:, 2].sum()
        means = totals[:, 3:] / totals[:, 1:2]
        if len(means) < len(centroids):
            farthest_point = assignments.selectExpr(
                f"max(array(squares, {', '.join(STYLE_FEATURES)}))"
            ).first()[0]
            centroids[np.setdiff1d(np.arange(len(centroids)), totals[:, 0])[0]] = (
                farthest_point[1:]
            )
        elif cost < (1 - _TOLERANCE) * previous_cost:
            previous_cost, centroids = cost, means
        else:
            return centroids, means


def _nearest_centroid_expr(centroids: np.ndarray) -> str:
    """Build a SQL struct of the squared distance to the nearest centroid (``squares``) and its index (``style``)."""
    squared_distances = (
        " + ".join(
            f"pow({feature} - {literal(coordinate)}, 2)"
            for feature, coordinate in zip(STYLE_FEATURES, centroid)
        )
        for centroid in centroids
    )
    candidates = ", ".join(
        f"struct({squared_distance} AS squares, {cluster_id} AS style)"
        for cluster_id, squared_distance in enumerate(squared_distances)
    )
    return f"array_min(array({candidates}))"

"""Near-optimal k-means clustering that does not rescan the data for each restart.

A single run often converges to a poor local optimum. The points are therefore first reduced to a few
hundred weighted centroids, as in k-means|| (Bahmani et al., 2012). Restarts run locally on those, and the
lowest-cost result is refined on the full dataset.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    pandas_udf,
    pmod,
    xxhash64,
)

_SAMPLES_PER_CLUSTER = 32
_N_RESTARTS = 100
# Refinement stops when an iteration reduces the total squared distance by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.001
# Squared distances below this threshold are treated as rounding error.
_SQUARED_DISTANCE_EPSILON = 1e-20


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def _assign_clusters(
    points: DataFrame, centroids: np.ndarray, measured_to: np.ndarray | None = None
) -> DataFrame:
    """Add the nearest centroid's `cluster_no` and the `squared_distance` to it, or to its `measured_to` row if given."""
    targets = centroids if measured_to is None else measured_to

    @pandas_udf("cluster_no int, squared_distance double")
    def assign(batch: pd.Series) -> pd.DataFrame:
        vectors = np.stack(batch)
        labels = _squared_distances(vectors, centroids).argmin(axis=1)
        distances = ((vectors - targets[labels]) ** 2).sum(axis=1)
        return pd.DataFrame({"cluster_no": labels, "squared_distance": distances})

    return points.withColumn("assignment", assign("vector")).select(
        *points.columns, "assignment.*"
    )


def _collect_cluster_stats(points: DataFrame, centroids: np.ndarray) -> list[Row]:
    """Collect the `size`, `mean` and `cost` of each non-empty cluster."""
    stats = (
        _assign_clusters(points, centroids)
        .groupBy("cluster_no")
        .agg(
            count("*").alias("size"),
            array(*(avg(col("vector")[i]) for i in range(centroids.shape[1]))).alias(
                "mean"
            ),
            F.sum("squared_distance").alias("cost"),
        )
    )
    return sorted(stats.collect())


def _sample_weighted(
    points: DataFrame, weight: Column, n_samples: int, seed: int
) -> list[list[float]]:
    """Sample up to `n_samples` vectors in proportion to `weight`, using hashes so that retries are deterministic."""
    uniform = (pmod(xxhash64(*points.columns, lit(seed)), 2**52) + 1) / 2**52
    sampled = (
        points.where(weight > _SQUARED_DISTANCE_EPSILON)
        .orderBy(-log(uniform) / weight)
        .limit(n_samples)
    )
    return [row.vector for row in sampled.collect()]


def _sample_by_distance(
    points: DataFrame, centroids: np.ndarray, n_samples: int, seed: int
) -> list[list[float]]:
    return _sample_weighted(
        _assign_clusters(points, centroids), col("squared_distance"), n_samples, seed
    )


def _run_local_kmeans(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ once on a small set of weighted vectors and return the cost and centroids."""
    centroids = vectors[[rng.integers(len(vectors))]]
    while (
        len(centroids) < k
        and (min_distances := _squared_distances(vectors, centroids).min(axis=1)).max()
        > _SQUARED_DISTANCE_EPSILON
    ):
        centroids = np.vstack(
            [
                centroids,
                rng.choice(
                    vectors, p=weights * min_distances / (weights @ min_distances)
                ),
            ]
        )
    cost = np.inf
    while (
        new_cost := weights
        @ (distances := _squared_distances(vectors, centroids)).min(axis=1)
    ) < cost:
        cost, labels = new_cost, distances.argmin(axis=1)
        centroids = np.array(
            [
                np.average(vectors[labels == c], 0, weights[labels == c])
                for c in np.unique(labels)
            ]
        )
    return cost, centroids


def run_kmeans(points: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add `cluster_no` and the `squared_distance` of each `vector` to the mean of its cluster.

    Produces `k` non-empty clusters unless there are fewer than `k` distinct points. Scans `points` several times.
    """
    uniform_sample = _sample_weighted(points, lit(1.0), k * _SAMPLES_PER_CLUSTER, seed)
    if not uniform_sample:
        return _assign_clusters(points, np.zeros((1, 1)))
    distance_sample = _sample_by_distance(
        points, np.array(uniform_sample), k * _SAMPLES_PER_CLUSTER, seed
    )
    candidates = _collect_cluster_stats(
        points, np.array(uniform_sample + distance_sample)
    )
    vectors = np.array([row.mean for row in candidates])
    weights = np.array([row.size for row in candidates])
    rng = np.random.default_rng(seed)
    _, centroids = min(
        (_run_local_kmeans(vectors, weights, k, rng) for _ in range(_N_RESTARTS)),
        key=lambda run: run[0],
    )

    while True:
        clusters = _collect_cluster_stats(points, centroids)
        active_centroids = centroids[[row.cluster_no for row in clusters]]
        means = np.array([row.mean for row in clusters])
        sizes = np.array([row.size for row in clusters])
        cost = sum(row.cost for row in clusters)
        has_converged = (
            sizes @ ((active_centroids - means) ** 2).sum(axis=1)
            <= _CONVERGENCE_TOLERANCE * cost + sizes.sum() * _SQUARED_DISTANCE_EPSILON
        )
        if len(active_centroids) < k and (
            new_centroid := _sample_by_distance(points, active_centroids, 1, seed)
        ):
            centroids = np.vstack([active_centroids, new_centroid])
        elif has_converged and len(active_centroids) == len(centroids):
            return _assign_clusters(points, centroids, measured_to=means)
        else:
            centroids = means

"""Tests for operators that split skewed groups, compared with brute-force results on skewed inputs."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import avg, col, lag, row_number, when

from seriesmill.operators.components import connected_components
from seriesmill.operators.kmeans import run_kmeans
from seriesmill.operators.long_series import with_long_series_features
from seriesmill.operators.neighbours import (
    Grid,
    find_similar_groups,
    find_similar_pairs,
)
from tests.support import assert_same_rows, make_df, collect_sorted_tuples

MIN_COSINE = 0.99


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_df(spark, vectors):
    return make_df(
        spark,
        "id bigint, vector array<double>",
        list(enumerate(np.asarray(vectors, float).tolist())),
    )


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture
def small_shuffle_partitions(spark):
    """Disable AQE coalescing of small shuffle partitions so that groups are split across tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def crowded_vectors() -> np.ndarray:
    """Generate a skewed set of unit vectors.

    One third are near-duplicates. The rest are exact duplicates, clusters near the similarity
    threshold, a long chain of neighbours and isolated points.
    """
    rng = np.random.default_rng(0)
    centres = unit(rng.normal(size=(3, 24)))
    angles = np.arange(20)[:, None] * 0.13
    vector_groups = [
        centres[0] + rng.normal(scale=0.005, size=(200, 24)),
        np.repeat(centres[1:2], 60, axis=0),
        centres[2] + rng.normal(scale=0.028, size=(150, 24)),
        centres[0] + rng.normal(scale=0.03, size=(40, 24)),
        np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
        rng.normal(size=(130, 24)),
    ]
    return rng.permutation(unit(np.vstack(vector_groups)))


def brute_force_pairs(vectors: np.ndarray) -> list[tuple[int, int]]:
    return [
        tuple(pair)
        for pair in np.argwhere(np.triu(vectors @ vectors.T >= MIN_COSINE, 1)).tolist()
    ]


@pytest.mark.parametrize("block_rows", [7, 100])
def test_blockwise_features_match_single_window(
    spark, small_shuffle_partitions, block_rows
):
    is_duplicate = col("id") % 3 == 0
    df = spark.range(3000, numPartitions=6).select(
        when(is_duplicate | (col("id") % 2 == 0), 0)
        .otherwise(col("id") % 50)
        .alias("series"),
        when(is_duplicate, 500).otherwise(col("id") * 7919 % 1000).alias("moment"),
        when(is_duplicate, 1.0).otherwise(col("id") % 11).alias("value"),
    )
    series_window = Window.partitionBy("series").orderBy("moment", "value")
    expected = df.select(
        "*",
        row_number().over(series_window).cast("bigint").alias("seq_no"),
        lag("value").over(series_window).alias("prev_value"),
        avg("value").over(series_window.rowsBetween(-29, 0)).alias("rolling_mean_30"),
    )
    actual = with_long_series_features(
        df, ["series"], ["moment", "value"], "value", block_rows
    )
    assert_same_rows(actual.drop("pct_change"), expected)


def test_connected_components_on_chain_star_and_random_graphs(
    spark, small_shuffle_partitions
):
    rng = np.random.default_rng(1)
    nodes = rng.permutation(900).tolist()
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], node) for node in nodes[300:600]),
    ]
    edges += rng.choice(nodes[600:], size=(150, 2)).tolist()
    expected = [
        (node, label)
        for node, label in enumerate(reference_connected_components(900, edges))
        if node != label
    ]
    assert (
        collect_sorted_tuples(
            connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


@pytest.mark.parametrize("tile_rows", [40, 1024])
def test_finds_each_similar_pair_exactly_once(spark, crowded_vectors, tile_rows):
    pairs = collect_sorted_tuples(
        find_similar_pairs(
            make_vectors_df(spark, crowded_vectors), 24, MIN_COSINE, tile_rows
        )
    )
    assert [pair[:2] for pair in pairs] == brute_force_pairs(crowded_vectors)
    expected_cosines = [crowded_vectors[a] @ crowded_vectors[b] for a, b, _ in pairs]
    assert [cosine for *_, cosine in pairs] == pytest.approx(expected_cosines)


@pytest.mark.parametrize("tile_rows", [40, 1024])
def test_groups_match_connected_components_of_similar_pairs(
    spark, crowded_vectors, tile_rows
):
    expected = reference_connected_components(
        len(crowded_vectors), brute_force_pairs(crowded_vectors)
    )
    assert collect_sorted_tuples(
        find_similar_groups(
            make_vectors_df(spark, crowded_vectors), 24, MIN_COSINE, tile_rows
        )
    ) == list(enumerate(expected))


@pytest.mark.parametrize("n_points", [10**3, 10**6, 10**10])
def test_similar_points_share_midpoint_cell_at_any_grid_size(crowded_vectors, n_points):
    grid = Grid.for_points(crowded_vectors, n_points, 0.071, 256)
    cells = [
        set(nearby_cells.tolist())
        for nearby_cells in grid.cells_near(
            crowded_vectors, np.sqrt(2 - 2 * MIN_COSINE) / 2
        )
    ]
    left_ids, right_ids = np.transpose(brute_force_pairs(crowded_vectors))
    pair_cells = zip(
        left_ids,
        right_ids,
        grid.midpoint_cells(crowded_vectors, left_ids, right_ids).tolist(),
    )
    assert all(cell in cells[a] and cell in cells[b] for a, b, cell in pair_cells)


def cell_sizes(vectors: np.ndarray, training_vectors: np.ndarray) -> list[int]:
    grid = Grid.for_points(training_vectors[:20_000], len(vectors), 0.071, 256)
    return list(
        Counter(np.concatenate(grid.cells_near(vectors, 0.071)).tolist()).values()
    )


def test_cell_size_stays_bounded_as_point_count_grows():
    for n_points in (5_000, 200_000):
        vectors = unit(np.random.default_rng(2).normal(size=(n_points, 24)))
        assert max(cell_sizes(vectors, vectors)) <= 1024


def test_grid_fitted_to_correlated_vectors_avoids_most_comparisons():
    rng, n_points = np.random.default_rng(5), 100_000
    noise = rng.normal(size=(n_points, 24))
    factors = unit(rng.normal(size=(3, 24)))
    vectors = unit(rng.normal([3, 0, 0], [4, 3, 2], (n_points, 3)) @ factors + noise)
    fitted_cost, uniform_cost = (
        np.square(cell_sizes(vectors, training_vectors)).sum()
        for training_vectors in (vectors, unit(noise))
    )
    assert fitted_cost < uniform_cost / 2
    assert max(cell_sizes(vectors, vectors)) <= 1024


def squared_centroid_distances(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = {label: vectors[labels == label].mean(axis=0) for label in set(labels)}
    return ((vectors - [centroids[label] for label in labels]) ** 2).sum(axis=1)


def run_clustering(spark, vectors, k):
    rows = collect_sorted_tuples(
        run_kmeans(make_vectors_df(spark, vectors), k),
        "id",
        "cluster_no",
        "squared_distance",
    )
    labels = np.array([row[1] for row in rows])
    distances = np.array([row[2] for row in rows])
    assert distances == pytest.approx(
        squared_centroid_distances(np.asarray(vectors, float), labels), abs=1e-12
    )
    return labels, distances.sum()


def test_kmeans_matches_brute_force_optimum(spark):
    vectors = np.random.default_rng(3).normal(size=(8, 5))
    min_cost = min(
        squared_centroid_distances(vectors, np.array((0, *labels))).sum()
        for labels in product(range(4), repeat=7)
    )
    assert run_clustering(spark, vectors, 4)[1] == pytest.approx(min_cost)


def test_kmeans_finds_small_distant_cluster(spark):
    true_labels = np.repeat(range(4), [3000, 1000, 1000, 2])
    vectors = np.eye(4)[true_labels] + np.random.default_rng(4).normal(
        scale=0.001, size=(len(true_labels), 4)
    )
    assert run_clustering(spark, vectors, 4)[1] == pytest.approx(
        squared_centroid_distances(vectors, true_labels).sum()
    )


@pytest.mark.parametrize("n_different", [1, 3, 4])
def test_kmeans_cluster_count_is_limited_by_distinct_points(spark, n_different):
    labels, cost = run_clustering(
        spark, [[0.1 * (n % n_different), 0.7] for n in range(30)], 4
    )
    assert set(labels) == set(range(n_different))
    assert cost == pytest.approx(0)

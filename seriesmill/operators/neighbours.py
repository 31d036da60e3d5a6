"""Exact cosine similarity search over unit vectors, without an all-pairs comparison.

The space is partitioned into grid cells, and each point is replicated to every cell within half the
maximum match distance. Two matching points therefore always share the cell containing their midpoint, so
no pair is missed. The grid adapts to the data distribution and gets finer as the point count grows. Cells
that are still oversized are split into tiles of bounded size.

Points are rows with `id` and `vector` columns.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    min_by,
    pandas_udf,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from seriesmill.operators.components import merge_labels
from seriesmill.operators.joins import broadcast_if_small, materialize_lookup
from seriesmill.scratch import materialize

TILE_ROWS = 1024
# Approximate sample size for fitting the grid. The grid affects only partitioning, never which pairs are found.
_SAMPLE_ROWS = 20_000
# Cell IDs must fit in 63 bits.
_MAX_HALVINGS = 60


@dataclass(frozen=True)
class Grid:
    """A grid of bins along orthonormal axes. `edges` holds the bin edges of each axis, from -inf to inf."""

    axes: np.ndarray
    edges: Sequence[np.ndarray]

    @classmethod
    def of_size(cls, sample: np.ndarray, n_halvings: int) -> "Grid":
        """Build a grid by repeatedly halving the bins of the principal axis with the widest bins, at sample quantiles."""
        variances, axes = np.linalg.eigh(np.atleast_2d(np.cov(sample.T, bias=True)))
        n_bins = np.ones(len(variances), int)
        for _ in range(n_halvings):
            n_bins[np.argmax((variances + 1e-9) / n_bins**2.0)] *= 2
        axes, n_bins = axes[:, n_bins > 1], n_bins[n_bins > 1]
        # Offset each edge slightly so that the midpoint of duplicate points never falls exactly on it.
        quantiles = (
            np.quantile(projections, np.arange(1, n) / n)
            for projections, n in zip((sample @ axes).T, n_bins)
        )
        return cls(
            axes,
            [
                np.array([-np.inf, *np.unique(inner_edges) + 1e-6, np.inf])
                for inner_edges in quantiles
            ],
        )

    @classmethod
    def for_points(
        cls, sample: np.ndarray, n_points: int, radius: float, target_cell_rows: int
    ) -> "Grid":
        """Fit a grid in which a typical point's cells each hold about `target_cell_rows` of the `n_points` points.

        Cell sizes are estimated from the sample until its cells are nearly empty, then extrapolated. Refinement
        stops early if it would only replicate a large set of near-duplicates into more cells.
        """
        for n_halvings in range(4, _MAX_HALVINGS + 1):
            nearby_cells = cls.of_size(sample, n_halvings).cells_near(sample, radius)
            _, cell_idx, cell_sizes = np.unique(
                np.concatenate(nearby_cells), return_inverse=True, return_counts=True
            )
            n_neighbours = np.median(cell_sizes[cell_idx]) - 1
            load_factor = n_neighbours * n_points / len(sample) / target_cell_rows
            if load_factor <= 1 or len(cell_idx) / len(sample) > max(8, n_points**0.3):
                break
            if n_neighbours <= 4:
                # The 1.35 factor compensates for points being replicated to more cells on a finer grid.
                return cls.of_size(
                    sample,
                    min(
                        _MAX_HALVINGS,
                        n_halvings + math.ceil(1.35 * math.log2(load_factor)),
                    ),
                )
        return cls.of_size(sample, n_halvings)

    def cells_near(self, vectors: np.ndarray, radius: float) -> list[np.ndarray]:
        """Return the IDs of the cells within `radius` of each vector."""
        coordinates = vectors @ self.axes
        point_idx = np.arange(len(vectors))
        cell_ids = np.zeros(len(vectors), np.int64)
        partial_sq_distances = np.zeros(len(vectors))
        for axis, edges in enumerate(self.edges):
            projections = coordinates[point_idx, axis, None]
            sq_distances = (
                partial_sq_distances[:, None]
                + (projections - np.clip(projections, edges[:-1], edges[1:])) ** 2
            )
            match_idx, bin_idx = np.nonzero(sq_distances <= radius**2)
            point_idx = point_idx[match_idx]
            cell_ids = cell_ids[match_idx] * (len(edges) - 1) + bin_idx
            partial_sq_distances = sq_distances[match_idx, bin_idx]
        return np.split(
            cell_ids, np.searchsorted(point_idx, np.arange(1, len(vectors)))
        )

    def midpoint_cells(
        self, vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Return the ID of the cell containing the midpoint of each given pair of rows in `vectors`."""
        cell_ids = np.zeros(len(left_idx), np.int64)
        for projections, edges in zip((vectors @ self.axes).T, self.edges):
            cell_ids = (
                cell_ids * (len(edges) - 1)
                + np.searchsorted(
                    edges, (projections[left_idx] + projections[right_idx]) / 2
                )
                - 1
            )
        return cell_ids


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    return aggregate(
        zip_with(left_col, right_col, lambda x, y: x * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _search_radius(min_cosine: float) -> float:
    return math.sqrt(2 - 2 * min_cosine) / 2 + 1e-7


def _fit_grid(
    points: DataFrame, n_dimensions: int, min_cosine: float, tile_rows: int
) -> Grid:
    n_points = points.count()
    sample_table = (
        points.where(pmod(xxhash64("id"), lit(n_points // _SAMPLE_ROWS + 1)) == 0)
        .toArrow()
        .sort_by("id")
    )
    sample = np.array(sample_table["vector"].to_pylist() or [[0.0] * n_dimensions])
    return Grid.for_points(sample, n_points, _search_radius(min_cosine), tile_rows // 4)


def _assign_cells(points: DataFrame, grid: Grid, min_cosine: float) -> DataFrame:
    """Add `cells`, the array of cell IDs that each point is assigned to."""
    radius = _search_radius(min_cosine)

    @pandas_udf("array<bigint>")
    def find_nearby_cells(vectors: pd.Series) -> pd.Series:
        return pd.Series(grid.cells_near(np.stack(vectors), radius))

    return materialize(points.withColumn("cells", find_nearby_cells("vector")))


def _explode_cells(points_with_cells: DataFrame) -> DataFrame:
    return points_with_cells.withColumn("cell", explode("cells")).drop("cells")


def _group_into_tiles(
    members: DataFrame, oversized_cells: DataFrame, is_resolved: Column, tile_rows: int
) -> GroupedData:
    """Group each cell's members into tiles so that every pair shares a tile, unless both satisfy `is_resolved`.

    Cells in `oversized_cells` are hashed into buckets based on their unresolved (`n_open`) and resolved
    (`n_settled`) member counts, and each pair of buckets forms a tile. Any other cell is a single tile.
    """
    n_unresolved_buckets = coalesce(ceil(col("n_open") / tile_rows), lit(1))
    n_resolved_buckets = coalesce(ceil(col("n_settled") / tile_rows), lit(0))
    id_hash = xxhash64("id")
    bucket = when(
        is_resolved, n_unresolved_buckets + pmod(id_hash, n_resolved_buckets)
    ).otherwise(pmod(id_hash, n_unresolved_buckets))
    n_paired_buckets = when(is_resolved, n_unresolved_buckets).otherwise(
        n_unresolved_buckets + n_resolved_buckets
    )
    return (
        members.join(materialize_lookup(oversized_cells), "cell", "left")
        .where(n_unresolved_buckets > 0)
        .select(
            *members.columns,
            bucket.alias("part"),
            explode(sequence(lit(0), n_paired_buckets - 1)).alias("partner"),
        )
        .withColumns(
            {
                "low_part": least("part", "partner"),
                "high_part": greatest("part", "partner"),
            }
        )
        .groupBy("cell", "low_part", "high_part")
    )


def _find_tile_pairs(
    tile: pd.DataFrame, vectors: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and cosine similarity of each matching pair between the tile's two buckets."""
    low_idx, high_idx = (
        np.flatnonzero(tile["part"] == tile[bucket_col])
        for bucket_col in ("low_part", "high_part")
    )
    similarities = vectors[low_idx] @ vectors[high_idx].T
    is_similar = similarities >= min_cosine
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if np.array_equal(low_idx, high_idx) else is_similar
    )
    return low_idx[rows], high_idx[columns], similarities[rows, columns]


def _local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the lowest node in their connected component, given edges (`src`, `dst`)."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def find_similar_pairs(
    points: DataFrame, n_dimensions: int, min_cosine: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each pair of points (`a` < `b`) with a `cosine` of at least `min_cosine` exactly once."""
    points = materialize(points)
    grid = _fit_grid(points, n_dimensions, min_cosine, tile_rows)
    members = _explode_cells(_assign_cells(points, grid, min_cosine))
    cell_sizes = members.groupBy("cell").agg(
        count("*").alias("n_open"), lit(0).alias("n_settled")
    )

    def find_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        ids = tile["id"].to_numpy()
        vectors = np.stack(tile["vector"])
        left_idx, right_idx, similarities = _find_tile_pairs(tile, vectors, min_cosine)
        pairs = {
            "a": np.minimum(ids[left_idx], ids[right_idx]),
            "b": np.maximum(ids[left_idx], ids[right_idx]),
        }
        # A pair can occur in several cells; deduplicate by emitting it only from the cell containing its midpoint.
        is_midpoint_cell = (
            grid.midpoint_cells(vectors, left_idx, right_idx) == tile["cell"].iat[0]
        )
        return pd.DataFrame({**pairs, "cosine": np.minimum(similarities, 1.0)})[
            is_midpoint_cell
        ]

    tiles = _group_into_tiles(
        members, cell_sizes.where(col("n_open") > tile_rows), lit(False), tile_rows
    )
    return tiles.applyInPandas(find_pairs, "a bigint, b bigint, cosine double")


def _merge_groups_by_pivot(
    points_with_cells: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Pick a pivot by hash in each oversized cell and merge the `group` labels of all members similar to it."""
    members = _explode_cells(points_with_cells)
    pivot = min_by(struct("id", "vector"), xxhash64("id", "cell"))
    cells = members.groupBy("cell").agg(
        count("*").alias("n_members"), pivot.alias("leader")
    )
    oversized_cells = materialize(cells.where(col("n_members") > tile_rows))
    if oversized_cells.isEmpty():
        return points_with_cells
    pivot_pairs = members.join(broadcast_if_small(oversized_cells), "cell")
    pivot_pairs = pivot_pairs.where(
        _cosine_similarity("vector", "leader.vector") >= min_cosine
    )
    return merge_labels(
        points_with_cells,
        "group",
        pivot_pairs.select(col("id").alias("a"), col("leader.id").alias("b")),
    )


def _find_cross_group_links(
    members: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return edges connecting all groups with similar members, skipping pairs within an oversized cell's largest group."""
    oversized_cells = (
        members.groupBy("cell", "group")
        .count()
        .groupBy("cell")
        .agg(
            F.sum("count").alias("n_members"),
            F.max(struct("count", "group")).alias("largest"),
        )
        .where(col("n_members") > tile_rows)
        .selectExpr(
            "cell",
            "n_members - largest.count as n_open",
            "largest.count as n_settled",
            "largest.group as main",
        )
    )

    def find_edges(tile: pd.DataFrame) -> pd.DataFrame:
        groups, group_idx = np.unique(tile["group"], return_inverse=True)
        left_idx, right_idx, _ = _find_tile_pairs(
            tile, np.stack(tile["vector"]), min_cosine
        )
        roots = groups[
            _local_connected_components(
                group_idx[left_idx], group_idx[right_idx], len(groups)
            )
        ]
        return pd.DataFrame({"a": groups, "b": roots})[groups != roots]

    tiles = _group_into_tiles(
        members, oversized_cells, col("group") == col("main"), tile_rows
    )
    return tiles.applyInPandas(find_edges, "a bigint, b bigint")


def find_similar_groups(
    points: DataFrame, n_dimensions: int, min_cosine: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each `id` with its `group`, the lowest ID in its connected component of the similarity graph.

    Pairs are never fully enumerated, since their count is quadratic in the number of duplicates. Identical
    vectors are deduplicated, near-duplicates are merged through pivots in linear time, and each tile emits
    only the edges needed to connect its local components.
    """
    points = materialize(
        points.withColumn("digest", unhex(md5(col("vector").cast("string"))))
    )
    distinct_points = materialize(
        points.groupBy("digest", "vector").agg(F.min("id").alias("id"))
    )
    points_with_cells = _assign_cells(
        distinct_points,
        _fit_grid(distinct_points, n_dimensions, min_cosine, tile_rows),
        min_cosine,
    )
    grouped = _merge_groups_by_pivot(
        points_with_cells.withColumn("group", col("id")), min_cosine, tile_rows
    )
    edges = _find_cross_group_links(
        _explode_cells(grouped.drop("digest")), min_cosine, tile_rows
    )
    groups = materialize_lookup(
        merge_labels(grouped.select("digest", "group"), "group", edges)
    )
    return points.join(groups, "digest").select("id", "group")

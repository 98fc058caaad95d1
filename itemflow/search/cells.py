"""Voronoi partitioning of the vector space: each vector belongs to the cell of its nearest centroid.

An entry in another cell lies beyond the hyperplane that bisects the two centroids. If a query's
distance to that hyperplane exceeds its search radius, the whole cell can be pruned without missing
a match (the generalized hyperplane bound; Uhlmann, 1991). In clustered data, a cell's entries lie
well inside most of its boundaries, and this *margin* tightens the bound. A cell can also be pruned
if the query is too far from the bounding ball of its entries.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from itemflow.search.matrices import (
    MAX_MATRIX_ELEMENTS,
    ROUNDING_SCALE,
    to_matrix,
    squared_norms,
    chunk_slices,
)

CELL = "_cell"
SAMPLE_PER_CELL = 24
KMEANS_ITERATIONS = 5
MAX_BOUNDS_PER_BATCH = 1 << 22
# The margin matrix holds one value per pair of cells; this cap keeps it within 64 MiB.
MAX_CELLS = 4096

# Approximate search probes the `PROBED_CELLS` nearest cells within the search radius, plus any
# other cell whose boundary is within `PROBE_RADIUS_FACTOR` times that radius.
PROBED_CELLS = 8
PROBE_RADIUS_FACTOR = 0.25


def fit_local_centroids(vectors: np.ndarray) -> np.ndarray:
    """Fit about sqrt(n) centroids to in-memory vectors, where n is the number of distinct vectors."""
    keys = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    distinct_indices = np.random.default_rng(0).permutation(
        np.unique(keys, return_index=True)[1]
    )
    n_cells = math.isqrt(len(distinct_indices))
    return fit_centroids(
        vectors[distinct_indices[: n_cells * SAMPLE_PER_CELL]], n_cells
    )


def fit_centroids(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Run a few k-means iterations, initialized with the first points of a shuffled sample.

    Means are rounded to float32 to mask differences caused by summation order.
    """
    points = sample.astype(np.float64)
    centres = points[:n_cells].copy()
    for _ in range(KMEANS_ITERATIONS):
        cell_ids = find_nearest_centroids(points, centres)
        nonempty_cells, sizes = np.unique(cell_ids, return_counts=True)
        sums = np.add.reduceat(
            points[cell_ids.argsort(kind="stable")], sizes.cumsum() - sizes
        )
        centres[nonempty_cells] = (sums / sizes[:, None]).astype(np.float32)
    return centres


def order_centroids_by_proximity(centres: np.ndarray) -> np.ndarray:
    """Order centroids by greedy nearest-neighbour traversal, so that consecutive cells are close together."""
    half_norms = squared_norms(centres) / 2
    order = [0]
    for _ in range(len(centres) - 1):
        half_norms[order[-1]] = np.inf
        order.append((half_norms - centres @ centres[order[-1]]).argmin())
    return centres[order]


def find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    cell_ids = np.empty(len(points), np.int32)
    half_norms = squared_norms(centres) / 2
    for chunk in chunk_slices(len(points), MAX_MATRIX_ELEMENTS // len(centres)):
        cell_ids[chunk] = (
            half_norms - points[chunk].astype(np.float64) @ centres.T
        ).argmin(axis=1)
    return cell_ids


def placement(vector: Column, centres: Broadcast) -> Column:
    """Return a column with the ID of the cell that each vector belongs to."""

    @arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(find_nearest_centroids(to_matrix(vectors), centres.value))

    return assign_cell(vector)


def compute_boundary_margins(entries: pa.Table, centres: np.ndarray) -> np.ndarray:
    """Return the margins between the entries of each `CELL` (columns) and its boundary with each other cell (rows).

    A margin is the minimum, over the cell's entries, of the squared distance to the other centroid
    minus the squared distance to their own.
    """
    vectors = to_matrix(entries["embedding"])
    cell_ids = entries[CELL].to_numpy()
    norms = squared_norms(centres)
    nonempty_cells, sizes = np.unique(cell_ids, return_counts=True)
    margins = np.zeros((len(centres), len(centres)), np.float32)
    for cell, members in zip(
        nonempty_cells, np.split(cell_ids.argsort(), sizes.cumsum()[:-1])
    ):
        min_margins = np.full(len(centres), np.finfo(np.float32).max, np.float64)
        for chunk in chunk_slices(
            len(members), MAX_MATRIX_ELEMENTS // max(centres.shape)
        ):
            points = vectors[members[chunk]].astype(np.float64)
            products = points @ centres.T
            products -= products[:, [cell]]
            tolerance = 1e-12 * (squared_norms(points).max() + norms[cell] + norms)
            min_margins = np.minimum(
                min_margins, norms - norms[cell] - 2 * products.max(axis=0) - tolerance
            )
        # Shrink slightly so that the cast to float32 cannot overestimate the margin.
        margins[cell] = np.maximum(min_margins, 0) * (1 - 1e-6)
    return margins.T


def compute_radius_lower_bounds(
    points: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from each point to each cell's bounding ball."""
    lower_bounds = np.empty((len(points), len(centres)))
    norms = squared_norms(centres)
    for chunk in chunk_slices(len(points), MAX_MATRIX_ELEMENTS // 4 // len(centres)):
        norm_sums = squared_norms(points[chunk])[:, None] + norms
        squared_distances = (
            -2.0 * points[chunk].astype(np.float64)
        ) @ centres.T + norm_sums * (1 - 1e-9)
        lower_bounds[chunk] = np.sqrt(np.maximum(squared_distances, 0)) - radii * (
            1 + 1e-9
        )
    return lower_bounds


def compute_boundary_lower_bounds(
    points: np.ndarray,
    centres: np.ndarray,
    behind: np.ndarray,
    target_cells: np.ndarray | slice = slice(None),
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower bounds on the distance from each point to each target cell and to that cell's entries.

    Both bounds are 0 for the point's own cell. `behind` holds the `target_cells` columns of the
    matrix returned by `compute_boundary_margins`.
    """
    norms = squared_norms(centres)
    target_centres = centres[target_cells]
    cell_bounds = np.empty((len(points), len(target_centres)))
    entry_bounds = np.empty((len(points), len(target_centres)))
    for chunk in chunk_slices(len(points), MAX_MATRIX_ELEMENTS // 4 // len(centres)):
        scores = (-2.0 * points[chunk].astype(np.float64)) @ centres.T + norms
        cell_ids = scores.argmin(axis=1)
        tolerance = 1e-12 * (
            (squared_norms(points[chunk]) + norms[cell_ids] + 1e-280)[:, None]
            + norms[target_cells]
        )
        score_diffs = (
            scores[:, target_cells] - scores.min(axis=1, keepdims=True) - tolerance
        )
        squared_centre_distances = (
            (-2 * centres[cell_ids]) @ target_centres.T
            + norms[target_cells]
            + norms[cell_ids, None]
            + tolerance
        )
        scale = 0.5 / np.sqrt(squared_centre_distances)
        cell_bounds[chunk] = np.maximum(score_diffs, 0) * scale
        entry_bounds[chunk] = np.maximum(score_diffs + behind[cell_ids], 0) * scale
    return cell_bounds, entry_bounds


def select_cells_to_probe(
    lower_bounds: np.ndarray, limits: np.ndarray, approximate: bool = False
) -> np.ndarray:
    """Return a mask of the cells that each point must probe to find entries within its squared distance limit.

    In high dimensions a neighbour rarely lies directly across a boundary, so approximate search
    skips cells with distant boundaries at little cost to recall.
    """
    search_radii = np.sqrt(limits + 1 / ROUNDING_SCALE)[:, None]
    if approximate:
        kth = min(PROBED_CELLS, lower_bounds.shape[1]) - 1
        search_radii = np.clip(
            np.partition(lower_bounds, kth, axis=1)[:, [kth]],
            PROBE_RADIUS_FACTOR * search_radii,
            search_radii,
        )
    return lower_bounds <= search_radii

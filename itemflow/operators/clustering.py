"""K-means clustering of the catalog into cells of related products."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, zeroifnull

from itemflow.operators.embedding import aggregate_by_vector, with_vector_key
from itemflow.operators.joins import skew_safe_join
from itemflow.runtime import materialize, materialize_with_metrics
from itemflow.search.cells import find_nearest_centroids, placement
from itemflow.search.matrices import to_matrix, squared_norms
from itemflow.search.training import train_centroids

CONVERGENCE_FRACTION = 0.98


@dataclass(frozen=True)
class Cells:
    """Clustering result: entries with `cell_id`, `cell_size` and `centre_distance`, and each cell's `centre`."""

    entries: DataFrame
    centres: DataFrame


def cluster_into_cells(entries: DataFrame, dimension: int) -> Cells:
    """Cluster n valid entries into up to ceil(sqrt(n)) cells, each identified by its oldest entry's id.

    Runs Lloyd's algorithm on the distinct vectors, weighted by frequency, until nearly all entries
    are closest to their own cell's mean. MLlib's `KMeans` supports neither this stopping criterion
    nor initialization that is independent of partitioning. Each iteration reduces the total
    distance, so convergence is guaranteed. Only the O(sqrt(n)) centroids are collected to the driver.
    """
    sc = entries.sparkSession.sparkContext
    vectors, metrics = materialize_with_metrics(
        aggregate_by_vector(
            entries, count("*").alias("weight"), F.min("entry_id").alias("oldest")
        ),
        weight=zeroifnull(F.sum("weight")),
    )
    n_cells = max(math.ceil(math.sqrt(metrics["weight"])), 1)
    initial_centroids = (
        train_centroids(vectors, metrics["rows"], n_cells)
        if metrics["rows"]
        else np.zeros((1, dimension))
    )
    centroids = sc.broadcast(initial_centroids)
    means, _ = _lloyd_step(vectors, centroids, centroids)
    while True:
        next_means, n_unchanged = _lloyd_step(vectors, centroids, means)
        if n_unchanged >= CONVERGENCE_FRACTION * metrics["weight"]:
            break
        centroids, means = means, next_means

    assigned = vectors.withColumn("cell", placement(col("embedding"), centroids))
    assigned = materialize(
        assigned.withColumn("centre_distance", _distance_to_centroid(means))
    )
    cell_stats = assigned.groupBy("cell").agg(
        F.min("oldest").alias("cell_id"), F.sum("weight").alias("cell_size")
    )
    assignments = skew_safe_join(assigned, cell_stats, "cell").select(
        "vector_key", "cell_id", "cell_size", "centre_distance"
    )
    means_df = entries.sparkSession.createDataFrame(
        pa.table({"cell": range(len(means.value)), "centre": list(means.value)})
    )
    return Cells(
        skew_safe_join(with_vector_key(entries), assignments, "vector_key").drop(
            "vector_key"
        ),
        means_df.join(cell_stats, "cell").select("cell_id", "cell_size", "centre"),
    )


def _lloyd_step(
    vectors: DataFrame, prev_centroids: Broadcast, centroids: Broadcast
) -> tuple[Broadcast, float]:
    """Return the cell means under `centroids` and the number of entries whose assignment is unchanged."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids.value), centroids.value.shape[1] + 2))
        for batch in batches:
            points = to_matrix(batch["embedding"])
            assignments = find_nearest_centroids(points, centroids.value)
            is_unchanged = assignments == find_nearest_centroids(
                points, prev_centroids.value
            )
            point_stats = np.column_stack([np.ones(len(points)), is_unchanged, points])
            np.add.at(
                totals, assignments, point_stats * batch["weight"].to_numpy()[:, None]
            )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": nonzero_indices, "total": totals.flat[nonzero_indices]}
        )

    partial_sums = vectors.mapInArrow(sum_partition, "slot bigint, total double")
    summed = partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros((len(centroids.value), centroids.value.shape[1] + 2))
    totals.flat[summed["slot"].to_numpy()] = summed["total"].to_numpy()
    sizes, unchanged_counts, sums = np.hsplit(totals, [1, 2])
    means = np.divide(sums, sizes, out=centroids.value.copy(), where=sizes > 0)
    return vectors.sparkSession.sparkContext.broadcast(means), unchanged_counts.sum()


def _distance_to_centroid(centroids: Broadcast) -> Column:
    @arrow_udf("double")
    def compute_squared_distance(vectors: pa.Array, cells: pa.Array) -> pa.Array:
        return pa.array(
            squared_norms(to_matrix(vectors) - centroids.value[cells.to_numpy()])
        )

    return compute_squared_distance("embedding", "cell")

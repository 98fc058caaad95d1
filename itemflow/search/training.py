"""K-means training of cell centroids for distributed vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from itemflow.runtime import materialize_with_metrics
from itemflow.search.cells import (
    CELL,
    KMEANS_ITERATIONS,
    SAMPLE_PER_CELL,
    fit_centroids,
    placement,
)
from itemflow.search.matrices import to_matrix

LOCAL_SAMPLE_BYTES = 64 << 20
HASH_RANGE = 1 << 40


def train_centroids(vectors: DataFrame, rows: int, n_cells: int) -> np.ndarray:
    """Fit up to `n_cells` centroids on a sample of `vectors`, whose row count `rows` must be positive.

    Sampling uses a hash of the vector, so it is independent of partitioning. The sample size scales
    with `n_cells`. A small sample is collected and fitted on the driver; a large one runs the same
    algorithm on the executors.
    """
    sample_hash = pmod(xxhash64("embedding"), lit(HASH_RANGE)).alias("draw")
    raw_sample = vectors.select("embedding", sample_hash).filter(
        col("draw") < HASH_RANGE * (n_cells * SAMPLE_PER_CELL / rows)
    )
    sample, metrics = materialize_with_metrics(
        raw_sample.groupBy("draw").agg(F.min("embedding").alias("embedding"))
    )
    if not metrics["rows"]:
        return np.zeros((1, len(vectors.first().embedding)))
    if metrics["bytes"] <= LOCAL_SAMPLE_BYTES:
        return fit_centroids(
            to_matrix(sample.toArrow().sort_by("draw")["embedding"]), n_cells
        )
    centroids = to_matrix(
        sample.orderBy("draw").limit(n_cells).toArrow()["embedding"]
    ).astype(np.float64)
    for _ in range(KMEANS_ITERATIONS):
        broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)
        by_cell = sample.withColumn(
            CELL, placement(col("embedding"), broadcast_centroids)
        ).groupBy(CELL)
        means = by_cell.applyInArrow(
            _compute_centroid, "cell int, mean array<float>"
        ).toArrow()
        centroids[means["cell"].to_numpy()] = to_matrix(means["mean"])
    return centroids


def _compute_centroid(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total, count = 0.0, 0
    for batch in batches:
        total = total + to_matrix(batch["embedding"]).sum(axis=0, dtype=np.float64)
        count = count + len(batch)
    yield pa.record_batch(
        {"cell": pa.array(key), "mean": [(total / count).astype(np.float32)]}
    )

"""Arrow batch splitting that bounds a task's working memory regardless of row size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def split_batches_by_weight(
    batches: Iterator[pa.RecordBatch],
    weights: Callable[[pa.RecordBatch], pa.Array],
    max_weight: int,
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices that exceed `max_weight` by at most the weight of their last row."""
    for batch in batches:
        row_weights = weights(batch).to_numpy().astype(np.int64)
        _, starts, counts = np.unique(
            (row_weights.cumsum() - row_weights) // max_weight,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, counts)

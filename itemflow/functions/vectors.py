"""Validation, hashing, distance and similarity functions for embedding vectors.

Vectors are stored as float32 and never normalized. *Distance* is the squared Euclidean distance
in double precision, rounded to six decimals so that floating-point error cannot break ties.
*Similarity* is `1 / (1 + distance)`, not cosine similarity.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    concat_ws,
    forall,
    lit,
    xxhash64,
    zip_with,
)

DECIMALS = 6


def to_float32(vector: Column) -> Column:
    """Cast the vector to float32. Out-of-range values overflow to infinity."""
    return vector.cast("array<float>")


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Check that the vector has exactly `dimension` elements, all finite as float32. Never returns null."""
    all_finite = forall(to_float32(vector), lambda x: F.abs(x) < math.inf)
    return coalesce((array_size(vector) == dimension) & all_finite, lit(False))


def fingerprint(vector: Column | str) -> Column:
    """Return a 128-bit hash to use as a key in place of the vector, since Spark sorts arrays slowly.

    Numerically equal vectors have equal fingerprints; 0.0 and -0.0 hash the same.
    """
    return concat_ws(":", *(F.hex(xxhash64(lit(seed), vector)) for seed in (1, 2)))


def distance(left: Column, right: Column) -> Column:
    """Return the rounded squared Euclidean distance between two valid float32 vectors."""
    diffs = zip_with(left, right, lambda a, b: a.cast("double") - b.cast("double"))
    return F.round(
        aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff), DECIMALS
    )


def similarity(squared_distance: Column) -> Column:
    """Convert a distance to a similarity: 1 for equal vectors, approaching 0 as distance grows."""
    return 1.0 / (1.0 + squared_distance)


def threshold_to_distance(threshold: float) -> float:
    """Return the maximum distance whose similarity is at least `threshold`."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The similarity threshold must be in (0, 1], not {threshold}."
        )
    scale = 10**DECIMALS
    scaled_distance = math.floor((1 / threshold - 1) * scale) + 1
    while 1 / (1 + scaled_distance / scale) < threshold:
        scaled_distance -= 1
    return scaled_distance / scale

"""Validation of queued appends, whose parallel arrays are exploded into rows on an all-or-nothing basis.

Retries are exact duplicates of a queue row and are deduplicated. Rejected rows consume no ids.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    exists,
    greatest,
    least,
    posexplode,
    size,
    when,
    zeroifnull,
)

from itemflow.functions.vectors import is_valid_vector, to_float32
from itemflow.operators.sequence import running_total
from itemflow.schemas import EMBEDDING_DIM


def write_rejection_reason() -> Column:
    """Return the rejection reason for a `pending_writes` row, or null if it is valid."""
    is_missing_metadata = col("file_name").isNull() | col("ingestion_time").isNull()
    rejection_reason = _list_rejection_reason(
        "raw_items", "processed_items", "extraction_methods"
    )
    return rejection_reason.when(is_missing_metadata, "no_file_or_time")


def validate_writes(pending_writes: DataFrame) -> DataFrame:
    """Deduplicate writes and add `fault` (null if valid) and `n_rows`, the number of rows to insert."""
    return _deduplicate_and_validate(
        pending_writes, "write_id", write_rejection_reason()
    )


def validate_additions(
    pending_entries: DataFrame, dimension: int = EMBEDDING_DIM
) -> DataFrame:
    """Deduplicate additions and add `fault` (null if valid) and `n_rows`, the number of entries to insert."""
    has_invalid_vector = exists(
        "embeddings", lambda vector: ~is_valid_vector(vector, dimension)
    )
    rejection_reason = _list_rejection_reason(
        "raw_items", "processed_items", "embeddings"
    )
    return _deduplicate_and_validate(
        pending_entries,
        "addition_id",
        rejection_reason.when(has_invalid_vector, "bad_vector"),
    )


def build_item_rows(writes: DataFrame, first_id: int) -> DataFrame:
    """Build item rows from validated writes, assigning ids in `write_id` and position order."""
    exploded = _explode_with_ids(
        writes,
        "write_id",
        first_id,
        "raw_items",
        "processed_items",
        "extraction_methods",
    )
    return exploded.select(
        col("number").alias("id"),
        "file_name",
        "ingestion_time",
        col("element.raw_items").alias("raw_item_description"),
        col("element.processed_items").alias("processed_item_description"),
        col("element.extraction_methods").alias("extraction_method"),
        "write_id",
    )


def build_catalog_entries(additions: DataFrame, first_id: int) -> DataFrame:
    """Build catalog entries from validated additions, assigning ids in `addition_id` and position order."""
    exploded = _explode_with_ids(
        additions, "addition_id", first_id, "raw_items", "processed_items", "embeddings"
    )
    return exploded.select(
        col("number").alias("entry_id"),
        col("element.raw_items").alias("raw_item_name"),
        col("element.processed_items").alias("processed_item_name"),
        to_float32(col("element.embeddings")).alias("embedding"),
        "addition_id",
    )


def _list_rejection_reason(*array_cols: str) -> Column:
    sizes = [zeroifnull(array_size(name)) for name in array_cols]
    has_null = reduce(
        or_, (exists(name, lambda element: element.isNull()) for name in array_cols)
    )
    return (
        when(least(*sizes) == 0, "empty_list")
        .when(least(*sizes) != greatest(*sizes), "unequal_lengths")
        .when(has_null, "null_element")
    )


def _deduplicate_and_validate(
    queue: DataFrame, key: str, rejection_reason: Column
) -> DataFrame:
    n_rows = when(col("fault").isNull(), size("raw_items")).otherwise(0)
    return (
        queue.dropDuplicates([key])
        .withColumn("fault", rejection_reason)
        .withColumn("n_rows", n_rows)
    )


def _explode_with_ids(
    queue: DataFrame, key: str, first_id: int, *array_cols: str
) -> DataFrame:
    """Explode valid rows into one `element` per array position, with its id in `number`.

    Id ranges are reserved before exploding.
    """
    valid = queue.filter(col("fault").isNull())
    with_id_ranges = running_total(valid, [key], col("n_rows"), "end", first_id)
    exploded = with_id_ranges.select(
        "*", posexplode(arrays_zip(*array_cols)).alias("place", "element")
    )
    return exploded.withColumn("number", col("end") - col("n_rows") + col("place"))

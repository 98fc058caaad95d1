"""Embeddings for item texts. Texts are deduplicated so that each is embedded only once."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    struct,
    when,
)

from itemflow.backends.base import Embedder
from itemflow.functions.vectors import fingerprint, is_valid_vector, to_float32
from itemflow.operators.joins import skew_safe_join
from itemflow.runtime import materialize, materialize_with_metrics
from itemflow.schemas import EMBEDDING_DIM


@dataclass(frozen=True)
class EmbeddedItems:
    """Item rows ready for matching, with one valid vector per `raw_item` in `vectors`.

    `failures` has each dropped file's `file_seq` with its first `failed_item`, `reason` and `error`.
    """

    items: DataFrame
    vectors: DataFrame
    dimension: int
    failures: DataFrame


def filter_valid_vectors(df: DataFrame, dimension: int = EMBEDDING_DIM) -> DataFrame:
    """Keep rows with a valid `embedding` and cast it to float32."""
    embedding = col("embedding")
    return df.filter(is_valid_vector(embedding, dimension)).withColumn(
        "embedding", to_float32(embedding)
    )


def with_vector_key(df: DataFrame) -> DataFrame:
    """Add a `vector_key` that is the same for rows with identical embeddings."""
    return df.withColumn("vector_key", fingerprint("embedding"))


def aggregate_by_vector(
    df: DataFrame, *aggregates: Column, apart: Sequence[str] = ()
) -> DataFrame:
    """Group by `vector_key` and the `apart` columns, returning the `embedding` and `aggregates`."""
    grouped = with_vector_key(df).groupBy("vector_key", *apart)
    return grouped.agg(first("embedding").alias("embedding"), *aggregates)


def embed_texts(df: DataFrame, text_col: str, embedder: Embedder) -> DataFrame:
    """Return each distinct value of `text_col` as `raw_item`, with a valid `embedding` or null."""
    return _embed_with_errors(df, text_col, embedder).select("raw_item", "embedding")


def _embed_with_errors(df: DataFrame, text_col: str, embedder: Embedder) -> DataFrame:
    embedded = embedder.embed(df.select(col(text_col).alias("raw_item")).distinct())
    embedding = col("embedding")
    embedder_error = col("error") if "error" in embedded.columns else lit(None)
    is_missing = embedding.isNull()
    is_valid = is_valid_vector(embedding, embedder.dimension)
    reason = when(is_missing, "vector_missing").when(~is_valid, "vector_malformed")
    error = when(
        is_missing, coalesce(embedder_error, lit("The embedder gave no vector."))
    )
    error = error.when(
        ~is_valid, f"The vector is not {embedder.dimension} finite numbers."
    )
    return embedded.select(
        "raw_item",
        reason.alias("reason"),
        error.alias("error"),
        when(is_valid, to_float32(embedding)).alias("embedding"),
    )


def with_embedding(df: DataFrame, text_col: str, embedder: Embedder) -> DataFrame:
    """Add the `embedding` of `text_col` to each row, or null if the vector is missing or invalid."""
    vectors = embed_texts(df, text_col, embedder).withColumnRenamed(
        "raw_item", text_col
    )
    return skew_safe_join(df, vectors, text_col, "left").select(
        *df.columns, "embedding"
    )


def embed_items(items: DataFrame, embedder: Embedder) -> EmbeddedItems:
    """Embed item texts and drop every file that contains an item without a valid vector."""
    is_failed = col("embedding").isNull()
    texts, metrics = materialize_with_metrics(
        _embed_with_errors(items, "raw_item", embedder), failed=count_if(is_failed)
    )
    failed_texts = texts.filter(is_failed).drop("embedding")
    failed_items = (
        skew_safe_join(items, failed_texts, "raw_item")
        if metrics["failed"]
        else items.join(failed_texts, "raw_item").limit(0)
    )
    first_failure = F.min(
        struct("item_pos", col("raw_item").alias("failed_item"), "reason", "error")
    )
    failures = (
        failed_items.groupBy("file_seq")
        .agg(first_failure.alias("first"))
        .select("file_seq", "first.*")
        .drop("item_pos")
    )
    if metrics["failed"]:
        items = skew_safe_join(
            items, failures.select("file_seq"), "file_seq", "left_anti"
        )
    return EmbeddedItems(
        items,
        texts.filter(~is_failed).select("raw_item", "embedding"),
        embedder.dimension,
        failures,
    )


def embed_backlog(extracted_items: DataFrame, embedder: Embedder) -> EmbeddedItems:
    """Run `embed_items` and deduplicate the items, for queues with at-least-once delivery."""
    embedded = embed_items(extracted_items, embedder)
    return replace(embedded, items=materialize(embedded.items.distinct()))


def validate_file_vectors(
    extracted_items: DataFrame, item_vectors: DataFrame, dimension: int = EMBEDDING_DIM
) -> DataFrame:
    """Count each file's items with missing or malformed vectors, and mark files with none as `accepted`."""
    vector_validity = item_vectors.filter(col("embedding").isNotNull()).select(
        "raw_item", is_valid_vector(col("embedding"), dimension).alias("usable")
    )
    is_missing = col("usable").isNull()
    is_malformed = ~col("usable")
    return (
        skew_safe_join(extracted_items, vector_validity, "raw_item", "left")
        .select("file_seq", "item_pos", "usable")
        .distinct()
        .groupBy("file_seq")
        .agg(
            count("*").alias("n_items"),
            count_if(is_missing).alias("n_missing"),
            count_if(is_malformed).alias("n_malformed"),
            F.min(when(is_missing | is_malformed, col("item_pos"))).alias(
                "first_bad_pos"
            ),
        )
        .withColumn("accepted", col("first_bad_pos").isNull())
    )

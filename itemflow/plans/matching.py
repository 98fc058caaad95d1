"""Jobs that match item texts against the current catalog without modifying it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from itemflow.backends.base import Embedder, Standardizer
from itemflow.backends.offline import (
    rule_standardizer,
    count_trigrams,
    trigram_embedder,
)
from itemflow.functions.prompts import CHAT_MODEL, NAMING
from itemflow.operators import embedding, matching, thresholds
from itemflow.operators.joins import skew_safe_join
from itemflow.operators.naming import naming_requests
from itemflow.plans import inputs
from itemflow.runtime import materialize
from itemflow.schemas import SIMILARITY_THRESHOLD
from itemflow.search import VectorIndex
from itemflow.sources.requests import write_requests
from itemflow.sources.tables import resolve_output_dir, read_catalog, read_table


def embed_item_names(
    spark: SparkSession, data_dir: str, *, embedder: Embedder | None = None
) -> DataFrame:
    """Embed each distinct extracted text, using hashed trigrams by default."""
    texts = read_table(spark, data_dir, "extracted_items").select("raw_item").distinct()
    texts_with_counts = texts.withColumn("n_trigrams", count_trigrams(col("raw_item")))
    return (embedder or trigram_embedder()).embed(texts_with_counts).drop("error")


def screen_file_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each extracted file for matching, rejecting it if any item lacks a valid vector."""
    return embedding.validate_file_vectors(
        read_table(spark, data_dir, "extracted_items"),
        read_table(spark, data_dir, "item_vectors"),
        inputs.dimension(spark, data_dir),
    )


def nearest_catalog_entry(
    spark: SparkSession, data_dir: str, *, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each text's exact nearest entry at any distance, and whether it meets the threshold."""
    column_mapping = {
        name: f"similar_{name}" for name in ("raw_item_name", "processed_item_name")
    }
    index = VectorIndex(
        inputs.entries(spark, data_dir).withColumnsRenamed(column_mapping)
    )
    matches = matching.match_texts(
        inputs.vectors(spark, data_dir), index, threshold=None
    )
    return matches.withColumn("is_known", matching.is_known(threshold))


def approx_nearest_catalog_entry(
    spark: SparkSession, data_dir: str, *, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each text's approximate nearest entry that meets the threshold.

    Only the closest cells are probed, so a few matches may be missed, but there are no false
    positives.
    """
    entries = inputs.entries(spark, data_dir).select("entry_id", "embedding")
    index = VectorIndex(entries, approximate=True)
    matches = matching.match_texts(inputs.vectors(spark, data_dir), index, threshold)
    return matches.withColumn("is_known", matching.is_known(threshold))


def approx_similar_item_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find similar text pairs by approximate search; pairs with equal vectors are never missed."""
    return matching.find_similar_text_pairs(
        inputs.vectors(spark, data_dir), threshold, approximate=True
    )


def match_items_frozen_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = SIMILARITY_THRESHOLD,
    standardizer: Standardizer = rule_standardizer,
) -> DataFrame:
    """Standardize the backlog without updating the catalog.

    Equal texts therefore get equal names regardless of processing order.
    """
    backlog = embedding.embed_items(
        read_table(spark, data_dir, "extracted_items"), inputs.embedder(spark, data_dir)
    )
    return matching.name_from_catalog(
        backlog, inputs.entries(spark, data_dir), standardizer, threshold
    )


def build_naming_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
    model: str = CHAT_MODEL,
) -> DataFrame:
    """One chat request per file with unknown items, written to `naming_requests` for a bulk run."""
    backlog = inputs.load_backlog(spark, data_dir)
    index = matching.build_name_index(inputs.entries(spark, data_dir))
    unmatched_texts = matching.find_unmatched_texts(
        backlog.vectors, index, threshold
    ).select("raw_item")
    unmatched_items = skew_safe_join(
        backlog.items, unmatched_texts, "raw_item", "left_semi"
    )
    requests = materialize(naming_requests(unmatched_items))
    write_requests(
        requests,
        NAMING,
        model,
        f"{resolve_output_dir(spark, output_dir)}/naming_requests",
    )
    return requests


def top_candidates_for_unknowns(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = SIMILARITY_THRESHOLD,
    count: int = 5,
) -> DataFrame:
    """Return the `count` nearest entries to each unmatched text, for manual review."""
    vectors = inputs.vectors(spark, data_dir)
    entries = inputs.entries(spark, data_dir)
    return matching.find_candidates_for_unmatched(vectors, entries, count, threshold)


def find_ambiguous_matches(
    spark: SparkSession, data_dir: str, *, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find texts that match entries with different standard names.

    A small change in similarity could change which name these texts are assigned.
    """
    vectors = inputs.vectors(spark, data_dir)
    entries = inputs.entries(spark, data_dir)
    return matching.detect_ambiguous_matches(vectors, entries, threshold)


def catalog_entry_usage(
    spark: SparkSession, data_dir: str, *, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return backlog match statistics for each catalog entry, including unused entries."""
    backlog = inputs.load_backlog(spark, data_dir, "extracted_time")
    usage = matching.compute_entry_usage(
        backlog, inputs.entries(spark, data_dir), threshold
    )
    all_entry_ids = read_catalog(spark, data_dir).select("entry_id")
    return all_entry_ids.join(usage, "entry_id", "left").fillna(
        0, ["n_hits", "n_texts", "n_files"]
    )


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantiles of item-to-catalog similarity; a decline indicates a stale catalog."""
    return matching.compute_similarity_quantiles(
        read_table(spark, data_dir, "extracted_items"),
        inputs.vectors(spark, data_dir),
        inputs.entries(spark, data_dir),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current catalog's hit rate and naming call count at thresholds 0.80 to 0.99."""
    return thresholds.sweep(
        inputs.load_backlog(spark, data_dir), inputs.entries(spark, data_dir)
    )


def tune_match_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each threshold from 0.80 to 0.99 against the review labels and flag the best one."""
    return thresholds.tune(
        read_table(spark, data_dir, "match_reviews"),
        inputs.vectors(spark, data_dir),
        inputs.entries(spark, data_dir),
    )

"""Similarity matching against a read-only catalog.

`vectors` are distinct `raw_item` rows with valid embeddings, and `entries` are catalog rows with
valid embeddings. The search runs once per distinct text and is joined back to the items.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
    zeroifnull,
)

from itemflow.backends.base import Standardizer
from itemflow.functions.times import utc_date
from itemflow.functions.vectors import threshold_to_distance, similarity
from itemflow.operators.embedding import (
    EmbeddedItems,
    aggregate_by_vector,
    with_vector_key,
)
from itemflow.operators.joins import skew_safe_join
from itemflow.operators.naming import standardize_texts
from itemflow.operators.sequence import number_rows_within_group
from itemflow.runtime import materialize
from itemflow.schemas import METHOD_VECTORSTORE, METHOD_LLM, SIMILARITY_THRESHOLD
from itemflow.search import VectorIndex

PERCENTILES = (5, 10, 25, 50)


def build_name_index(entries: DataFrame, approximate: bool = False) -> VectorIndex:
    """Build a vector index whose matches include `entry_id` and `processed_item_name`."""
    named_vectors = entries.select("entry_id", "processed_item_name", "embedding")
    return VectorIndex(named_vectors, approximate=approximate)


def match_texts(
    vectors: DataFrame, index: VectorIndex, threshold: float | None
) -> DataFrame:
    """Return each text with its nearest catalog entry and their `similarity`.

    If a threshold is given and no entry meets it, the match columns are null.
    """
    max_distance = math.inf if threshold is None else threshold_to_distance(threshold)
    return _with_similarity(index.nearest(vectors, "raw_item", max_distance)).drop(
        "embedding"
    )


def is_known(threshold: float = SIMILARITY_THRESHOLD) -> Column:
    """Return a predicate for `match_texts` rows whose entry is similar enough to reuse its name."""
    return coalesce(col("similarity") >= threshold, lit(False))


def find_unmatched_texts(
    vectors: DataFrame, index: VectorIndex, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the texts, with their vectors, for which no entry meets the similarity threshold."""
    matches = index.nearest(vectors, "raw_item", threshold_to_distance(threshold))
    return matches.filter(col("distance").isNull()).select(*vectors.columns)


def name_from_catalog(
    backlog: EmbeddedItems,
    entries: DataFrame,
    standardizer: Standardizer,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Name each item once, from the catalog or else the standardizer, without updating the catalog.

    Within each file, `write_pos` orders matched items first.
    """
    matches = materialize(
        match_texts(backlog.vectors, build_name_index(entries), threshold)
    )
    matched = matches.filter(is_known(threshold)).select(
        "raw_item", col("processed_item_name").alias("processed_item"), "entry_id"
    )
    unmatched = (
        backlog.items.select("raw_item")
        .distinct()
        .join(matched, "raw_item", "left_anti")
    )
    standardized = standardize_texts(unmatched, standardizer).drop("is_fallback")
    names = matched.unionByName(standardized, allowMissingColumns=True)
    named_items = skew_safe_join(
        backlog.items.select("file_seq", "item_pos", "raw_item"), names, "raw_item"
    )
    named_items = named_items.withColumn("is_new", col("entry_id").isNull())
    return number_rows_within_group(
        named_items, "file_seq", ["is_new", "item_pos"], "write_pos", distinct=True
    ).select(
        "file_seq",
        "item_pos",
        "raw_item",
        "processed_item",
        when(col("is_new"), METHOD_LLM)
        .otherwise(METHOD_VECTORSTORE)
        .alias("extraction_method"),
        "entry_id",
        col("write_pos").cast("int"),
    )


def find_candidates_for_unmatched(
    vectors: DataFrame,
    entries: DataFrame,
    top_k: int,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the `top_k` nearest entries for each unmatched text, regardless of distance."""
    index = build_name_index(entries)
    ranked = _with_similarity(
        index.top(find_unmatched_texts(vectors, index, threshold), "raw_item", top_k)
    )
    rank = col("rank").alias("candidate_rank")
    return ranked.select(
        "raw_item", rank, "entry_id", "processed_item_name", "similarity"
    )


def detect_ambiguous_matches(
    vectors: DataFrame, entries: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return texts that match more than one distinct name, with the best match and the runner-up.

    Both sides are deduplicated first, so a frequently repeated vector is searched and matched only once.
    """
    min_entry_id = F.min("entry_id").alias("entry_id")
    distinct_entries = aggregate_by_vector(
        entries, min_entry_id, apart=["processed_item_name"]
    ).drop("vector_key")
    neighbors = VectorIndex(distinct_entries).within(
        aggregate_by_vector(vectors), threshold_to_distance(threshold)
    )
    match = struct("distance", "entry_id", col("processed_item_name").alias("name"))
    best_per_name = materialize(
        neighbors.groupBy("vector_key", "processed_item_name").agg(
            F.min(match).alias("match")
        )
    )

    ambiguous_keys = (
        best_per_name.groupBy("vector_key")
        .agg(count("*").alias("n_names"))
        .filter("n_names > 1")
    )
    top_two = (
        best_per_name.withColumn(
            "rank", row_number().over(Window.partitionBy("vector_key").orderBy("match"))
        )
        .filter(col("rank") <= 2)
        .groupBy("vector_key")
        .agg(F.min("match").alias("chosen"), F.max("match").alias("rival"))
    )
    ambiguous_matches = ambiguous_keys.join(top_two, "vector_key")
    return skew_safe_join(
        with_vector_key(vectors), ambiguous_matches, "vector_key"
    ).select(
        "raw_item",
        "n_names",
        col("chosen.entry_id").alias("entry_id"),
        col("chosen.name").alias("chosen_name"),
        similarity(col("chosen.distance")).alias("similarity"),
        col("rival.entry_id").alias("rival_entry_id"),
        col("rival.name").alias("rival_name"),
        similarity(col("rival.distance")).alias("rival_similarity"),
    )


def compute_entry_usage(
    backlog: EmbeddedItems, entries: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Aggregate item, text and file counts for each catalog entry with at least one match."""
    matches = match_texts(backlog.vectors, build_name_index(entries), threshold)
    matched = matches.filter(is_known(threshold)).drop("processed_item_name")
    hits = skew_safe_join(backlog.items, matched, "raw_item")
    return hits.groupBy("entry_id").agg(
        count("*").alias("n_hits"),
        count_distinct("raw_item").alias("n_texts"),
        count_distinct("file_seq").alias("n_files"),
        F.max("extracted_time").alias("last_hit_time"),
        F.min("similarity").alias("lowest_similarity"),
    )


def find_similar_text_pairs(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    approximate: bool = False,
) -> DataFrame:
    """Return each unordered pair of distinct texts that meets the similarity threshold, once."""
    left, right = (
        vectors.withColumnRenamed("raw_item", f"raw_item_{side}") for side in "ab"
    )
    pairs = VectorIndex(left, "raw_item_a", approximate).within(
        right, threshold_to_distance(threshold), "raw_item_b"
    )
    return _with_similarity(pairs.select("raw_item_a", "raw_item_b", "distance"))


def compute_similarity_quantiles(
    extracted_items: DataFrame, vectors: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute approximate daily `PERCENTILES` of the items' best similarity to the catalog."""
    scores = match_texts(vectors, build_name_index(entries), threshold=None).select(
        "raw_item", zeroifnull("similarity").alias("score")
    )
    scored = skew_safe_join(extracted_items, scores, "raw_item").select(
        "file_seq",
        "item_pos",
        utc_date("extracted_time").alias("extracted_day"),
        "score",
    )
    quantiles = percentile_approx(
        "score", [percent / 100 for percent in PERCENTILES], 1000
    )
    return (
        scored.distinct()
        .groupBy("extracted_day")
        .agg(
            count("*").alias("n_items"),
            *(
                quantiles[i].alias(f"p{percent:02}")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )


def _with_similarity(matches: DataFrame) -> DataFrame:
    return matches.withColumn("similarity", similarity(col("distance"))).drop(
        "distance"
    )

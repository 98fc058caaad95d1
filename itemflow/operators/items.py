"""Audits and corrections for the invoice items table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from itemflow.backends.base import Embedder
from itemflow.functions.times import HOUR_MICROS, utc_hour
from itemflow.functions.vectors import threshold_to_distance, similarity
from itemflow.operators.embedding import embed_texts
from itemflow.operators.joins import skew_safe_join
from itemflow.operators.matching import is_known, match_texts, build_name_index
from itemflow.runtime import materialize
from itemflow.schemas import (
    METHOD_VECTORSTORE,
    METHOD_LLM,
    INVOICE,
    SIMILARITY_THRESHOLD,
)
from itemflow.search import VectorIndex


def split_replayed_writes(invoice_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split items into the rows to keep and the duplicates identified by `find_replayed_writes`."""
    replays = find_replayed_writes(invoice_items).withColumn("replayed", lit(True))
    flagged = skew_safe_join(invoice_items, replays, INVOICE, "left")
    columns = invoice_items.columns
    is_replayed = col("replayed").isNotNull()
    return flagged.filter(~is_replayed).select(columns), flagged.filter(
        is_replayed
    ).select(columns)


def find_replayed_writes(invoice_items: DataFrame) -> DataFrame:
    """Return invoices that duplicate the file name and items of a write in the preceding hour.

    Items are fingerprinted with two sums of 64-bit hashes, which are order-independent but
    sensitive to repeated items. An earlier duplicate must fall in the same or the previous clock
    hour, so the first and last write per hour are sufficient and retries never need to be sorted.
    """
    hashes = (xxhash64(lit(seed), "raw_item_description") for seed in (1, 2))
    fingerprint = array(
        *(F.sum(item_hash.cast("decimal(38,0)")) for item_hash in hashes)
    )
    writes = materialize(
        invoice_items.groupBy(*INVOICE).agg(
            fingerprint.alias("fingerprint"),
            unix_micros(utc_hour("ingestion_time")).alias("hour"),
            unix_micros("ingestion_time").alias("time"),
        )
    )
    dedup_keys = ["file_name", "fingerprint", "hour"]
    hourly_bounds = writes.groupBy(*dedup_keys).agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    previous_hour = hourly_bounds.withColumn("hour", col("hour") + HOUR_MICROS).select(
        *dedup_keys, "last"
    )
    originals = (
        hourly_bounds.drop("last")
        .join(previous_hour, dedup_keys, "left")
        .filter(col("last").isNull() | (col("first") - col("last") > HOUR_MICROS))
        .select("file_name", timestamp_micros("first").alias("ingestion_time"))
    )
    return writes.select(*INVOICE).join(originals, list(INVOICE), "left_anti")


def find_restated_names(
    invoice_items: DataFrame,
    embedder: Embedder,
    entries: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return `id`, `old_name`, `new_name` and `entry_id` for rows the current catalog would rename."""
    vectors = embed_texts(invoice_items, "raw_item_description", embedder).dropna()
    matches = match_texts(vectors, build_name_index(entries), threshold).filter(
        is_known(threshold)
    )
    current_names = matches.select(
        col("raw_item").alias("raw_item_description"),
        col("processed_item_name").alias("new_name"),
        "entry_id",
    )
    return (
        skew_safe_join(invoice_items, current_names, "raw_item_description")
        .select(
            "id",
            col("processed_item_description").alias("old_name"),
            "new_name",
            "entry_id",
        )
        .filter(col("old_name") != col("new_name"))
    )


def trace_name_origins(
    invoice_items: DataFrame,
    embedder: Embedder,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Trace each reused name to the most similar earlier LLM-named row and report whether the names match.

    A text's nearest source changes only a few times as ids increase, so that history is computed
    once per distinct text and each row looks up its source in it.
    """
    items = invoice_items.withColumnsRenamed(
        {"raw_item_description": "raw_item", "processed_item_description": "name"}
    )
    reused, llm_named = (
        items.filter(col("extraction_method") == method)
        for method in (METHOD_VECTORSTORE, METHOD_LLM)
    )
    vectors = materialize(embed_texts(items, "raw_item", embedder).dropna())
    first_source = F.min(
        struct(col("id").alias("source_id"), "file_name", "name")
    ).alias("first")
    sources = (
        llm_named.groupBy("raw_item")
        .agg(first_source)
        .join(vectors, "raw_item")
        .select("first.*", "embedding")
    )
    matches = VectorIndex(sources, "source_id").improving(
        vectors, threshold_to_distance(threshold)
    )
    history = collect_list(struct("distance", "source_id", "file_name", "name")).alias(
        "history"
    )
    histories = vectors.join(
        matches.groupBy("raw_item").agg(history), "raw_item", "left"
    )
    histories = histories.select(
        "raw_item", coalesce("history", array()).alias("history")
    )

    source = col("source")
    finding = (
        when(col("history").isNull(), "no_vector")
        .when(source.isNull(), "no_source")
        .when(source["name"] != col("name"), "other_name")
        .otherwise("traced")
    )
    nearest_earlier = array_min(
        F.filter("history", lambda candidate: candidate.source_id < col("id"))
    )
    return (
        skew_safe_join(reused, histories, "raw_item", "left")
        .withColumn("source", nearest_earlier)
        .select(
            "id",
            "source.source_id",
            source.file_name.alias("source_file_name"),
            similarity(source.distance).alias("similarity"),
            finding.alias("finding"),
        )
    )


def apply_renames(
    df: DataFrame, column: str, renames: DataFrame, key: str
) -> DataFrame:
    """Update `column` with `new_name` from `renames`, joined on `key`; unmatched rows are unchanged."""
    joined = skew_safe_join(df, renames.select(key, "new_name"), key, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)

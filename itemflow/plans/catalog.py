"""Jobs that inspect, repair, import or export the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from itemflow.backends.base import Embedder, Standardizer
from itemflow.backends.offline import rule_standardizer, trigram_embedder
from itemflow.operators import catalog, corrections, legacy, queues
from itemflow.operators.items import apply_renames
from itemflow.operators.joins import skew_safe_join
from itemflow.plans import inputs
from itemflow.runtime import materialize
from itemflow.schemas import SIMILARITY_THRESHOLD
from itemflow.sources import catalog_json
from itemflow.sources.tables import (
    resolve_output_dir,
    read_catalog,
    read_table,
    save_tables,
)
from itemflow.sources.warehouse import Warehouse, copy_warehouse, save_catalog


def append_catalog_entries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the valid `pending_entries` to a copy of the catalog and return the new entries.

    Writes rejection reasons to `rejected_additions` and the new entry count to `catalog_size`.
    """
    warehouse = copy_warehouse(spark, data_dir, output_dir, "catalog_entries")
    pending = read_table(spark, data_dir, "pending_entries")
    additions = materialize(queues.validate_additions(pending, warehouse.dimension()))
    entries = queues.build_catalog_entries(
        additions, warehouse.catalog.next_id("entry_id", 0)
    )
    warehouse.catalog.append(entries)
    rejected = additions.select("addition_id", "fault").dropna()
    catalog_size = warehouse.catalog.read().agg(count("*").alias("n_entries"))
    save_tables(
        spark, warehouse.folder, rejected_additions=rejected, catalog_size=catalog_size
    )
    return entries


def apply_match_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
    standardizer: Standardizer = rule_standardizer,
) -> DataFrame:
    """Append an entry to a copy of the catalog for each reviewed false positive or false negative.

    A new entry cannot outrank a false positive at distance zero, so those matches are written to
    `stubborn_matches` instead.
    """
    warehouse = copy_warehouse(spark, data_dir, output_dir, "catalog_entries")
    match_inputs = inputs.vectors(spark, data_dir), inputs.entries(spark, data_dir)
    reviews = read_table(spark, data_dir, "match_reviews")
    mismatched = materialize(
        corrections.find_mismatched_texts(reviews, *match_inputs, threshold)
    )
    is_exact_match = col("distance").eqNullSafe(0)
    first_id = warehouse.catalog.next_id("entry_id", 0)
    entries = corrections.build_correction_entries(
        mismatched.filter(~is_exact_match), standardizer, first_id
    )
    warehouse.catalog.append(entries)
    save_tables(
        spark,
        warehouse.folder,
        stubborn_matches=mismatched.filter(is_exact_match).select(
            "raw_item", "entry_id"
        ),
    )
    return entries.drop("embedding")


def export_catalog_json(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog's names as JSON documents to `catalog_json` and read them back."""
    export_dir = f"{resolve_output_dir(spark, output_dir)}/catalog_json"
    catalog_json.write_documents(read_catalog(spark, data_dir), export_dir)
    return catalog_json.read_documents(spark, export_dir)


def import_catalog_json(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Build a catalog from the legacy stores' JSON names only, so a corrupt index loses no data."""
    embedder = embedder or trigram_embedder()
    entries = legacy.build_catalog_from_names(
        _load_validated_stores(spark, data_dir), embedder
    )
    return Warehouse(spark, resolve_output_dir(spark, output_dir)).start_catalog(
        entries, embedder
    )


def audit_legacy_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each legacy store for corruption, especially misaligned names and vectors."""
    return _load_validated_stores(spark, data_dir).select(*legacy.AUDIT_COLUMNS)


def import_legacy_stores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write entries from valid stores to `legacy_entries` and invalid stores to `rejected_stores`."""
    stores = materialize(_load_validated_stores(spark, data_dir))
    entries, _ = save_tables(
        spark,
        output_dir,
        legacy_entries=legacy.explode_store_entries(stores),
        rejected_stores=legacy.rejected_stores(stores),
    )
    return entries


def merge_legacy_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Merge unmatched entries from valid stores into the catalog and return each entry's outcome.

    Writes the merged `catalog_entries` and the `rejected_stores`.
    """
    stores = materialize(_load_validated_stores(spark, data_dir))
    catalog_df = read_catalog(spark, data_dir)
    outcomes, new_entries = legacy.merge_stores(
        legacy.explode_store_entries(stores),
        catalog_df,
        threshold,
        inputs.dimension(spark, data_dir),
    )
    rejected = legacy.rejected_stores(stores)
    save_catalog(
        catalog_df.unionByName(new_entries),
        data_dir,
        output_dir,
        rejected_stores=rejected,
    )
    return outcomes


def reembed_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Write a new catalog re-embedded with `embedder` (hashed trigrams by default)."""
    embedder = embedder or trigram_embedder()
    entries = catalog.reembed(read_catalog(spark, data_dir), embedder)
    return Warehouse(spark, resolve_output_dir(spark, output_dir)).start_catalog(
        entries, embedder
    )


def rebuild_catalog_from_items(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Rebuild a lost catalog from the LLM-standardized item rows, without calling the LLM again.

    Rows whose text has no valid vector are written to `rows_without_vector`.
    """
    items = read_table(spark, data_dir, "invoice_items")
    entries, skipped_rows = catalog.rebuild(
        items, embedder or inputs.embedder(spark, data_dir)
    )
    return save_catalog(entries, data_dir, output_dir, rows_without_vector=skipped_rows)


def compact_catalog(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog deduplicated by vector, keeping the oldest entry for each."""
    compacted = catalog.compact(inputs.entries(spark, data_dir))
    return save_catalog(compacted, data_dir, output_dir).drop("embedding")


def catalog_near_duplicate_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all entry pairs that meet the similarity threshold, and whether their names are equal."""
    return catalog.near_duplicate_pairs(inputs.entries(spark, data_dir), threshold)


def catalog_duplicate_groups(
    spark: SparkSession, data_dir: str, *, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Group near-duplicate entries into connected components and suggest a name per group."""
    dimension = inputs.dimension(spark, data_dir)
    return catalog.duplicate_groups(read_catalog(spark, data_dir), threshold, dimension)


def repair_fallback_names(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    standardizer: Standardizer = rule_standardizer,
) -> DataFrame:
    """Standardize entries whose name fell back to the raw text, and the item rows using that name.

    Writes both repaired tables and returns each renamed entry with its item row count.
    """
    entries = read_catalog(spark, data_dir)
    items = read_table(spark, data_dir, "invoice_items")
    name_col = "processed_item_description"
    renames = catalog.fallback_renames(entries, standardizer)
    name_mapping = renames.select(
        col("old_name").alias(name_col), "new_name"
    ).distinct()
    save_catalog(
        apply_renames(entries, "processed_item_name", renames, "entry_id"),
        data_dir,
        output_dir,
        invoice_items=apply_renames(items, name_col, name_mapping, name_col),
    )
    item_counts = items.groupBy(col(name_col).alias("old_name")).agg(
        count("*").alias("n_item_rows")
    )
    renames_with_counts = skew_safe_join(renames, item_counts, "old_name", "left")
    return renames_with_counts.select(
        *renames.columns, zeroifnull("n_item_rows").alias("n_item_rows")
    )


def reconcile_catalog_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the catalog and item table, expecting one entry per LLM row."""
    items = read_table(spark, data_dir, "invoice_items")
    return catalog.reconcile(read_catalog(spark, data_dir), items)


def _load_validated_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    stores = read_table(spark, data_dir, "legacy_stores")
    return legacy.validate_stores(stores, inputs.dimension(spark, data_dir))

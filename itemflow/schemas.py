"""Table schemas and constants shared across jobs."""

# Source of a stored item's standardized name: a catalog match or the standardization model.
METHOD_VECTORSTORE = "VECTORSTORE"
METHOD_LLM = "LLM"

# Composite key that identifies the invoice an item row belongs to.
INVOICE = ("file_name", "ingestion_time")

# Configuration defaults.
SIMILARITY_THRESHOLD = 0.9
MONITORED_EXTENSIONS = ("pdf", "jpg", "jpeg", "png")
MAX_FILE_AGE_DAYS = 30
EMBEDDING_DIM = 64
FILES_PER_COMMIT = 100_000
BYTES_PER_COMMIT = 64 << 30

SCHEMAS = {
    "landing_files": (
        "file_seq bigint, file_path string, modification_time timestamp, "
        "arrival_time timestamp, byte_length bigint, content binary"
    ),
    "extracted_items": "file_seq bigint, item_pos int, raw_item string, extracted_time timestamp",
    "item_vectors": "raw_item string, embedding array<double>",
    "catalog_entries": (
        "entry_id bigint, raw_item_name string, processed_item_name string, embedding array<float>"
    ),
    "invoice_items": (
        "id bigint, file_name string, ingestion_time timestamp, raw_item_description string, "
        "processed_item_description string, extraction_method string"
    ),
    "file_report": (
        "file_seq bigint, file_path string, status string, text_method string, n_items bigint, "
        "n_known bigint, n_unknown bigint, catalog_size bigint, modification_time timestamp, "
        "attempt int, first_id bigint, error string"
    ),
    "extraction_replies": (
        "reply_id bigint, reply_time timestamp, invoice_text string, reply_body string"
    ),
    "naming_replies": (
        "reply_id bigint, reply_time timestamp, unknown_items array<string>, reply_body string"
    ),
    "pending_writes": (
        "write_id bigint, file_name string, ingestion_time timestamp, raw_items array<string>, "
        "processed_items array<string>, extraction_methods array<string>"
    ),
    "pending_entries": (
        "addition_id bigint, raw_items array<string>, processed_items array<string>, "
        "embeddings array<array<double>>"
    ),
    "legacy_stores": "store_id bigint, metadata_json string, vectors array<array<float>>",
    "match_reviews": (
        "review_id bigint, review_time timestamp, raw_item string, entry_id bigint, "
        "same_product boolean"
    ),
    "discovered_files": (
        "file_seq bigint, local_path string, file_name string, extension string, "
        "is_monitored boolean, ingestion_time timestamp, file_path string"
    ),
    "file_ages": (
        "file_seq bigint, modification_time timestamp, newest_before timestamp, too_old boolean, "
        "file_path string"
    ),
    "quarantined_files": (
        "file_seq bigint, file_path string, stage string, reason string, failed_item string, "
        "error string, content binary"
    ),
    "text_matches": "raw_item string, entry_id bigint, processed_item_name string, distance double",
    "match_changes": (
        "raw_item string, addition_id bigint, old_entry_id bigint, old_name string, "
        "new_entry_id bigint, new_name string, similarity double, distance double"
    ),
    "archived_files": "file_path string, bytes_read bigint, content_sha256 string",
    "item_texts": (
        "raw_item string, first_file_seq bigint, first_item_pos int, first_time timestamp, "
        "needs_vector boolean"
    ),
    "hourly_hit_rate": (
        "hour_start timestamp, n_items bigint, n_known bigint, n_unknown bigint, "
        "n_fallback bigint, hit_rate double"
    ),
    "product_totals": "product string, n_stored bigint, n_new bigint, last_time timestamp",
    "unknown_items": "raw_item string, n_items bigint, first_time timestamp, last_time timestamp",
}

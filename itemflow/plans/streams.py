"""Smaller streaming jobs that run over stored tables until all available input is processed.

Rerunning a job with the same `output_dir` resumes where the previous run stopped and reads only
the rows added to its source table since then.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from itemflow.operators.matching import build_name_index, find_unmatched_texts
from itemflow.plans import inputs
from itemflow.schemas import (
    MAX_FILE_AGE_DAYS,
    MONITORED_EXTENSIONS,
    SIMILARITY_THRESHOLD,
)
from itemflow.sources.replay import Replay
from itemflow.sources.tables import Table, resolve_output_dir, read_table
from itemflow.sources.warehouse import resume_warehouse
from itemflow.streaming import discovery, monitors
from itemflow.streaming.matches import maintain_text_matches
from itemflow.streaming.runner import work_off

ROWS_PER_BATCH = 50_000_000
ADDITIONS_PER_BATCH = 1_000_000


def stream_discover_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    extensions: Sequence[str] = MONITORED_EXTENSIONS,
    files_per_batch: int = ROWS_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Deduplicate landing files by path and return each file's local path, name and extension."""
    table = Table(spark, resolve_output_dir(spark, output_dir), "discovered_files")
    landing_files = _create_replay(data_dir, "landing_files", table, files_per_batch)
    work_off(
        discovery.discover_files(landing_files, table, extensions, trigger_interval)
    )
    return table.read_or_empty().drop("file_path")


def stream_skip_old_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_age_days: int = MAX_FILE_AGE_DAYS,
    files_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Check each new landing file against the age limit and flag those that exceed it."""
    table = Table(spark, resolve_output_dir(spark, output_dir), "file_ages")
    landing_files = _create_replay(data_dir, "landing_files", table, files_per_batch)
    work_off(discovery.flag_late_files(landing_files, table, max_age_days))
    return table.read_or_empty().drop("file_path")


def stream_new_item_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    items_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Emit only the first occurrence of each item text, so that no text is embedded twice."""
    table = Table(spark, resolve_output_dir(spark, output_dir), "item_texts")
    items = _create_replay(data_dir, "extracted_items", table, items_per_batch)
    work_off(discovery.discover_texts(items, inputs.vectors(spark, data_dir), table))
    return table.read_or_empty()


def stream_unknown_item_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Maintain a work queue of incoming item texts that have no catalog match."""
    table = Table(spark, resolve_output_dir(spark, output_dir), "unknown_items")
    index = build_name_index(inputs.entries(spark, data_dir))
    unmatched_df = find_unmatched_texts(
        inputs.vectors(spark, data_dir), index, threshold
    )
    work_off(
        monitors.queue_unknown_items(
            Table(spark, data_dir, "extracted_items"), unmatched_df, table
        )
    )
    return table.read_latest("raw_item")


def stream_hourly_hit_rate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the hourly catalog hit rate as invoice items arrive."""
    table = Table(spark, resolve_output_dir(spark, output_dir), "hourly_hit_rate")
    items_df = Table(spark, data_dir, "invoice_items").read_stream()
    work_off(monitors.monitor_hit_rate(items_df, table))
    return table.read_latest("hour_start")


def stream_product_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update totals per standardized name, deduplicating retried writes."""
    table = Table(spark, resolve_output_dir(spark, output_dir), "product_totals")
    writes_df = Table(spark, data_dir, "pending_writes").read_stream()
    stored_items_df = read_table(spark, data_dir, "invoice_items")
    work_off(monitors.maintain_product_totals(writes_df, stored_items_df, table))
    return table.read_latest("product")


def stream_match_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
    additions_per_batch: int = ADDITIONS_PER_BATCH,
) -> DataFrame:
    """Emit a changelog of text matches as `pending_entries` are appended to a copy of the catalog."""
    warehouse = resume_warehouse(spark, data_dir, output_dir, "catalog_entries")
    table = Table(spark, warehouse.folder, "match_changes")
    additions = _create_replay(
        data_dir, "pending_entries", table, additions_per_batch, key="addition_id"
    )
    work_off(
        maintain_text_matches(
            additions, inputs.vectors(spark, data_dir), warehouse, threshold
        )
    )
    return table.read_or_empty().drop("distance")


def _create_replay(
    data_dir: str,
    source: str,
    target: Table,
    rows_per_batch: int,
    key: str = "file_seq",
) -> Replay:
    return Replay(
        read_table(target.spark, data_dir, source),
        key,
        f"{target.path}/_replay",
        rows_per_batch,
    )

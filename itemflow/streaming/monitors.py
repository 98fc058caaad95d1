"""Streaming aggregations. Each batch upserts its changed keys; read them with `Table.read_latest`.

Late rows are never dropped, so there is no watermark and state is retained indefinitely.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from itemflow.operators.joins import skew_safe_join
from itemflow.operators.queues import write_rejection_reason
from itemflow.operators.reports import hourly_hit_rate, product_totals
from itemflow.sources.tables import Table
from itemflow.streaming.runner import start_writing


def monitor_hit_rate(
    invoice_items_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert hourly counts and hit rates into `table`."""
    return start_writing(
        hourly_hit_rate(invoice_items_df),
        table,
        trigger_interval,
        upsert_by="hour_start",
    )


def maintain_product_totals(
    pending_writes_df: DataFrame,
    stored_items_df: DataFrame,
    table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update totals per standardized name from incoming writes, seeded from `stored_items_df`."""
    initial_totals_df = product_totals(
        stored_items_df, "processed_item_description", "n_stored"
    )
    initial_totals_df = table.append(
        initial_totals_df.withColumn("n_new", lit(0).cast("long")), batch=0
    )
    stored_totals_df = initial_totals_df.select(
        "product", "n_stored", col("last_time").alias("last_stored")
    )

    def join_stored_totals(totals_df: DataFrame) -> DataFrame:
        return totals_df.join(stored_totals_df, "product", "left").withColumns(
            {
                "n_stored": zeroifnull("n_stored"),
                "last_time": greatest("last_time", "last_stored"),
            }
        )

    valid_df = pending_writes_df.where(write_rejection_reason().isNull())
    deduped_df = _drop_duplicates_skew_aware(
        valid_df.select("write_id", "ingestion_time", "processed_items"), ["write_id"]
    )
    items_df = deduped_df.select(
        "ingestion_time", explode("processed_items").alias("name")
    )
    totals_df = product_totals(items_df, "name", "n_new")
    return start_writing(
        totals_df, table, trigger_interval, join_stored_totals, upsert_by="product"
    )


def queue_unknown_items(
    items_table: Table,
    unmatched_texts_df: DataFrame,
    table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count occurrences of texts with no catalog match as they arrive in `items_table`.

    Matched items are filtered out first, so they use no state. Existing rows are used to detect hot keys.
    """
    unmatched_keys_df = unmatched_texts_df.select("raw_item")
    unmatched_items_df = skew_safe_join(
        items_table.read_stream(),
        unmatched_keys_df,
        "raw_item",
        "left_semi",
        typical_rows=items_table.read_or_empty(),
    )
    queue_df = (
        _drop_duplicates_skew_aware(unmatched_items_df, ["file_seq", "item_pos"])
        .groupBy("raw_item")
        .agg(
            count("*").alias("n_items"),
            F.min("extracted_time").alias("first_time"),
            F.max("extracted_time").alias("last_time"),
        )
    )
    return start_writing(queue_df, table, trigger_interval, upsert_by="raw_item")


def _drop_duplicates_skew_aware(
    stream_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Deduplicate with a map-side pass for hot keys, which streaming `dropDuplicates` lacks."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_columns).to_pandas().duplicated().to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_columns
    )

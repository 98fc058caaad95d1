"""Streaming deduplication jobs that emit only the first occurrence of each path or text."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from itemflow.operators.deliveries import describe_files, flag_old_files
from itemflow.operators.joins import broadcast_if_small
from itemflow.runtime import materialize_and_coalesce
from itemflow.schemas import MAX_FILE_AGE_DAYS, MONITORED_EXTENSIONS
from itemflow.sources.replay import Replay
from itemflow.sources.tables import Table
from itemflow.streaming.runner import start_writing


def deduplicate_stream(stream_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Emit one row per `key`: the first, ordered by `columns`, in the key's earliest micro-batch.

    `dropDuplicates` would keep an arbitrary row from that batch and shuffle all rows of a hot key
    to one task, whereas an aggregation is partially computed before the shuffle. In a streaming
    query `current_timestamp` is the micro-batch timestamp, so a key is new as long as its minimum
    and maximum timestamps are equal.
    """
    occurrences_df = (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(key)
        .agg(
            F.min(struct(*columns)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    return occurrences_df.filter("is_new").select(key, "first.*")


def discover_files(
    deliveries: DataFrame | Replay,
    table: Table,
    extensions: Sequence[str] = MONITORED_EXTENSIONS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each newly delivered path to `table`, with its local path, name and type."""
    columns = ["file_path", "file_seq", "arrival_time"]
    return _append_first_occurrences(
        deliveries,
        columns,
        lambda files_df: describe_files(files_df, extensions),
        table,
        trigger_interval,
    )


def flag_late_files(
    deliveries: DataFrame | Replay,
    table: Table,
    max_age_days: int = MAX_FILE_AGE_DAYS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each newly delivered file to `table` with a late-arrival flag.

    The latest modification time so far is read from the table's last batch, so it survives restarts.
    """

    def flag_batch(files_df: DataFrame) -> DataFrame:
        max_mtime_micros = table.highest(
            unix_micros(greatest("modification_time", "newest_before"))
        )
        return flag_old_files(files_df, max_age_days, max_mtime_micros)

    return _append_first_occurrences(
        deliveries,
        ["file_path", "file_seq", "modification_time"],
        flag_batch,
        table,
        trigger_interval,
    )


def discover_texts(
    items: DataFrame | Replay,
    vectors_df: DataFrame,
    table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each text's first occurrence to `table`, flagging texts missing from `vectors_df`."""
    embedded_texts_df = broadcast_if_small(
        vectors_df.select("raw_item", lit(True).alias("has_vector"))
    )

    def flag_missing_vectors(texts_df: DataFrame) -> DataFrame:
        return texts_df.join(embedded_texts_df, "raw_item", "left").select(
            "raw_item",
            col("file_seq").alias("first_file_seq"),
            col("item_pos").alias("first_item_pos"),
            col("extracted_time").alias("first_time"),
            col("has_vector").isNull().alias("needs_vector"),
        )

    return _append_first_occurrences(
        items,
        ["raw_item", "file_seq", "item_pos", "extracted_time"],
        flag_missing_vectors,
        table,
        trigger_interval,
    )


def _append_first_occurrences(
    source: DataFrame | Replay,
    columns: list[str],
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Deduplicate on the first of `columns`, apply `transform` and append the result to `table`.

    A live stream has many small batches, so it tracks seen keys in the state store. A replay has a
    few large batches, so it anti-joins against the table, pre-filtered to the current batch's keys.
    """
    key, *value_columns = columns
    if isinstance(source, DataFrame):
        return start_writing(
            deduplicate_stream(source, key, *value_columns),
            table,
            trigger_interval,
            transform,
        )

    def deduplicate_and_transform(batch_df: DataFrame) -> DataFrame:
        deduped_df = (
            batch_df.groupBy(key)
            .agg(F.min(struct(*value_columns)).alias("first"))
            .select(key, "first.*")
        )
        deduped_df = materialize_and_coalesce(deduped_df)
        existing_keys_df = (
            table.read_or_empty()
            .select(key)
            .join(broadcast_if_small(deduped_df), key, "left_semi")
        )
        return transform(deduped_df.join(existing_keys_df, key, "left_anti"))

    return start_writing(source, table, trigger_interval, deduplicate_and_transform)

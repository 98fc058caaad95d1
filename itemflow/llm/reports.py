"""Report jobs of the form `job(spark, data_dir)` that run one operator on a table and return counts and digests.

Texts and id lists are replaced by digests so that two runs can be compared without storing their
full output. All digests are SHA-256 in lowercase hex.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from itemflow.llm import winnowing
from itemflow.llm.chat import format_conversations, parse_conversations
from itemflow.llm.documents import read_documents
from itemflow.llm.expressions import null_to_empty, split_words
from itemflow.llm.identifiers import DETECTORS
from itemflow.llm.line_dedup import dedup_lines
from itemflow.llm.mixing import cycled_weights, plan_mix
from itemflow.llm.pieces import encode_documents
from itemflow.llm.pii import sanitise
from itemflow.llm.quality import assess_quality
from itemflow.llm.sharding import assign_shards
from itemflow.llm.simhash import group_near_duplicates
from itemflow.llm.substring_dedup import dedup_substrings

SOURCE_WEIGHT_CYCLE = (5, 2, 1)

_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts for line dedup, with a digest of the remaining text."""
    deduped = dedup_lines(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id",
        "lines.n_lines",
        "lines.n_dropped",
        _sha256("lines.text").alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts and filter result. `base_failed` flags too short or repetitive texts."""
    signals = assess_quality(read_documents(spark, data_dir)).select(
        "doc_id", "quality.*"
    )
    base_failed = arrays_overlap("broken_rules", lit(["n_words", "repeat_ratio"]))
    return signals.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII identifier counts by kind, their span digest, and all spans as `kind:start:end`."""
    spans = col("pii.spans")
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*selected_kinds))

    def format_spans(selected: Column) -> Column:
        return array_join(
            transform(
                selected, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        _sha256(format_spans(filter_spans(*kinds))).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        _sha256("pii.text").alias("sanitised_sha256"),
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document when source weights cycle through 5, 2, 1."""
    docs = read_documents(spark, data_dir)
    mix_plan = plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHT_CYCLE)).select(
        "doc_id", "mix.*"
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and removed word counts for substring dedup, with a digest of the words kept."""
    kept_digest = _sha256(array_join(split_words("passages.text"), " ")).alias(
        "kept_sha256"
    )
    deduped = dedup_substrings(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "passages.n_words", "passages.n_removed", kept_digest
    )


def revision_report(revised_docs: DataFrame) -> DataFrame:
    """Report each document's similarity to its edited version and, as a baseline, to the next document.

    The input documents must have `fingerprint`, `edited_text` and `next_fingerprint` columns.
    """
    original, edited = col("own"), col("edited")
    fingerprint_cols = {
        "own": col("fingerprint"),
        "edited": winnowing.fingerprint(col("edited_text")),
    }
    return revised_docs.withColumns(fingerprint_cols).select(
        "doc_id",
        length(null_to_empty("text")).cast("long").alias("n_chars"),
        _sha256("edited_text").alias("edited_sha256"),
        winnowing.format_fingerprint(original).alias("fingerprint"),
        winnowing.format_fingerprint(edited).alias("edited_fingerprint"),
        winnowing.jaccard_similarity(original, edited).alias("near_edited"),
        winnowing.jaccard_similarity(original, col("next_fingerprint")).alias(
            "near_next"
        ),
    )


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format and reparse conversations, then compute digests of each one's turns and the text under its loss mask.

    Digests are order-dependent, so all parts of a conversation are streamed in order through a single task.
    """
    parsed = parse_conversations(format_conversations(turns))
    lines = transform(
        "parsed.turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parts = parsed.select(
        "conv_id",
        "part",
        size("parsed.turns").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        "parsed.loss_text",
        length("formatted").alias("formatted_chars"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(
        _digest_conversations, from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA)
    )


def piece_report(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_with_digests(
        read_documents(spark, data_dir).select("doc_id", "text"), model_file
    ).drop("ids")


def encode_with_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Replace `text` with its token `ids`, `n_tokens`, `ids_sha256` and the round-trip digest `decoded_sha256`."""
    digests = {
        "n_tokens": size("ids").cast("long"),
        "ids_sha256": _sha256(array_join(col("ids").cast("array<string>"), " ")),
        "decoded_sha256": _sha256("text"),
    }
    return (
        encode_documents(docs, model_file, round_trip=True)
        .withColumns(digests)
        .drop("text")
    )


def shard_report(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Report each document's shard and slot under byte-balanced sharding, with a checksum of its text.

    Adding a shard would move every shard boundary, so `grown_shard` does not apply and is always null.
    """
    return assign_shards(
        read_documents(spark, data_dir).withColumn("crc", crc32(null_to_empty("text"))),
        shards,
    ).select(
        "doc_id",
        "placement.size",
        col("crc").alias("text_crc32"),
        lit("bytes").alias("law"),
        "placement.shard",
        "placement.slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return group_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def _sha256(text: Column | str) -> Column:
    return sha2(null_to_empty(text), 256)


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, lambda part: part["conv_id"])
    )
    while rows := list(islice(digests, 4096)):
        yield pa.RecordBatch.from_pylist(rows, _CONVERSATION_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        counts["n_turns"] += part["n_turns"]
        counts["loss_chars"] += len(part["loss_text"])
        counts["formatted_chars"] += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }

"""SentencePiece encoding and decoding. Encoding tokenises each distinct chunk only once.

A *chunk* is a word of the normalised text together with its leading whitespace markers. If no piece
in the model crosses a word boundary, a text's token ids are the concatenation of its chunks' ids, so
chunks can be deduplicated across the corpus before tokenisation:

1. Each block of documents is dictionary-encoded: it lists its distinct chunks and represents every
   text as indices (`slots`) into that list. This is written once, bucketed by block, and never shuffled.
2. The chunk lists are hash-partitioned into shards (the `share` column), which tokenise and cache
   each chunk on first use. Even the most frequent word is shuffled only once per block.
3. The token ids are shuffled back to their blocks and looked up by slot.
"""

import re
import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor

from itemflow.llm.batches import split_batches_by_weight
from itemflow.llm.buckets import get_bucket_count, write_bucketed
from itemflow.llm.expressions import null_to_empty
from itemflow.llm.vocabularies import broadcast_vocabulary
from itemflow.runtime import (
    BATCH_BYTES,
    configure_arrow_batch_size,
    new_scratch_path,
    get_shuffle_partitions,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"
_CROSS_WORD_PATTERN = re.compile(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}")
# Lists are shuffled as compressed bytes. Both delimiters are safe: UTF-8 never contains 0xFF, and ids are non-negative.
_BETWEEN_CHUNKS, _END_OF_IDS = b"\xff", -1
# Chunks are already normalised. Appending this protobuf field to a serialised model overrides two of its
# settings: normalizer_spec { add_dummy_prefix: false, remove_extra_whitespaces: false }.
_PRESERVE_MARKERS_SPEC = b"\x1a\x04\x18\x00\x20\x00"
_SLOTS_PER_BATCH = 250_000


def encode_documents(
    docs: DataFrame,
    model_file: str | None = None,
    add_bos: bool = False,
    add_eos: bool = True,
    block_bytes: int = 32 << 20,
    name: str = "ids",
    round_trip: bool = False,
) -> DataFrame:
    """Replace the `text` column with token ids, matching the sentencepiece library's output for the full text.

    With `round_trip`, the result also has a `text` column, decoded from the ids in the task that
    assembled them. This avoids the second Python worker that `decode_documents` would need.

    Null text is treated as empty and gets only the requested BOS and EOS ids. Every row is preserved
    regardless of its id, and empty input produces empty output. Raises `ValueError` if the model has
    pieces that cross word boundaries.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    model = broadcast_vocabulary(spark, model_file, DEFAULT_MODEL_FILE)
    processor = _load(model)
    if any(
        _CROSS_WORD_PATTERN.search(processor.id_to_piece(piece_id))
        for piece_id in range(len(processor))
    ):
        raise ValueError(
            "The model has pieces that span words, so words cannot be segmented one by one."
        )
    prefix_ids = [processor.bos_id()] * add_bos
    suffix_ids = [processor.eos_id()] * add_eos
    if min(prefix_ids + suffix_ids, default=0) < 0:
        raise ValueError("The model lacks the begin or end id that was asked for.")

    rows = docs.select(
        struct("*").dropFields("text", name).alias("row"),
        null_to_empty("text").alias("text"),
    )
    passthrough_field = StructField("row", rows.schema["row"].dataType.toNullable())
    block_schema = StructType.fromDDL(
        "block bigint, share int, chunks binary, slots array<int>"
    ).add(passthrough_field)
    block_rows = rows.mapInArrow(
        partial(_build_chunk_rows, model, get_shuffle_partitions(spark), block_bytes),
        block_schema,
    )
    blocks = write_bucketed(
        block_rows, new_scratch_path(spark), "block", get_bucket_count(spark)
    )

    def encode_chunks(
        chunk_lists: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _encode_shard(model, chunk_lists)

    def join_by_slot(doc_slots: pa.Table, chunk_ids: pa.Table) -> pa.Table:
        batches = _assemble_document_ids(doc_slots, chunk_ids, prefix_ids, suffix_ids)
        if round_trip:
            decode = partial(_decode, _load(model))
            batches = (
                batch.append_column("text", decode(batch["ids"])) for batch in batches
            )
        return pa.Table.from_batches(batches)

    chunk_lists = blocks.filter(col("share").isNotNull()).select(
        "block", "share", "chunks"
    )
    chunk_ids = chunk_lists.groupBy("share").applyInArrow(
        encode_chunks, "block bigint, share int, ids binary"
    )
    doc_slots = blocks.filter(col("share").isNull()).select("block", "row", "slots")
    decoded_columns = ["text"] if round_trip else []
    result_schema = StructType.fromDDL(
        "ids array<int>, text string" if round_trip else "ids array<int>"
    ).add(passthrough_field)
    encoded = (
        doc_slots.groupBy("block")
        .cogroup(chunk_ids.groupBy("block"))
        .applyInArrow(join_by_slot, result_schema)
    )
    return encoded.select("row.*", col("ids").alias(name), *decoded_columns)


def decode_documents(
    encoded: DataFrame,
    model_file: str | None = None,
    ids_column: str = "ids",
    name: str = "text",
) -> DataFrame:
    """Add a column with the text decoded from each row's token ids.

    Control ids and null ids produce no text, and a null array decodes to null.
    """
    configure_arrow_batch_size(encoded.sparkSession)
    model = broadcast_vocabulary(encoded.sparkSession, model_file, DEFAULT_MODEL_FILE)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(partial(_decode, _load(model)), batches)

    return encoded.withColumn(name, decode(ids_column))


def _load(model: Broadcast) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.value)


def _decode(processor: SentencePieceProcessor, rows: pa.Array) -> pa.Array:
    def decode_row(ids: pa.ListScalar) -> str:
        return processor.decode(ids.values.drop_null().to_numpy().tolist()) or ""

    return pa.array(
        (decode_row(ids) if ids.is_valid else None for ids in rows), pa.string()
    )


def _build_chunk_rows(
    model: Broadcast,
    num_shards: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group documents into blocks, each yielding a `slots` row per document and a `chunks` row per non-empty shard."""
    processor = _load(model)
    block_id = TaskContext.get().partitionId() << 32
    buffer, buffered_bytes = [], 0
    for batch in split_batches_by_weight(
        batches,
        lambda batch: pc.binary_length(batch["text"]),
        min(block_bytes, BATCH_BYTES),
    ):
        # Copy the rows so that they do not keep the whole input batch in memory.
        rows = pa.concat_arrays([batch["row"]])
        buffer.append(
            pa.record_batch(
                {"row": rows, "chunks": _split_into_chunks(processor, batch["text"])}
            )
        )
        buffered_bytes += batch["text"].nbytes
        if buffered_bytes >= block_bytes:
            yield from _build_block_rows(block_id, buffer, num_shards)
            block_id = block_id + 1
            buffer = []
            buffered_bytes = 0
    if buffer:
        yield from _build_block_rows(block_id, buffer, num_shards)
        buffer.clear()
    pa.default_memory_pool().release_unused()


def _split_into_chunks(
    processor: SentencePieceProcessor, texts: pa.Array
) -> pa.ListArray:
    """Normalise each text and split it into dictionary-encoded chunks.

    A chunk begins at the start of the text and at each run of word boundary markers.
    """
    normalised = [
        processor.normalize(text) or b"" for text in texts.cast(pa.binary()).to_pylist()
    ]
    text_offsets = np.cumsum([0, *map(len, normalised)])
    joined = b"".join(normalised)
    data = np.frombuffer(joined, np.uint8)
    marker = WORD_BOUNDARY_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        marker_offsets[np.diff(marker_offsets, prepend=-1 - len(marker)) > len(marker)]
    ] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(),
        len(chunk_offsets) - 1,
        [None, pa.py_buffer(chunk_offsets), pa.py_buffer(joined)],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(chunk_offsets, text_offsets).astype(np.int32),
        chunks.dictionary_encode(),
    )


def _build_block_rows(
    block_id: int, batches: list[pa.RecordBatch], num_shards: int
) -> Iterator[pa.RecordBatch]:
    occurrences = (
        pa.chunked_array([batch["chunks"].values for batch in batches])
        .unify_dictionaries()
        .combine_chunks()
    )
    distinct_chunks = occurrences.dictionary
    shard_ids = (
        np.fromiter(
            map(zlib.crc32, distinct_chunks.to_numpy(zero_copy_only=False)), np.int64
        )
        % num_shards
    )
    # Number the slots in shard order, matching how `_assemble_document_ids` concatenates the token ids.
    order = np.argsort(shard_ids, kind="stable")
    slots = pa.array(np.argsort(order), pa.int32()).take(occurrences.indices)

    field_types = {
        "block": pa.int64(),
        "share": pa.int32(),
        "chunks": pa.binary(),
        "slots": pa.list_(pa.int32()),
    }
    schema = pa.schema(field_types | {"row": batches[0]["row"].type})
    for batch in batches:
        doc_slots = pa.ListArray.from_arrays(batch["chunks"].offsets, slots)
        yield _rows(
            schema, block=[block_id] * len(batch), slots=doc_slots, row=batch["row"]
        )
        slots = slots[len(batch["chunks"].values) :]
    nonempty_shards, starts, counts = np.unique(
        shard_ids[order], return_index=True, return_counts=True
    )
    chunk_lists = (
        chunks.to_numpy(zero_copy_only=False)
        for chunks in map(distinct_chunks.take(order).slice, starts, counts)
    )
    compressed = [
        zstandard.compress(_BETWEEN_CHUNKS.join(chunks)) for chunks in chunk_lists
    ]
    yield _rows(
        schema,
        block=[block_id] * len(compressed),
        share=nonempty_shards.tolist(),
        chunks=compressed,
    )


def _rows(schema: pa.Schema, **columns: list | pa.Array) -> pa.RecordBatch:
    """Build a record batch, filling any omitted columns with nulls."""
    null_columns = {
        field.name: pa.nulls(len(columns["block"]), field.type) for field in schema
    }
    return pa.record_batch(null_columns | columns, schema=schema)


def _encode_shard(
    model: Broadcast, chunk_lists: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each chunk list of one shard as token ids. Only the shard's distinct chunks are kept in memory."""
    processor = SentencePieceProcessor(model_proto=model.value + _PRESERVE_MARKERS_SPEC)

    @cache
    def encode_chunk(chunk: bytes) -> bytes:
        return np.array(
            [*processor.encode(chunk.decode()), _END_OF_IDS], "<i4"
        ).tobytes()

    def encode_list(compressed: pa.Scalar) -> bytes:
        chunks = zstandard.decompress(compressed.as_py()).split(_BETWEEN_CHUNKS)
        return zstandard.compress(b"".join(map(encode_chunk, chunks)))

    for batch in chunk_lists:
        yield batch.select(["block", "share"]).append_column(
            "ids", pa.array(map(encode_list, batch["chunks"]), pa.binary())
        )


def _assemble_document_ids(
    doc_slots: pa.Table,
    chunk_ids: pa.Table,
    prefix_ids: list[int],
    suffix_ids: list[int],
) -> Iterator[pa.RecordBatch]:
    """Assemble the token ids of each document in a block from the ids of its chunks."""
    pa.default_memory_pool().release_unused()
    shard_payloads = (
        zstandard.decompress(compressed.as_py())
        for compressed in chunk_ids.sort_by("share")["ids"]
    )
    delimited_ids = np.frombuffer(b"".join(shard_payloads), "<i4")
    ends = np.flatnonzero(delimited_ids == _END_OF_IDS)
    offsets = np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int32)
    ids_by_slot = pa.ListArray.from_arrays(
        offsets, delimited_ids[delimited_ids != _END_OF_IDS]
    )
    prefix = np.array(prefix_ids, np.int32)
    suffix = np.array(suffix_ids, np.int32)

    def assemble_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [
            np.concatenate([prefix, ids_by_slot.take(slots.values).flatten(), suffix])
            for slots in batch["slots"]
        ]
        return pa.record_batch(
            {"row": batch["row"], "ids": pa.array(ids, pa.list_(pa.int32()))}
        )

    batches = split_batches_by_weight(
        doc_slots.to_batches(),
        lambda batch: batch["slots"].value_lengths(),
        _SLOTS_PER_BATCH,
    )
    return map(assemble_batch, batches)

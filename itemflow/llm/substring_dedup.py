"""Remove long substrings that also appear in an earlier document, using difference-cover anchors.

In a difference cover, every residue modulo the period is the difference of two members. Two copies
of a passage, wherever they start, therefore reach a cover position at the same word offset, which is
less than the period (Burkhardt and Kärkkäinen, 2003). Only the short *anchors* at these
positions are hashed across the whole corpus. Each shared anchor is then extended in both directions
to every full window that contains it, and the windows are compared to confirm duplicates. There are
no false negatives, and document pairs are never generated.

To limit skew, both stages first resolve duplicates within each batch. Even a passage found in a third
of the corpus shuffles only one document's worth of rows per batch to its hash key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from itemflow.llm.batches import split_batches_by_weight
from itemflow.llm.documents import annotate_documents, document_key
from itemflow.llm.expressions import WORD_PATTERN, let, make_struct, split_words
from itemflow.operators.joins import skew_safe_join

# Perfect difference sets (Singer, 1938), keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}
# The two SplitMix64 multipliers. Each produces one half of a window's 128-bit hash.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_WORDS_PER_BATCH = 500_000


def dedup_substrings(
    docs: DataFrame, window: int = 50, name: str = "passages"
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller id.

    Adds a struct column with the remaining `text`, the original `n_words`, `n_removed` and the `removed`
    spans as word positions. Each word is removed together with its trailing whitespace. Windows are
    matched against the original input, and repeats within a single document are kept.

    Null, empty and short texts are unchanged. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Texts can be any length, and empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    # Anchors span at least a third of the window, so that chance matches are rare.
    period = max(
        period for period in DIFFERENCE_COVERS if period <= max(1, window * 2 // 3)
    )
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    word_hashes = transform(split_words("text"), lambda word: xxhash64(word)).alias(
        "words"
    )

    anchors = (
        _sort_deterministically(texts)
        .select("doc_id", word_hashes)
        .mapInArrow(
            partial(_emit_anchors, window, period),
            "hash bigint, doc_id bigint, start int, shared boolean",
        )
    )
    flagged_anchors = anchors.withColumn(
        "shared", col("shared") | (count("*").over(Window.partitionBy("hash")) > 1)
    )
    earliest_start = col("start") - (period - 1)
    candidates = (
        flagged_anchors.filter("shared")
        .groupBy("doc_id")
        .agg(_merged(earliest_start, period).alias("starts"))
    )

    candidate_docs = _sort_deterministically(
        skew_safe_join(texts, candidates, "doc_id")
    )
    windows = candidate_docs.select(
        "doc_id", document_key().text_hash.alias("text_hash"), word_hashes, "starts"
    ).mapInArrow(
        partial(_extend_anchors, window),
        "hash bigint, rest_of_hash bigint, doc_id bigint, text_hash bigint, start int, repeated boolean",
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("hash", "rest_of_hash"))
    flagged_windows = windows.withColumn(
        "repeated", col("repeated") | (col("doc_id") > min_doc_id)
    )
    by_document = flagged_windows.filter("repeated").groupBy("doc_id", "text_hash")
    spans = by_document.agg(_merged(col("start"), window).alias("spans"))
    spans_by_key = spans.select(struct("doc_id", "text_hash").alias("key"), "spans")
    return annotate_documents(docs, document_key(), spans_by_key, name, _remove_spans)


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so retried tasks form the same batches, since a row's shuffle key depends on its batch."""
    return texts.sortWithinPartitions("doc_id", "text")


def _merged(start: Column, length: int) -> Column:
    """Aggregate fixed-length spans into a sorted array, merging overlapping and adjacent spans."""

    def merge_spans(starts: Column) -> Column:
        first_starts = F.filter(
            starts, lambda first, i: (i == 0) | (first > get(starts, i - 1) + length)
        )
        last_starts = F.filter(
            starts,
            lambda last, i: coalesce(get(starts, i + 1) > last + length, lit(True)),
        )
        return zip_with(
            first_starts,
            last_starts,
            lambda first, last: make_struct(start=first, end=last + length),
        )

    return let(sort_array(collect_list(start)), merge_spans)


def _remove_spans(found: Column) -> Column:
    spans = coalesce(found.spans, array())

    def rebuild_text(tokens: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, size(tokens))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return concat(
            regexp_extract("text", r"^\s*", 0), array_join(flatten(segments), "")
        )

    deduped_text = let(
        regexp_extract_all("text", lit(rf"{WORD_PATTERN}\s*"), 0), rebuild_text
    )
    return make_struct(
        text=when(found.isNull(), col("text")).otherwise(deduped_text),
        n_words=size(split_words("text")).cast("long"),
        n_removed=aggregate(
            spans, lit(0), lambda total, span: total + (span.end - span.start)
        ).cast("long"),
        removed=spans,
    )


class _FlattenedWords:
    """A batch's flattened word hashes, with each word's `row`, position (`place`) and remaining length (`ahead`)."""

    def __init__(self, batch: pa.RecordBatch):
        self.lengths = _word_counts(batch).to_numpy()
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.row = np.repeat(np.arange(batch.num_rows), self.lengths)
        self.place = (np.arange(len(self.row)) - self.offsets[self.row]).astype(
            np.int32
        )
        self.ahead = self.lengths[self.row] - self.place
        self._hashes = batch["words"].flatten().to_numpy().view(np.uint64)

    def hash_windows(
        self, starts: np.ndarray, length: int, multiplier: int
    ) -> np.ndarray:
        """Return a 64-bit hash of the `length` words beginning at each index in `starts`."""
        state = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            state ^= self._hashes[offset:][starts]
            state *= np.uint64(multiplier)
            state ^= state >> np.uint64(31)
        return state.view(np.int64)


def _word_counts(batch: pa.RecordBatch) -> pa.Array:
    return batch["words"].value_lengths()


def _emit_anchors(
    window: int, period: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor. The first occurrence in a batch is shuffled by hash and the rest by `doc_id`."""
    length = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    for batch in split_batches_by_weight(batches, _word_counts, _WORDS_PER_BATCH):
        words = _FlattenedWords(batch)
        has_enough_words = (words.ahead >= length) & (words.lengths >= window)[
            words.row
        ]
        starts = np.flatnonzero(in_cover[words.place % period] & has_enough_words)
        hashes, first_idx, inverse, counts = np.unique_all(
            words.hash_windows(starts, length, _HASH_MULTIPLIERS[0])
        )
        ids = batch["doc_id"].to_numpy()[words.row[starts]]
        shuffle_keys = ids.copy()
        shuffle_keys[first_idx] = hashes
        yield pa.record_batch(
            {
                "hash": shuffle_keys,
                "doc_id": ids,
                "start": words.place[starts],
                "shared": counts[inverse] > 1,
            }
        )


def _extend_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window containing a shared anchor. Rows already marked `repeated` are shuffled by `doc_id`."""
    for batch in split_batches_by_weight(batches, _word_counts, _WORDS_PER_BATCH):
        words = _FlattenedWords(batch)
        starts = np.flatnonzero(
            _span_mask(words, batch["starts"]) & (words.ahead >= window)
        )
        high, low = (
            words.hash_windows(starts, window, multiplier)
            for multiplier in _HASH_MULTIPLIERS
        )
        ids = batch["doc_id"].to_numpy()[words.row[starts]]
        order = np.lexsort((ids, low, high))
        starts, high, low, ids = starts[order], high[order], low[order], ids[order]
        is_group_start = np.ones(len(starts), bool)
        is_group_start[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        is_duplicate = ids > ids[is_group_start][is_group_start.cumsum() - 1]
        yield pa.record_batch(
            {
                "hash": np.where(is_duplicate, ids, high),
                "rest_of_hash": np.where(is_duplicate, 0, low),
                "doc_id": ids,
                "text_hash": batch["text_hash"].to_numpy()[words.row[starts]],
                "start": words.place[starts],
                "repeated": is_duplicate,
            }
        )


def _span_mask(words: _FlattenedWords, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words covered by their row's spans. Spans are clipped to the text bounds."""
    row_idx = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    coverage_deltas = np.zeros(len(words.row) + 1, np.int32)
    for boundary, delta in (("start", 1), ("end", -1)):
        positions = np.clip(
            spans.flatten().field(boundary).to_numpy(), 0, words.lengths[row_idx]
        )
        np.add.at(coverage_deltas, words.offsets[row_idx] + positions, delta)
    return coverage_deltas[:-1].cumsum() > 0

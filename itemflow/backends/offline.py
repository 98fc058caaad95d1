"""Deterministic stages that need no network, model or document library.

The readers parse a plain-text UTF-8 format: a `PDF:` prefix is followed by text-layer pages
separated by form feeds, and a `SCAN:` or `IMG:` prefix by simulated OCR output.
"""

import hashlib
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    startswith,
    substr,
    trim,
    try_validate_utf8,
    when,
)

from itemflow.backends import adapters
from itemflow.backends.base import Backends, Embedder, RuleBasedStandardizer
from itemflow.operators.joins import prefilter_by_key_bitmap
from itemflow.runtime import materialize_and_check_broadcast
from itemflow.schemas import EMBEDDING_DIM

# Matches a full `QUANTITY x NAME @ AMOUNT` line. Only LF and CRLF count as line terminators.
ITEM_LINE_PATTERN = r"(?md)^[0-9]+ x (.+) @ [0-9.]++(?:\r(?=\n))?$"
# Matches a supplier's brand code, the whitespace before it and everything after it.
BRAND_SUFFIX_PATTERN = r"(?s)(?<!\s)\s++brand#[0-9].*"

TRIGRAM_BUCKETS = 256
CODE_POINT_BITS = 21
WORD_PATTERN = re.compile(r"[^\W_]+")


def read_text_layer(content: Column) -> Column:
    """Return the pages of a `PDF:` document."""
    return split(_text_after_prefix(content, b"PDF:"), "\f")


def read_picture(content: Column) -> Column:
    """Return the text of a `SCAN:` or `IMG:` document."""
    return coalesce(
        _text_after_prefix(content, b"SCAN:"), _text_after_prefix(content, b"IMG:")
    )


def _text_after_prefix(content: Column, prefix: bytes) -> Column:
    payload = substr(content, lit(len(prefix) + 1)).cast("string")
    return when(startswith(content, lit(prefix)), try_validate_utf8(payload))


def item_line_names(text: Column) -> Column:
    """Extract the untrimmed item name from each item line in the text."""
    return regexp_extract_all(text, lit(ITEM_LINE_PATTERN), 1)


def rule_name(raw_item: Column) -> Column:
    """Lowercase the item text and strip its brand suffix."""
    return regexp_replace(lower(raw_item), BRAND_SUFFIX_PATTERN, "")


rule_standardizer = RuleBasedStandardizer(rule_name)


def precomputed_embedder(
    item_vectors: DataFrame, dimension: int = EMBEDDING_DIM
) -> Embedder:
    """Build an embedder that looks up texts by exact match in a table of precomputed vectors.

    The vector table is filtered before the join, so a lookup doesn't shuffle the whole table.
    """

    def lookup_vectors(texts_df: DataFrame) -> DataFrame:
        texts_df, can_broadcast = materialize_and_check_broadcast(texts_df)
        if can_broadcast:
            filtered_vectors = item_vectors.join(
                broadcast(texts_df.select("raw_item")), "raw_item", "left_semi"
            )
        else:
            filtered_vectors = prefilter_by_key_bitmap(
                item_vectors, texts_df, "raw_item"
            )
        return texts_df.join(filtered_vectors, "raw_item", "left")

    return Embedder("recorded vectors", dimension, lookup_vectors)


def trigram_embedder() -> Embedder:
    """Build a hashed character-trigram embedder. It ignores case and punctuation and is not semantic."""
    return adapters.embedder(
        "hashed trigrams", TRIGRAM_BUCKETS, trigram_vectors, batch_size=1024
    )


def count_trigrams(text: Column) -> Column:
    """Return the number of trigrams that `trigram_vectors` extracts from the text."""
    return length(trim(regexp_replace(lower(text), r"[^\p{L}\p{N}]+", " ")))


def trigram_vectors(texts: list[str]) -> np.ndarray:
    """Return each text's L2-normalized trigram counts, bucketed by the first byte of the trigram's MD5.

    Trigrams are taken from the lowercased words, joined and padded with single spaces. A text
    with no words gets the zero vector.
    """
    padded = [f" {' '.join(WORD_PATTERN.findall(text.lower()))} " for text in texts]
    joined = "".join(padded)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
    text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in padded])
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_codes = sum(
        code_points[starts + offset] << (offset * CODE_POINT_BITS)
        for offset in range(3)
    )

    _, first_indices, inverse_indices = np.unique(
        trigram_codes, return_index=True, return_inverse=True
    )
    digests = [_md5(joined[start : start + 3]) for start in starts[first_indices]]
    buckets = np.array([digest[0] for digest in digests], np.int64)[inverse_indices]

    flat_indices = text_indices[starts] * TRIGRAM_BUCKETS + buckets
    counts = np.bincount(flat_indices, minlength=len(texts) * TRIGRAM_BUCKETS).reshape(
        len(texts), -1
    )
    return (
        counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def _md5(text: str) -> bytes:
    return hashlib.md5(text.encode(), usedforsecurity=False).digest()


def offline_backends(embedder: Embedder | None = None) -> Backends:
    """Return offline backends for all stages, using the trigram embedder by default."""
    return Backends(
        pdf_reader=read_text_layer,
        ocr=read_picture,
        item_extractor=item_line_names,
        embedder=embedder or trigram_embedder(),
        standardizer=rule_standardizer,
    )

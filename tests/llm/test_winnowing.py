"""Test winnowing against a reference implementation that rehashes every k-gram and scans every window."""

import random
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import col

from itemflow.llm.ranges import with_next_document
from itemflow.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    shared_positions,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_annotations,
    generate_text,
    words,
)
from tests.support import collect_dicts


def brute_force(text, k, window):
    def hash_kgram(token_hashes):
        unsigned = reduce(
            lambda acc, token_hash: (acc << 1 | acc >> 63) % 2**64 ^ token_hash,
            token_hashes,
            0,
        )
        return unsigned - 2**64 * (unsigned >> 63)

    text_words = words((text or "").lower())
    if not text_words:
        return {"hashes": [], "positions": []}
    split_single_word = len(text_words) == 1 and k + window > 2
    tokens = [
        token
        for word in text_words
        for token in (word if split_single_word or len(word) > 24 else [word])
    ]
    padding = [0] * (k - 1)
    hashes = (
        padding
        + [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
        + padding
    )
    kgram_hashes = [
        hash_kgram(hashes[start : start + k]) for start in range(len(hashes) - k + 1)
    ]
    unpadded_indices = range(k - 1, len(tokens))
    windows = (
        unpadded_indices[max(start, 0) : start + window]
        for start in range(1 - window, len(unpadded_indices))
    )
    boundary_count = min(k + window - len(tokens), k - 1)
    boundary_indices = {
        *range(k - 1 - boundary_count, k - 1),
        *range(len(tokens), len(tokens) + boundary_count),
    }
    selected = sorted(
        boundary_indices
        | {
            min(indices, key=lambda i: (kgram_hashes[i], -i))
            for indices in windows
            if indices
        }
    )
    return {
        "hashes": [kgram_hashes[i] for i in selected],
        "positions": [max(i - k + 1, 0) for i in selected],
    }


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 3), (64, 1), (1, 1)])
def test_fingerprints_match_brute_force(spark, k, window):
    rng = random.Random(k)
    texts_with_ties = [
        " ".join(rng.choices("aab", k=length)) for length in range(0, 90, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *texts_with_ties,
        "same " * 40,
        generate_text(1, 20_000),
        f"a {'😀' * 24} {'😀' * 25} b",
        " alone\n",
    ]
    for _, text, actual in collect_annotations(
        fingerprint_documents(documents(spark, enumerate(texts)), k, window),
        "fingerprint",
    ):
        assert actual == brute_force(text, k, window)


def test_shared_positions_finds_overlap_at_guarantee_threshold(spark):
    pairs = [
        (
            start,
            f"{generate_text(f'a{start}', start)} {generate_text(start, 12)} x",
            f"y {generate_text(start, 12)} {generate_text(f'b{start}', 30)}",
        )
        for start in range(100)
    ]
    pairs_df = spark.createDataFrame(pairs, "start int, first string, second string")
    matches_col = shared_positions(
        fingerprint(col("first")), fingerprint(col("second"))
    )
    for start, matches in pairs_df.select("start", matches_col).collect():
        assert matches and all(start <= match.first <= start + 7 for match in matches)
        assert all(match.first - start == match.second - 1 for match in matches)


def test_jaccard_similarity_ranges_from_zero_to_one(spark):
    text = generate_text(1, 400)
    other_texts = [
        text.upper(),
        f"{generate_text(1, 300)} {generate_text(2, 100)}",
        generate_text(3, 400),
        "",
    ]
    pairs = [*((text, other) for other in other_texts), ("", None)]
    left = fingerprint(col("a"))
    right = fingerprint(col("b"))
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    scores, is_equal = zip(
        *pairs_df.select(
            jaccard_similarity(left, right),
            format_fingerprint(left) == format_fingerprint(right),
        ).collect()
    )
    assert scores == (1, pytest.approx(0.6, abs=0.1), 0, 0, 1) and is_equal == (
        True,
        False,
        False,
        False,
        True,
    )


def test_short_and_unspaced_texts_partially_match_their_revisions(spark):
    # Synthetic CJK text, which has no spaces between words.
    unspaced = "".join(map(chr, random.Random(3).sample(range(0x4E00, 0x9FFF), 2_000)))
    texts = [
        *(generate_text(length, length) for length in range(1, 41)),
        unspaced[:12],
        f"see {unspaced}",
        unspaced,
    ]
    pairs = [
        (text, text[: -(len(text) // 4)] + "#" * (len(text) // 4)) for text in texts
    ]
    pairs += [(text[::-1], revised[::-1]) for text, revised in pairs]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    scores = [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(fingerprint(col("a")), fingerprint(col("b")))
        ).collect()
    ]
    assert all(0 < score < 1 for score in scores)
    assert scores[-2:] == pytest.approx([0.75, 0.75], abs=0.05)


@pytest.mark.parametrize(
    "ids", [[7], [None, -(2**63), 3, 3, 2**63 - 2, 2**63 - 1], list(range(0, 900, 9))]
)
def test_with_next_document_pairs_consecutive_ids_with_wraparound(spark, ids):
    rows = [(doc_id, "same text") for doc_id in random.Random(0).sample(ids, len(ids))]
    paired_rows = collect_dicts(
        with_next_document(documents(spark, rows), next_id="doc_id")
    )
    pairs = [(row["doc_id"], row["next_id"]) for row in paired_rows]
    assert sorted(pairs, key=str) == sorted(zip(ids, ids[1:] + ids[:1]), key=str)

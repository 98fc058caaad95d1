"""Tests comparing substring deduplication with a brute-force index of all sliding windows."""

import random

import pytest

from itemflow.llm.substring_dedup import DIFFERENCE_COVERS, dedup_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_annotations,
    generate_text,
    words,
)
from tests.support import assert_same_rows


def brute_force(rows, window):
    def get_windows(doc_id, tokens):
        starts = range(len(tokens) - window + 1) if doc_id is not None else []
        return [(start, " ".join(tokens[start : start + window])) for start in starts]

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, passage in get_windows(doc_id, words(text)):
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            start
            for start, passage in get_windows(doc_id, tokens)
            if min_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, text, len(tokens), len(removed_positions), [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, window):
    result = collect_annotations(
        dedup_substrings(documents(spark, rows), window), "passages"
    )
    actual = [
        (
            *row,
            annotation["n_words"],
            annotation["n_removed"],
            words(annotation["text"]),
        )
        for *row, annotation in result
    ]
    assert_same_rows(actual, brute_force(rows, window))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_detects_window_length_passage_at_every_alignment(spark, either_path):
    rows = []
    for shift in range(31):
        for i, length in enumerate((50, 49)):
            passage = generate_text(f"{shift}/{length}", length)
            rows.append((4 * shift + i, f"{'x ' * (shift * 7 % 31)}{passage} x"))
            rows.append((1000 - 4 * shift - i, f"{'y ' * shift}{passage}"))
    assert_matches_brute_force(spark, sorted(rows), 50)


def test_edge_cases_match_brute_force(spark, like_a_cluster):
    passage = generate_text(1, 70)
    long_text = generate_text(2, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (-9, f"only a part, which holds anchors: {generate_text(1, 45)}"),
        (20, f"{passage} twice in the first holder {passage}"),
        (20, f"same id {passage}"),
        *[(21, passage.replace(" ", "\n\t"))] * 3,
        (21, generate_text(3, 60)),
        *((doc_id, passage) for doc_id in range(100, 160)),
        (30, passage.upper()),
        (31, long_text),
        (32, f"{long_text[:100_000]} edit {long_text[100_000:]}"),
        (33, "a " * 500),
        (2**62, "b " + "a " * 50 + "b"),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("window", [1, 5, 11])
def test_small_vocabulary_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(40))))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_preserves_whitespace_around_retained_words(spark):
    docs = documents(spark, [(1, "a b c"), (2, " Title:\n\na  b\nc\tand\r\nmore ")])
    annotations = {
        doc_id: annotation
        for doc_id, _, annotation in collect_annotations(
            dedup_substrings(docs, 3), "passages"
        )
    }
    assert annotations[2]["text"] == " Title:\n\nand\r\nmore " and annotations[2][
        "removed"
    ] == [{"start": 1, "end": 4}]
    assert annotations[1] == {
        "text": "a b c",
        "n_words": 3,
        "n_removed": 0,
        "removed": [],
    }

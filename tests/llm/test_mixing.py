"""Tests for source mixing: per-source targets, exponentially tilted sampling rates and rounding."""

import math
import random
from collections import Counter, defaultdict

import pytest

from itemflow.llm.mixing import cycled_weights, mix_documents, plan_mix
from itemflow.llm.reports import source_mix_report
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words
from tests.support import collect_dicts, read_stored_rows


def brute_force_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mix(plan_rows):
    """Assert that the mix meets each source's target without exceeding the copy limit.

    `plan_rows` holds each document's `source`, `text`, `size`, `source_size`, `target` and `copies`.
    """
    by_source = defaultdict(list)
    for row in plan_rows:
        assert row["size"] == len(words(row["text"])) and 0 <= row["copies"] <= 3
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in brute_force_targets(sizes).items():
        rows = by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in rows
        )
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert (
            abs(sampled_size - target)
            <= max(row["size"] for row in rows) / 2 + 1e-5 * target
        )


def make_skewed_rows():
    rng = random.Random(3)
    counts = {"": 2, "B": 150, "a": 30, "b": 40, "￿": 300, "😀": 20, None: 60}
    texts = [
        ("w " * int(rng.lognormvariate(3, 1) + 1), source)
        for source, n in counts.items()
        for _ in range(n)
    ]
    texts += [
        *((text, "a") for text in EDGE_CASE_TEXTS),
        (None, "wordless"),
        ("w " * 20_000, "B"),
    ]
    return [
        (doc_id or None, text, source) for doc_id, (text, source) in enumerate(texts)
    ]


def test_rates_are_exponentially_tilted_and_meet_targets(spark, either_path):
    docs = documents(spark, make_skewed_rows())
    plan_rows = collect_dicts(
        plan_mix(docs, cycled_weights(docs, (5, 2, 1))).select(
            "source", "text", "mix.*"
        )
    )
    assert len(plan_rows) == len(make_skewed_rows())
    assert_valid_mix(plan_rows)
    for source in {row["source"] for row in plan_rows}:
        rows = [row for row in plan_rows if row["source"] == source]
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            rows[0]["target"], rel=1e-5
        )
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
            for row in rows
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in rows
            if 1e-200 < row["rate"] < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_depends_on_seed_but_not_row_order(spark):
    def count_copies(rows, seed):
        result = mix_documents(
            documents(spark, rows), {"b": 1, None: 3, "a": 0}, budget=0.15, seed=seed
        )
        return Counter((row["doc_id"], row["source"]) for row in collect_dicts(result))

    rows = make_skewed_rows() + [(7000, "said twice", "b")] * 2
    copies = count_copies(rows, seed=0)
    assert copies == count_copies(rows[::-1], seed=0) != count_copies(rows, seed=1)
    assert {source for _, source in copies} == {"b", None} and max(copies.values()) == 3
    assert copies[7000, "b"] % 2 == 0


def test_report_meets_targets(spark, sample_dir):
    docs = {row["doc_id"]: row for row in read_stored_rows(sample_dir, "documents")}
    plan_rows = [
        docs[row["doc_id"]] | row
        for row in collect_dicts(source_mix_report(spark, sample_dir))
    ]
    assert len(plan_rows) == len(docs) and all(
        row["taken"] == row["size"] * row["copies"] for row in plan_rows
    )
    assert_valid_mix(plan_rows)

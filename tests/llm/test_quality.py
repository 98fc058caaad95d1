"""Tests for quality signals, checked against a pure-Python reference, and for rule-based filtering."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from itemflow.llm.quality import QualityRule, assess_quality, filter_by_quality
from itemflow.llm.reports import quality_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_annotations,
    get_executed_plan,
    generate_text,
    words,
)
from tests.support import collect_dicts, read_stored_rows


def brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "#", "\n", "😀 "], k=n))
        for n in range(0, 200, 5)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a a a",
        f"{generate_text(1, 60_000)} {generate_text(1, 30_000)}",
        "x" * 300_000,
    ]
    for _, text, signals in collect_annotations(
        assess_quality(documents(spark, enumerate(texts))), "quality"
    ):
        assert signals.items() >= brute_force(text).items()


def test_each_rule_rejects_violating_document(spark):
    lines = [generate_text(seed, 8) for seed in range(10)]
    cases = {
        "": generate_text(0, 10),
        "n_words": generate_text(0, 9),
        "repeat_ratio": f"{generate_text(1, 39)} {generate_text(1, 5)}",
        "mean_word_length": " ".join(
            f"{word * 3}" for word in words(generate_text(2, 20))
        ),
        "symbol_ratio": generate_text(3, 20).replace("the", "the#"),
        "capital_ratio": generate_text(4, 20).upper(),
        "stop_word_ratio": generate_text(5, 60).replace("the", "thy"),
        "letterless_ratio": f"{generate_text(6, 40)} {' '.join(map(str, range(100, 120)))}",
        "dup_line_ratio": "\nagain\nagain\n".join(lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}..." for line in lines),
    }
    for doc_id, _, signals in collect_annotations(
        assess_quality(documents(spark, enumerate(cases.values()))), "quality"
    ):
        assert ",".join(signals["broken_rules"]) == list(cases)[doc_id]
        assert signals["kept"] == (doc_id == 0)


def test_bounds_are_inclusive_and_rules_can_be_overridden(spark):
    docs = documents(
        spark,
        [(1, f"{generate_text(1, 45)} {generate_text(1, 5)}"), (2, "short"), (3, None)],
    )
    assert [row.doc_id for row in filter_by_quality(docs).collect()] == [1]
    assert [
        row.doc_id
        for row in filter_by_quality(docs, [QualityRule("n_words", 1, 1)]).collect()
    ] == [2]
    assert filter_by_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="beauty"):
        QualityRule("beauty")


def test_stop_word_rule_is_skipped_for_languages_without_stop_words(spark):
    docs = documents(spark, [(1, generate_text(5, 60).replace("the", "ja"))])
    assert filter_by_quality(docs.withColumn("lang", lit("fi"))).count() == 1
    assert filter_by_quality(docs.withColumn("lang", lit("en"))).isEmpty()
    assert filter_by_quality(docs.drop("lang")).isEmpty()


def test_report_is_single_projection_and_agrees_with_labels(spark, sample_dir):
    report = quality_report(spark, sample_dir)
    assert not re.search("Exchange|Generate|Python", get_executed_plan(report))
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(report)}
    for doc_id, row in rows_by_id.items():
        assert row.items() >= brute_force(texts[doc_id]).items()
        assert row["base_failed"] == (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in read_stored_rows(sample_dir, "labels")
    ]
    agreement = [
        row["kept"] == quality
        for row, quality in labelled_rows
        if not row["base_failed"]
    ]
    assert len(rows_by_id) == len(texts) and sum(agreement) >= 0.98 * len(agreement)

"""Tests for detecting and redacting PII and the terms that disclose it. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest

from itemflow.llm.pii import RedactionPolicy, sanitise, compute_term_disclosure
from itemflow.llm.reports import personal_data_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_annotations,
    get_executed_plan,
    generate_text,
    sha256,
)
from tests.support import collect_dicts, read_stored_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 12 <= len(terms) <= 19 and sum(terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_spans(pii, *kinds):
    return [
        (span["kind"], span["start"], span["end"])
        for span in pii["spans"]
        if span["kind"] in kinds
    ]


def test_identifiers_match_reference_regexes(spark):
    fragments = [
        "a",
        "_",
        "@b.c",
        "@",
        ".",
        "1",
        "255",
        "256",
        "0007",
        ".1.2",
        " ",
        "-",
        "+1 (555) ",
        "😀",
        "\n",
    ]
    fragments += ["4111 1111 1111 1111", "0000-0000-0000", "99999999999"]
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    rows = collect_annotations(sanitise(documents(spark, enumerate(texts))), "pii")
    assert {span["kind"] for _, _, pii in rows for span in pii["spans"]} >= set(
        REFERENCE_DETECTORS
    )
    for _, text, pii in rows:
        assert get_spans(pii, *REFERENCE_DETECTORS) == brute_force(text)
        assert pii["spans"] or pii["text"] == text


def test_redacts_long_texts_and_overlapping_matches(spark):
    expected = {
        "x" * 200_000 + " a@b.example": "x" * 200_000 + " [email]",
        "7" * 200_000 + " and 10.0.0.1": "7" * 200_000 + " and [ip]",
        "a@" + "b." * 50_000 + "c": "[email]",
        "😀 10.0.0.2;" * 5_000: "😀 [ip];" * 5_000,
        "call +0000 0000 0000﻿ now": "call [phone]﻿ now",
    }
    rows = collect_annotations(
        sanitise(documents(spark, enumerate(expected)), RedactionPolicy(min_texts=2)),
        "pii",
    )
    assert {text: pii["text"] for _, text, pii in rows} == expected


@pytest.fixture
def letters(spark):
    """Two terms that occur only near one address. Only the stem of `Quillfeather` is common."""
    pii_texts = [
        f"{generate_text(seed, 6)} Quillfeather of Zzyzx wrote from jo@mail.example"
        for seed in range(3)
    ]
    pii_texts[0] += f" {generate_text(9, 80)} ZZYZX!"
    clean_texts = [
        f"{generate_text(seed, 6)} quite a lot of people wrote from here"
        for seed in range(10, 47)
    ]
    duplicates = ["Unheardof is at al@mail.example"] * 5
    return documents(
        spark,
        [*enumerate(pii_texts + clean_texts), *((None, text) for text in duplicates)],
    )


def test_disclosing_terms_are_generalised_or_removed(letters, either_path):
    rows = collect_annotations(sanitise(letters, RedactionPolicy(min_texts=2)), "pii")
    texts = {doc_id: pii["text"] for doc_id, _, pii in rows}
    assert texts[1] == f"{generate_text(1, 6)} qui* of  wrote from [email]"
    assert (
        texts[0]
        == f"{generate_text(0, 6)} qui* of  wrote from [email] {generate_text(9, 80)} !"
    )
    assert texts[None] == "Unheardof is at [email]"
    assert len(rows) == 45 and sum(bool(pii["spans"]) for _, _, pii in rows) == 8
    redacted_terms = {
        text[start:end]
        for _, text, pii in rows
        for _, start, end in get_spans(pii, "term")
    }
    assert redacted_terms == {"Quillfeather", "Zzyzx", "ZZYZX"}


def test_disclosure_is_mutual_information_over_information_content(letters):
    scores = dict(compute_term_disclosure(letters).collect())
    assert scores["quillfeather"] == scores["zzy*"] == pytest.approx(1)
    assert (
        scores["wrote"]
        == scores["qui*"]
        == pytest.approx(math.log(45 * 3 / (3 * 40)) / math.log(45 / 3))
    )
    assert scores["unheardof"] == pytest.approx(1) and not {"example", "people"} & set(
        scores
    )


def test_term_disclosure_is_maximum_over_cooccurring_entities(spark, either_path):
    rng = random.Random(5)
    emails = [f"u{int(rng.paretovariate(0.5))}@mail.example" for _ in range(150)] + [
        ""
    ] * 50
    records = [
        (email, {"dear", *(f"w{rng.randrange(30):02}x" for _ in range(3))})
        for email in emails
    ]
    docs = documents(
        spark, enumerate(" ".join([*sorted(terms), email]) for email, terms in records)
    )

    def compute_disclosure(term, entity):
        information_content = math.log(len(records) / emails.count(entity))
        cooccurring_emails = [email for email, terms in records if term in terms]
        return (
            1
            + math.log(cooccurring_emails.count(entity) / len(cooccurring_emails))
            / information_content
        )

    result = compute_term_disclosure(docs)
    scores = dict(result.collect())
    for term in {term for email, terms in records if email for term in terms}:
        expected = max(
            compute_disclosure(term, email)
            for email, terms in records
            if email and term in terms
        )
        assert scores[term] == pytest.approx(expected, abs=1e-9)
    assert "SortMergeJoin [term" in get_executed_plan(
        result
    ) and "BroadcastHashJoin [term" not in get_executed_plan(result)


def test_term_seen_only_with_single_mention_is_redacted_by_default(spark):
    texts = [
        "Mail Ms Quillfeather at jo@mail.example",
        "Mail Ms Quick at home",
        "Unheardof and clean",
    ]
    rows = collect_annotations(sanitise(documents(spark, enumerate(texts))), "pii")
    assert sorted(pii["text"] for _, _, pii in rows) == sorted(
        ["Mail Ms qui* at [email]", *texts[1:]]
    )


def test_cooccurrence_ignores_distance_from_identifier(spark):
    body = "and so on " * 500
    texts = [
        f"Quillfeather {body}jo@mail.example",
        "Quillfeather jo@mail.example",
        f"Quite {body}",
        "Quiet",
    ]
    docs = documents(spark, enumerate(texts))
    assert dict(compute_term_disclosure(docs).collect())[
        "quillfeather"
    ] == pytest.approx(1)
    redacted_texts = {
        doc_id: pii["text"]
        for doc_id, _, pii in collect_annotations(sanitise(docs), "pii")
    }
    assert redacted_texts == dict(
        enumerate([f"qui* {body}[email]", "qui* [email]", *texts[2:]])
    )


def test_redacted_terms_match_brute_force_pair_counts(spark):
    rng = random.Random(8)
    records = []
    for number in range(120):
        people = [int(rng.paretovariate(0.4)) % 90 for _ in range(rng.randrange(4))]
        emails = {
            f"{prefix}{person}@mail.example" for person in people for prefix in "ab"
        }
        terms = {f"n{person}" for person in people if rng.random() < 0.8} | {
            f"w{rng.randrange(60)}"
        }
        records.append((emails, terms | {str(number)}))

    def compute_disclosure(term, entity):
        has_entity = [entity in emails for emails, terms in records if term in terms]
        information_content = math.log(
            len(records) / sum(entity in emails for emails, _ in records)
        )
        return 1 + math.log(sum(has_entity) / len(has_entity)) / information_content

    disclosing_terms = {
        term
        for emails, terms in records
        for term in terms
        for email in emails
        if compute_disclosure(term, email) > 0.8
    }
    docs = documents(
        spark,
        enumerate(
            (" " * 300).join(sorted(emails | terms)) for emails, terms in records
        ),
    )
    for doc_id, text, pii in collect_annotations(
        sanitise(docs, RedactionPolicy(max_disclosure=0.8)), "pii"
    ):
        emails, terms = records[doc_id]
        assert (
            not emails
            or {text[start:end] for _, start, end in get_spans(pii, "term")}
            == terms & disclosing_terms
        )


def test_term_cooccurring_in_two_texts_is_redacted_in_documents_without_identifiers(
    spark, either_path
):
    expected = {
        "Quillfeather is at jo@mail.example": "qui* is at [email]",
        "Ask Quillfeather at jo@mail.example": "Ask qui* at [email]",
        "😀 Ask QUILLFEATHER, ask Zzyzx": "😀 Ask qui*, ask Zzyzx",
        "Zzyzx is at al@mail.example": " is at [email]",
        "Ask at home, it is quiet": "Ask at home, it is quiet",
    }
    texts = [*expected] * 2 + ["Ask at home, it is quiet"] * 190
    rows = collect_annotations(
        sanitise(
            documents(spark, enumerate(texts)), RedactionPolicy(max_disclosure=0.8)
        ),
        "pii",
    )
    assert len(rows) == 200 and {(text, pii["text"]) for _, text, pii in rows} == set(
        expected.items()
    )


def test_report_hashes_and_counts_identifier_spans(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    rows = collect_dicts(personal_data_report(spark, sample_dir))
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force(texts[row["doc_id"]])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert row["base_sha256"] == sha256(",".join(formatted_spans))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in REFERENCE_DETECTORS
        )
        assert set(formatted_spans) <= set(row["spans"].split(",")) and bool(
            formatted_spans
        ) == bool(row["spans"])

"""Tests for line deduplication and its LSM-style index of sorted runs."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from itemflow.llm.buckets import get_bucket_count
from itemflow.llm.line_dedup import (
    HASH_COLUMN,
    LineIndex,
    dedup_lines,
    drop_frequent_lines,
    hash_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_annotations,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_same_rows

FOOTER = "Subscribe to our Newsletter"


def brute_force(rows):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, text, text and "\n".join(retained_lines), len(lines), len(
            lines
        ) - len(retained_lines)


def flat(df):
    return [
        (doc_id, text, *annotation.values())
        for doc_id, text, annotation in collect_annotations(df, "lines")
    ]


def test_edge_cases_match_brute_force(spark, either_path):
    in_two_docs = generate_text(1, 5)
    exactly_20 = "😀" * 20
    only_19 = "x" * 19
    accented = "ÉCOLE NORMALE SUPÉRIEURE"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (
            20,
            f"{FOOTER}\nown line\n{FOOTER}\n{in_two_docs}\n{in_two_docs}\n{in_two_docs}",
        ),
        (21, f"\x0b {FOOTER.upper()}\t\r\n{exactly_20}\n{only_19}\n{accented}"),
        (22, f"{FOOTER} \n{exactly_20}\n{only_19}\n{accented}\n"),
        *[(23, f"{in_two_docs}\n{FOOTER}")] * 3,
        (23, f"same id, other text\n\n{exactly_20}\n{only_19}\n{accented.lower()}"),
        (None, FOOTER),
        (None, f"no id either\n{FOOTER}"),
        (
            -5,
            "\n".join(
                FOOTER if number % 2 else f"line {number}" for number in range(60_000)
            ),
        ),
        (2**62, f"{FOOTER}\nthe keeper keeps both\n{FOOTER}"),
    ]
    assert_same_rows(flat(dedup_lines(documents(spark, rows))), brute_force(rows))


def test_index_compacts_and_can_be_reopened(spark, tmp_path):
    rng = random.Random(0)
    lines = [generate_text(seed, 5) for seed in range(60)]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=4))) for doc_id in range(40)]
    run_counts = []
    for batch in range(4):
        index = LineIndex(spark, str(tmp_path / "it's an index"), fanout=2)
        index.add(hash_lines(documents(spark, rows[batch::4])))
        run_counts.append(index.runs_per_level)
    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1]] and index.batches == 4
    for run_dir in (tmp_path / "it's an index" / "runs").iterdir():
        files = list(run_dir.glob("*.parquet"))
        hashes = [pq.read_table(file)[HASH_COLUMN].to_pylist() for file in files]
        assert len(files) <= get_bucket_count(spark) and hashes == [
            sorted(bucket) for bucket in hashes
        ]

    docs = documents(spark, rows)
    assert_same_rows(
        flat(drop_frequent_lines(docs, hash_lines(docs), index.frequent())),
        brute_force(rows),
    )
    assert (
        index.frequent(1).count()
        == hash_lines(docs).select(HASH_COLUMN).distinct().count()
    )
    plan = get_executed_plan(index.frequent())
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_batch_retried_after_failed_commit_is_counted_once(
    spark, tmp_path, monkeypatch
):
    lines = hash_lines(documents(spark, [(1, FOOTER), (2, FOOTER)]))
    failing_index = LineIndex(spark, str(tmp_path))
    monkeypatch.setattr(failing_index, "_commit", lambda **_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_index.add(lines)

    index = LineIndex(spark, str(tmp_path))
    assert index.frequent(1).isEmpty()
    index.add(lines)
    assert index.frequent(3).isEmpty() and index.frequent(2).first().keeper == 2

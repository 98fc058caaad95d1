"""Tests for splitting documents into contiguous shards of roughly equal byte size."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from itemflow.llm.reports import shard_report
from itemflow.llm.reports_sql import SHARD_ASSIGNMENTS
from itemflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_annotations,
    get_executed_plan,
)
from tests.support import assert_matches_sql, collect_dicts, read_stored_rows


def make_skewed_rows():
    rng = random.Random(5)
    rows = [
        (rng.randrange(-(2**63), 2**63), "é" * rng.randrange(500)) for _ in range(300)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS), *((None, text) for text in EDGE_CASE_TEXTS)]
    return [*rows, *[(3, "again")] * 150, (4, "x" * 40_000)]


@pytest.mark.parametrize("shards", [1, 7, 1000])
def test_shards_are_contiguous_and_balanced(spark, shards):
    assignments = collect_annotations(
        assign_shards(documents(spark, make_skewed_rows()), shards), "placement"
    )
    assignments.sort(key=lambda row: row[2]["offset"])
    assert Counter(row[:2] for row in assignments) == Counter(make_skewed_rows())
    ids = [doc_id for doc_id, _, _ in assignments]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))

    sizes = [len((text or "").encode()) + 16 for _, text, _ in assignments]
    offset, next_slot, shard_bytes = 0, Counter(), Counter()
    for size, (_, _, placement) in zip(sizes, assignments):
        shard = (2 * offset + size) * shards // (2 * sum(sizes))
        assert placement == {
            "size": size,
            "offset": offset,
            "shard": shard,
            "slot": next_slot[shard],
        }
        offset += size
        next_slot[shard] += 1
        shard_bytes[shard] += size
    assert all(
        abs(shard_bytes[shard] - offset / shards) <= max(sizes)
        for shard in range(shards)
    )


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(documents(spark, make_skewed_rows()), str(tmp_path / "out"), 3)
    counts = []
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        counts.append(len(slots))
    assert sum(counts) == len(make_skewed_rows()) and min(counts) > 0


def test_report_matches_reference_sql_with_single_shuffle(spark, sample_dir):
    report = shard_report(spark, sample_dir)
    assert get_executed_plan(report).count("Exchange") == 1
    assert_matches_sql(
        report.select("doc_id", "size", "shard", "slot"), SHARD_ASSIGNMENTS, sample_dir
    )
    checksums = {
        row["doc_id"]: zlib.crc32(row["text"].encode())
        for row in read_stored_rows(sample_dir, "documents")
    }
    assert {
        row["doc_id"]: row["text_crc32"] for row in collect_dicts(report)
    } == checksums

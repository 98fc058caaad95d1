"""Tests for streaming state recovery after a restart and idempotent micro-batch replay."""

import os
import signal
import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from itemflow.plans import streams, streams_sql
from itemflow.sources.tables import Table
from itemflow.streaming import discovery, monitors
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    point,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Run a stream that fails between its table write and its checkpoint commit, forcing a replay."""

    def run(start_stream):
        original_append = Table.append

        def append_and_fail(self, df, batch):
            written = original_append(self, df, batch)
            if batch:
                raise OSError("power cut")
            return written

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "append", append_and_fail)
            start_stream()

    return run


def make_landing_df(spark, *files):
    rows = [
        (seq, path, at(days=day), at(hours=seq), 0, None) for seq, path, day in files
    ]
    return make_df(spark, "landing_files", rows)


def test_seen_paths_and_latest_timestamp_survive_restart(
    spark, tmp_path, crash_after_writing
):
    source_table = Table(spark, tmp_path, "landing_files")
    discovered_table = Table(spark, tmp_path, "discovered_files")
    ages_table = Table(spark, tmp_path, "file_ages")
    jobs = [
        lambda: discovery.discover_files(
            source_table.read_stream(), discovered_table
        ).awaitTermination(),
        lambda: discovery.flag_late_files(
            source_table.read_stream(), ages_table, 10
        ).awaitTermination(),
    ]
    source_table.append(make_landing_df(spark, (3, "a", 99), (1, "a", 20), (2, "b", 0)))
    for job in jobs:
        job()
    source_table.append(make_landing_df(spark, (4, "b", 99), (5, "c", 10), (6, "d", 9)))
    for job in jobs:
        crash_after_writing(job)
        job()

    assert [row[:2] for row in collect_sorted_tuples(discovered_table.read())] == [
        (1, "a"),
        (2, "b"),
        (5, "c"),
        (6, "d"),
    ]
    assert collect_sorted_tuples(
        ages_table.read().drop("modification_time", "file_path")
    ) == [
        (1, None, False),
        (2, at(days=20), True),
        (5, at(days=20), False),
        (6, at(days=20), True),
    ]


def test_running_stream_deduplicates_texts_across_batches(spark, tmp_path):
    source_table = Table(spark, tmp_path, "extracted_items")
    texts_table = Table(spark, tmp_path, "item_texts")
    vectors_df = make_df(spark, "item_vectors", [("a", point())])
    batches = [
        [(2, 0, "a"), (1, 5, "a"), (1, 4, "a")],
        [(3, 0, "a")],
        [(4, 0, "a"), (4, 1, "")],
    ]
    query = discovery.discover_texts(
        source_table.read_stream(), vectors_df, texts_table, "50 milliseconds"
    )
    try:
        for batch in batches:
            source_table.append(
                make_df(spark, "extracted_items", [(*row, at()) for row in batch])
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(texts_table.read()) == [
        ("", 4, 1, at(), True),
        ("a", 1, 4, at(), False),
    ]
    assert texts_table.batches() == [1, 3]


@pytest.mark.parametrize(
    "job, source, fixed, statement",
    [
        (
            streams.stream_hourly_hit_rate,
            "invoice_items",
            [],
            streams_sql.HOURLY_HIT_RATE,
        ),
        (
            streams.stream_product_totals,
            "pending_writes",
            ["invoice_items"],
            streams_sql.PRODUCT_TOTALS,
        ),
        (
            streams.stream_unknown_item_queue,
            "extracted_items",
            ["item_vectors", "catalog_entries"],
            streams_sql.UNKNOWN_ITEMS,
        ),
    ],
    ids=["hit rate", "product totals", "unknown items"],
)
def test_aggregates_count_each_row_exactly_once(
    spark, awkward_dir, tmp_path, crash_after_writing, job, source, fixed, statement
):
    def read_rows(table_name):
        return [
            tuple(row.values()) for row in read_stored_rows(awkward_dir, table_name)
        ]

    input_dir = write_tables(
        tmp_path / "in", **{name: read_rows(name) for name in fixed}
    )
    source_table = Table(spark, input_dir, source)

    def append_and_run(batch_idx):
        source_table.append(
            make_df(spark, source, read_rows(source)[batch_idx::3]),
            0 if batch_idx == 1 else 5 + batch_idx,
        )
        return job(spark, input_dir, output_dir=tmp_path / "out")

    append_and_run(0)
    crash_after_writing(lambda: append_and_run(1))
    assert_matches_sql(append_and_run(2), statement, awkward_dir)


@pytest.mark.parametrize(
    "job, source, size, statement",
    [
        (
            streams.stream_discover_files,
            "landing_files",
            "files_per_batch",
            streams_sql.DISCOVERED_FILES,
        ),
        (
            streams.stream_skip_old_files,
            "landing_files",
            "files_per_batch",
            streams_sql.FILE_AGES,
        ),
        (
            streams.stream_new_item_texts,
            "extracted_items",
            "items_per_batch",
            streams_sql.FIRST_OCCURRENCES,
        ),
        (
            streams.stream_match_changes,
            "pending_entries",
            "additions_per_batch",
            streams_sql.MATCH_CHANGES,
        ),
    ],
    ids=["files", "ages", "texts", "matches"],
)
def test_interrupted_replay_resumes_without_copying_input(
    spark, sample_dir, tmp_path, crash_after_writing, job, source, size, statement
):
    job_kwargs = {
        "output_dir": tmp_path,
        size: len(read_stored_rows(sample_dir, source)) // 3 + 1,
    }
    crash_after_writing(lambda: job(spark, sample_dir, **job_kwargs))
    assert_matches_sql(job(spark, sample_dir, **job_kwargs), statement, sample_dir)
    assert_matches_sql(job(spark, sample_dir, **job_kwargs), statement, sample_dir)
    assert len(list(tmp_path.glob("*/_replay/ranges/*.json"))) == 3
    assert not list(tmp_path.glob("*/_replay/**/*.parquet"))


def test_known_items_add_no_state_rows_even_without_broadcast(
    spark, like_a_cluster, tmp_path
):
    source_table = Table(spark, tmp_path, "extracted_items")
    queue_table = Table(spark, tmp_path, "unknown_items")
    source_table.append(
        make_df(
            spark,
            "extracted_items",
            [(seq, 0, "known" if seq else "new", at()) for seq in range(500)],
        )
    )
    query = monitors.queue_unknown_items(
        source_table, make_df(spark, "item_vectors", [("new", point())]), queue_table
    )
    query.awaitTermination()
    assert [
        state["numRowsTotal"] for state in query.lastProgress["stateOperators"]
    ] == [1, 1]


def test_read_latest_scans_only_last_snapshot_and_later_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("itemflow.sources.tables.BATCHES_PER_SNAPSHOT", 3)
    table = Table(spark, tmp_path, "archived_files")
    for size, path in enumerate("abab"):
        table.append(make_df(spark, "archived_files", [(path, size, "")]))
        table.snapshot_if_due("file_path")
    latest_df = table.read_latest("file_path")
    assert collect_sorted_tuples(latest_df) == [("a", 2, ""), ("b", 3, "")]
    assert {Path(file).parts[-3:-1] for file in latest_df.inputFiles()} == {
        ("archived_files_snapshots.parquet", "batch=2"),
        ("archived_files.parquet", "batch=3"),
    }

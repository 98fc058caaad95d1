"""Test the side outputs that jobs write in addition to their returned result."""

import hashlib
import json
import os

import pytest
from itemflow.plans import catalog, matching, replies
from itemflow.sources import catalog_json
from itemflow.sources.landing import list_invoices, read_folder
from itemflow.sources.tables import Table, read_catalog
from tests.support import (
    at,
    make_df,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)


def index_by(key, rows):
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def link_tables(data_dir, folder, *table_names):
    for table_name in table_names:
        (folder / f"{table_name}.parquet").symlink_to(
            f"{data_dir}/{table_name}.parquet"
        )
    return str(folder)


def test_table_appends_batches_without_overwriting_rows(spark, tmp_path):
    table = Table(spark, tmp_path, "archived_files")
    assert (table.read_or_empty().count(), table.next_id("bytes_read", 1)) == (0, 1)
    table.create(make_df(spark, "archived_files", [("a", 1, ""), ("b", 2, "")]))
    for size in (7, 8):
        table.append(make_df(spark, "archived_files", [("a", size, "")]), batch=10)
    table.append(make_df(spark, "archived_files", []))

    assert table.batches() == [0, 10, 11]
    assert collect_sorted_tuples(table.read_latest("file_path")) == [
        ("a", 7, ""),
        ("b", 2, ""),
    ]
    assert table.next_id("bytes_read", 1) == 8
    assert spark.read.parquet(table.path).count() == 3
    with pytest.raises(FileExistsError):
        table.create(table.read())


def test_list_invoices_in_landing_folder(spark, tmp_path):
    for file_name in ("a b%20.PDF", "c.png", "d.txt", "pdf"):
        (tmp_path / file_name).write_bytes(b"\xff\x00")
        os.utime(tmp_path / file_name, (0, at().timestamp()))
    metadata = (at(), 2, hashlib.sha256(b"\xff\x00").hexdigest())
    files_df = read_folder(spark, str(tmp_path))
    assert collect_sorted_tuples(list_invoices(files_df)) == [
        ("a b%20.PDF", "pdf", *metadata),
        ("c.png", "png", *metadata),
    ]
    assert collect_sorted_tuples(list_invoices(files_df, ["txt"])) == [
        ("d.txt", "txt", *metadata)
    ]


def test_invalid_replies_are_recorded(spark, tmp_path):
    bodies = ['{"items": ["a"]}', '{"items": []}', "Sorry.", None]
    reply_rows = [(reply_id, at(), "", body) for reply_id, body in enumerate(bodies)]
    folder = write_tables(tmp_path, extraction_replies=reply_rows * 2)
    assert collect_sorted_tuples(
        replies.parse_extraction_replies(spark, folder, output_dir=folder)
    ) == [(0, 0, "a")]
    assert sorted(
        index_by("reply_id", read_stored_rows(folder, "invalid_replies"))
    ) == [2, 3]


def test_exported_documents_are_plain_json(spark, awkward_dir, tmp_path):
    catalog_json.write_documents(
        read_catalog(spark, awkward_dir), f"{tmp_path}/out", size=40
    )
    entries = sorted(
        read_stored_rows(awkward_dir, "catalog_entries"),
        key=lambda row: row["entry_id"],
    )
    expected_items = [
        {column: row[column] for column in catalog_json.NAME_COLUMNS} for row in entries
    ]
    documents = [
        json.loads(path.read_bytes()) for path in sorted(tmp_path.glob("out/*/*.json"))
    ]
    assert documents == [
        {"items": expected_items[:40]},
        {"items": expected_items[40:80]},
        {"items": expected_items[80:]},
    ]


def test_every_store_is_either_imported_or_rejected(spark, awkward_dir, tmp_path):
    catalog.import_legacy_stores(spark, awkward_dir, output_dir=tmp_path)
    imported_ids = {
        row["store_id"] for row in read_stored_rows(tmp_path, "legacy_entries")
    }
    rejected_by_id = index_by("store_id", read_stored_rows(tmp_path, "rejected_stores"))
    assert sorted([*imported_ids, *rejected_by_id]) == sorted(
        index_by("store_id", read_stored_rows(awkward_dir, "legacy_stores"))
    )


def test_every_llm_row_is_either_rebuilt_or_recorded_as_missing_vector(
    spark, awkward_dir, tmp_path
):
    catalog.rebuild_catalog_from_items(spark, awkward_dir, output_dir=tmp_path)
    outputs_by_source_id = index_by(
        "source_id",
        read_stored_rows(tmp_path, "catalog_entries")
        + read_stored_rows(tmp_path, "rows_without_vector"),
    )
    item_rows = read_stored_rows(awkward_dir, "invoice_items")
    assert set(outputs_by_source_id) == {
        row["id"] for row in item_rows if row["extraction_method"] == "LLM"
    }


def test_compaction_preserves_matches_and_is_idempotent(spark, awkward_dir, tmp_path):
    catalog.compact_catalog(spark, awkward_dir, output_dir=tmp_path)
    compacted_dir = link_tables(awkward_dir, tmp_path, "item_vectors")
    before_df, after_df = (
        matching.nearest_catalog_entry(spark, input_dir)
        for input_dir in (awkward_dir, compacted_dir)
    )
    assert collect_sorted_tuples(after_df) == collect_sorted_tuples(before_df)
    assert (
        catalog.compact_catalog(spark, compacted_dir).filter("n_removed > 0").isEmpty()
    )


def test_repair_changes_only_names_and_is_idempotent(spark, sample_dir, tmp_path):
    renames = collect_dicts(
        catalog.repair_fallback_names(spark, sample_dir, output_dir=tmp_path)
    )
    expected_entries = index_by(
        "entry_id", read_stored_rows(sample_dir, "catalog_entries")
    )
    for rename in renames:
        expected_entries[rename["entry_id"]]["processed_item_name"] = rename["new_name"]
    assert (
        renames
        and index_by("entry_id", read_stored_rows(tmp_path, "catalog_entries"))
        == expected_entries
    )

    name_mapping = {row["old_name"]: row["new_name"] for row in renames}
    column = "processed_item_description"
    expected_items = [
        row | {column: name_mapping.get(row[column], row[column])}
        for row in read_stored_rows(sample_dir, "invoice_items")
    ]
    assert index_by("id", read_stored_rows(tmp_path, "invoice_items")) == index_by(
        "id", expected_items
    )
    assert catalog.repair_fallback_names(spark, str(tmp_path)).isEmpty()

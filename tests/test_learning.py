"""Test that learning from a backlog in one batch matches processing its files sequentially."""

import random
from itertools import groupby

import pytest
from itemflow.plans import catalog, catalog_sql
from itemflow.runtime import BLOCK_BYTES
from tests.brute_force import BruteForceCatalog
from tests.support import (
    assert_same_rows,
    at,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def write_backlog(folder, files, vectors, entries=()):
    items = [
        (seq, pos, text, at())
        for seq, texts in enumerate(files)
        for pos, text in enumerate(texts)
    ]
    return write_tables(
        folder,
        extracted_items=items,
        item_vectors=vectors.items(),
        catalog_entries=entries,
    )


def test_merge_legacy_stores_matches_brute_force(spark, data_dir, tmp_path):
    reference_catalog = BruteForceCatalog.of(data_dir)
    expected = []
    store_entries = run_sql(
        f"{catalog_sql.STORE_ENTRIES} ORDER BY 1, 2", data_dir
    ).to_pylist()
    for store_id, rows in groupby(store_entries, lambda row: row["store_id"]):
        names, vectors = zip(
            *((row["processed_item_name"], row["embedding"]) for row in rows)
        )
        for position, (resolved_name, method, entry_id) in enumerate(
            reference_catalog.resolve(names, vectors)
        ):
            outcome = "added" if method == "LLM" else "matched"
            expected.append(
                (store_id, position, outcome, entry_id, names[position], resolved_name)
            )

    result_df = catalog.merge_legacy_stores(spark, data_dir, output_dir=tmp_path)
    assert_same_rows(collect_sorted_tuples(result_df), expected)
    merged_catalog = BruteForceCatalog.of(tmp_path)
    assert (merged_catalog.size, merged_catalog.labels) == (
        reference_catalog.size,
        reference_catalog.labels,
    )

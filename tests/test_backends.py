"""Test routing, batching and error isolation in the pluggable backends.

All document bytes, model responses and keys in this module are fake.
"""

import importlib
import io
import json
import sys
import urllib.error
import urllib.request
from dataclasses import replace
from http.client import RemoteDisconnected

import pytest
from pyspark.errors import PythonException

from itemflow.backends import BackendUnavailable, adapters
from itemflow.backends.offline import offline_backends
from itemflow.operators.documents import read_text
from itemflow.plans import catalog, catalog_sql, matching
from tests import brute_force
from tests.support import (
    at,
    make_df,
    run_sql,
    read_stored_rows,
    collect_sorted_tuples,
)

TRANSIENT_ERRORS = [
    429,
    500,
    504,
    TimeoutError(),
    ConnectionResetError(),
    RemoteDisconnected(),
    urllib.error.URLError(""),
]


def make_landing_rows(content_by_path):
    return [
        (seq, path, at(), at(), 1, content)
        for seq, (path, content) in enumerate(content_by_path.items())
    ]


def test_ocr_runs_only_on_files_without_extracted_text(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def fake_read_pages(content):
        return {b"layer": ["one", "", "two "], b"blank": [" "], b"ill-typed": 5}[
            content
        ]

    def fake_ocr(content):
        with call_log_path.open("ab") as log:
            log.write(content + b"\n")
        return {b"blank": " seen\n", b"picture": "pixels", b"ill-typed": "rescued"}[
            content
        ]

    contents = [b"layer", b"blank", b"broken", b"ill-typed", b"picture", b"other", None]
    file_names = ["a.pdf", "b.pdf", "c.pdf", "d.pdf", "e.PNG", "f.txt", "g.pdf"]
    files_df = make_df(
        spark, "landing_files", make_landing_rows(dict(zip(file_names, contents)))
    )
    readers = {
        "pdf_reader": adapters.pdf_reader(fake_read_pages),
        "ocr": adapters.ocr(fake_ocr),
    }
    texts_df = read_text(files_df, replace(offline_backends(), **readers)).filter(
        "invoice_text <> ''"
    )
    assert collect_sorted_tuples(
        texts_df.select("file_path", "invoice_text", "text_method")
    ) == [
        ("a.pdf", "one\ntwo", "pdf"),
        ("b.pdf", "seen", "ocr"),
        ("d.pdf", "rescued", "ocr"),
        ("e.PNG", "pixels", "ocr"),
    ]
    assert sorted(call_log_path.read_text().split()) == [
        "blank",
        "broken",
        "ill-typed",
        "picture",
    ]


@pytest.mark.parametrize("error", [ImportError, BackendUnavailable])
def test_unavailable_backend_fails_job(spark, error):
    def failing_ocr(_content):
        raise error("nothing will ever work")

    with pytest.raises(PythonException, match="nothing will ever work"):
        spark.createDataFrame([(b"x",)], "c binary").select(
            adapters.ocr(failing_ocr)("c")
        ).collect()


def test_backend_unavailable_imported_on_worker_fails_job(spark, pytestconfig):
    project_root = str(pytestconfig.rootpath)

    def failing_ocr(_content):
        sys.path.append(project_root)
        raise importlib.import_module("itemflow.backends").BackendUnavailable(
            "no licence"
        )

    with pytest.raises(PythonException, match="no licence"):
        spark.createDataFrame([(b"x",)], "c binary").select(
            adapters.ocr(failing_ocr)("c")
        ).collect()


def test_embedding_batch_failure_affects_only_failing_texts(spark):
    def fake_embed(texts):
        assert len(texts) <= 16
        if "13" in texts:
            raise ValueError
        return [[float(text)] for text in texts if text != "77"]

    texts_df = spark.range(100, numPartitions=2).selectExpr("string(id) AS raw_item")
    result = collect_sorted_tuples(
        adapters.embedder("test", 1, fake_embed, batch_size=16).embed(texts_df)
    )
    assert {row[0]: row[1] for row in result} == {
        str(n): None if n in (13, 77) else [n] for n in range(100)
    }
    assert [text for text, _, error in result if error] == ["13", "77"]


def test_embed_item_names_returns_trigram_vectors(spark, data_dir):
    texts = sorted(
        {row["raw_item"] for row in read_stored_rows(data_dir, "extracted_items")}
    )
    assert collect_sorted_tuples(matching.embed_item_names(spark, data_dir)) == [
        (text, len(brute_force.trigrams(text)), list(brute_force.trigram_vector(text)))
        for text in texts
    ]


def test_reembed_catalog(spark, data_dir, tmp_path):
    expected = [
        (entry_id, raw_name, processed_name, list(brute_force.trigram_vector(raw_name)))
        for entry_id, raw_name, processed_name, _ in map(
            dict.values, read_stored_rows(data_dir, "catalog_entries")
        )
    ]
    assert collect_sorted_tuples(
        catalog.reembed_catalog(spark, data_dir, output_dir=tmp_path)
    ) == sorted(expected)
    # Jobs that read the output directory pick up its embedding dimension.
    compacted_df = catalog.compact_catalog(spark, str(tmp_path))
    assert compacted_df.count() == len({tuple(row[3]) for row in expected})


def test_import_catalog_json_recomputes_embeddings(spark, data_dir):
    audit_rows = run_sql(catalog_sql.STORE_AUDIT, data_dir).to_pylist()
    metadata_by_store = {
        row["store_id"]: row["metadata_json"]
        for row in read_stored_rows(data_dir, "legacy_stores")
    }
    name_rows = [
        (store_id, position, item["raw_item_name"], item["processed_item_name"])
        for store_id in sorted(row["store_id"] for row in audit_rows if row["n_names"])
        for position, item in enumerate(
            json.loads(metadata_by_store[store_id])["items"]
        )
    ]
    assert collect_sorted_tuples(catalog.import_catalog_json(spark, data_dir)) == [
        (entry_id, *row, list(brute_force.trigram_vector(row[2])))
        for entry_id, row in enumerate(name_rows)
    ]

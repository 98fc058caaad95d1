"""End-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, generate_text, sha256
from tests.support import assert_same_rows, collect_dicts

FOOTER = "A footer that the whole site shares"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, generate_text(doc_id, 60), "abc"[doc_id % 3]) for doc_id in range(24)
    ]
    low_quality = [
        (30, None, "a"),
        (31, "too short", None),
        (32, generate_text(32, 60).replace(" ", " | "), "b"),
    ]
    with_footer = [
        (40, f"{generate_text(0, 60)}\n{FOOTER}", "a"),
        (41, f"{FOOTER}\n{generate_text(41, 60)}", "b"),
    ]
    canonical_footer_doc = (42, f"{generate_text(42, 53)}\n{FOOTER}", "c")
    low_quality_with_footer = (43, f"{FOOTER}\n{'#### ' * 20}", "c")
    rows = [
        *clean,
        clean[5],
        *low_quality,
        *with_footer,
        canonical_footer_doc,
        low_quality_with_footer,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    def read_stage_output(stage):
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert stage_df.columns == DOCUMENT_SCHEMA.names
        assert all(
            row["n_chars"] == len(row["text"]) for row in collect_dicts(stage_df)
        )
        return [
            tuple(row) for row in stage_df.select("doc_id", "text", "source").collect()
        ]

    assert_same_rows(
        read_stage_output("quality_rules"),
        [*clean, clean[5], *with_footer, canonical_footer_doc],
    )
    unique = [*clean, (41, generate_text(41, 60), "b"), canonical_footer_doc]
    assert_same_rows(
        read_stage_output("line_dedup"),
        [*unique, clean[5], (40, generate_text(0, 60), "a")],
    )
    assert_same_rows(read_stage_output("simhash_near_dedup"), unique)

    mixed = read_stage_output("source_mixing")
    assert set(mixed) < set(unique)
    for source, weight in {"a": 5, "b": 2, "c": 1}.items():
        assert sum(row[2] == source for row in mixed) == pytest.approx(
            len(unique) * weight / 8, abs=0.5
        )
    decoded = collect_dicts(result.select("doc_id", "decoded_sha256", "source"))
    assert_same_rows(
        decoded, [(doc_id, sha256(text), source) for doc_id, text, source in mixed]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids" in result.columns and result.isEmpty()

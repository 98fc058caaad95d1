"""Tests comparing chunk-table tokenisation with the SentencePiece library run on whole texts."""

import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from itemflow.llm.pieces import DEFAULT_MODEL_FILE, decode_documents, encode_documents
from itemflow.llm.reports import piece_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    sha256,
)
from tests.support import assert_same_rows, collect_dicts, read_stored_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
    )


@pytest.mark.parametrize("block_bytes", [300, 1 << 24])
def test_edge_case_encoding_and_decoding_match_sentencepiece(
    spark, library, block_bytes
):
    rng = random.Random(4)
    fragments = [
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        "the",
        "ing",
        "1",
        "é",
        "😀",
        "\U000e0001",
        ".",
        "\r",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=20)) for _ in range(200)),
    ]
    texts += [generate_text(1, 30_000), "ab" * 50_000, " " * 50_000]
    rows = [*enumerate(texts), (None, "no id"), (5, "same id"), (5, "same id")]
    result = decode_documents(
        encode_documents(documents(spark, rows), block_bytes=block_bytes)
    )
    encoded = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert_same_rows(
        collect_dicts(result.select("doc_id", "ids", "text")),
        [(*row, library.decode(row[1])) for row in encoded],
    )


def test_positions_are_never_shuffled(spark):
    plan = get_executed_plan(encode_documents(documents(spark, [(1, "a b")])))
    assert "Bucketed: true" in plan and plan.count("Exchange") == 2


def test_block_of_empty_texts_encodes_to_requested_special_tokens_only(spark):
    docs = documents(spark, [(1, None), (2, "")])
    assert [
        row.ids for row in encode_documents(docs, add_bos=True, add_eos=False).collect()
    ] == [[1], [1]]


def test_decodes_null_and_empty_arrays(spark, library):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, None, *library.encode("hi"), 2],)], "ids array<int>"
    )
    assert [row.text for row in decode_documents(ids_df).collect()] == [None, "", "hi"]


def test_rejects_model_with_pieces_spanning_words(spark, library, tmp_path):
    piece = "of▁the".encode()
    entry = b"\x0a" + bytes([len(piece)]) + piece + b"\x15" + struct.pack("<f", -1)
    (tmp_path / "phrases.model").write_bytes(
        library.serialized_model_proto() + b"\x0a" + bytes([len(entry)]) + entry
    )
    with pytest.raises(ValueError, match="span words"):
        encode_documents(documents(spark, []), str(tmp_path / "phrases.model"))


def test_report_matches_sentencepiece(spark, library, sample_dir):
    encoded = [
        (row["doc_id"], library.encode(row["text"], add_eos=True))
        for row in read_stored_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    ]
    assert_same_rows(collect_dicts(piece_report(spark, sample_dir)), expected)

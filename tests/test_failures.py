"""Test failure reasons, quarantine and retries for failed files. All hosts and keys are fake."""

from dataclasses import replace

import pytest
from itemflow.backends import adapters
from itemflow.operators.naming import standardize_texts
from itemflow.sources.tables import read_table
from tests.support import collect_sorted_tuples


def test_standardizer_falls_back_to_raw_text_only_for_failing_item(spark, monkeypatch):
    monkeypatch.setattr("itemflow.operators.naming.TEXTS_PER_BUNDLE", 4)
    standardizer = adapters.standardizer(
        lambda texts: {text: f"{12 // int(text)} each" for text in texts}
    )
    standardized_df = standardize_texts(
        spark.range(7).selectExpr("string(id) AS raw_item"), standardizer
    )
    assert collect_sorted_tuples(standardized_df) == [
        ("0", "0", True),
        *((str(n), f"{12 // n} each", False) for n in range(1, 7)),
    ]

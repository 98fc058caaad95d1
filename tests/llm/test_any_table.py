"""Tests for how every operator and stage handles empty input and extra columns."""

from functools import partial

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from itemflow.llm.line_dedup import dedup_lines
from itemflow.llm.mixing import plan_mix
from itemflow.llm.pieces import encode_documents
from itemflow.llm.pii import sanitise
from itemflow.llm.quality import assess_quality
from itemflow.llm.sharding import assign_shards
from itemflow.llm.simhash import group_near_duplicates
from itemflow.llm.substring_dedup import dedup_substrings
from itemflow.llm.winnowing import fingerprint_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_dicts

OPERATORS = {
    "lines": partial(dedup_lines, batches=1),
    "quality": assess_quality,
    "pii": sanitise,
    "mix": partial(plan_mix, weights={None: 1}),
    "passages": dedup_substrings,
    "fingerprint": fingerprint_documents,
    "ids": encode_documents,
    "placement": partial(assign_shards, shards=2),
}
INTERNAL_COLUMN_NAMES = "key _key _FOUND _salt _range _order _lines _mix _quality size count row root block words start".split()
EXTRA_COLUMNS = [*INTERNAL_COLUMN_NAMES, "a.b", "with `ticks`", *OPERATORS]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(1, 60)),
    *[(3, generate_text(2, 60))] * 2,
    (20, generate_text(3, 20_000)),
]


def make_documents_with_extra_columns(spark):
    return documents(spark, ROWS).withColumns(
        {name: lit(name) for name in EXTRA_COLUMNS}
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_operator_overwrites_only_its_output_column(spark, like_a_cluster, added):
    docs = make_documents_with_extra_columns(spark)
    result = OPERATORS[added](docs)
    assert (
        sorted({*result.columns, "text"}) == sorted(docs.columns)
        and result.columns.count(added) == 1
    )
    rows = collect_dicts(result)
    assert len(rows) == len(ROWS)
    assert all(
        (row[name] == name) == (name != added) for row in rows for name in EXTRA_COLUMNS
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_operator_handles_empty_input(spark, added):
    result = OPERATORS[added](documents(spark, []))
    assert added in result.columns and result.collect() == []


def test_near_duplicate_grouping_handles_extra_columns_and_empty_input(spark):
    assert group_near_duplicates(
        make_documents_with_extra_columns(spark)
    ).count() == len(ROWS)
    assert group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_preserves_extra_columns(spark, name):
    docs = make_documents_with_extra_columns(spark)
    result = dict(STAGES)[name](spark, docs, "")
    rows = collect_dicts(result)
    assert name == STAGES[-1][0] or result.dtypes == docs.dtypes
    assert rows and all(
        row[column] == column
        for row in rows
        for column in EXTRA_COLUMNS
        if column != "ids"
    )

"""Tests for reports whose full output can be checked against a DuckDB reference query."""

import pytest

from itemflow.llm import reports, reports_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        pytest.param(
            reports.repeated_line_report, reports_sql.DEDUPED_LINES, id="lines"
        ),
        pytest.param(
            reports.repeated_passage_report, reports_sql.DEDUPED_PASSAGES, id="passages"
        ),
    ],
)
def test_report_matches_reference_sql(spark, sample_dir, report, sql):
    assert_matches_sql(report(spark, sample_dir), sql, sample_dir)

"""Test the command-line interface."""

import json

import pytest

from itemflow import cli
from tests.support import at, make_invoice, read_stored_rows, collect_sorted_tuples


def test_backfill_watch_and_report_end_to_end(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir.mkdir()
    (landing_dir / "a.pdf").write_bytes(make_invoice("Bolt", "Nut"))
    cli.main(["backfill", str(landing_dir), warehouse_dir])
    (landing_dir / "b.png").write_bytes(make_invoice("BOLT", prefix="IMG:"))
    cli.main(["watch", str(landing_dir), warehouse_dir, "--once"])
    cli.main(
        [
            "run",
            "top_products_by_month",
            warehouse_dir,
            "count=1",
            "--save",
            f"{tmp_path}/top.parquet",
        ]
    )
    assert [
        (row["product"], row["n_invoices"]) for row in read_stored_rows(tmp_path, "top")
    ] == [("bolt", 2)]


def test_jobs_command_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(cli.jobs())
    assert all(description.endswith(".") for description in descriptions.values())

"""Test column functions on edge-case inputs."""

import sys
from datetime import date

import pytest
from pyspark.sql.functions import col

from itemflow.backends import offline
from itemflow.functions import paths, text, times
from tests.support import at, collect_dicts, session_settings


def apply(spark, column_fn, values, data_type="string"):
    input_df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {data_type}"
    )
    result_df = input_df.select(
        "place", column_fn(col("value")).alias("result")
    ).orderBy("place")
    return [row["result"] for row in collect_dicts(result_df)]


def assert_function_outputs(spark, column_fn, cases):
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


def test_local_path(spark):
    unchanged_cases = {
        path: path for path in ("hdfs://n/a.pdf", "file:a.pdf", "/x/file:/a%20b")
    }
    assert_function_outputs(
        spark,
        paths.local_path,
        {"file:/a/b": "/a/b", "file:///a/b": "/a/b", **unchanged_cases},
    )


def test_file_extensions(spark):
    no_extension_cases = dict.fromkeys(
        ["pdf", ".pdf", "..pdf", "a.", "/in.pdf/a", ""], ""
    )
    assert_function_outputs(
        spark,
        paths.file_extension,
        {"a.tar.PDF": "pdf", ".a.Png": "png", "a.pdf\n": "pdf\n", **no_extension_cases},
    )
    assert_function_outputs(
        spark, paths.is_monitored, {"x y.JPEG": True, "a.pdf ": False, "n.txt": False}
    )
    assert_function_outputs(
        spark,
        lambda path: paths.is_monitored(path, ["TIFF"]),
        {"a.tiff": True, "a.pdf": False},
    )


def test_strip_matches_python_whitespace_definition(spark):
    assert set(text.WHITESPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }
    padded = f"{text.WHITESPACE}\xe0 \xc5{text.WHITESPACE}"
    assert_function_outputs(
        spark, text.strip, {padded: "\xe0 \xc5", " \n": "", None: None}
    )


def test_join_pages_skips_only_null_and_empty_pages(spark):
    pages = [["a", "", None, " ", "b"], []]
    assert apply(spark, text.join_pages, pages, "array<string>") == ["a\n \nb", ""]


def test_rule_name(spark):
    cases = {
        "Bolt \t BRAND#7 x\nmore Brand#8": "bolt",
        " Brand#1": "",
        "Brand#1": "brand#1",
        "a\xa0Brand#1": "a\xa0brand#1",
        "a Brand#x ": "a brand#x ",
        "İΣ": "İΣ".lower(),
    }
    assert_function_outputs(spark, offline.rule_name, cases)


def test_utc_truncation_ignores_session_time_zone(spark):
    timestamps = [at(microseconds=-1), at(days=-20_000, minutes=61)]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        hours, days, months = (
            apply(spark, truncate_fn, timestamps, "timestamp")
            for truncate_fn in (times.utc_hour, times.utc_date, times.utc_month)
        )
    assert hours == [at(hours=-1), at(days=-20_000, hours=1)]
    assert days == [timestamp.date() for timestamp in timestamps]
    assert months == [date(2024, 2, 1), date(1969, 5, 1)]

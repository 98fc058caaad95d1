"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from itemflow.runtime import BLOCK_BYTES, BROADCAST_BYTES
from itemflow.schemas import EMBEDDING_DIM, SCHEMAS

CLUSTER_SETTINGS = {
    BROADCAST_BYTES: "0",
    BLOCK_BYTES: "12000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset):
    """Return the timestamp at the given offset from 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(**offset)


def point(*components):
    """Return a vector of the given components, zero-padded to EMBEDDING_DIM."""
    return [*components] + [0.0] * (EMBEDDING_DIM - len(components))


def make_invoice(*item_names, prefix="PDF:"):
    """Return the bytes of a synthetic plain-text invoice with one line item per name."""
    return (
        prefix + "\n".join(["INVOICE", *(f"1 x {name} @ 2.50" for name in item_names)])
    ).encode()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples, using the named table's schema."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _to_arrow_type(data_type)) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _to_arrow_type(data_type):
    return (
        pa.list_(_to_arrow_type(data_type[6:-1]))
        if data_type.startswith("array<")
        else ARROW_TYPES[data_type]
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder, **tables):
    Path(folder).mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), f"{folder}/{table_name}.parquet"
        )
    return str(folder)


def read_stored_rows(folder, table_name):
    """Read a Parquet table into a list of dicts without using Spark."""
    return pq.read_table(
        f"{folder}/{table_name}.parquet", partitioning=None
    ).to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_sort_key)


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame and the SQL result have the same column names, types and rows, in any row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that two collections of rows (tuples or dicts) are equal, ignoring row order."""
    actual, expected = (
        sorted(
            (tuple(row.values()) if isinstance(row, dict) else row for row in rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def _sort_key(row):
    return [(value is None, value) for value in row]

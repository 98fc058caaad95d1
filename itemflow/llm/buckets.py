"""Parquet datasets that are bucketed and sorted by one column, so that joins need not shuffle them.

Spark only reads bucketing metadata from its catalog. Each dataset is registered as an external
table just long enough to plan a read; dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from itemflow.runtime import get_shuffle_partitions


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at Spark's maximum bucket count."""
    return min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def write_bucketed(
    df: DataFrame, path: str, bucket_col: str, num_buckets: int
) -> DataFrame:
    """Write a new bucketed dataset and read it back. Each task writes one file per bucket it has rows for."""
    spark = df.sparkSession
    options = {
        "path": path,
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
    }
    with _temp_table_name(spark) as table:
        df.write.bucketBy(num_buckets, bucket_col).sortBy(bucket_col).saveAsTable(
            table, "parquet", **options
        )
        return spark.table(table)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, bucket_col: str, num_buckets: int
) -> DataFrame:
    """Read a dataset written by `write_bucketed` with the same bucket column and bucket count."""
    bucket_spec = f"CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {num_buckets} BUCKETS"
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet {bucket_spec} LOCATION :folder",
            {"folder": path},
        )
        return spark.table(table)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table = f"itemflow_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")

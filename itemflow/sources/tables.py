"""Append-only Parquet tables written in atomic batches.

A *data folder* contains one `<name>.parquet` per table. This can be a single file, a directory of
files or, as written by this module, a directory of `batch=<n>` partitions. Each batch is written
to a staging directory and then renamed into place, so readers never see a partial batch and
existing rows are never modified.
"""

import posixpath
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from itemflow.runtime import run_concurrently, new_scratch_path
from itemflow.schemas import SCHEMAS
from itemflow.sources.filesystem import FileSystem

BATCH_PREFIX = "batch="
BATCHES_PER_SNAPSHOT = 16


class Table:
    """A Parquet table in a data folder. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.name = name
        self.path = f"{str(folder).rstrip('/')}/{name}.parquet"
        self.schema = schema or StructType.fromDDL(SCHEMAS[name])
        self._files = FileSystem(spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, raising an error if the table does not exist."""
        return self._load(self.path)

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return (
            self.read()
            if self._files.exists(self.path)
            else _create_empty_df(self.spark, self.schema)
        )

    def read_newest_batch(self) -> DataFrame:
        """Read the latest batch, or the whole table if it is not partitioned by batch."""
        batches = self.batches()
        return (
            self._load(self._batch_path(batches[-1]))
            if batches
            else self.read_or_empty()
        )

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._batch_path, batches))

    def read_stream(self) -> DataFrame:
        """Stream existing and new Parquet files. A table batch is never split across micro-batches."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        # Use a glob pattern so the path can be either a single file or a directory.
        return reader.parquet(self.path.removesuffix("parquet") + "{parquet}")

    def read_latest(self, key: str) -> DataFrame:
        """Return the latest row per key by batch number, giving `append` upsert semantics.

        Only the latest snapshot and subsequent batches are read.
        """
        snapshots = self._snapshots()
        recent_batches = self._batches_since_snapshot()
        version_dfs = [
            snapshots.read_batches([batch]) for batch in snapshots.batches()[-1:]
        ]
        if recent_batches:
            version_dfs.append(self.read_batches(recent_batches))
        if not version_dfs:
            return self.read_or_empty()
        if len(version_dfs) == 1 and len(recent_batches) <= 1:
            return version_dfs[0].drop("batch")
        latest_row = max_by(struct(*self.schema.names), "batch").alias("row")
        return (
            reduce(DataFrame.union, version_dfs)
            .groupBy(key)
            .agg(latest_row)
            .select("row.*")
        )

    def snapshot_if_due(self, key: str) -> None:
        """Append a snapshot of the latest rows to `<name>_snapshots` every `BATCHES_PER_SNAPSHOT` batches.

        A snapshot has one row per key, so any Parquet reader can use it without deduplicating.
        """
        if (
            len(recent_batches := self._batches_since_snapshot())
            >= BATCHES_PER_SNAPSHOT
        ):
            self._snapshots().append(self.read_latest(key), batch=recent_batches[-1])

    def batches(self) -> list[int]:
        """Return the published batch numbers in ascending order."""
        names = [
            name
            for name in self._files.names(self.path)
            if name.startswith(BATCH_PREFIX)
        ]
        return sorted(int(name.removeprefix(BATCH_PREFIX)) for name in names)

    def highest(self, column: Column | str) -> Any:
        """Return the maximum of a column that is non-decreasing across batches, or None.

        Only the latest batch is read, falling back to a full scan if it is empty.
        """
        if not self._files.exists(self.path):
            return None
        max_value = self.read_newest_batch().agg(F.max(column)).first()[0]
        return (
            self.read().agg(F.max(column)).first()[0]
            if max_value is None
            else max_value
        )

    def next_id(self, column: str, start_id: int) -> int:
        """Return the maximum stored ID plus one, or `start_id` if the table is empty."""
        max_id = self.highest(column)
        return start_id if max_id is None else max_id + 1

    def create(self, df: DataFrame) -> DataFrame:
        """Write a new table and read it back. Raise `FileExistsError` if it already exists."""
        if self._files.exists(self.path):
            raise FileExistsError(self.path)
        return self.append(df)

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append a batch and read it back.

        Streaming queries pass an explicit batch number so that retries are idempotent.
        """
        target_path = self._batch_path(self._next_batch() if batch is None else batch)
        if not self._files.exists(target_path):
            staging_path = f"{self.path}/_staging/{uuid.uuid4().hex}"
            self.stage(df, staging_path)
            self._files.rename(staging_path, target_path)
        return self._load(target_path)

    def stage(self, df: DataFrame, folder: str) -> None:
        """Write the table's columns from `df` to a staging directory for `publish`."""
        df.select(*self.schema.names).write.parquet(folder)

    def publish(self, folder: str) -> None:
        """Move a staging directory into the table as its next batch."""
        self._files.rename(folder, self._batch_path(self._next_batch()))

    def _snapshots(self) -> "Table":
        return Table(
            self.spark,
            posixpath.dirname(self.path),
            f"{self.name}_snapshots",
            self.schema,
        )

    def _batches_since_snapshot(self) -> list[int]:
        last_snapshot_batch = max(self._snapshots().batches(), default=-1)
        return [batch for batch in self.batches() if batch > last_snapshot_batch]

    def _next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def _batch_path(self, batch: int) -> str:
        return f"{self.path}/{BATCH_PREFIX}{batch}"

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            path, recursiveFileLookup=True
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder using its declared schema."""
    return Table(spark, data_dir, name).read()


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog, or return an empty DataFrame if it has not been written yet."""
    return Table(spark, data_dir, "catalog_entries").read_or_empty()


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the named table's schema."""
    return _create_empty_df(spark, SCHEMAS[name])


def _create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    # limit(0) lets the optimizer treat this as an empty relation.
    return spark.createDataFrame([], schema).limit(0)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path in the shared scratch directory."""
    return str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark)


def save_tables(
    spark: SparkSession, output_dir: str | None, **tables: DataFrame
) -> list[DataFrame]:
    """Write each DataFrame as a new table named after its keyword and read the tables back."""
    folder = resolve_output_dir(spark, output_dir)

    def save_table(name: str) -> DataFrame:
        return Table(spark, folder, name, tables[name].schema).create(tables[name])

    return run_concurrently(spark, save_table, tables)

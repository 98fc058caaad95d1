"""Multi-table commits and crash recovery for the three ingestion tables."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    unix_micros,
    when,
)

from itemflow.backends.base import Embedder
from itemflow.runtime import run_concurrently
from itemflow.schemas import EMBEDDING_DIM
from itemflow.sources.filesystem import FileSystem
from itemflow.sources.tables import Table, resolve_output_dir, save_tables


@dataclass(frozen=True)
class CommitState:
    """Cumulative state required by the next commit. `newest_stamp` is in epoch microseconds."""

    next_item_id: int
    next_entry_id: int
    catalog_size: int
    last_file_seq: int | None
    newest_stamp: int | None


class Warehouse:
    """A data folder containing `catalog_entries`, `invoice_items` and `file_report`.

    A commit stages the rows for all tables, becomes durable with a single atomic rename, and is
    then published one table at a time. After a crash, `recover` publishes the remaining tables.
    Nothing is recomputed, so model calls are not repeated and a row is never matched against the
    catalog entry it created.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.catalog = Table(spark, folder, "catalog_entries")
        self.items = Table(spark, folder, "invoice_items")
        self.report = Table(spark, folder, "file_report")
        self._files = FileSystem(spark, self.folder)
        self._embedder_path = f"{self.folder}/_embedder.json"
        self._scanned: dict[str, CommitState] = {}

    def has_commit(self, name: str) -> bool:
        """Return whether the named commit has been published."""
        return self._files.exists(self._commit_path("published", name))

    def commit(
        self, name: str, dfs_by_table: Mapping[Table, DataFrame], state: CommitState
    ) -> None:
        """Append rows to the tables in one all-or-nothing commit and save the resulting `state`."""
        staging_path = self._commit_path("staged", uuid.uuid4().hex)
        self._files.make_folder(staging_path)

        def stage_table(table: Table) -> None:
            table.stage(dfs_by_table[table], f"{staging_path}/{table.name}")

        run_concurrently(self.spark, stage_table, dfs_by_table)
        self._files.rename(staging_path, self._commit_path("binding", name))
        self.recover()
        self._write_record(self._progress_path(), asdict(state))

    def progress(self) -> CommitState:
        """Return the latest commit state, scanning the tables only after a crash or an external append."""
        if self._files.exists(path := self._progress_path()):
            return CommitState(**json.loads(self._files.read_text(path)))
        if path not in self._scanned:
            self._scanned = {path: self._scan_progress()}
        return self._scanned[path]

    def _scan_progress(self) -> CommitState:
        mtime_micros = when(col("status") != "repeat", unix_micros("modification_time"))
        summary_dfs = [
            self.items.read_or_empty().agg(coalesce(F.max("id") + 1, lit(1))),
            self.catalog.read_or_empty().agg(
                coalesce(F.max("entry_id") + 1, lit(0)), count("*")
            ),
            self.report.read_or_empty().agg(F.max("file_seq"), F.max(mtime_micros)),
        ]
        return CommitState(
            *(
                value
                for row in run_concurrently(self.spark, DataFrame.first, summary_dfs)
                for value in row
            )
        )

    def recover(self) -> None:
        """Finish publishing any commits that are durable but not yet fully published."""
        for name in self._files.names(f"{self.folder}/_commits/binding"):
            commit_path = self._commit_path("binding", name)
            for table in (self.catalog, self.items, self.report):
                if self._files.exists(f"{commit_path}/{table.name}"):
                    table.publish(f"{commit_path}/{table.name}")
            self._files.rename(commit_path, self._commit_path("published", name))

    def start_catalog(self, entries_df: DataFrame, embedder: Embedder) -> DataFrame:
        """Create the catalog with all columns of `entries_df`, register its embedder and read it back."""
        [catalog_df] = save_tables(self.spark, self.folder, catalog_entries=entries_df)
        self.claim_embedder(embedder.name, embedder.dimension)
        return catalog_df

    def claim_embedder(self, name: str, dimension: int) -> None:
        """Register the catalog's first embedder and reject others, whose vectors are not comparable."""
        registered = self.embedder()
        requested = {"name": name, "dimension": dimension}
        if not registered:
            self._write_record(self._embedder_path, requested)
        elif registered != requested:
            raise ValueError(
                f"The catalog holds vectors of {registered}; re-embed it to use {requested}."
            )

    def check_embedder(self, embedder: Embedder) -> None:
        """Raise `ValueError` if the embedder is incompatible with the catalog. Nothing is written."""
        if self.embedder():
            self.claim_embedder(embedder.name, embedder.dimension)
            return
        entries_df = self.catalog.read_or_empty()
        if (
            entries_df.filter(array_size("embedding") == embedder.dimension).isEmpty()
            and not entries_df.isEmpty()
        ):
            raise ValueError(
                f"The catalog has no vector of {embedder.dimension} numbers; re-embed it first."
            )

    def check_apart_from(self, data_dir: str) -> None:
        """Raise `ValueError` if this warehouse's folder is the job's input directory."""
        if self._files.qualified(self.folder) == FileSystem(
            self.spark, data_dir
        ).qualified(str(data_dir)):
            raise ValueError(
                "A job never changes its input; give it another output folder."
            )

    def dimension(self) -> int:
        """Return the registered embedder's dimension, or `EMBEDDING_DIM` if there is none."""
        return self.embedder().get("dimension", EMBEDDING_DIM)

    def embedder(self) -> dict:
        """Return the registered embedder's `name` and `dimension`, or an empty dict if there is none."""
        is_registered = self._files.exists(self._embedder_path)
        return (
            json.loads(self._files.read_text(self._embedder_path))
            if is_registered
            else {}
        )

    def _progress_path(self) -> str:
        """Return the state file path, keyed by each table's batch count so stale state is never read."""
        batch_counts = "-".join(
            str(len(table.batches()))
            for table in (self.catalog, self.items, self.report)
        )
        return self._commit_path("progress", f"{batch_counts}.json")

    def _write_record(self, path: str, record: dict) -> None:
        staging_path = self._commit_path("staged", uuid.uuid4().hex)
        self._files.write_text(staging_path, json.dumps(record))
        self._files.rename(staging_path, path)

    def _commit_path(self, phase: str, name: str) -> str:
        return f"{self.folder}/_commits/{phase}/{name}"


def save_catalog(
    entries_df: DataFrame,
    data_dir: str,
    output_dir: str | None,
    **other_tables: DataFrame,
) -> DataFrame:
    """Write a new catalog that inherits the embedder metadata of `data_dir` and read it back."""
    spark = entries_df.sparkSession
    folder = _create_output_warehouse(spark, data_dir, output_dir).folder
    return save_tables(spark, folder, catalog_entries=entries_df, **other_tables)[0]


def copy_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, *table_names: str
) -> Warehouse:
    """Copy the named tables from `data_dir` into a new warehouse that a job can append to."""
    warehouse = _create_output_warehouse(spark, data_dir, output_dir)
    save_tables(
        spark,
        warehouse.folder,
        **{name: Table(spark, data_dir, name).read_or_empty() for name in table_names},
    )
    return warehouse


def resume_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, *table_names: str
) -> Warehouse:
    """Like `copy_warehouse`, but skip tables already copied by a previous run."""
    warehouse = _create_output_warehouse(spark, data_dir, output_dir)

    def copy_if_missing(name: str) -> None:
        Table(spark, warehouse.folder, name).append(
            Table(spark, data_dir, name).read_or_empty(), batch=0
        )

    warehouse.check_apart_from(data_dir)
    run_concurrently(spark, copy_if_missing, table_names)
    return warehouse


def _create_output_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir))
    if embedder_metadata := Warehouse(spark, data_dir).embedder():
        warehouse.claim_embedder(**embedder_metadata)
    return warehouse

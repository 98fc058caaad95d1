"""Nearest-neighbour and radius joins against a set of entries."""

import copy
import math
from collections.abc import Iterator
from functools import cache, partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, min_by, row_number, struct

from itemflow.runtime import is_tiny, materialize, materialize_and_check_broadcast
from itemflow.search import rules
from itemflow.search.block import assign_cells, cluster_locally
from itemflow.search.cells import (
    MAX_CELLS,
    compute_boundary_margins,
    order_centroids_by_proximity,
)
from itemflow.search.scan import LIMIT, NEEDS_ROW, SearchScan
from itemflow.search.shards import ProbeScope, ShardedIndex
from itemflow.search.training import train_centroids


class NearestSearch(Protocol):
    """Interface for nearest-neighbour lookups compatible with `VectorIndex.nearest`."""

    def nearest(self, queries: DataFrame, key: str, limit: float) -> DataFrame:
        """Join each query to its nearest entry within the distance limit."""


class VectorIndex:
    """A reusable vector index for similarity joins.

    Entries that fit within the broadcast limit are broadcast to every task. Otherwise they are
    partitioned into a `ShardedIndex` and the queries are shuffled to the relevant shards.

    `entries` must have a valid float32 `embedding` and an `age` column whose lowest value is the
    oldest. Any other columns are included in the matches. Queries must have a valid `embedding` of
    the same dimension and share no other column name with the entries; `key` names their unique
    key column. A `limit` is the maximum distance, either constant or per query.

    Searches are exact unless `approximate` is set. An approximate search may miss an entry, but
    the distances it reports are exact and it always finds an identical vector. It probes the same
    cells whether or not the entries are broadcast. Set `resident` for many small searches.
    """

    def __init__(
        self,
        entries: DataFrame,
        age: str = "entry_id",
        approximate: bool = False,
        resident: bool = False,
    ):
        self.entries, can_broadcast = materialize_and_check_broadcast(entries)
        self._age = age
        self._approximate = approximate
        self._broadcast = None
        sc = entries.sparkSession.sparkContext
        if not can_broadcast:
            centroids = sc.broadcast(self._train_centres(self.entries.count()))
            self._shards = cache(
                partial(ShardedIndex, self.entries, age, centroids, resident)
            )
            return
        table = _collect_as_arrow(self.entries).combine_chunks()
        centroids = None
        if len(table) and approximate:
            centroids = self._train_centres(len(table))
            table = assign_cells(table, centroids)
        elif len(table):
            table, centroids = cluster_locally(table)
        self._broadcast = sc.broadcast(
            (
                table,
                centroids,
                compute_boundary_margins(table, centroids) if len(table) else None,
            )
        )

    def exact(self) -> "VectorIndex":
        """Return a shallow copy of this index that uses exact search."""
        exact_index = copy.copy(self)
        exact_index._approximate = False
        return exact_index

    def nearest(
        self, queries: DataFrame, key: str, limit: float = math.inf
    ) -> DataFrame:
        """Left join each query to its nearest entry and its `distance`. Ties go to the oldest entry."""
        index = self if math.isfinite(limit) else self.exact()
        order_by = ("distance", self._age)
        # A finite limit prunes most shards, so replicating a query is cheaper than routing and fetching everything twice.
        if index._broadcast or math.isfinite(limit):
            return self._best(
                index._search(
                    _with_distance_limit(queries, limit), rules.nearest(1), outer=True
                ),
                key,
                *order_by
            )
        # The best match in the home shards bounds the search radius, which keeps most queries from fanning out.
        home_matches = index._search(
            _with_distance_limit(queries, limit),
            rules.nearest(1),
            outer=True,
            leg="home",
        )
        home_matches = materialize(select_best_match(home_matches, key, *order_by))
        bounded_queries = _with_distance_limit(
            home_matches, coalesce("distance", lit(limit))
        ).select(*queries.columns, LIMIT)
        other_matches = index._search(
            bounded_queries, rules.nearest(1), outer=True, leg="away"
        )
        return select_best_match(
            home_matches.unionByName(other_matches.dropna(subset="distance")),
            key,
            *order_by
        )

    def oldest(self, queries: DataFrame, key: str, limit: float) -> DataFrame:
        """Left join each query to the oldest entry within the limit and its `distance`."""
        matches = self._search(
            _with_distance_limit(queries, limit), rules.OLDEST, outer=True
        )
        return self._best(matches, key, self._age)

    def top(self, queries: DataFrame, key: str, k: int) -> DataFrame:
        """Return the `k` nearest entries per query, with a 1-based `rank` by distance and then age."""
        search = partial(self.exact()._search, rule=rules.nearest(k))
        if self._broadcast:
            return self._ranked(search(_with_distance_limit(queries, math.inf)), key, k)
        queries = materialize(queries)
        home_matches = materialize(
            self._ranked(
                search(_with_distance_limit(queries, math.inf), leg="home"), key, k
            )
        )
        with_radius = queries.join(
            home_matches.filter(col("rank") == k).select(key, "distance"), key, "left"
        )
        other_matches = search(
            _with_distance_limit(with_radius, coalesce("distance", lit(math.inf))).drop(
                "distance"
            ),
            leg="away",
        )
        return self._ranked(
            home_matches.drop("rank").unionByName(other_matches), key, k
        )

    def within(
        self, queries: DataFrame, limit: float, older_than: str | None = None
    ) -> DataFrame:
        """Return the query-entry pairs within the limit. Entries of the same age may collapse into one row.

        For a self-join, pass the queries' age column as `older_than` to get each pair only once.
        """
        return self._search(
            _with_distance_limit(queries, limit),
            rules.BEST_PER_AGE,
            older_than=older_than,
        )

    def improving(self, queries: DataFrame, limit: float | Column) -> DataFrame:
        """Return every entry within the limit that is nearer to the query than all older entries.

        This supports point-in-time nearest-neighbour lookups. The result may also include a few
        entries for which a nearer, older entry exists.
        """
        return self._search(_with_distance_limit(queries, limit), rules.RUNNING_BEST)

    def _train_centres(self, row_count: int) -> np.ndarray:
        return order_centroids_by_proximity(
            train_centroids(
                self.entries, row_count, min(math.isqrt(row_count), MAX_CELLS)
            )
        )

    def _search(
        self,
        queries: DataFrame,
        rule: rules.SelectionRule,
        outer: bool = False,
        older_than: str | None = None,
        leg: ProbeScope = "all",
    ) -> DataFrame:
        scan = SearchScan(self._age, rule, self._approximate, outer, older_than)
        broadcast_index = self._broadcast
        if not broadcast_index:
            return self._shards(rule.copies).search(queries, scan, leg)
        rebalanced = queries.hint("rebalance").withColumn(NEEDS_ROW, lit(outer))
        schema = scan.schema(queries, self.entries)
        return rebalanced.mapInArrow(
            lambda batches: scan.run(*broadcast_index.value, batches), schema
        )

    def _ranked(self, pairs: DataFrame, key: str, k: int) -> DataFrame:
        window = Window.partitionBy(key).orderBy("distance", self._age)
        return pairs.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= k
        )

    def _best(self, matches: DataFrame, key: str, *order_by: str) -> DataFrame:
        return (
            matches if self._broadcast else select_best_match(matches, key, *order_by)
        )


def select_best_match(matches: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep each query's first match by `order_by` across the results of several shards or indexes."""
    sort_key = struct(col("distance").isNull(), *order_by)
    best = min_by(struct(*matches.columns), sort_key)
    return matches.groupBy(key).agg(best.alias("best")).select("best.*")


def _collect_as_arrow(entries: DataFrame) -> pa.Table:
    """Collect materialized entries to the driver. Compression in transit greatly shrinks sparse vectors."""
    if is_tiny(entries):
        return entries.toArrow()
    chunks = entries.mapInArrow(_compress_batches, "parcel binary").toArrow()["parcel"]
    return pa.concat_tables(
        pa.ipc.open_stream(chunk.as_py()).read_all() for chunk in chunks
    )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"parcel": [sink.getvalue().to_pybytes()]})


def _with_distance_limit(queries: DataFrame, limit: float | Column) -> DataFrame:
    return queries.withColumn(LIMIT, lit(limit).cast("double"))

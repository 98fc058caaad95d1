"""Sharded vector search for entries that are too large to broadcast.

Entries are range-partitioned by cell into shards of `BLOCK_BYTES`, so small cells share a shard and
a large cell spans several. A query is routed only to shards that contain a cell within its distance
limit. Each shard's queries are then divided into enough splits to keep every core busy. One shard
and one query split form a group, whose task holds the shard in memory and streams the queries
through it, so memory use stays bounded regardless of skew.

Rows are shuffled as serialized Arrow chunks, which avoids processing each vector element.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from itemflow.functions.lists import int_array_literal
from itemflow.functions.vectors import fingerprint
from itemflow.runtime import (
    BLOCK_BYTES,
    materialize,
    configure_arrow_batch_size,
    estimate_row_bytes,
    new_scratch_path,
    get_shuffle_partitions,
    get_size_limit,
)
from itemflow.search import cells
from itemflow.search.block import QUERIES_PER_SEARCH_BATCH
from itemflow.search.matrices import MAX_MATRIX_ELEMENTS, to_matrix, chunk_slices
from itemflow.search.scan import LIMIT, NEEDS_ROW, SearchScan

CHUNKS_PER_BLOCK = 16
CHUNKS_PER_FILE = 32
MAX_CHUNK_BYTES = 256 << 10
CHUNK_SCHEMA = "shard int, parcel binary"
# Each query split needs its own copy of the shard, which is not worth the cost below this size.
MIN_QUERY_SPLIT_BYTES = 4 << 20
MAX_QUERY_SPLIT_BLOCKS = 4
ROUTE = "_route"

Batches = Iterator[pa.RecordBatch]
ProbeScope = Literal["all", "home", "away"]


class ShardedIndex:
    """A sharded index over a non-empty set of entries, keeping at most `copies` per vector if set.

    With `resident`, shards are written to one directory each, so a search reads only those it probes.
    """

    def __init__(
        self,
        entries: DataFrame,
        age: str,
        centres: Broadcast,
        resident: bool,
        copies: int | None,
    ):
        spark = entries.sparkSession
        n_cells = len(centres.value)
        self._entries = entries
        self._centres = centres
        self._block_bytes = get_size_limit(spark, BLOCK_BYTES)
        configure_arrow_batch_size(spark)

        retained_entries = (
            _limit_duplicate_vectors(entries, age, copies) if copies else entries
        )
        assigned_entries = materialize(
            retained_entries.withColumn(
                cells.CELL, cells.placement(col("embedding"), centres)
            )
        )
        (cell_bytes,) = _collect_group_aggregates(
            assigned_entries, cells.CELL, n_cells, F.sum(estimate_row_bytes(entries))
        )
        cell_sizes = cell_bytes + 1
        cell_ends = cell_sizes.cumsum()
        shard_starts = np.arange(0, cell_ends[-1], self._block_bytes)
        # The first and last cell that each shard overlaps.
        self._spans = np.searchsorted(
            cell_ends, shard_starts[:, None] + [0, self._block_bytes - 1], "right"
        ).clip(max=n_cells - 1)
        chunks = self._pack_entries(
            assigned_entries, cell_ends - cell_sizes, cell_sizes
        )
        self._parcels = (
            _write_partitioned_by_shard(chunks) if resident else materialize(chunks)
        )
        self._clearances = spark.sparkContext.broadcast(
            _clearances(self._parcels, centres)
        )

    def search(
        self, queries: DataFrame, scan: SearchScan, leg: ProbeScope = "all"
    ) -> DataFrame:
        """Scan the shards within each query's distance limit.

        `leg` selects all of them, those containing the query's own cell ("home"), or the rest ("away").
        """
        spark = queries.sparkSession
        centroids = self._centres
        boundary_margins = self._clearances
        empty_entries = to_arrow_schema(self._entries.schema).empty_table()
        # Streaming queries arrive in a separate session, which also needs this setting.
        configure_arrow_batch_size(spark)

        def search_groups(batches: Batches) -> Batches:
            for _, group in groupby(_deserialize_chunks(batches), itemgetter(0)):
                entries = empty_entries
                for is_query, chunks in groupby(group, itemgetter(1)):
                    # Workers are reused, and Arrow's pool would otherwise retain memory freed by earlier steps.
                    pa.default_memory_pool().release_unused()
                    record_batches = map(itemgetter(2), chunks)
                    if is_query:
                        yield from scan.run(
                            entries,
                            centroids.value,
                            boundary_margins.value,
                            _rebatch_queries(record_batches),
                        )
                    else:
                        entries = _concat_chunks(record_batches)

        routed_queries = materialize(self._routed(queries, scan, leg))
        probes = routed_queries.select(
            explode(ROUTE).alias("shard"), estimate_row_bytes(queries).alias("bytes")
        )
        (shard_loads,) = _collect_group_aggregates(
            probes, "shard", len(self._spans), F.sum("bytes")
        )
        split_counts = -(-shard_loads // self._lane_bytes(shard_loads))
        n_partitions = np.clip(
            split_counts.sum(),
            1,
            max(
                get_shuffle_partitions(spark),
                shard_loads.sum() // MIN_QUERY_SPLIT_BYTES,
            ),
        )
        return (
            self._groups(self._pack_queries(routed_queries, scan.outer), split_counts)
            .repartitionById(int(n_partitions), "group")
            .sortWithinPartitions("group", "is_query")
            .mapInArrow(search_groups, scan.schema(queries, self._entries))
        )

    def _lane_bytes(self, shard_loads: np.ndarray) -> int:
        """Return the target query split size: one core's share of the routed query bytes.

        It exceeds the block size only if every shuffle partition receives at least that much.
        """
        spark = self._entries.sparkSession
        block_bytes = self._block_bytes
        total_bytes = shard_loads.sum()
        n_probed = max(np.count_nonzero(shard_loads), 1)
        n_cores = spark.sparkContext.defaultParallelism
        # Each shard rounds its split count up, and just one more split than cores would double the runtime.
        target_splits = n_cores - n_probed + 1 if n_probed <= n_cores // 2 else n_cores
        max_split_bytes = np.clip(
            total_bytes // get_shuffle_partitions(spark),
            block_bytes,
            MAX_QUERY_SPLIT_BLOCKS * block_bytes,
        )
        return min(
            max(-(-total_bytes // target_splits), MIN_QUERY_SPLIT_BYTES),
            max_split_bytes,
        )

    def _groups(self, query_chunks: DataFrame, split_counts: np.ndarray) -> DataFrame:
        """Hash each query chunk to one of its shard's groups, and replicate the entries to all of them."""
        n_splits, first_group = (
            int_array_literal(values.tolist())[col("shard")].cast("int")
            for values in (split_counts, split_counts.cumsum() - split_counts)
        )
        salt = pmod(F.hash("parcel"), n_splits)
        all_groups = sequence(first_group, first_group + n_splits - 1)
        queries = query_chunks.select(
            (first_group + salt).alias("group"), lit(True).alias("is_query"), "parcel"
        )
        return queries.union(
            self._parcels.where(n_splits > 0).select(
                explode(all_groups), lit(False), "parcel"
            )
        )

    def _pack_entries(
        self,
        assigned_entries: DataFrame,
        cell_starts: np.ndarray,
        cell_sizes: np.ndarray,
    ) -> DataFrame:
        block_bytes = self._block_bytes
        columns = [*self._entries.columns, cells.CELL]

        def partition_by_shard(
            batches: Batches,
        ) -> Iterator[tuple[int, pa.RecordBatch]]:
            for batch in batches:
                cell_ids = batch[cells.CELL].to_numpy()
                shard_ids = (
                    cell_starts[cell_ids]
                    + batch["_hash"].to_numpy() % cell_sizes[cell_ids]
                ) // block_bytes
                for shard_id in np.unique(shard_ids):
                    yield shard_id, batch.select(columns).filter(shard_ids == shard_id)

        hashed_entries = assigned_entries.withColumn("_hash", xxhash64(*columns))
        return hashed_entries.mapInArrow(
            lambda batches: _serialize_chunks(partition_by_shard(batches), block_bytes),
            CHUNK_SCHEMA,
        )

    def _routed(
        self, queries: DataFrame, scan: SearchScan, leg: ProbeScope
    ) -> DataFrame:
        """Add a `ROUTE` column listing the shards to probe, and drop queries that have none."""
        centroids, boundary_margins, (first_cells, last_cells) = (
            self._centres,
            self._clearances,
            self._spans.T,
        )

        def to_shard_mask(cell_mask: np.ndarray) -> np.ndarray:
            return (
                np.logical_or.reduceat(cell_mask, first_cells, axis=1)
                | cell_mask[:, last_cells]
            )

        def compute_routes(batch: pa.RecordBatch) -> pa.ListArray:
            vectors = to_matrix(batch["embedding"])
            limits = batch[LIMIT].to_numpy()
            cell_bounds, entry_bounds = cells.compute_boundary_lower_bounds(
                vectors, centroids.value, boundary_margins.value
            )
            probe_mask = to_shard_mask(cell_bounds == 0)
            if leg != "home":
                candidate_cells = cells.select_cells_to_probe(entry_bounds, limits)
                candidate_shards = to_shard_mask(
                    candidate_cells
                    & cells.select_cells_to_probe(cell_bounds, limits, scan.approximate)
                )
                probe_mask = (
                    candidate_shards & ~probe_mask
                    if leg == "away"
                    else candidate_shards | probe_mask
                )
            offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, probe_mask.nonzero()[1].astype(np.int32)
            )

        def route_batches(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                row_slices = chunk_slices(
                    len(batch), MAX_MATRIX_ELEMENTS // len(centroids.value)
                )
                routes = pa.concat_arrays(
                    [compute_routes(batch[row_slice]) for row_slice in row_slices]
                )
                yield batch.append_column(ROUTE, routes).filter(
                    pc.greater(routes.value_lengths(), 0)
                )

        return queries.mapInArrow(
            route_batches,
            StructType([*queries.schema]).add(ROUTE, ArrayType(IntegerType())),
        )

    def _pack_queries(self, routed_queries: DataFrame, outer: bool) -> DataFrame:
        block_bytes = self._block_bytes

        def partition_by_shard(
            batches: Batches,
        ) -> Iterator[tuple[int, pa.RecordBatch]]:
            for batch in batches:
                queries = batch.drop_columns(ROUTE)
                needs_row = np.full(len(batch), outer)
                shard_ids = batch[ROUTE].flatten().to_numpy()
                query_indices = batch[ROUTE].value_parent_indices().to_numpy()
                for shard_id in np.unique(shard_ids):
                    rows = query_indices[shard_ids == shard_id]
                    flags, needs_row[rows] = pa.array(needs_row[rows]), False
                    yield shard_id, queries.take(rows).append_column(NEEDS_ROW, flags)

        return routed_queries.mapInArrow(
            lambda batches: _serialize_chunks(partition_by_shard(batches), block_bytes),
            CHUNK_SCHEMA,
        )


def _clearances(chunks: DataFrame, centres: Broadcast) -> np.ndarray:
    """Run `cells.compute_boundary_margins` per shard and return the element-wise minimum."""

    def compute_shard_margins(batches: Batches) -> Batches:
        streams = (
            pa.ipc.open_stream(chunk.as_buffer())
            for batch in batches
            for chunk in batch["parcel"]
        )
        entries = _concat_chunks(chain.from_iterable(streams))
        cell_ids = np.unique(entries[cells.CELL])
        yield pa.record_batch(
            {
                "cell": cell_ids,
                "behind": list(
                    cells.compute_boundary_margins(entries, centres.value).T[cell_ids]
                ),
            }
        )

    shard_margins = (
        chunks.groupBy("shard")
        .applyInArrow(compute_shard_margins, "cell int, behind array<float>")
        .toArrow()
    )
    margins = np.full((len(centres.value),) * 2, np.finfo(np.float32).max)
    for batch in shard_margins.to_batches():
        for cell_id, cell_margins in zip(
            batch["cell"].to_numpy(), to_matrix(batch["behind"])
        ):
            margins[:, cell_id] = np.minimum(margins[:, cell_id], cell_margins)
    return margins


def _concat_chunks(chunks: Iterable[pa.RecordBatch]) -> pa.Table:
    """Concatenate a shard's chunks into a table with contiguous vectors.

    Chunks are copied one at a time so that their source buffers can be released.
    """
    vector_buffer, payload_batches = bytearray(), []
    for chunk in chunks:
        vector_buffer += to_matrix(chunk["embedding"]).tobytes()
        payload_batches.append(
            chunk.drop_columns("embedding").take(np.arange(len(chunk)))
        )
    entries = pa.Table.from_batches(payload_batches).combine_chunks()
    value_type = chunk["embedding"].type.value_type
    values = np.frombuffer(vector_buffer, value_type.to_pandas_dtype())
    return entries.append_column(
        "embedding",
        pa.FixedSizeListArray.from_arrays(values, len(values) // len(entries)),
    )


def _rebatch_queries(chunks: Iterable[pa.RecordBatch]) -> Batches:
    """Merge query chunks into batches that an index block can search in a single pass."""
    buffer, row_count = [], 0
    for chunk in chunks:
        if buffer and row_count + len(chunk) > QUERIES_PER_SEARCH_BATCH:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
        buffer.append(chunk)
        row_count += len(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


def _write_partitioned_by_shard(chunks: DataFrame) -> DataFrame:
    path = new_scratch_path(chunks.sparkSession)
    chunks.repartition("shard").write.option(
        "maxRecordsPerFile", CHUNKS_PER_FILE
    ).partitionBy("shard").parquet(path)
    return chunks.sparkSession.read.schema(CHUNK_SCHEMA).parquet(path)


def _limit_duplicate_vectors(entries: DataFrame, age: str, copies: int) -> DataFrame:
    """Keep the oldest `copies` entries per vector.

    Spark also applies the window limit before the shuffle, so a hot vector does not cause skew.
    """
    return (
        entries.withColumn("_vector", fingerprint("embedding"))
        .withColumn(
            "_copy", row_number().over(Window.partitionBy("_vector").orderBy(age))
        )
        .where(col("_copy") <= copies)
        .select(*entries.columns)
    )


def _collect_group_aggregates(
    df: DataFrame, group_col: str, n_groups: int, *aggregates: Column
) -> list[np.ndarray]:
    """Collect each aggregate as an array of length `n_groups` indexed by `group_col`, with 0 for empty groups."""
    group_ids, *columns = (
        column.to_numpy()
        for column in df.groupBy(group_col).agg(*aggregates).toArrow().columns
    )
    results = [np.zeros(n_groups, column.dtype) for column in columns]
    for result, column in zip(results, columns):
        result[group_ids] = column
    return results


def _serialize_chunks(
    shard_batches: Iterable[tuple[int, pa.RecordBatch]], block_bytes: int
) -> Batches:
    chunk_bytes = min(block_bytes // CHUNKS_PER_BLOCK, MAX_CHUNK_BYTES)
    for shard_id, batch in shard_batches:
        chunks = []
        for row_slice in chunk_slices(
            len(batch), len(batch) * chunk_bytes // batch.nbytes
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch[row_slice])
            chunks.append(sink.getvalue().to_pybytes())
        yield pa.record_batch(
            {"shard": np.full(len(chunks), shard_id, np.int32), "parcel": chunks}
        )


def _deserialize_chunks(batches: Batches) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Yield `(group, is_query, record_batch)` for each serialized chunk."""
    for batch in batches:
        for group, is_query, chunk in zip(*batch.columns):
            for record_batch in pa.ipc.open_stream(chunk.as_buffer()):
                yield group.as_py(), is_query.as_py(), record_batch

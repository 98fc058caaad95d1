"""Search an index block and convert its matches to result rows."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from itemflow.search.block import IndexBlock, MatchArrays
from itemflow.search.cells import CELL
from itemflow.search.matrices import to_matrix, chunk_slices
from itemflow.search.rules import SelectionRule

# Internal query columns: the maximum distance, and whether to emit a row even without a match.
LIMIT, NEEDS_ROW = "_limit", "_needs_row"
OUTPUT_BATCH_ROWS = 1 << 13


@dataclass(frozen=True)
class SearchScan:
    """The configuration and per-task logic of a single search.

    The result contains the query columns, the matched entry's columns and `distance`. An `outer`
    scan also keeps the query vectors and unmatched queries. If `older_than` names a query column,
    only entries with an age below that column's value are returned.
    """

    age: str
    rule: SelectionRule
    approximate: bool = False
    outer: bool = False
    older_than: str | None = None

    def schema(self, queries: DataFrame, entries: DataFrame) -> StructType:
        """Return the output schema."""
        fields = [
            *queries.drop(*self._spent_columns()).schema,
            *entries.drop("embedding").schema,
        ]
        return StructType(fields).add("distance", "double").toNullable()

    def run(
        self,
        entries: pa.Table,
        centroids: np.ndarray | None,
        boundary_margins: np.ndarray | None,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Run batches of queries against one block of entries assigned to the cells of `centroids`."""
        block = (
            IndexBlock(
                entries,
                self.age,
                self.rule,
                self.approximate,
                centroids,
                boundary_margins,
            )
            if len(entries)
            else None
        )
        payload_fields = [
            field for field in entries.schema if field.name not in ("embedding", CELL)
        ]
        match_schema = pa.schema([*payload_fields, pa.field("distance", pa.float64())])
        for batch in batches:
            queries = batch.drop_columns(self._spent_columns())
            column_names = queries.schema.names + match_schema.names
            unmatched_mask = np.array(batch[NEEDS_ROW])
            vectors = to_matrix(batch["embedding"])
            limits = batch[LIMIT].to_numpy()
            for query_indices, entry_indices, distances in _rebatch_matches(
                block.search(vectors, limits) if block else ()
            ):
                unmatched_mask[query_indices] = False
                entry_columns = [
                    column.chunk(0).take(entry_indices)
                    for column in block.payload.columns
                ]
                pairs = pa.record_batch(
                    [
                        *queries.take(query_indices).columns,
                        *entry_columns,
                        pa.array(distances),
                    ],
                    column_names,
                )
                yield (
                    pairs.filter(pc.less(pairs[self.age], pairs[self.older_than]))
                    if self.older_than
                    else pairs
                )
            if len(unmatched_queries := queries.filter(unmatched_mask)):
                null_columns = [
                    pa.nulls(len(unmatched_queries), data_type)
                    for data_type in match_schema.types
                ]
                yield pa.record_batch(
                    [*unmatched_queries.columns, *null_columns], column_names
                )

    def _spent_columns(self) -> list[str]:
        return [LIMIT, NEEDS_ROW] if self.outer else [LIMIT, NEEDS_ROW, "embedding"]


def _rebatch_matches(match_batches: Iterable[MatchArrays]) -> Iterator[MatchArrays]:
    """Regroup matches into batches of a size suitable for Arrow output."""
    buffer, row_count = [], 0
    for matches in match_batches:
        buffer.append(matches)
        row_count += len(matches[0])
        if row_count >= OUTPUT_BATCH_ROWS:
            yield from _concat_and_split(buffer, row_count)
            buffer, row_count = [], 0
    yield from _concat_and_split(buffer, row_count)


def _concat_and_split(
    match_batches: list[MatchArrays], row_count: int
) -> Iterator[MatchArrays]:
    columns = [np.concatenate(column) for column in zip(*match_batches)]
    return (
        tuple(column[row_slice] for column in columns)
        for row_slice in chunk_slices(row_count, 2 * OUTPUT_BATCH_ROWS)
    )

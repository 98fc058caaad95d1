"""Per-task vector search of a stream of queries against a bounded block of entries.

Candidate pairs pass through three stages of increasing cost, with no false negatives: cells outside
the search radius are pruned, a float32 matrix product with a known error bound filters out nearly
all entries in the remaining cells, and exact distances are computed only for the rest.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemflow.search import cells
from itemflow.search.matrices import (
    MAX_MATRIX_ELEMENTS,
    ROUNDING_SCALE,
    to_matrix,
    pairwise_distances_within,
    relative_error_bound,
    squared_norms,
    chunk_slices,
)
from itemflow.search.rules import SelectionRule

QUERIES_PER_SHORTLIST = 64
# Each entry tracks its shortlist membership in a 64-bit mask, so a batch has at most 64 shortlists.
QUERIES_PER_SEARCH_BATCH = 64 * QUERIES_PER_SHORTLIST
INITIAL_CHUNK_SIZE = 16
MAX_CHUNK_SIZE = 2048
FLOAT32_SAFE_NORM = 1e30

# Query row indices, entry row indices and their distances.
MatchArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


class IndexBlock:
    """In-memory index over a non-empty block of entries that fits in one task.

    Duplicate vectors that the rule can never select are excluded. If `centres` is given, the entries
    must have their cell assignment in the `CELL` column; otherwise they are clustered locally.
    The cells' boundary `margins` are computed unless provided.
    """

    def __init__(
        self,
        entries: pa.Table,
        age: str,
        rule: SelectionRule,
        approximate: bool = False,
        centres: np.ndarray | None = None,
        margins: np.ndarray | None = None,
    ):
        if centres is None:
            entries, centres = cluster_locally(entries)
        if margins is None:
            margins = cells.compute_boundary_margins(entries, centres)
        # The entries are not reordered; `_rows` holds their indices, oldest first.
        self._vectors = to_matrix(entries["embedding"])
        self._rows = pc.sort_indices(entries[age]).to_numpy()
        if rule.copies:
            self._rows = self._rows[
                _count_prior_duplicates(self._vectors, self._rows) < rule.copies
            ]
        self.payload = entries.drop_columns(["embedding", cells.CELL]).combine_chunks()
        self._rule = rule
        self._approximate = approximate
        self._centres = centres
        self._ages = (
            pc.rank(self.payload[age], tiebreaker="dense")
            .to_numpy()[self._rows]
            .astype(np.int64)
        )

        cell_ids = entries[cells.CELL].to_numpy()[self._rows]
        self._cells, self._places, sizes = np.unique(
            cell_ids, return_inverse=True, return_counts=True
        )
        # Approximate search ranks all cells, so the cells it probes do not depend on this block's contents.
        self._among, self._held = (
            (slice(None), self._cells) if approximate else (self._cells, slice(None))
        )
        self._clearances = np.ascontiguousarray(margins[:, self._among])
        members_by_cell = np.split(cell_ids.argsort(kind="stable"), sizes.cumsum()[:-1])
        chunks = [
            (cell_idx, chunk)
            for cell_idx, members in enumerate(members_by_cell)
            for chunk in self._runs_of(members)
        ]
        self._runs = []
        self._radii = np.zeros(len(members_by_cell))
        for cell_idx, chunk in sorted(chunks, key=lambda pair: pair[1][0]):
            vectors = self._vectors_of(chunk)
            radius = math.sqrt(
                squared_norms(vectors - centres[self._cells[cell_idx]]).max()
            )
            self._radii[cell_idx] = max(self._radii[cell_idx], radius)
            self._runs.append((cell_idx, chunk, _Sieve.last_terms(vectors)))

    def _vectors_of(self, entries: np.ndarray) -> np.ndarray:
        return self._vectors.take(self._rows[entries], axis=0)

    def _runs_of(self, members: np.ndarray) -> list[np.ndarray]:
        """Split a cell's entries into bounded chunks.

        If queries stop at their first match, chunks start small and grow exponentially.
        """
        offsets = [INITIAL_CHUNK_SIZE if self._rule.first_only else MAX_CHUNK_SIZE]
        while offsets[-1] < len(members):
            offsets.append(offsets[-1] + min(offsets[-1], MAX_CHUNK_SIZE))
        return np.split(members, offsets[:-1])

    def search(self, queries: np.ndarray, limits: np.ndarray) -> Iterator[MatchArrays]:
        """Yield the matches that the rule selects for each query within its distance limit.

        Matches come in query order, in bounded batches that never split a query's results.
        """
        for batch in chunk_slices(
            len(queries),
            min(
                QUERIES_PER_SEARCH_BATCH, cells.MAX_BOUNDS_PER_BATCH // len(self._cells)
            ),
        ):
            prefilter, probed = self._sift(queries[batch], limits[batch])
            for rows, shortlist in prefilter.shortlists():
                entries = self._vectors_of(shortlist)
                distances = pairwise_distances_within(
                    queries[batch][rows], entries, prefilter.limits[rows, None]
                )
                if self._approximate:
                    # Mask unprobed cells so a query's results do not depend on the others sharing its shortlist.
                    distances[~probed[np.ix_(rows, self._places[shortlist])]] = np.inf
                row, column = self._rule.pick(distances, self._ages[shortlist])
                yield batch.start + rows[row], self._rows[shortlist[column]], distances[
                    row, column
                ]
            # Free these before the next batch allocates its own, to reduce peak memory.
            del prefilter, probed

    def _sift(
        self, queries: np.ndarray, limits: np.ndarray
    ) -> tuple["_Sieve", np.ndarray]:
        """Run the candidate prefilter and return it with a mask of the block's cells that each query may probe."""
        prefilter = _Sieve(queries, limits, len(self._vectors), self._rule)
        is_nearest, probed, lower_bounds = self._locate(queries, limits)

        def scan_cells(cell_mask: np.ndarray) -> None:
            query_mask_by_cell = (
                cell_mask & cells.select_cells_to_probe(lower_bounds, prefilter.limits)
            ).T.copy()
            for cell_idx, members, norm_terms in self._runs:
                rows = np.flatnonzero(
                    query_mask_by_cell[cell_idx] & (prefilter.last_wanted >= members[0])
                )
                if not len(rows):
                    continue
                entry_terms = np.hstack(
                    [self._vectors_of(members), norm_terms], dtype=norm_terms.dtype
                )
                for chunk in chunk_slices(
                    len(rows), MAX_MATRIX_ELEMENTS // len(members)
                ):
                    prefilter.compare(rows[chunk], members, entry_terms)

        if self._rule.closest:
            # Scan each query's nearest cell first, because matches found there tighten its distance limit.
            scan_cells(is_nearest)
            scan_cells(probed & ~is_nearest)
        else:
            scan_cells(probed)
        return prefilter, probed

    def _locate(
        self, queries: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest-cell mask, probe mask and entry distance lower bounds, per query and block cell."""
        shape = (len(queries), len(self._cells))
        centres = self._centres[self._cells]
        is_nearest = np.empty(shape, bool)
        probed = np.empty(shape, bool)
        lower_bounds = np.empty(shape)
        for chunk in chunk_slices(
            len(queries), MAX_MATRIX_ELEMENTS // self._clearances.shape[1]
        ):
            cell_bounds, entry_bounds = cells.compute_boundary_lower_bounds(
                queries[chunk], self._centres, self._clearances, self._among
            )
            is_nearest[chunk] = cell_bounds[:, self._held] == 0
            probed[chunk] = cells.select_cells_to_probe(
                cell_bounds, limits[chunk], self._approximate
            )[:, self._held]
            lower_bounds[chunk] = np.maximum(
                entry_bounds[:, self._held],
                cells.compute_radius_lower_bounds(queries[chunk], centres, self._radii),
            )
        return is_nearest, probed, lower_bounds


def cluster_locally(entries: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Cluster a non-empty table of entries and return it with a `CELL` column, along with the centroids."""
    centres = cells.fit_local_centroids(to_matrix(entries["embedding"]))
    return assign_cells(entries, centres), centres


def assign_cells(entries: pa.Table, centres: np.ndarray) -> pa.Table:
    """Append a `CELL` column with the index of each entry's nearest centroid."""
    return entries.append_column(
        cells.CELL,
        pa.array(
            cells.find_nearest_centroids(to_matrix(entries["embedding"]), centres)
        ),
    )


class _Sieve:
    """Prefilter that collects candidate entries for a batch of queries using distance lower bounds.

    Each query's distance limit (`limits`) and highest eligible entry index (`last_wanted`) decrease
    as guaranteed matches are found.
    """

    def __init__(
        self,
        queries: np.ndarray,
        limits: np.ndarray,
        n_entries: int,
        rule: SelectionRule,
    ):
        self.last_wanted = np.full(len(queries), n_entries)
        self._first_only = rule.first_only
        self.limits = limits.copy()
        self._error = relative_error_bound(queries, np.float32)
        self._norms = squared_norms(queries)
        scaled_queries = -2.0 * queries.astype(np.float64)
        self._terms = np.hstack(
            [scaled_queries, np.ones((len(queries), 1))],
            dtype=_select_dtype(4 * self._norms),
        )
        self._best = np.full((len(queries), rule.closest or 0), np.inf)
        self._bits = 1 << (
            np.arange(len(queries), dtype=np.uint64) // QUERIES_PER_SHORTLIST
        )
        self._wanted = np.zeros(n_entries, np.uint64)

    @staticmethod
    def last_terms(entries: np.ndarray) -> np.ndarray:
        """Return the squared-norm column to append to the entry vectors.

        With it, an entry's dot product with a query's terms slightly underestimates `|e|^2 - 2 * dot(q, e)`.
        """
        norms = squared_norms(entries)
        return (
            (1 - relative_error_bound(entries, np.float32)) * norms[:, None]
        ).astype(_select_dtype(norms))

    def compare(
        self, rows: np.ndarray, entries: np.ndarray, entry_terms: np.ndarray
    ) -> None:
        """Compute lower bounds for all pairs of the given query rows and entries, and record the candidates."""
        products = entry_terms @ self._terms[rows].T
        query_norm_terms = (1 - self._error) * self._norms[rows]
        has_candidates = (
            products.min(axis=0) + query_norm_terms
            <= self.limits[rows] + 1 / ROUNDING_SCALE
        )
        if not has_candidates.any():
            return
        rows = rows[has_candidates]
        lower_bounds = (
            products[:, has_candidates].T + query_norm_terms[has_candidates, None]
        )
        if k := self._best.shape[1]:
            self._best[rows] = np.partition(
                np.hstack([self._best[rows], lower_bounds]), k - 1
            )[:, :k]
            self.limits[rows] = np.minimum(
                self.limits[rows], self._at_most(rows, self._best[rows])[:, -1]
            )
        is_candidate = lower_bounds <= self.limits[rows, None] + 1 / ROUNDING_SCALE
        if self._first_only:
            is_guaranteed = self._at_most(rows, lower_bounds) <= self.limits[rows, None]
            first_guaranteed = np.where(is_guaranteed, entries, len(self._wanted)).min(
                axis=1
            )
            self.last_wanted[rows] = np.minimum(
                self.last_wanted[rows], first_guaranteed
            )
            is_candidate &= entries <= self.last_wanted[rows, None]
        row, column = np.nonzero(is_candidate)
        np.bitwise_or.at(self._wanted, entries[column], self._bits[rows[row]])

    def _at_most(self, rows: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """Convert lower bounds to upper bounds on the exact squared distance d, using `|e|^2 <= 2|q|^2 + 2d`."""
        return (lower_bounds + 6 * self._error * self._norms[rows, None]) / (
            1 - 4 * self._error
        ) + 1 / ROUNDING_SCALE

    def shortlists(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield small groups of query rows with their shared candidate entries, oldest entry first."""
        query_rows = np.arange(len(self.limits))
        candidates = np.flatnonzero(self._wanted)
        bitmasks = self._wanted[candidates]
        for group in chunk_slices(len(query_rows), QUERIES_PER_SHORTLIST):
            if len(shortlist := candidates[(bitmasks & self._bits[group.start]) != 0]):
                for chunk in chunk_slices(
                    len(query_rows[group]), MAX_MATRIX_ELEMENTS // len(shortlist)
                ):
                    yield query_rows[group][chunk], shortlist


def _select_dtype(norms: np.ndarray) -> type:
    """Return float32, or float64 if dot products of vectors with these squared norms could overflow it."""
    return np.float32 if norms.max(initial=0) < FLOAT32_SAFE_NORM else np.float64


def _count_prior_duplicates(vectors: np.ndarray, age_order: np.ndarray) -> np.ndarray:
    """For each row in `age_order`, count the earlier rows with an identical vector."""
    keys = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    order = keys.argsort(kind="stable")
    is_group_start = np.ones(len(keys), bool)
    for chunk in chunk_slices(len(keys) - 1, MAX_MATRIX_ELEMENTS // vectors.shape[1]):
        is_group_start[1:][chunk] = keys[order[1:][chunk]] != keys[order[chunk]]
    positions = np.arange(len(keys))
    group_ids = np.empty_like(positions)
    duplicate_counts = np.empty_like(positions)
    group_ids[order] = is_group_start.cumsum()
    duplicate_counts[group_ids[age_order].argsort(kind="stable")] = (
        positions - np.maximum.accumulate(np.where(is_group_start, positions, 0))
    )
    return duplicate_counts

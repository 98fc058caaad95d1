"""Rules for selecting which entries within a query's distance limit a search returns."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

IndexPairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SelectionRule:
    """Filters candidate pairs inside the task, so that rejected pairs are never materialized as rows.

    Attributes:
        pick: maps the distance matrix (infinite beyond the limit, oldest entry first) and the
            entries' ages to the row and column indices to keep.
        copies: maximum number of entries with the same vector that can be selected, if bounded.
        closest: number of nearest neighbours needed, if the rule only selects the nearest.
        first_only: whether only the oldest entry within the limit is needed.
    """

    pick: Callable[[np.ndarray, np.ndarray], IndexPairs]
    copies: int | None = None
    closest: int | None = None
    first_only: bool = False


def nearest(k: int) -> SelectionRule:
    """Build a rule that selects the `k` nearest entries in order. Ties go to the oldest entry."""

    def select_nearest(found: np.ndarray, _ages: np.ndarray) -> IndexPairs:
        if k == 1:
            return _filter_finite_pairs(found, found.argmin(axis=1)[:, None])
        return _filter_finite_pairs(found, found.argsort(axis=1, kind="stable")[:, :k])

    return SelectionRule(select_nearest, copies=k, closest=k)


def _filter_finite_pairs(
    found: np.ndarray, candidate_columns: np.ndarray
) -> IndexPairs:
    rows, positions = np.nonzero(
        np.isfinite(np.take_along_axis(found, candidate_columns, axis=1))
    )
    return rows, candidate_columns[rows, positions]


def _select_oldest(found: np.ndarray, _ages: np.ndarray) -> IndexPairs:
    return _filter_finite_pairs(found, np.isfinite(found).argmax(axis=1)[:, None])


def _select_running_best(found: np.ndarray, _ages: np.ndarray) -> IndexPairs:
    previous_min = np.full_like(found, np.inf)
    np.minimum.accumulate(found[:, :-1], axis=1, out=previous_min[:, 1:])
    return np.nonzero(found < previous_min)


def _select_best_per_age(found: np.ndarray, ages: np.ndarray) -> IndexPairs:
    rows, columns = np.nonzero(np.isfinite(found))
    is_first = (np.diff(rows, prepend=-1) != 0) | (
        np.diff(ages[columns], prepend=-1) != 0
    )
    return rows[is_first], columns[is_first]


OLDEST = SelectionRule(_select_oldest, copies=1, first_only=True)
RUNNING_BEST = SelectionRule(_select_running_best, copies=1)
BEST_PER_AGE = SelectionRule(_select_best_per_age)

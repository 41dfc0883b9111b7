"""The threshold algorithm (Fagin, Lotem and Naor, PODS 2001) for integer inner products within score windows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Number of entries read from each sorted list in the first iteration. The depth doubles with each further iteration.
INITIAL_DEPTH = 8


class SearchResult(NamedTuple):
    """The top ``rows`` and ``scores`` per window, in descending score order, and the total number of rows ``scored``."""

    rows: list[np.ndarray]
    scores: list[np.ndarray]
    scored: int


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _select_safe_dtype(max_sum: int) -> type:
    """Return the narrowest dtype that holds sums up to ``max_sum`` without overflow."""
    return np.int32 if max_sum < 2**31 else np.int64 if max_sum <= HIGHEST else object


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if query.dtype == object:
        return np.clip(vectors.astype(object) @ query, LOWEST, HIGHEST).astype(np.int64)
    return np.einsum("rd,d->r", vectors, query).astype(np.int64)


class SortedLists:
    """An index of integer vectors with one list of rows per dimension, sorted ascending by that component."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._largest = _max_abs(vectors)
        self._vectors = vectors.astype(np.int32 if self._largest < 2**31 else np.int64)
        # NumPy uses radix sort for 16-bit integers.
        components = np.ascontiguousarray(
            vectors.T, np.int16 if self._largest < 2**15 else np.int64
        )
        self._lists = np.argsort(components, axis=1, kind="stable")

    def search(
        self,
        query: np.ndarray,
        windows: Sequence[tuple[int, int]],
        k: int,
        eligible: np.ndarray,
    ) -> SearchResult:
        """Return the top ``k`` eligible rows by score within each inclusive window. Ties go to the lower row index.

        Each list is scanned in descending order if its query component is positive and in ascending order if it is
        negative, and each row is fully scored when first seen. No unseen row can exceed the *threshold*, the score of
        the components at the current depth. The search stops once the threshold is below each window's k-th best
        score, or below its lower bound if the window has fewer than ``k`` results. The comparison is strict because
        an unseen row with an equal score could still win the tie-break.
        """
        query = query.astype(
            _select_safe_dtype(max(self._largest, 1) * _max_abs(query) * len(query))
        )
        asc_dims = np.flatnonzero(query < 0)
        desc_dims = np.flatnonzero(query > 0)
        asc_dims = asc_dims if query.any() else np.arange(1)
        num_rows = len(self._vectors)
        dimensions = np.arange(len(query))

        unseen = eligible.copy()
        remaining = np.count_nonzero(eligible)
        rows, scores = ([np.zeros(0, np.int64)] * len(windows) for _ in range(2))
        cutoffs = {
            window: low
            for window, (low, high) in enumerate(windows)
            if low <= high and k > 0
        }
        depth = 0
        while cutoffs and remaining:
            start = depth
            depth = min(max(2 * depth, INITIAL_DEPTH), num_rows)
            scanned = np.zeros(num_rows, bool)
            scanned[self._lists[asc_dims, start:depth]] = scanned[
                self._lists[desc_dims, num_rows - depth : num_rows - start]
            ] = True
            new_rows = np.flatnonzero(scanned & unseen)
            unseen[new_rows], remaining = False, remaining - len(new_rows)
            new_scores = _inner_products(self._vectors.take(new_rows, axis=0), query)

            for window, cutoff in cutoffs.items():
                in_window = np.flatnonzero(
                    (new_scores >= cutoff) & (new_scores <= windows[window][1])
                )
                if len(in_window):
                    candidates = np.append(rows[window], new_rows[in_window])
                    candidate_scores = np.append(scores[window], new_scores[in_window])
                    top_k = np.lexsort((candidates, ~candidate_scores))[:k]
                    rows[window], scores[window] = (
                        candidates[top_k],
                        candidate_scores[top_k],
                    )
                    cutoffs[window] = (
                        candidate_scores[top_k[-1]] if len(top_k) == k else cutoff
                    )

            frontier = self._lists[
                dimensions, np.where(query > 0, num_rows - depth, depth - 1)
            ]
            (threshold,) = _inner_products(
                self._vectors[frontier, dimensions][None], query
            )
            cutoffs = {
                window: cutoff
                for window, cutoff in cutoffs.items()
                if threshold >= cutoff
            }
        return SearchResult(rows, scores, np.count_nonzero(eligible) - remaining)

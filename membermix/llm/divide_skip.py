"""T-occurrence search: find the rows that occur in at least T of a query's inverted lists.

DivideSkip (Li, Lu and Lu, 2008, "Efficient Merging and Filtering Algorithms for Approximate String
Searches") separates out the L longest lists and merges the short ones with a heap. A row must occur
at least T - L times in the short lists to reach T, so only those candidates are probed in the long
lists, by binary search.
"""

import heapq
from math import log2

import numpy as np

from membermix.llm.arrays import concat_ranges, find_run_boundaries

# The cost of a lookup relative to a merge step, which determines the number of long lists (L).
_LOOKUP_COST = 0.0085


class InvertedLists:
    """An inverted index from keys to rows, run-length encoded as start and end boundaries.

    Among near-duplicates a posting list contains almost every row, so it has far fewer runs than
    rows, and a merge can skip from one change in the occurrence count to the next.
    """

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        self._stride = int(rows.max()) + 2
        self._keys, list_ids, self._lengths = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        postings = np.sort(list_ids * self._stride + rows)
        run_bounds = find_run_boundaries(postings - np.arange(len(postings)))
        self._edges = np.column_stack(
            [postings[run_bounds[:-1]], postings[run_bounds[1:] - 1] + 1]
        ).ravel()
        self._first_edge = find_run_boundaries(self._edges // self._stride).tolist()
        # Encode each event as 2 * row + is_start, so run ends sort before starts on the same row.
        is_start = 1 - np.arange(len(self._edges)) % 2
        self._events = memoryview(2 * (self._edges % self._stride) + is_start)

    def search(
        self, keys: np.ndarray, threshold: int, eligible_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return eligible rows with at least `threshold` of the distinct `keys`, and the counts."""
        list_ids = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        list_ids = list_ids[self._keys[list_ids] == keys]
        if len(list_ids) < threshold:
            return np.empty(0, int), np.empty(0, int)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        optimal_n_long = int(
            threshold / (_LOOKUP_COST * log2(self._lengths[list_ids[0]]) + 1)
        )
        n_long = min(threshold - 1, optimal_n_long)
        rows, counts = self._merge(list_ids[n_long:], threshold - n_long)
        rows, counts = rows[eligible_mask[rows]], counts[eligible_mask[rows]]
        counts += self._probe(list_ids[:n_long], rows)
        return rows[counts >= threshold], counts[counts >= threshold]

    def _merge(
        self, list_ids: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = self._first_edge
        merged = heapq.merge(
            *(self._events[offsets[i] : offsets[i + 1]] for i in list_ids.tolist())
        )
        event_rows, is_start = np.divmod(np.fromiter(merged, np.int64), 2)
        counts = np.cumsum(2 * is_start - 1)[:-1]
        lengths = np.where(counts >= threshold, np.diff(event_rows), 0)
        return concat_ranges(event_rows[:-1], lengths), np.repeat(counts, lengths)

    def _probe(self, list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Count the lists containing each row: those with an odd number of boundaries <= row."""
        counts = np.zeros(len(rows), int)
        for chunk in np.array_split(
            np.sort(list_ids), 1 + len(list_ids) * len(rows) // 1_000_000
        ):
            postings = chunk[:, None] * self._stride + rows
            counts += (np.searchsorted(self._edges, postings, "right") & 1).sum(axis=0)
        return counts

"""T-occurrence search over inverted lists: the DivideSkip algorithm of Li, Lu and Lu (ICDE 2008)."""

from __future__ import annotations

from bisect import bisect_right
from heapq import heappop, heappush
from math import log2

import numpy as np

from auditlake.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts
from auditlake.llm.hashing import mix64

#: Cost coefficient from the paper, which determines how many posting lists are treated as long.
_MU = 0.0085


class InvertedIndex:
    """An index from each shingle to a sorted posting list of the rows that contain it.

    Near-duplicates produce long, similar posting lists. Identical lists are therefore deduplicated and
    weighted by their count, and each list is run-length encoded as the bounds of its runs of consecutive rows.
    """

    def __init__(self, rows: np.ndarray, shingles: np.ndarray) -> None:
        """Build the index. ``rows`` must ascend from 0, and ``shingles`` must be unique within each row."""
        self._stride = int(rows[-1]) + 2
        order = np.argsort(shingles, kind="stable")
        rows = rows[order]
        starts = find_run_starts(shingles[order])
        lengths = np.diff(starts, append=len(rows))
        list_hashes = np.add.reduceat(
            mix64(rows.astype(np.uint64) + np.uint64(1)), starts
        )
        _, unique_indices, self._weights = np.unique(
            list_hashes, return_index=True, return_counts=True
        )
        self._lengths = lengths[unique_indices]

        rows = rows[concat_ranges(starts[unique_indices], self._lengths)]
        list_ids = np.repeat(np.arange(len(unique_indices)), self._lengths)
        self._lists_by_row = list_ids[np.argsort(rows)]
        self._row_bounds = lengths_to_offsets(np.bincount(rows))
        # Give each list a disjoint key range so that one sorted array serves all binary searches.
        keys = list_ids * self._stride + rows
        run_starts = find_run_starts(keys - np.arange(len(keys)))
        self._runs = np.column_stack(
            [keys[run_starts], keys[run_starts] + np.diff(run_starts, append=len(keys))]
        ).ravel()
        self._run_rows = (self._runs % self._stride).tolist()
        self._list_bounds = np.searchsorted(
            self._runs, np.arange(len(unique_indices) + 1) * self._stride
        ).tolist()

    def search(
        self, query_row: int, min_overlap: int, row_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in range that share at least ``min_overlap`` shingles with the query, and their overlap counts."""
        list_ids = self._lists_by_row[
            self._row_bounds[query_row] : self._row_bounds[query_row + 1]
        ]
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        max_long_weight = min(
            min_overlap / (_MU * log2(self._lengths[list_ids[0]]) + 1), min_overlap - 1
        )
        long_lists, short_lists = np.split(
            list_ids,
            [
                np.searchsorted(
                    np.cumsum(self._weights[list_ids]), max_long_weight, "right"
                )
            ],
        )

        candidate_ranges = self._merge_skip(
            short_lists, min_overlap - int(self._weights[long_lists].sum()), row_range
        )
        starts, ends, counts = np.array(candidate_ranges, np.int64).reshape(-1, 3).T
        rows = concat_ranges(starts, ends - starts)
        counts = np.repeat(counts, ends - starts)
        # A row is in a list if an odd number of run bounds are at or below it.
        counts += self._weights[long_lists] @ (
            np.searchsorted(
                self._runs, long_lists[:, None] * self._stride + rows, "right"
            )
            & 1
        )
        return rows[counts >= min_overlap], counts[counts >= min_overlap]

    def _merge_skip(
        self, list_ids: np.ndarray, min_overlap: int, row_range: range
    ) -> list[tuple[int, int, int]]:
        """Heap-merge posting lists into ``(start, end, count)`` row ranges with a weighted count of at least ``min_overlap``.

        While the current row is below the threshold, the merge pops enough pending lists to cover the
        shortfall and skips to the last one's next row, since no earlier row can qualify.
        """
        runs, bounds = self._run_rows, self._list_bounds
        weights = dict(zip(list_ids.tolist(), self._weights[list_ids].tolist()))
        active_heap, pending_heap, matches = [], [], []
        row = row_range.start
        count = 0
        lists_to_advance = list(weights)
        while row < row_range.stop:
            for list_id in lists_to_advance:
                cursor = bisect_right(runs, row, bounds[list_id], bounds[list_id + 1])
                if cursor & 1:
                    count += weights[list_id]
                    heappush(active_heap, (runs[cursor], list_id))
                elif cursor < bounds[list_id + 1]:
                    heappush(pending_heap, (runs[cursor], list_id))
            lists_to_advance = []
            shortfall = min_overlap - count
            if shortfall <= 0:
                end = min(
                    active_heap[0][0],
                    pending_heap[0][0] if pending_heap else row_range.stop,
                    row_range.stop,
                )
                matches.append((row, end, count))
                row = end
            while pending_heap and (shortfall > 0 or pending_heap[0][0] <= row):
                row, list_id = heappop(pending_heap)
                shortfall -= weights[list_id]
                lists_to_advance.append(list_id)
            if shortfall > 0:
                break
            while active_heap and active_heap[0][0] <= row:
                _, list_id = heappop(active_heap)
                count -= weights[list_id]
                lists_to_advance.append(list_id)
        return matches

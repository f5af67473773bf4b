"""T-occurrence search with DivideSkip (Li, Lu and Lu): find the sets that share at least T elements with a query.

The query's posting lists are split into long and short lists. A set with T occurrences must appear in some of the
short lists, which are merged with a heap to generate candidates. Only candidates are looked up in the long lists.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from runlens.llm.arrays import run_offsets

# The cost of one binary search step, relative to the merge. Probes are vectorized, so they are cheap.
_PROBE_COST = 0.001


class InvertedIndex:
    """Maps each element to its posting list: the ids of the sets that contain it, in ascending order."""

    def __init__(self, sets: Sequence[np.ndarray]):
        elements = np.concatenate([np.empty(0, np.int64), *sets])
        order = np.argsort(elements, kind="stable")
        self._count = len(sets)
        self._postings = np.repeat(
            np.arange(len(sets)), [len(members) for members in sets]
        )[order]
        self._bounds = run_offsets(elements[order])
        self._lengths = np.diff(self._bounds)
        self._elements = elements[order[self._bounds[:-1]]]
        # Encode all posting lists as one sorted array, so that a single call can probe many of them.
        self._entries = (
            np.repeat(np.arange(len(self._lengths)), self._lengths) * len(sets)
            + self._postings
        )

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, is_eligible: np.ndarray
    ) -> Iterator[int]:
        """Yield the id ``i`` of each eligible set that shares at least ``min_overlaps[i]`` elements with ``query``.

        Ids are yielded in ascending order. All ``min_overlaps`` must be positive. The caller may clear flags in
        ``is_eligible`` between results, and the search then skips those sets.
        """
        if not is_eligible.any():
            return
        threshold = int(min_overlaps[is_eligible].min())
        list_ids = np.searchsorted(self._elements, query)
        list_ids = list_ids[self._elements.take(list_ids, mode="clip") == query]
        list_ids = list_ids[
            (self._lengths[list_ids] > 1)
            | is_eligible[self._postings[self._bounds[list_ids]]]
        ]
        if len(list_ids) < threshold:
            return
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        n_long = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        long_list_bases = list_ids[:n_long] * self._count
        for candidate, occurrences in self._merge_skip(
            list_ids[n_long:], threshold - n_long, is_eligible
        ):
            probes = long_list_bases + candidate
            hits = (
                self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
                == probes
            )
            if occurrences + np.count_nonzero(hits) >= min_overlaps[candidate]:
                yield candidate

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, is_eligible: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the id and occurrence count of each eligible set found in at least ``threshold`` of the lists."""
        postings = memoryview(self._postings)
        cursors = zip(
            self._bounds[list_ids].tolist(),
            self._bounds[list_ids + 1].tolist(),
            strict=True,
        )
        heap = [(postings[position], position, end) for position, end in cursors]
        heapq.heapify(heap)
        while len(heap) >= threshold:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heapq.heappop(heap))
            if len(popped) >= threshold:
                if is_eligible[min_id]:
                    yield min_id, len(popped)
                next_id = min_id + 1
            else:
                # Ids below the top of the heap can only occur in the threshold - 1 popped lists, so skip them.
                popped += [
                    heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))
                ]
                next_id = heap[0][0]
            remaining_eligible = is_eligible[next_id:]
            if not remaining_eligible.any():
                return
            next_id += int(remaining_eligible.argmax())
            for _, position, end in popped:
                if (position := bisect_left(postings, next_id, position, end)) < end:
                    heapq.heappush(heap, (postings[position], position, end))

"""Mergeable heavy-hitter summaries of a stream (Misra and Gries 1982; Agarwal et al. 2012)."""

from typing import NamedTuple

import numpy as np

from metricloom.llm.batches import run_starts


class MisraGries(NamedTuple):
    """A summary of up to ``capacity`` counters for 32-bit ``keys``, each undercounting by at most ``lost``.

    Every decrement applies to more than ``capacity`` counters. So if the capacity exceeds the stream's total count
    divided by a threshold, the error stays below that threshold and every key that reaches it keeps its counter.
    """

    capacity: int
    keys: np.ndarray = np.empty(0, np.uint32)
    counts: np.ndarray = np.empty(0, np.int64)
    lost: int = 0

    @classmethod
    def of(
        cls, capacity: int, keys: np.ndarray, counts: np.ndarray, max_error: int = 0
    ) -> "MisraGries":
        """Sum the counts by key, then subtract the ``(capacity + 1)``-th largest sum, if any, and keep the positive ones."""
        keys_with_index = np.sort(
            keys.astype(np.uint64) << np.uint64(32)
            | np.arange(len(keys), dtype=np.uint64)
        )
        keys = (keys_with_index >> np.uint64(32)).astype(np.uint32)
        starts = run_starts(keys)
        sums = np.add.reduceat(
            counts[keys_with_index.astype(np.uint32)], starts, dtype=np.int64
        )
        decrement = (
            int(np.partition(sums, -capacity - 1)[-capacity - 1])
            if len(sums) > capacity
            else 0
        )
        top_indices = np.flatnonzero(sums > decrement)
        return cls(
            capacity,
            keys[starts[top_indices]],
            sums[top_indices] - decrement,
            max_error + decrement,
        )

    def merged(self, other: "MisraGries") -> "MisraGries":
        """Return the merged summary of both streams."""
        keys = np.append(self.keys, other.keys)
        counts = np.append(self.counts, other.counts)
        return self.of(
            min(self.capacity, other.capacity), keys, counts, self.lost + other.lost
        )

    def survivors(self, threshold: int) -> np.ndarray:
        """Return the tracked keys that may have occurred at least ``threshold`` times, in ascending order."""
        return self.keys[self.counts + self.lost >= threshold]

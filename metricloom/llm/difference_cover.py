"""Suffix array construction with the DC3 difference-cover algorithm (Kärkkäinen, Sanders and Burkhardt 2006)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from metricloom.llm.batches import dense_ranks, composite_sort_keys, ranges

_COMPARE_BYTES_PER_BATCH = 1 << 19


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of non-negative ``symbols`` in lexicographic order; prefixes sort first."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.append(symbols.astype(np.int64) + 1, [0, 0, 0])

    # Sort the triples at positions 1 and 2 modulo 3. If the text's last triple has no padding, an empty
    # sentinel triple ends the first half, so that suffix comparisons in the reduced string stop before the second.
    sample = np.concatenate(
        [np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)]
    )
    triple_ranks, order = dense_ranks(
        composite_sort_keys(text[sample], text[sample + 1], text[sample + 2])
    )
    if triple_ranks[order[-1]] + 1 < len(sample):
        order = suffix_array(triple_ranks)
    sample = sample[order]
    sample = sample[sample < size]
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # A non-sample suffix is one symbol followed by a sample suffix. Shifting it and a sample suffix by one or two
    # symbols puts both in the sample, so they can be compared by rank to count the sample suffixes that precede it.
    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[
        np.argsort(composite_sort_keys(text[non_sample], rank[non_sample + 1]))
    ]
    merge_positions = np.arange(len(non_sample))
    residues = sample % 3
    for shift in (1, 2):
        combined = np.concatenate([non_sample, sample[residues == shift]])
        keys = composite_sort_keys(
            *(text[combined + step] for step in range(shift)), rank[combined + shift]
        )
        merge_positions += np.searchsorted(
            keys[len(non_sample) :], keys[: len(non_sample)]
        )

    merged = np.empty(size, np.int64)
    is_sampled = np.ones(size, bool)
    is_sampled[merge_positions] = False
    merged[merge_positions], merged[is_sampled] = non_sample, sample
    return merged


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the sorted starts of ``width``-byte substrings that occur more than once without crossing a text boundary.

    These substrings are the common prefixes of adjacent suffixes in the suffix array.
    """
    is_valid_start = np.zeros(len(data), bool)
    is_valid_start[
        ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    ] = True
    order = suffix_array(data)
    order = order[is_valid_start[order]]
    is_repeated = np.zeros(len(data), bool)
    batch_size = max(_COMPARE_BYTES_PER_BATCH // width, 1)
    for batch_start in range(0, len(order) - 1, batch_size):
        starts = order[batch_start : batch_start + batch_size + 1]
        prefixes = sliding_window_view(data, width)[starts]
        equals_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_repeated[starts[1:][equals_next]] = is_repeated[starts[:-1][equals_next]] = (
            True
        )
    return np.flatnonzero(is_repeated)

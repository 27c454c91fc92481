"""Content-defined anchors that assign identical substrings the same partition key across texts.

The anchor of a window is the minimum fingerprint among its fixed-length substrings, known as its
minimiser (Roberts et al. 2004). It depends only on the window's bytes, and adjacent windows usually
share it, so a text has far fewer runs of equal anchors than it has windows.
"""

from collections.abc import Callable, Iterator

import numpy as np

from metricloom.llm.batches import run_starts, splitmix64

_WINDOWS_PER_BATCH = 1 << 15
_BYTE_HASHES = splitmix64(np.arange(256))
_HASH_MULTIPLIERS = splitmix64(np.arange(256, 320)) << np.uint64(3) | np.uint64(3)


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_length: int
) -> Iterator[np.ndarray]:
    """Yield runs of consecutive ``width``-byte windows within a text that share an ``anchor_length``-byte anchor.

    Each window belongs to exactly one run. The rows of each yielded matrix are the text index, the first
    window start, the exclusive end of the window starts, the anchor, and the number of anchor positions in the run.
    """
    for chunk_start in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + width - 1]
        fingerprints = _sliding_reduce(
            _BYTE_HASHES.take(chunk),
            anchor_length,
            lambda step, left, right: left * _HASH_MULTIPLIERS[step] + right,
        )
        position_mask = np.uint64((1 << len(chunk).bit_length()) - 1)
        packed = fingerprints & ~position_mask | np.arange(
            len(fingerprints), dtype=np.uint64
        )
        minimizers = _sliding_reduce(
            packed,
            width - anchor_length + 1,
            lambda _, left, right: np.minimum(left, right),
        )

        chunk_offsets = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [chunk_start, chunk_start + len(chunk)])
                )
            ]
            - chunk_start
        )
        split_points = np.unique(
            np.concatenate(
                [
                    run_starts(minimizers),
                    chunk_offsets,
                    chunk_offsets - width + 1,
                    [len(minimizers)],
                ]
            ).clip(0, len(minimizers))
        )
        text_indices = (
            np.searchsorted(offsets, chunk_start + split_points[:-1], "right") - 1
        )
        in_bounds = chunk_start + split_points[:-1] + width <= offsets[text_indices + 1]
        text_indices = text_indices[in_bounds]
        starts = split_points[:-1][in_bounds]
        ends = split_points[1:][in_bounds]
        anchors = fingerprints[minimizers[starts] & position_mask].astype(np.int64)

        runs = run_starts(text_indices, anchors)
        anchor_counts = np.diff(runs, append=len(text_indices))
        shift = chunk_start - offsets[text_indices[runs]]
        yield np.stack(
            [
                text_indices[runs],
                starts[runs] + shift,
                ends[runs + anchor_counts - 1] + shift,
                anchors[runs],
                anchor_counts,
            ]
        )


def _sliding_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values, doubling the covered span at each step."""
    covered = 1
    while covered < length:
        shift = min(covered, length - covered)
        values = combine(covered.bit_length(), values[:-shift], values[shift:])
        covered += shift
    return values

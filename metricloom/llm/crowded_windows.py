"""Byte-exact duplicate detection for skewed substrings that are too frequent to sort in a single task.

Nearly every such window is a duplicate, so the search is inverted: each task counts its distinct windows, the
totals identify the few unique ones, and everything else is a duplicate. This avoids emitting a row per occurrence.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    binary_array,
    flatten_bytes,
    ranges,
    split_batches_by_size,
)
from metricloom.llm.shipping import distribute_package

_TEXT_BYTES_PER_BATCH = 1 << 20
_WINDOW_BYTES_PER_BATCH = 32 << 20


def find_skewed_repeats(segments: DataFrame, width: int) -> DataFrame:
    """Return spans ``[start, end)`` per ``text`` covering the ``width``-byte substrings repeated in ``segments``.

    A segment is a ``body`` of at least ``width`` bytes starting at ``offset`` in its text. Segments may overlap, but
    not by a whole window. The returned spans may overlap.
    """
    distribute_package(segments.sparkSession)
    grouped_counts = _window_counts(segments, width).groupBy("window")
    totals = grouped_counts.agg(
        F.sum("copies").alias("copies"),
        F.min("text").alias("text"),
        F.min("start").alias("place"),
    )
    intervals = segments.selectExpr(
        "text", "offset AS start", f"offset + length(body) - {width - 1} AS end"
    )
    # A unique window ends one interval and starts the next, so the sorted starts and ends still pair up.
    split_points = totals.filter("copies = 1").selectExpr(
        "text", "place + 1 AS start", "place AS end"
    )
    sorted_bounds = (
        F.sort_array(F.collect_list(bound)).alias(bound) for bound in ("start", "end")
    )
    bounds_by_text = (
        intervals.unionByName(split_points).groupBy("text").agg(*sorted_bounds)
    )
    repeats = bounds_by_text.select(
        "text", F.inline(F.arrays_zip("start", "end"))
    ).filter("start < end")
    return repeats.withColumn("end", F.col("end") + width - 1)


def _window_counts(segments: DataFrame, width: int) -> DataFrame:
    """Return partial counts (``copies``) per ``window``, with the ``text`` and ``start`` of one occurrence."""

    def count_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows_per_batch = max(_WINDOW_BYTES_PER_BATCH // width, 1)
        for batch in split_batches_by_size(batches, "body", _TEXT_BYTES_PER_BATCH):
            data, offsets = flatten_bytes(batch["body"])
            all_starts = ranges(offsets[:-1], np.diff(offsets) - width + 1)
            for starts in np.split(
                all_starts, range(windows_per_batch, len(all_starts), windows_per_batch)
            ):
                windows, counts, positions = _distinct_windows(data, starts, width)
                segment_indices = np.searchsorted(offsets, positions, "right") - 1
                text_positions = (
                    batch["offset"].to_numpy()[segment_indices]
                    + positions
                    - offsets[segment_indices]
                )
                text_ids = batch["text"].take(segment_indices)
                yield pa.record_batch(
                    {
                        "window": windows,
                        "copies": counts,
                        "text": text_ids,
                        "start": text_positions,
                    }
                )

    schema = "window binary, copies long, text long, start long"
    return segments.select("text", "offset", "body").mapInArrow(count_windows, schema)


def _distinct_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deduplicate the windows at ``starts``; return the distinct windows, their counts, and one position of each."""
    window_bytes = sliding_window_view(data, width)[starts].ravel()
    encoded = binary_array(
        window_bytes, np.arange(len(starts) + 1) * width
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[codes] = starts
    return encoded.dictionary, np.bincount(codes), positions

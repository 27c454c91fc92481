"""Exact substring deduplication of a corpus with a partitioned suffix array.

Two suffixes form a repeat only if their first ``width`` bytes match, in which case they have the same anchor.
Spark therefore partitions the suffixes by anchor, each task sorts its partitions with the difference-cover
algorithm, and adjacent suffixes with equal prefixes are the repeats. A suffix with a unique anchor cannot
repeat and needs no sorting. Partition keys are derived from each anchor's first occurrence, so the suffixes
of a duplicated passage are co-located and shuffled as one contiguous slice of text.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.anchors import anchor_runs
from metricloom.llm.batches import (
    flatten_bytes,
    split_groups_by_size,
    run_starts,
    split_batches_by_size,
)
from metricloom.llm.crowded_windows import find_skewed_repeats
from metricloom.llm.difference_cover import find_repeated_windows
from metricloom.llm.frames import (
    Materializer,
    repartition_by_group,
    let,
    scratch_tables,
    materialize,
    text_or_empty,
    unpack_row,
    with_exclusive_running_total,
)
from metricloom.llm.global_suffixes import suffix_ranks
from metricloom.llm.shipping import distribute_package
from metricloom.operators.joins import spread_join
from metricloom.operators.ranking import with_row_number

_ANCHORS_PER_WIDTH = 4
_TEXT_BYTES_PER_BATCH = 4 << 20
_SORT_BYTES_PER_BATCH = 1 << 17
# Anchors whose total byte sizes differ by less than this factor can share a partition.
_SKEW_SIZE_CLASS = 8.0


def remove_repeated_passages(
    documents: DataFrame, width: int = 200, partition_bytes: int | None = 1 << 20
) -> DataFrame:
    """Add ``removed_spans`` (the repeated byte ranges of ``text``) and ``kept_bytes`` (the remaining UTF-8 bytes).

    A byte is removed if it is part of a ``width``-byte substring that also occurs elsewhere in the input, in the
    same text or another; substrings never cross text boundaries. All occurrences are removed, so duplicate rows
    are emptied unless they are shorter than ``width``. Spans are maximal ``[start, end)`` ranges in ascending
    order. They can split a multi-byte character, which is why ``kept_bytes`` is binary. Null text is treated as
    empty, and existing columns with either output name are overwritten.

    ``partition_bytes`` is the approximate limit on the text covered by one suffix array; it does not affect the
    result. If None, Spark sorts all suffixes into one global array, which is far more expensive. Empty input
    gives empty output, and per-task memory is bounded by a small multiple of the longest text.
    """
    if not 0 < width <= (width if partition_bytes is None else partition_bytes):
        raise ValueError("the width must be positive and fit in a partition")
    distribute_package(documents.sparkSession)
    body = text_or_empty().cast("binary")
    with scratch_tables(documents.sparkSession) as store:
        anchor_width = max(width // _ANCHORS_PER_WIDTH, 1)
        bodies = documents.select(body.alias("body"))
        if partition_bytes is None:
            repeats = materialize(_find_spans_global(bodies, width, store), "repeats")
        else:
            repeats = materialize(
                _find_spans_partitioned(
                    bodies, width, anchor_width, partition_bytes, store
                ),
                "repeats",
            )
    joined = spread_join(
        documents.select(_digest(body), F.struct("*").alias("row")),
        repeats,
        ["digest"],
        "left",
    )
    spans = F.coalesce("spans", F.array().cast(repeats.schema["spans"].dataType))
    kept_bytes = _remove_spans(text_or_empty("row.text").cast("binary"), spans)
    return unpack_row(joined, removed_spans=spans, kept_bytes=kept_bytes)


def _digest(body: str | Column) -> Column:
    return F.unhex(F.sha2(body, 256)).alias("digest")


def _find_spans_partitioned(
    bodies: DataFrame,
    width: int,
    anchor_width: int,
    partition_bytes: int,
    store: Materializer,
) -> DataFrame:
    """Return the ``digest`` and merged repeated ``spans`` of each distinct ``body`` that contains repeats."""
    texts, spans = _deduplicate_texts(bodies, width, store)
    runs = store(
        _assign_partitions(
            store(_compute_anchor_runs(texts, width, anchor_width)),
            width,
            partition_bytes,
        )
    )
    assigned_runs = runs.filter(F.isnotnull("partition"))
    skewed_runs = runs.filter(F.isnull("partition"))
    if anchor_width == width:
        suffix_ranges = _merge_intervals(runs, ["text", "partition"])
    else:
        suffix_ranges = _merge_intervals(
            assigned_runs, ["text", "partition"]
        ).unionByName(skewed_runs)
    slices = store(_slice_texts(texts, suffix_ranges, width))

    spans = spans.unionByName(
        _find_partition_repeats(slices.filter(F.isnotnull("partition")), width)
    )
    skewed_slices = slices.filter(F.isnull("partition"))
    if anchor_width == width:
        spans = spans.unionByName(find_skewed_repeats(skewed_slices, width))
    elif not skewed_runs.isEmpty():
        # These anchors are skewed. Most of their slices are duplicates, and full-width anchors split up the rest.
        slice_spans = store(
            _find_spans_partitioned(skewed_slices, width, width, partition_bytes, store)
        )
        matched_slices = spread_join(
            skewed_slices.select("text", "offset", _digest("body")),
            slice_spans,
            ["digest"],
        )
        relative_spans = matched_slices.select("text", "offset", F.inline("spans"))
        spans = spans.unionByName(
            relative_spans.selectExpr(
                "text", "offset + start AS start", "offset + end AS end"
            )
        )
    return _collect_spans_by_digest(spans, texts)


def _find_spans_global(bodies: DataFrame, width: int, store: Materializer) -> DataFrame:
    """Like ``_find_spans_partitioned``, but compare adjacent entries in one suffix array of the concatenated texts."""
    texts, spans = _deduplicate_texts(bodies, width, store)
    with_offsets = store(
        with_exclusive_running_total(texts, "offset", F.col("size"), "text")
    )
    prefixes = F.expr(
        f"transform(sequence(1, size), start -> substring(body, start, {width}))"
    )
    suffixes = with_offsets.select(
        "text", "offset", F.posexplode(prefixes).alias("start", "prefix")
    )
    suffixes = suffixes.withColumn("position", F.col("offset") + F.col("start"))
    symbols = store(
        suffixes.selectExpr(
            "position",
            "bigint(conv(hex(substring(prefix, 1, 1)), 16, 10)) + 1 AS value",
        )
    )
    ranked = suffixes.filter(F.length("prefix") == width).join(
        suffix_ranks(symbols, symbols.count(), store), "position"
    )
    suffix_array = store(with_row_number(store(ranked), "place", ["value"]))
    neighbours = suffix_array.select(
        "prefix", F.explode(F.expr("array(place - 1, place + 1)")).alias("place")
    )
    repeats = suffix_array.join(neighbours, ["place", "prefix"], "left_semi")
    return _collect_spans_by_digest(
        spans.unionByName(
            repeats.selectExpr("text", "start", f"start + {width} AS end")
        ),
        texts,
    )


def _deduplicate_texts(
    bodies: DataFrame, width: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return distinct bodies of at least ``width`` bytes with a ``text`` id, and full spans for the duplicated ones."""
    distinct = (
        bodies.filter(F.length("body") >= width)
        .groupBy("body")
        .agg(F.count("*").alias("copies"))
    )
    metadata_cols = {
        "text": F.monotonically_increasing_id(),
        "size": F.length("body"),
        "digest": _digest("body"),
    }
    texts = store(distinct.withColumns(metadata_cols))
    return texts, texts.filter("copies > 1").select(
        "text", F.lit(0).alias("start"), F.col("size").alias("end")
    )


def _collect_spans_by_digest(spans: DataFrame, texts: DataFrame) -> DataFrame:
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    spans_by_text = (
        _merge_intervals(spans, ["text"])
        .groupBy("text")
        .agg(sorted_spans.alias("spans"))
    )
    return spans_by_text.join(texts.select("text", "digest"), "text").drop("text")


def _compute_anchor_runs(texts: DataFrame, width: int, anchor_width: int) -> DataFrame:
    """Group each text's suffixes of at least ``width`` bytes into ``[start, end)`` runs that share an anchor."""

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "body", _TEXT_BYTES_PER_BATCH):
            text_idx, *run_columns = np.hstack(
                list(anchor_runs(*flatten_bytes(batch["body"]), width, anchor_width))
            )
            names = ["text", "start", "end", "anchor", "places"]
            yield pa.record_batch(
                [batch["text"].take(text_idx), *run_columns], names=names
            )

    return texts.select("text", "body").mapInArrow(
        scan_batches, "text long, start long, end long, anchor long, places long"
    )


def _assign_partitions(runs: DataFrame, width: int, partition_bytes: int) -> DataFrame:
    """Keep runs whose anchor occurs more than once and add ``partition``, which is null if the anchor is too large.

    Each partition holds the anchors whose first occurrence falls in one address range. The more frequent the
    anchors, the narrower the range.
    """
    address = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.col("start")
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("places").alias("places"),
        F.sum(F.col("end") - F.col("start") + width - 1).alias("bytes"),
        F.min(address).alias("address"),
    )
    size_class = F.pow(
        _SKEW_SIZE_CLASS, F.ceil(F.log(_SKEW_SIZE_CLASS, F.col("bytes") / width))
    )
    range_size = F.ceil(partition_bytes / size_class)
    range_start = F.col("address") - F.col("address") % range_size
    partition = F.when(
        F.col("bytes") <= partition_bytes, F.xxhash64(range_size, range_start)
    )
    repeated_anchors = anchor_stats.filter("places > 1").select(
        "anchor", partition.alias("partition")
    )
    return spread_join(runs.drop("places"), repeated_anchors, ["anchor"]).drop("anchor")


def _merge_intervals(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals within each group of a text."""
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.repartition("text")
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("start", F.max(F.when(F.col("opens"), F.col("start"))).over(window))
        .groupBy(*group_cols, "start")
        .agg(F.max("end").alias("end"))
    )


def _slice_texts(texts: DataFrame, suffix_ranges: DataFrame, width: int) -> DataFrame:
    """For each range of suffixes, return the ``body`` slice covering their prefixes and its ``offset`` in the text."""
    ranges_by_text = suffix_ranges.groupBy("text").agg(
        F.collect_list(F.struct("partition", "start", "end")).alias("stretches")
    )

    def to_slice(suffix_range: Column) -> Column:
        body = _slice_bytes(
            F.col("body"), suffix_range["start"], suffix_range["end"] + width - 1
        )
        return F.struct(
            suffix_range["partition"].alias("partition"),
            suffix_range["start"].alias("offset"),
            body.alias("body"),
        )

    return (
        texts.select("text", "body")
        .join(ranges_by_text, "text")
        .select("text", F.inline(F.transform("stretches", to_slice)))
    )


def _find_partition_repeats(slices: DataFrame, width: int) -> DataFrame:
    """Find the byte spans that repeat within each partition. Small partitions are batched into one suffix array."""

    def find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_groups_by_size(
            batches, "partition", "body", _SORT_BYTES_PER_BATCH
        ):
            yield _find_batch_repeats(batch, width)

    return repartition_by_group(slices, "partition").mapInArrow(
        find_repeats, "text long, start long, end long"
    )


def _find_batch_repeats(slices: pa.RecordBatch, width: int) -> pa.RecordBatch:
    data, boundaries = flatten_bytes(slices["body"])
    starts = find_repeated_windows(data, boundaries, width)
    slice_idx = np.searchsorted(boundaries, starts, "right") - 1
    run_idx = run_starts(slice_idx, starts - np.arange(len(starts)))
    slice_idx = slice_idx[run_idx]
    start = (
        slices["offset"].to_numpy()[slice_idx] + starts[run_idx] - boundaries[slice_idx]
    )
    end = start + np.diff(run_idx, append=len(starts)) + width - 1
    return pa.record_batch(
        {"text": slices["text"].take(slice_idx), "start": start, "end": end}
    )


def _slice_bytes(body: Column, start: Column, end: Column) -> Column:
    return F.substring(body, (start + 1).cast("int"), (end - start).cast("int"))


def _remove_spans(body: Column, spans: Column) -> Column:
    def concat_gaps(full_body: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(full_body))
        kept_slices = F.zip_with(
            starts, ends, lambda start, end: _slice_bytes(full_body, start, end)
        )
        # array_join only accepts strings; casting to string and back preserves the bytes.
        return F.array_join(kept_slices.cast("array<string>"), "")

    return let(body, concat_gaps).cast("binary")

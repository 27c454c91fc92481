"""Find all frequent phrases without computing exact counts for the far more numerous rare ones.

In the first pass, blocks of documents send short hashes of their n-grams to hash partitions. Each partition merges
them into a Misra-Gries summary whose capacity exceeds its total count divided by the threshold, so there are no false
negatives; hash collisions can only add false positives. The partitions then return the candidate hashes to each
block. The second pass counts only the candidate n-grams exactly, by their words. Nothing is broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    binary_array,
    iter_single_row_batches,
    flatten_bytes,
    group_indices,
    list_array,
    lengths_to_offsets,
    run_starts,
    split_batches_by_size,
    fast_argsort,
    hash_words,
)
from metricloom.llm.frames import scratch_tables, materialize, text_or_empty
from metricloom.llm.misra_gries import MisraGries
from metricloom.llm.shipping import distribute_package
from metricloom.llm.varints import pack_rows, unpack_rows
from metricloom.runtime import get_parallelism

UNDETERMINED = "und"
# A phrase never spans a segment delimiter; word separators only split it into words.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"

_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(SEGMENT_DELIMITERS + WORD_SEPARATORS))
_BLOCK_SCHEMA = "langs array<string>, lengths array<long>, letters binary, word_sizes binary, tokens binary"
_MESSAGE_SCHEMA = "partition long, block long, mass long, keys binary, counts binary"
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.string(), "count": pa.int64()}
)
# Sentinel block ID that sorts a partition's summary before its other messages.
_SUMMARY_BLOCK_ID = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)
_PARTITIONS_PER_TASK = 4
_COUNTERS_PER_PARTITION = 1 << 21
_BYTES_PER_BATCH = 4 << 20
_PREFILTER_BITS = 23


class FrequentPhrases(NamedTuple):
    """Each frequent ``phrase`` with its ``lang`` and exact ``count``, and the total word count ``n`` per ``lang``."""

    phrases: DataFrame
    totals: DataFrame


def count_frequent_phrases(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    block_bytes: int = 8 << 20,
) -> FrequentPhrases:
    """Count, per ``lang``, all phrases of one to ``max_words`` words that occur at least ``min_count`` times.

    ASCII letters are lowercased, and each ``text`` is split into segments on ``SEGMENT_DELIMITERS`` and then into words
    on ``WORD_SEPARATORS``. A phrase is a sequence of consecutive words in one segment, joined by spaces. Overlapping
    occurrences and duplicate rows are all counted. A null text is treated as empty and a null language as ``und``.
    Other columns are ignored, and empty input produces empty results. Each task holds about ``block_bytes`` of text,
    or a single longer text, plus roughly 30 times that in arrays.
    """
    if min(min_count, max_words, block_bytes) < 1:
        raise ValueError(
            "the least count, the number of words and the block size must be positive"
        )
    spark = documents.sparkSession
    distribute_package(spark)
    texts_df = documents.select(
        F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"),
        text_or_empty().alias("text"),
    )
    with scratch_tables(spark) as write_scratch:
        blocks_df = texts_df.mapInArrow(
            lambda batches: map(
                _encode_block, split_batches_by_size(batches, "text", block_bytes)
            ),
            _BLOCK_SCHEMA,
        )
        blocks_df = write_scratch(
            blocks_df.withColumn("block", F.monotonically_increasing_id())
        )
        totals_df = blocks_df.select(F.inline(F.arrays_zip("langs", "lengths"))).toDF(
            "lang", "n"
        )
        totals_df = materialize(
            totals_df.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals"
        )

        num_tasks = get_parallelism(spark)
        max_ngrams = max_words * (totals_df.agg(F.sum("n")).first()[0] or 0)
        num_partitions = max(
            _PARTITIONS_PER_TASK * num_tasks,
            math.ceil(max_ngrams / min_count / _COUNTERS_PER_PARTITION),
        )
        counter = _TwoPassCounter(min_count, max_words, num_partitions)
        return FrequentPhrases(
            materialize(
                counter.count(blocks_df, counter.survivors(blocks_df)),
                "frequent-phrases",
            ),
            totals_df,
        )


class _Block(NamedTuple):
    """A dictionary-encoded block. Tokens index into ``langs`` and ``words``; ``continues`` is false at segment starts."""

    langs: pa.Array
    words: pa.Array
    lang_codes: np.ndarray
    codes: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch) -> "_Block":
        langs, (tokens,) = row["langs"].flatten().dictionary_encode(), unpack_rows(
            row["tokens"], 1
        )
        words = binary_array(
            flatten_bytes(row["letters"])[0],
            lengths_to_offsets(*unpack_rows(row["word_sizes"], 1)),
        )
        lang_codes = np.repeat(
            langs.indices.to_numpy(), row["lengths"].flatten().to_numpy()
        )
        return cls(
            langs.dictionary,
            words,
            lang_codes,
            tokens >> 1,
            np.append(tokens & 1 == 1, False),
        )

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's language hash, which seeds its n-gram hashes, and its word hash."""
        return (
            hash_words(self.langs)[self.lang_codes] * _HASH_MULTIPLIER,
            hash_words(self.words)[self.codes],
        )


@dataclass(frozen=True)
class _TwoPassCounter:
    """Two-pass counter over materialized blocks. An n-gram's address packs its partition ID above a 32-bit key."""

    threshold: int
    max_words: int
    partitions: int

    def survivors(self, blocks_df: DataFrame) -> DataFrame:
        """Run the first pass: find the addresses of candidate frequent n-grams for each ``block`` and partition."""

        def summarise_partition(
            parcels: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield self._summarise(parcels)

        num_tasks = get_parallelism(blocks_df.sparkSession)
        messages_df = blocks_df.mapInArrow(self._send, _MESSAGE_SCHEMA).repartition(
            num_tasks, "partition"
        )
        with_mass_df = messages_df.withColumn(
            "partition_mass", F.sum("mass").over(Window.partitionBy("partition"))
        )
        summaries_df = (
            with_mass_df.groupBy("partition")
            .applyInArrow(summarise_partition, _MESSAGE_SCHEMA)
            .repartition(num_tasks, "partition")
        )
        summary_first_df = messages_df.union(summaries_df).sortWithinPartitions(
            "partition", "block"
        )
        return summary_first_df.groupBy("partition").applyInArrow(
            _filter_candidates, "block long, keys binary"
        )

    def count(self, blocks_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Run the second pass: count the candidate phrases in each block, then sum the counts by partition."""

        def sum_counts(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from self._add_up(parcels).to_batches()

        num_tasks = get_parallelism(blocks_df.sparkSession)
        schema = "partition long, counts binary"
        grouped_blocks, grouped_candidates = (
            df.repartition(num_tasks, "block").groupBy("block")
            for df in (blocks_df, candidates_df)
        )
        partial_counts_df = grouped_blocks.cogroup(grouped_candidates).applyInArrow(
            lambda block, candidates: self._count(block, candidates), schema
        )
        by_partition = partial_counts_df.repartition(num_tasks, "partition").groupBy(
            "partition"
        )
        return by_partition.applyInArrow(
            sum_counts, "lang string, phrase string, count long"
        )

    def _send(self, blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count each block's n-gram addresses and emit one message per destination partition.

        Counts are capped at the threshold, since a higher count adds no information. This limits skew: even a phrase
        that makes up a third of the corpus adds little to its partition's total count (``mass``).
        """
        for row in iter_single_row_batches(blocks):
            block = _Block.of(row)
            (hashes, word_hashes), end_positions, address_arrays = (
                block.hashes(),
                np.arange(len(block.codes)),
                [],
            )
            for _ in range(self.max_words):
                hashes = _extend_hashes(hashes, word_hashes[end_positions])
                address_arrays.append(self._addresses(hashes))
                extendable = np.flatnonzero(block.continues[end_positions + 1])
                hashes = hashes[extendable]
                end_positions = end_positions[extendable] + 1
            addresses = np.sort(np.concatenate(address_arrays))
            group_starts = run_starts(addresses)
            counts = np.minimum(
                np.diff(group_starts, append=len(addresses)), self.threshold
            )
            partition_ids = (addresses := addresses[group_starts]) >> _HALF_WORD_BITS
            offsets = np.append(
                partition_starts := run_starts(partition_ids), len(partition_ids)
            )
            yield pa.record_batch(
                {
                    "partition": partition_ids[partition_starts].astype(np.int64),
                    "block": np.full(len(partition_starts), row["block"][0].as_py()),
                    "mass": np.add.reduceat(counts, partition_starts),
                    "keys": binary_array(addresses.astype(np.uint32), offsets),
                    "counts": binary_array(
                        counts.astype(np.min_scalar_type(self.threshold)), offsets
                    ),
                }
            )

    def _summarise(self, parcels: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        """Merge one partition's messages incrementally and return a summary message with the candidate keys."""
        summary = None
        for batch in split_batches_by_size(parcels, "keys", _BYTES_PER_BATCH):
            capacity = batch["partition_mass"][0].as_py() // self.threshold + 1
            counts = flatten_bytes(batch["counts"])[0].view(
                np.min_scalar_type(self.threshold)
            )
            batch_summary = MisraGries.of(
                capacity, flatten_bytes(batch["keys"])[0].view(np.uint32), counts
            )
            summary = summary.merged(batch_summary) if summary else batch_summary
        summary_columns = {
            "block": [_SUMMARY_BLOCK_ID],
            "mass": [0],
            "keys": [summary.survivors(self.threshold).tobytes()],
        }
        return pa.record_batch(
            {"partition": batch["partition"][:1], **summary_columns, "counts": [b""]}
        )

    def _count(self, block_table: pa.Table, candidates_table: pa.Table) -> pa.Table:
        """Count one block's candidate n-grams by their words. An n-gram is pruned unless its prefix is a candidate."""
        block = _Block.of(block_table.to_batches()[0])
        candidates = np.sort(
            flatten_bytes(candidates_table["keys"].combine_chunks())[0].view(np.uint64)
        )
        (hashes, word_hashes), end_positions, count_batches, partition_ids = (
            block.hashes(),
            np.arange(len(block.codes)),
            [],
            [],
        )
        prefix_ids = block.lang_codes.astype(np.int64)
        phrases = None
        for _ in range(self.max_words):
            hashes = _extend_hashes(hashes, word_hashes[end_positions])
            matches = _prefilter_keys(self._addresses(hashes), candidates)
            ngram_ids = (
                prefix_ids[matches] * len(block.words)
                + block.codes[end_positions[matches]]
            )
            matches = matches[order := fast_argsort(ngram_ids)]
            group_starts = run_starts(ngram_ids[order])
            counts = np.diff(group_starts, append=len(matches))
            is_candidate = _isin_sorted(
                self._addresses(hashes[matches[group_starts]]), candidates
            )
            representatives = matches[group_starts[is_candidate]]
            matches = matches[np.repeat(is_candidate, counts)]
            counts = counts[is_candidate]

            last_words = block.words.take(block.codes[end_positions[representatives]])
            phrases = (
                last_words
                if phrases is None
                else pc.binary_join_element_wise(
                    phrases.take(prefix_ids[representatives]), last_words, b" "
                )
            )
            langs = block.langs.take(block.lang_codes[end_positions[representatives]])
            count_batches.append(
                pa.record_batch(
                    [langs, phrases.view(pa.string()), counts], schema=_COUNTS_SCHEMA
                )
            )
            partition_ids.append(
                self._addresses(hashes[representatives]) >> _HALF_WORD_BITS
            )
            extendable = block.continues[end_positions[matches] + 1]
            prefix_ids = np.repeat(np.arange(len(counts)), counts)[extendable]
            hashes = hashes[matches[extendable]]
            end_positions = end_positions[matches[extendable]] + 1

        order, partitions, offsets = group_indices(
            np.concatenate(partition_ids).astype(np.int64)
        )
        partitioned_counts = pa.concat_batches(count_batches).take(order)
        payloads = [
            partitioned_counts.slice(start, end - start).serialize().to_pybytes()
            for start, end in pairwise(offsets)
        ]
        return pa.table(
            {"partition": partitions, "counts": pa.array(payloads, pa.binary())}
        )

    def _add_up(self, parcels: Iterator[pa.RecordBatch]) -> pa.Table:
        """Sum one partition's counts incrementally, so memory use scales with its number of candidates."""
        totals = _COUNTS_SCHEMA.empty_table()
        for batch in split_batches_by_size(parcels, "counts", _BYTES_PER_BATCH):
            partial_counts = (
                pa.ipc.read_record_batch(pa.py_buffer(payload), _COUNTS_SCHEMA)
                for payload in batch["counts"].to_pylist()
            )
            combined = pa.Table.from_batches(
                [*totals.to_batches(), *partial_counts]
            ).combine_chunks()
            totals = combined.group_by(["lang", "phrase"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            totals = totals.rename_columns({"count_sum": "count"}).select(
                _COUNTS_SCHEMA.names
            )
        return totals.filter(pc.field("count") >= self.threshold)

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        return hashes // np.uint64((1 << 32) // self.partitions + 1)


def _encode_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a batch of documents as one row. A token is twice its word code, plus 1 if it continues a segment."""
    data, doc_offsets = flatten_bytes(
        pc.ascii_lower(pc.binary_join_element_wise(documents["text"], ".", ""))
    )
    in_word = _IS_WORD_BYTE[data]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    words = binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    continues = np.ones(len(starts) + 1, bool)
    continues[0] = continues[
        np.searchsorted(starts, np.flatnonzero(_IS_SEGMENT_DELIMITER[data]))
    ] = False
    tokens = 2 * words.indices.to_numpy().astype(np.int64) + continues[:-1]
    word_bytes, word_offsets = flatten_bytes(words.dictionary)
    return pa.record_batch(
        {
            "langs": pa.ListArray.from_arrays(
                [0, documents.num_rows], documents["lang"]
            ),
            "lengths": list_array(np.diff(np.searchsorted(starts, doc_offsets))[None]),
            "letters": [word_bytes.tobytes()],
            "word_sizes": pack_rows(
                np.diff(word_offsets)[None], np.array([0, len(words.dictionary)])
            ),
            "tokens": pack_rows(tokens[None], np.array([0, len(tokens)])),
        }
    )


def _extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> _HALF_WORD_BITS ^ word_hashes) * _HASH_MULTIPLIER


def _filter_candidates(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the candidate addresses in each of a partition's messages, buffering any that precede the summary."""
    pending, candidates = [], None
    for incoming in split_batches_by_size(parcels, "keys", _BYTES_PER_BATCH):
        is_summary = incoming["block"].to_numpy() == _SUMMARY_BLOCK_ID
        if is_summary.any():
            candidates = flatten_bytes(incoming["keys"].filter(is_summary))[0].view(
                np.uint32
            )
        pending.append(incoming.filter(~is_summary))
        while pending and candidates is not None:
            data, offsets = flatten_bytes((batch := pending.pop())["keys"])
            matches = _prefilter_keys(keys := data.view(np.uint32), candidates)
            matches = matches[_isin_sorted(keys[matches], candidates)]
            addresses = (
                np.uint64(incoming["partition"][0].as_py()) << _HALF_WORD_BITS
                | keys[matches]
            )
            packed_addresses = binary_array(
                addresses, np.searchsorted(matches, offsets // keys.itemsize)
            )
            yield pa.record_batch({"block": batch["block"], "keys": packed_addresses})


def _prefilter_keys(keys: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the indices of all keys in ``candidates``, plus a few false positives with the same low bits."""
    mask = (1 << min(len(candidates).bit_length() + 5, _PREFILTER_BITS)) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[candidates & mask] = True
    return np.flatnonzero(bitmap[keys & mask])


def _isin_sorted(keys: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(keys), bool)
    return sorted_values.take(np.searchsorted(sorted_values, keys), mode="clip") == keys

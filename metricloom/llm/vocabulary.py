"""Encode a corpus as frequency-ranked word ids without collecting the vocabulary on a single node.

Documents are grouped into blocks, each with a small local dictionary. Only these dictionaries are shuffled
to build and look up the vocabulary, as one slice (a "parcel") per vocabulary partition, so a word costs one
entry per block regardless of how often it occurs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    binary_array,
    iter_single_row_batches,
    flatten_bytes,
    group_indices,
    lengths_to_offsets,
    split_batches_by_size,
    tokenize_words,
    hash_words,
)
from metricloom.llm.frames import (
    scratch_tables,
    materialize,
    text_or_empty,
    with_exclusive_running_total,
)
from metricloom.llm.shipping import distribute_package
from metricloom.llm.varints import pack_rows, unpack_rows
from metricloom.runtime import get_parallelism

# Terminates every document and acts as the context before its first word. Real words are never empty.
END_TOKEN = ""
# Additive smoothing for every word's count, and for one extra entry that represents all unknown words.
PSEUDOCOUNT = 0.1

_DOCUMENTS_SCHEMA = "doc_ids array<long>, learned array<boolean>, lengths array<long>"
_ENTRY_DTYPE = np.dtype([("word", "<i8"), ("code", "<u4"), ("count", "<u4")])
_ENTRIES_PER_PARTITION = 1 << 18


class FrequencyClasses(NamedTuple):
    """Distinct word counts in descending order, each with its first word id and the token total of all lower ids.

    Ids are ordered by count, so any word's count can be derived from its id. A corpus of N tokens has fewer than
    ``sqrt(2 * N)`` distinct counts. The last class has count 0 and holds the unknown-word id.
    """

    counts: np.ndarray
    first_ids: np.ndarray
    tokens_before: np.ndarray

    @property
    def unknown_id(self) -> int:
        """The unknown-word id, which follows all known word ids."""
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        """The total number of tokens counted."""
        return int(self.tokens_before[-1])

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start offset among all tokens sorted by id, and its token count."""
        if len(ids) and 2 * (np.ptp(ids) + 1) < len(ids):
            # A shard's ids fall in a narrow range, so compute the result once per id in that range.
            relative_ids = ids - ids.min()
            starts, counts = self.occurrences(np.arange(ids.min(), ids.max() + 1))
            return starts[relative_ids], counts[relative_ids]
        # Most tokens have low ids, so use a lookup table for their classes and binary search only for the rest.
        class_lookup = np.repeat(
            np.arange(len(self.counts)),
            np.diff(self.first_ids.clip(max=len(ids)), append=len(ids)),
        )
        class_indices = class_lookup.take(ids, mode="clip")
        misses = np.flatnonzero(ids >= len(ids))
        class_indices[misses] = (
            np.searchsorted(self.first_ids, ids[misses], "right") - 1
        )
        counts = self.counts[class_indices]
        return (
            self.tokens_before[class_indices]
            + (ids - self.first_ids[class_indices]) * counts,
            counts,
        )

    def words_above(self, count: int) -> int:
        """Return the number of words that occur more than ``count`` times. These words have the lowest ids."""
        return int(self.first_ids[np.searchsorted(-self.counts, -count)])

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities of words with the given counts."""
        return (counts + PSEUDOCOUNT) / (
            self.tokens + PSEUDOCOUNT * (self.unknown_id + 1)
        )


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``word`` hashes, each with its ``count`` and its index (``place``) among words with that count."""

    words: DataFrame
    classes: Broadcast

    @classmethod
    def of(cls, words: DataFrame) -> "Vocabulary":
        """Build a vocabulary from a materialized word table, computing and broadcasting its ``FrequencyClasses``."""
        histogram = sorted(
            words.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        counts, sizes = np.array(histogram, np.int64).reshape(-1, 2).T
        classes = FrequencyClasses(
            np.append(counts, 0),
            lengths_to_offsets(sizes),
            lengths_to_offsets(sizes * counts),
        )
        return cls(words, words.sparkSession.sparkContext.broadcast(classes))


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialized ``blocks`` of documents encoded with a ``vocabulary``.

    Each block has ``tokens`` (packed ids), ``end_id``, and arrays with one entry per document: ``doc_ids``,
    ``learned`` (whether it is training data), ``lengths``, ``known`` (in-vocabulary token count) and ``unigram_scores``.
    """

    blocks: DataFrame
    vocabulary: Vocabulary


def encode_corpus(
    documents: DataFrame,
    learn_from: Column | None = None,
    vocabulary: Vocabulary | None = None,
    block_bytes: int = 6 << 20,
) -> EncodedCorpus:
    """Encode each ``text`` as its ASCII-lowercased words followed by ``END_TOKEN``. Null text has no words.

    If no ``vocabulary`` is given, it is built from the rows where ``learn_from`` is true (all rows by default).
    Duplicate rows are each counted, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    distribute_package(documents.sparkSession)
    is_training = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        is_training.alias("learned"),
        text_or_empty().alias("text"),
    )
    with scratch_tables(documents.sparkSession) as store:
        blocks = store(
            _encode_local_blocks(texts, block_bytes).withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
        num_entries = (
            blocks.agg(F.sum(F.length("dictionary"))).first()[0] or 0
        ) // _ENTRY_DTYPE.itemsize
        num_partitions = num_entries // _ENTRIES_PER_PARTITION + 1
        if vocabulary is None:
            counts = store(
                _group_by_vocab_partition(blocks, num_partitions).applyInArrow(
                    _count_words, "word long, count long"
                )
            )
            vocabulary = Vocabulary.of(
                materialize(
                    with_exclusive_running_total(
                        counts, "place", F.lit(1), "word", ["count"]
                    ),
                    "words",
                )
            )
        num_partitions = max(
            num_partitions,
            vocabulary.classes.value.unknown_id // _ENTRIES_PER_PARTITION,
        )
        id_mappings = store(_lookup_word_ids(blocks, vocabulary, num_partitions))
        encoded = _with_global_ids(
            blocks.drop("dictionary"), id_mappings, vocabulary.classes
        )
        return EncodedCorpus(materialize(encoded, "encoded-corpus"), vocabulary)


def _to_single_row_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _encode_local_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Encode texts as blocks whose ``codes`` index a block-local ``dictionary`` that ends with ``END_TOKEN``."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", block_bytes):
            words, codes, lengths = tokenize_words(batch["text"])
            codes = np.insert(codes, np.cumsum(lengths), len(words))
            training_mask = np.repeat(
                batch["learned"].to_numpy(zero_copy_only=False), lengths + 1
            )
            dictionary = np.empty(len(words) + 1, _ENTRY_DTYPE)
            dictionary["word"] = hash_words(
                pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
            ).view(np.int64)
            dictionary["code"] = np.arange(len(dictionary))
            dictionary["count"] = np.bincount(
                codes[training_mask], minlength=len(dictionary)
            )
            yield pa.record_batch(
                {
                    "doc_ids": _to_single_row_array(batch["doc_id"]),
                    "learned": _to_single_row_array(batch["learned"]),
                    "lengths": _to_single_row_array(lengths + 1),
                    "codes": pack_rows(codes[None], np.array([0, len(codes)])),
                    "dictionary": [dictionary.tobytes()],
                }
            )

    return texts.mapInArrow(
        encode_batches, f"{_DOCUMENTS_SCHEMA}, codes binary, dictionary binary"
    )


def _repartition_and_group(df: DataFrame, key: str) -> GroupedData:
    return df.repartition(get_parallelism(df.sparkSession), key).groupBy(key)


def _group_by_vocab_partition(blocks: DataFrame, num_partitions: int) -> GroupedData:
    """Split each block's dictionary into slices of ``entries`` by word hash and group them by vocabulary partition."""

    def split_dictionaries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_single_row_batches(batches):
            entries = flatten_bytes(block["dictionary"])[0].view(_ENTRY_DTYPE)
            order, partition_ids, offsets = group_indices(
                entries["word"] % num_partitions
            )
            block_ids = np.full(len(partition_ids), block["block"][0].as_py())
            parcels = binary_array(entries.take(order), offsets)
            yield pa.record_batch(
                {"part": partition_ids, "block": block_ids, "entries": parcels}
            )

    dictionaries = blocks.select("block", "dictionary")
    return _repartition_and_group(
        dictionaries.mapInArrow(
            split_dictionaries, "part long, block long, entries binary"
        ),
        "part",
    )


def _count_words(parcels: pa.Table) -> pa.Table:
    entries = flatten_bytes(parcels["entries"].combine_chunks())[0].view(_ENTRY_DTYPE)
    words = pa.array(entries["word"]).dictionary_encode()
    counts = np.bincount(words.indices.to_numpy(), entries["count"]).astype(np.int64)
    return pa.table({"word": words.dictionary, "count": counts}).filter(counts > 0)


def _lookup_word_ids(
    blocks: DataFrame, vocabulary: Vocabulary, num_partitions: int
) -> DataFrame:
    """Return the packed local ``codes`` and global ids of in-vocabulary words for each block and partition."""
    broadcast_classes = vocabulary.classes

    def lookup_partition(parcels: pa.Table, words: pa.Table) -> pa.Table:
        classes, (data, offsets) = broadcast_classes.value, flatten_bytes(
            parcels["entries"].combine_chunks()
        )
        entries = data.view(_ENTRY_DTYPE)
        counts = words["count"].to_numpy()
        ranks_in_class = words["place"].to_numpy()
        ids = (
            classes.first_ids[np.searchsorted(-classes.counts, -counts)]
            + ranks_in_class
        )
        vocab_indices = (
            pc.index_in(pa.array(entries["word"]), words["word"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        matched_indices = np.flatnonzero(vocab_indices >= 0)
        records = np.stack(
            [entries["code"][matched_indices], ids[vocab_indices[matched_indices]]]
        )
        packed = pack_rows(
            records, np.searchsorted(matched_indices, offsets // _ENTRY_DTYPE.itemsize)
        )
        return pa.table({"block": parcels["block"], "codes": packed})

    words = _repartition_and_group(
        vocabulary.words.withColumn("part", F.pmod("word", F.lit(num_partitions))),
        "part",
    )
    return (
        _group_by_vocab_partition(blocks, num_partitions)
        .cogroup(words)
        .applyInArrow(lookup_partition, "block long, codes binary")
    )


def _with_global_ids(
    blocks: DataFrame, id_mappings: DataFrame, broadcast_classes: Broadcast
) -> DataFrame:
    def remap_block(block: pa.Table, block_mappings: pa.Table) -> pa.Table:
        classes = broadcast_classes.value
        (codes,) = unpack_rows(block["codes"].combine_chunks(), 1)
        ids = np.full(codes[-1] + 1, classes.unknown_id)
        ids.put(*unpack_rows(block_mappings["codes"].combine_chunks(), 2))
        _, counts = classes.occurrences(ids)
        starts = lengths_to_offsets(block["lengths"][0].values.to_numpy())[:-1]
        return pa.table(
            {
                **{
                    name: block[name]
                    for name in ("block", "doc_ids", "learned", "lengths")
                },
                "known": _to_single_row_array(
                    np.add.reduceat((counts > 0)[codes], starts, dtype=np.int64)
                ),
                "unigram_scores": _to_single_row_array(
                    np.add.reduceat(
                        np.log10(classes.probabilities(counts))[codes], starts
                    )
                ),
                "end_id": ids[-1:],
                "tokens": pack_rows(ids[codes][None], np.array([0, len(codes)])),
            }
        )

    schema = f"block long, {_DOCUMENTS_SCHEMA}, known array<long>, unigram_scores array<double>, end_id long, tokens binary"
    return (
        _repartition_and_group(blocks, "block")
        .cogroup(_repartition_and_group(id_mappings, "block"))
        .applyInArrow(remap_block, schema)
    )

"""Pack tokenized documents into sequences of equal length and similar training cost.

With intra-document attention, a sequence holding one long document costs more than one holding many
short documents, and each training step waits for its most expensive sequence. Pieces are therefore assigned
in descending length order, each to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    ranges,
    split_batches_by_size,
)
from metricloom.llm.frames import text_or_empty
from metricloom.llm.shipping import distribute_package
from metricloom.llm.tokenizing import TextEncoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, instance long, ids binary"
)
_TEXT_BYTES_PER_BATCH = 2 << 20
_PIECES_PER_BATCH = 1024
# Flush a pool of tiny documents early, because their per-document memory overhead outweighs their tokens.
_DOCUMENTS_PER_POOL = 1 << 17
_IDS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of ``n`` tokens: ``linear * n + quadratic * n ** 2``.

    The defaults suit a transformer of width 768, whose layers take ``24 * 768 ** 2 * n + 4 * 768 * n ** 2``
    operations.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def of(self, num_tokens):
        """Return the cost for a token count, or element-wise for an array of counts."""
        return self.linear * num_tokens + self.quadratic * num_tokens * num_tokens


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    cost: AttentionCost = AttentionCost(),
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``, so a null
    or empty text has one token. A piece holds ``length`` ids beginning at ``start``, stored in ``ids`` as
    little-endian 32-bit integers, and is placed at ``offset`` in sequence ``sequence_id``. Every input row is
    packed, even if its ``doc_id`` is null or duplicated; ``instance`` distinguishes such rows. Other input
    columns are ignored.

    Each task packs its own partition in pools of about ``pool_tokens`` tokens. There is no shuffle, any
    upstream mixing is preserved, and each pool has less than one sequence of padding. Sequence ids are
    unique but not consecutive, and both ids and pools depend on the input partitioning.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    distribute_package(documents_df.sparkSession)
    encoder = documents_df.sparkSession.sparkContext.broadcast(
        TextEncoder(tokenizer_path)
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = next_instance_id = (
            TaskContext.get().partitionId() * _IDS_PER_TASK
        )
        for doc_ids, token_ids, doc_lengths in _iter_token_pools(
            batches, encoder.value, end_id, pool_tokens
        ):
            pieces = assign_pieces(doc_lengths, capacity, cost)
            doc_offsets = lengths_to_offsets(doc_lengths)
            for batch_start in range(0, len(pieces), _PIECES_PER_BATCH):
                sequence_index, offset, doc_index, start, length = pieces[
                    batch_start : batch_start + _PIECES_PER_BATCH
                ].T
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(doc_index),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_lengths[doc_index],
                        "sequence_id": next_sequence_id + sequence_index,
                        "offset": offset,
                        "cost": cost.of(length.astype(np.float64)),
                        "instance": next_instance_id + doc_index,
                        "ids": binary_array(
                            token_ids[ranges(doc_offsets[doc_index] + start, length)],
                            lengths_to_offsets(length),
                        ),
                    }
                )
            next_sequence_id += int(pieces[-1, 0]) + 1
            next_instance_id += len(doc_lengths)

    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(pack_partition, _PIECE_SCHEMA)


def assign_pieces(
    doc_lengths: np.ndarray, capacity: int, cost: AttentionCost
) -> np.ndarray:
    """Bin-pack documents of the given lengths into the minimum number of sequences.

    A document is split where it exceeds ``capacity``, and otherwise only when it fits in no sequence.
    Ties are broken by the lowest document and sequence index. Returns sorted rows of
    ``(sequence_index, offset, doc_index, start, length)``.
    """
    piece_heap = [
        (-min(capacity, doc_length - start), doc_index, start)
        for doc_index, doc_length in enumerate(doc_lengths.tolist())
        for start in range(0, doc_length, capacity)
    ]
    heapq.heapify(piece_heap)
    # Piece lengths never increase, so an available sequence stays available until it is assigned a piece.
    available_heap = [
        (0.0, sequence_index, 0)
        for sequence_index in range(-(-int(doc_lengths.sum()) // capacity))
    ]
    deferred_heap: list[tuple[int, float, int]] = []
    assignments = []
    while piece_heap:
        neg_length, doc_index, start = heapq.heappop(piece_heap)
        length = -neg_length
        while deferred_heap and deferred_heap[0][0] + length <= capacity:
            used_tokens, total_cost, sequence_index = heapq.heappop(deferred_heap)
            heapq.heappush(available_heap, (total_cost, sequence_index, used_tokens))
        if available_heap:
            total_cost, sequence_index, used_tokens = heapq.heappop(available_heap)
        else:
            used_tokens, total_cost, sequence_index = heapq.heappop(deferred_heap)
            remaining_capacity = capacity - used_tokens
            heapq.heappush(
                piece_heap,
                (remaining_capacity - length, doc_index, start + remaining_capacity),
            )
            length = remaining_capacity
        assignments.append((sequence_index, used_tokens, doc_index, start, length))
        if used_tokens + length < capacity:
            heapq.heappush(
                deferred_heap,
                (used_tokens + length, total_cost + cost.of(length), sequence_index),
            )
    return np.array(sorted(assignments), np.int64).reshape(-1, 5)


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    pool_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield pools of whole documents as (document ids, concatenated token ids, token counts)."""
    doc_ids, encoded_docs, num_tokens = [], [], 0

    def build_pool() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        lengths = np.array([len(token_ids) for token_ids in encoded_docs])
        return (
            pa.array(doc_ids, pa.int64()),
            np.insert(np.concatenate(encoded_docs), lengths.cumsum(), end_id),
            lengths + 1,
        )

    for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
        ):
            doc_ids.append(doc_id)
            encoded_docs.append(token_ids)
            num_tokens += len(token_ids) + 1
            if num_tokens >= pool_tokens or len(encoded_docs) == _DOCUMENTS_PER_POOL:
                yield build_pool()
                doc_ids, encoded_docs, num_tokens = [], [], 0
    if encoded_docs:
        yield build_pool()

"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto 2024).

Vector components are integer term weights. Vectors are partitioned into segments, and each segment is split
into small blocks that store the minimum and maximum weight of every term. A query scans blocks in descending
order of their score upper bound and stops once no block can reach its k-th best score. Every (query batch,
segment) pair is searched as a unit of bounded size, and the per-segment top-k results are merged.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.frames import top_n_per_group, materialize
from metricloom.llm.shipping import distribute_package
from metricloom.llm.vectors import (
    INT64_INFO,
    clip_to_int64,
    select_exact_dtype,
    max_abs_value,
    to_weight_matrix,
)
from metricloom.runtime import get_parallelism

_POWER_ITERATIONS = 4
_INITIAL_BLOCKS_TO_SCAN = 4
_QUERIES_PER_CHUNK = 512


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_size: int = 16,
    segment_size: int = 16_384,
    batch_size: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` vectors per query with the highest inner product, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and integer ``weights``; other columns are ignored, and rows where either is null
    are dropped. Ties are broken by the smaller ``vec_id``, and a query never matches vectors with its own id.
    Duplicate vectors are kept, while duplicate queries are deduplicated. Shorter vectors are zero-padded.
    Scores are exact, except that they are clamped to the range of a long.
    """
    if min(k, block_size, segment_size, batch_size) < 1:
        raise ValueError("k and all sizes must be positive")
    distribute_package(vectors.sparkSession)
    queries, vectors = (
        df.select(F.col("vec_id").cast("long"), "weights").dropna()
        for df in (queries, vectors)
    )
    queries = queries.distinct()
    num_segments = max(math.ceil(vectors.count() / segment_size), 1)
    num_batches = batch_count(
        queries.count(), batch_size, num_segments, get_parallelism(vectors.sparkSession)
    )
    index = _pack_partitions(
        vectors,
        "segment",
        num_segments,
        lambda *rows: BlockIndex.build(*rows, block_size),
    )
    query_batches = _pack_partitions(queries, "batch", num_batches, lambda *rows: rows)

    def replicate(parts: DataFrame, key_col: str, num_copies: int) -> DataFrame:
        replicated = parts.withColumn(
            key_col, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
        )
        return replicated.repartition(
            get_parallelism(parts.sparkSession), "segment", "batch"
        )

    def search_tiles(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in (
            row for record_batch in record_batches for row in record_batch.to_pylist()
        ):
            query_ids, weights = _unpacked(tile["batch_arrays"])
            segment = BlockIndex(*_unpacked(tile["segment_arrays"]))
            ids, scores = zip(*segment.search(query_ids, weights, k), strict=True)
            query_idx = np.repeat(np.arange(len(ids)), list(map(len, ids)))
            columns = (
                query_ids[query_idx],
                (tile["batch"] << 32) + query_idx,
                np.concatenate(ids),
                np.concatenate(scores),
            )
            yield pa.record_batch(
                list(columns), names=["query_id", "query", "vec_id", "score"]
            )

    tiles = replicate(index, "batch", num_batches).join(
        replicate(query_batches, "segment", num_segments), ["segment", "batch"]
    )
    candidates = tiles.mapInArrow(
        search_tiles, "query_id long, query long, vec_id long, score long"
    )
    return top_n_per_group(
        candidates, ["query"], [F.desc("score"), "vec_id"], k
    ).select("query_id", "rank", "vec_id", "score")


def batch_count(num_queries: int, batch_size: int, segments: int, tasks: int) -> int:
    """Return the fewest batches that fit the queries and keep the tasks busy, since each batch replicates the index."""
    batches_for_parallelism = min(tasks / segments, num_queries / _QUERIES_PER_CHUNK)
    return math.ceil(max(num_queries / batch_size, batches_for_parallelism, 1))


class BlockIndex(NamedTuple):
    """Block-max index of one segment: per-block ids, forward index, and maximum and minimum weight of each term.

    The last block is padded with duplicate entries, for which ``present`` is false.
    """

    ids: np.ndarray
    present: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, weights: np.ndarray, block_size: int
    ) -> "BlockIndex":
        """Build the index, clustering similar vectors into the same block to tighten its bounds."""
        order = _bisection_order(
            weights.astype(np.float64), np.arange(len(ids)), block_size
        )
        positions = np.arange(-(-len(ids) // block_size) * block_size).reshape(
            -1, block_size
        )
        row_idx = order.take(positions, mode="clip")
        forward = weights[row_idx]
        return cls(
            ids[row_idx],
            positions < len(ids),
            forward,
            forward.max(axis=1),
            forward.min(axis=1),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of the top ``k`` vectors for each query, in query order."""
        num_terms = min(queries.shape[1], self.forward.shape[2])
        dtype = select_exact_dtype(
            num_terms * max_abs_value(queries) * max_abs_value(self.forward)
        )
        queries, forward, maxima, minima = (
            array[..., :num_terms].astype(dtype) for array in (queries, *self[2:])
        )
        for query_id, query, upper_bounds in zip(
            query_ids,
            queries,
            _block_upper_bounds(queries, maxima, minima),
            strict=True,
        ):
            ids = scores = np.empty(0, np.int64)
            pending = np.argsort(upper_bounds)[::-1]
            scan_size = _INITIAL_BLOCKS_TO_SCAN
            while len(pending):
                blocks = pending[:scan_size]
                pending = pending[scan_size:]
                scan_size = 2 * scan_size
                block_scores = score_blocks(forward, blocks, query)
                threshold = scores[-1] if len(scores) == k else INT64_INFO.min
                if block_scores.max() < threshold:
                    continue
                block_ids = self.ids[blocks]
                is_candidate = (
                    (block_scores >= threshold)
                    & self.present[blocks]
                    & (block_ids != query_id)
                )
                ids = np.append(ids, block_ids[is_candidate])
                scores = np.append(scores, block_scores[is_candidate])
                top_k_idx = np.lexsort((ids, ~scores))[:k]
                ids, scores = ids[top_k_idx], scores[top_k_idx]
                if len(scores) == k:
                    pending = pending[upper_bounds[pending] >= scores[-1]]
            yield ids, scores


def score_blocks(
    forward: np.ndarray, blocks: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Score every vector in the given blocks of a forward index against ``query``."""
    return clip_to_int64(forward.take(blocks, axis=0) @ query)


def _block_upper_bounds(
    queries: np.ndarray, maxima: np.ndarray, minima: np.ndarray
) -> Iterator[np.ndarray]:
    """For each query, yield every block's score upper bound, computed from its per-term maxima and minima."""
    for start in range(0, len(queries), _QUERIES_PER_CHUNK):
        chunk = queries[start : start + _QUERIES_PER_CHUNK]
        yield from clip_to_int64(
            np.maximum(chunk, 0) @ maxima.T + np.minimum(chunk, 0) @ minima.T
        )


def _bisection_order(
    points: np.ndarray, indices: np.ndarray, block_size: int
) -> np.ndarray:
    """Order ``indices`` by recursive bisection along the first principal component, splitting at block boundaries."""
    num_blocks = -(-len(indices) // block_size)
    if num_blocks == 1:
        return indices
    centred = points[indices] - points[indices].mean(axis=0)
    direction = centred[np.abs(centred).sum(axis=1).argmax()]
    for _ in range(_POWER_ITERATIONS):
        direction = centred.T @ (
            centred @ (direction / (np.linalg.norm(direction) or 1))
        )
    halves = np.split(
        indices[np.argsort(centred @ direction, kind="stable")],
        [num_blocks // 2 * block_size],
    )
    return np.concatenate(
        [_bisection_order(points, half, block_size) for half in halves]
    )


def _pack_partitions(
    rows: DataFrame, name: str, parts: int, prepare: Callable[..., tuple]
) -> DataFrame:
    """Repartition rows evenly and materialize each partition as one row with its id and serialized arrays."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            ids, vectors = pa.concat_batches(batches).columns
            np.savez(
                buffer := io.BytesIO(),
                *prepare(ids.to_numpy(), to_weight_matrix(vectors)),
            )
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch(
                {name: partition_id, f"{name}_arrays": [buffer.getvalue()]}
            )

    return materialize(
        rows.repartition(parts).mapInArrow(
            pack_partition, f"{name} int, {name}_arrays binary"
        ),
        name,
    )


def _unpacked(payload: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(payload)).values())

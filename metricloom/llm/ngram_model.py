"""Score documents with an n-gram model trained on the whole corpus and stored in sharded tries.

The model uses interpolated Kneser-Ney smoothing: an n-gram's probability is its discounted count divided by its
context's total, and the remaining mass goes to the next lower order, down to the vocabulary's smoothed unigrams.
No n-gram is pruned.

No task loads the whole model. Each block of documents is serialized into one binary payload of n-grams per
shard (the ``parcel`` column), and the payloads are shuffled to the shards that count or score them.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    iter_single_row_batches,
    group_indices,
    lengths_to_offsets,
    composite_sort_keys,
    run_starts,
    splitmix64,
    split_batches_by_size,
    fast_argsort,
)
from metricloom.llm.frames import scratch_tables, write_and_reload
from metricloom.llm.ngram_trie import NgramTrie
from metricloom.llm.varints import pack_rows, record_borders, unpack_rows
from metricloom.llm.vocabulary import FrequencyClasses, EncodedCorpus, Vocabulary
from metricloom.runtime import create_literal_df, new_workspace_path, get_parallelism
from metricloom.sources.folders import resolve_path

_PAYLOAD_SCHEMA = "shard long, parcel binary, order long"
_PAYLOAD_BYTES_PER_BATCH = 4 << 20
_SHARDS_PER_FOLDER = 1000
_SHARDS_PER_TASK = 32
# Scores are summed as integer multiples of this unit, so the result does not depend on summation order.
_SCORE_UNIT = 1e-9


@dataclass(frozen=True)
class NgramModel:
    """A trained model stored in a ``folder`` accessible to all executors.

    Tasks open the tries with PyArrow, so a path behind a mount table is resolved to its underlying storage location.
    """

    folder: str
    order: int
    shard_tokens: int
    vocabulary: Vocabulary

    @classmethod
    def train(
        cls,
        corpus: EncodedCorpus,
        order: int = 3,
        shard_tokens: int = 1 << 19,
        folder: str | None = None,
        discount: float = 0.75,
    ) -> "NgramModel":
        """Count all n-grams in the training documents of ``corpus`` and save the model to a new ``folder``.

        Each shard covers about ``shard_tokens`` training tokens; the shard count does not affect scores.
        A model trained on no data scores every text as 0, and scoring an empty table returns no rows.
        """
        if order < 2 or not 0 < discount < 1:
            raise ValueError(
                "the order must be at least 2, and the discount between 0 and 1"
            )
        spark = corpus.blocks.sparkSession
        folder = folder or new_workspace_path(spark, "ngram-model")
        write_and_reload(corpus.vocabulary.words, f"{folder}/words")
        model = cls(resolve_path(spark, folder), order, shard_tokens, corpus.vocabulary)
        shards = model._shards()

        def create_empty_payloads(ngram_order: int, num_shards: int) -> DataFrame:
            """Ensure every shard writes its files, so a missing file is an error rather than a silent gap."""
            return spark.range(num_shards).selectExpr(
                "id AS shard", "X'' AS parcel", f"{ngram_order}L AS `order`"
            )

        blocks_df = corpus.blocks.select("learned", "lengths", "end_id", "tokens")
        payloads_df = blocks_df.mapInArrow(shards.send_counts, _PAYLOAD_SCHEMA)
        skewed_dfs = []
        with scratch_tables(spark) as materializer:
            for ngram_order in range(order, 1, -1):
                payloads_df = payloads_df.union(
                    create_empty_payloads(ngram_order, shards.count)
                )
                forwarded_df = materializer(
                    _map_shards(
                        payloads_df,
                        shards.count,
                        partial(shards.add_up, discount),
                        _PAYLOAD_SCHEMA,
                    )
                )
                skewed_dfs += forwarded_df.filter(
                    F.col("order") == ngram_order
                ), create_empty_payloads(ngram_order, shards.crowded_count)
                payloads_df = forwarded_df.filter(F.col("order") < ngram_order)
            finalize_skewed = partial(shards.finish_crowded, discount)
            materializer(
                _map_shards(
                    reduce(DataFrame.union, skewed_dfs),
                    shards.crowded_count,
                    finalize_skewed,
                    "ngrams long",
                )
            )
        write_and_reload(
            create_literal_df(
                spark, [(order, shard_tokens)], "order int, shard_tokens long"
            ),
            f"{folder}/settings",
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load the model that ``train`` saved to ``folder``."""
        settings = spark.read.parquet(f"{folder}/settings").first()
        return cls(
            resolve_path(spark, folder),
            *settings,
            Vocabulary.of(spark.read.parquet(f"{folder}/words")),
        )

    def score(self, corpus: EncodedCorpus) -> DataFrame:
        """Score a corpus encoded with this model's vocabulary, returning one row per document.

        The columns are ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training), and the
        text's log10 probability under the unigram model (``base_score``) and the full model (``score``).
        """
        if corpus.vocabulary is not self.vocabulary:
            raise ValueError("the corpus must be encoded with the model's vocabulary")
        shards = self._shards()
        blocks_df = corpus.blocks.select("block", "lengths", "end_id", "tokens")
        queries_df = blocks_df.mapInArrow(
            shards.send_questions, "shard long, parcel binary, block long, base long"
        )
        # Any task can open any shard, so Spark is free to split a skewed shard's queries across tasks.
        rebalanced_df = queries_df.hint(
            "rebalance", F.col("shard")
        ).sortWithinPartitions("shard")
        answers = rebalanced_df.mapInArrow(shards.answer, "block long, parcel binary")
        schema = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
        num_partitions = get_parallelism(blocks_df.sparkSession)
        dfs = (corpus.blocks.drop("tokens"), answers)
        grouped_documents, grouped_deltas = (
            df.repartition(num_partitions, "block").groupBy("block") for df in dfs
        )
        return grouped_documents.cogroup(grouped_deltas).applyInArrow(
            _aggregate_scores, schema
        )

    def _shards(self) -> "_Shards":
        return _Shards(
            f"{self.folder}/tries",
            self.order,
            self.shard_tokens,
            self.vocabulary.classes,
        )


@dataclass(frozen=True)
class _Shards:
    """The n-gram partitioning scheme and the executor-side counting and scoring logic.

    An n-gram is an array column of word ids: its context in reverse order, then the predicted word.
    Shards range-partition the training tokens by word id. A context is assigned to a shard of its most
    recent word; if that word spans several shards, a hash of the preceding word selects one. Each shard has
    one trie per order, plus a second for skewed ("crowded") contexts too frequent to count in a single task.
    """

    folder: str
    order: int
    size: int
    shared_classes: Broadcast

    @property
    def classes(self) -> FrequencyClasses:
        return self.shared_classes.value

    @property
    def count(self) -> int:
        return -(-self.classes.tokens // self.size)

    @property
    def crowded_count(self) -> int:
        """The number of leading shards covering words whose frequency exceeds the shard size."""
        num_tokens, _ = self.classes.occurrences(
            np.array([self.classes.words_above(self.size)])
        )
        return -(-int(num_tokens[0]) // self.size)

    def send_counts(self, blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the n-grams in each block's training documents and partition the counts by shard."""
        for block in iter_single_row_batches(blocks):
            ngrams, doc_indices = self._ngrams(block)
            ngrams = ngrams.compress(
                block["learned"].flatten().to_numpy(zero_copy_only=False)[doc_indices],
                axis=1,
            )
            yield self._for_counting(count_ngrams(ngrams))

    def add_up(
        self,
        discount: float,
        order: int,
        shard: int,
        payloads: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Merge a shard's counts and save its trie. Emit skewed contexts and the counts for the next lower order."""
        ngram_counts = _merge_counts(payloads, order)
        if order > 2:
            yield self._for_counting(
                count_ngrams(np.delete(ngram_counts[:-1], -2, axis=0))
            )
        is_skewed = self._is_crowded(ngram_counts[:-2])
        _build_smoothed_trie(ngram_counts.compress(~is_skewed, axis=1), discount).save(
            self._file(order, shard, False)
        )
        skewed_counts = ngram_counts.compress(is_skewed, axis=1)
        yield _serialize_by_shard(skewed_counts, self._homes(skewed_counts[:-2]), order)

    def finish_crowded(
        self,
        discount: float,
        order: int,
        shard: int,
        payloads: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Save the trie for a shard's skewed contexts once their distinct n-grams are colocated."""
        ngram_counts = _merge_counts(payloads, order)
        _build_smoothed_trie(ngram_counts, discount).save(
            self._file(order, shard, True)
        )
        yield pa.record_batch({"ngrams": [ngram_counts.shape[1]]})

    def send_questions(
        self, blocks: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each token to its context's shard. Tokens after an unknown word use only the unigram probability."""
        for block in iter_single_row_batches(blocks):
            ngrams, doc_indices = self._ngrams(block)
            known_indices = np.flatnonzero(ngrams[0] < self.classes.unknown_id)
            sort_indices, shard_ids, offsets = group_indices(
                self._homes(ngrams[:-1])[known_indices]
            )
            # A narrow dtype and contiguous fields let each token be copied in a single memory access.
            dtype = np.int32 if self.classes.unknown_id < 1 << 31 else np.int64
            queries = (
                np.stack([*ngrams, doc_indices], axis=1, dtype=dtype)
                .take(known_indices[sort_indices], axis=0)
                .T
            )
            # Delta-encode document indices within each payload to keep the values small.
            first_doc_indices = queries[-1, offsets[:-1]]
            queries[-1, 1:] = np.diff(queries[-1])
            queries[-1, offsets[:-1]] = first_doc_indices
            # Word ids within a shard are close together, so store them relative to the payload's minimum.
            bases = np.minimum.reduceat(queries[0], offsets[:-1])
            queries[0] -= np.repeat(bases, np.diff(offsets))
            block_ids = np.full(len(shard_ids), block["block"][0].as_py())
            columns = [
                shard_ids,
                pack_rows(queries, offsets),
                block_ids,
                bases.astype(np.int64),
            ]
            yield pa.record_batch(columns, names=["shard", "parcel", "block", "base"])

    def answer(
        self, query_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each query payload, compute each document's score delta relative to the unigram model."""
        for batch in split_batches_by_size(
            query_batches, "parcel", _PAYLOAD_BYTES_PER_BATCH
        ):
            queries, offsets = (
                decode(batch["parcel"], self.order + 1)
                for decode in (unpack_rows, record_borders)
            )
            queries[0] += np.repeat(batch["base"].to_numpy(), np.diff(offsets))
            unigram_probs = probs = self.classes.probabilities(
                self.classes.occurrences(queries[-2])[1]
            )
            for order in range(2, self.order + 1):
                probs = self._interpolate(queries[[*range(order - 1), -2]], probs)
            score_deltas = np.rint(
                np.log10(probs / unigram_probs) / _SCORE_UNIT
            ).astype(np.int64)

            is_doc_start = queries[-1] > 0
            is_doc_start[offsets[:-1]] = True
            doc_starts = np.flatnonzero(is_doc_start)
            sums = np.add.reduceat(score_deltas, doc_starts)
            answers = np.stack([queries[-1][doc_starts], 2 * np.abs(sums) + (sums < 0)])
            packed = pack_rows(answers, np.searchsorted(doc_starts, offsets))
            yield pa.record_batch({"block": batch["block"], "parcel": packed})

    def _interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        shard_ids = self._homes(ngrams[:-1])
        interpolated = np.empty_like(lower_order_probs)
        is_skewed = self._is_crowded(ngrams[:-1])
        for shard, skewed in product(
            np.unique(shard_ids[run_starts(shard_ids)]), (False, True)
        ):
            if len(
                indices := np.flatnonzero((shard_ids == shard) & (is_skewed == skewed))
            ):
                trie = NgramTrie.open(self._file(len(ngrams), shard, skewed))
                interpolated[indices] = trie.interpolate(
                    ngrams.take(indices, axis=1), lower_order_probs[indices]
                )
        return interpolated

    def _ngrams(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token of a block, and each token's document index."""
        (tokens,), lengths = (
            unpack_rows(block["tokens"], 1),
            block["lengths"].flatten().to_numpy(),
        )
        starts = lengths_to_offsets(lengths)[:-1]
        ngrams = np.empty((self.order, len(tokens)), np.int64)
        ngrams[-1] = tokens
        for lag in range(self.order - 1):
            ngrams[lag, 1:] = ngrams[lag - 1, :-1]
            ngrams[lag, starts] = block["end_id"][0].as_py()
        return ngrams, np.repeat(np.arange(len(lengths)), lengths)

    def _shard_of(self, words: np.ndarray, salt: np.ndarray | None) -> np.ndarray:
        token_offsets, counts = self.classes.occurrences(words)
        shard_ids = token_offsets // self.size
        if salt is not None:
            # Only words whose tokens span multiple shards need salting.
            multi_shard = np.flatnonzero(
                token_offsets + counts > (shard_ids + 1) * self.size
            )
            salt_offsets = splitmix64(salt[multi_shard]) % counts[multi_shard].astype(
                np.uint64
            )
            shard_ids[multi_shard] = (
                token_offsets[multi_shard] + salt_offsets.astype(np.int64)
            ) // self.size
        return shard_ids

    def _homes(self, contexts: np.ndarray) -> np.ndarray:
        return self._shard_of(contexts[0], contexts[1] if len(contexts) > 1 else None)

    def _is_crowded(self, contexts: np.ndarray) -> np.ndarray:
        """Flag skewed contexts, where every word in the shard key has a frequency above the shard size."""
        return (contexts[:2] < self.classes.words_above(self.size)).all(axis=0)

    def _for_counting(self, ngram_counts: np.ndarray) -> pa.RecordBatch:
        """Serialize counts by shard. N-grams of skewed contexts are salted, and colocated only after aggregation."""
        ngrams = ngram_counts[:-1]
        shard_ids = self._homes(ngrams[:-1])
        skewed_indices = np.flatnonzero(self._is_crowded(ngrams[:-1]))
        salt = reduce(
            lambda acc, words: splitmix64(acc) ^ words,
            ngrams[1:, skewed_indices].astype(np.uint64),
        )
        shard_ids[skewed_indices] = self._shard_of(ngrams[0, skewed_indices], salt)
        return _serialize_by_shard(ngram_counts, shard_ids, len(ngrams))

    def _file(self, order: int, shard: int, skewed: bool) -> str:
        return f"{self.folder}/{shard // _SHARDS_PER_FOLDER}/{shard}-{order}{'-crowded' * skewed}.arrow"


def _build_smoothed_trie(ngram_counts: np.ndarray, discount: float) -> NgramTrie:
    """Build a trie from sorted n-gram counts. The input must include every n-gram of each context it contains."""
    ngrams = ngram_counts[:-1]
    counts = ngram_counts[-1]
    context_starts = run_starts(*ngrams[:-1])
    num_successors = np.diff(context_starts, append=len(counts))
    totals = np.add.reduceat(counts, context_starts)
    discounted_probs = (counts - discount) / np.repeat(totals, num_successors)
    return NgramTrie.of(
        ngrams,
        discounted_probs,
        np.repeat(discount * num_successors / totals, num_successors),
    )


def _map_shards(
    payloads_df: DataFrame,
    num_shards: int,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func(order, shard, payloads)`` to each order and shard, and return the rows it yields.

    Shards are assigned to tasks round-robin. They are few and large, so hash partitioning would cause skew.
    """

    def apply_to_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return func(*(part.as_py() for part in key), batches)

    num_partitions = max(
        get_parallelism(payloads_df.sparkSession), -(-num_shards // _SHARDS_PER_TASK)
    )
    partitioned_df = payloads_df.withColumn(
        "shard", F.col("shard").cast("int")
    ).repartitionById(num_partitions, "shard")
    return partitioned_df.groupBy("order", "shard").applyInArrow(apply_to_group, schema)


def count_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return the distinct n-grams (array columns) in no particular order, with their counts as an extra row.

    Frequent words have small ids, so most n-grams pack into one integer, and sorting those is much faster than argsort.
    """
    bits = 63 // len(ngrams)
    shifts = bits * np.arange(len(ngrams))[::-1, None]
    is_packable = ngrams.max(axis=0) >> bits == 0
    keys = np.sort(reduce(lambda key, words: key << bits | words, ngrams)[is_packable])
    group_starts = run_starts(keys)
    ngram_counts = np.vstack(
        [
            keys[group_starts] >> shifts & (1 << bits) - 1,
            np.diff(group_starts, append=len(keys)),
        ]
    )
    oversized = ngrams.compress(~is_packable, axis=1)
    return (
        np.hstack([ngram_counts, _sum_counts(oversized, np.ones_like(oversized[0]))])
        if oversized.size
        else ngram_counts
    )


def _sum_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sorted distinct n-grams (array columns), with their summed counts as an extra row."""
    keys = composite_sort_keys(
        ngrams[0] - ngrams[0].min(initial=np.iinfo(np.int64).max), *ngrams[1:]
    )
    sort_indices = fast_argsort(keys)
    group_starts = run_starts(keys[sort_indices])
    return np.vstack(
        [
            ngrams.take(sort_indices[group_starts], axis=1),
            np.add.reduceat(counts[sort_indices], group_starts),
        ]
    )


def _merge_counts(payloads: Iterable[pa.RecordBatch], order: int) -> np.ndarray:
    """Merge count payloads incrementally, so memory usage scales with the number of distinct n-grams."""
    ngram_counts = np.empty((order + 1, 0), np.int64)
    for batch in split_batches_by_size(payloads, "parcel", _PAYLOAD_BYTES_PER_BATCH):
        ngram_counts = np.hstack(
            [ngram_counts, unpack_rows(batch["parcel"], order + 1)]
        )
        ngram_counts = _sum_counts(ngram_counts[:-1], ngram_counts[-1])
    return ngram_counts


def _serialize_by_shard(
    ngram_counts: np.ndarray, shard_ids: np.ndarray, order: int
) -> pa.RecordBatch:
    sort_indices, shard_ids, offsets = group_indices(shard_ids)
    columns = (
        shard_ids,
        pack_rows(ngram_counts.take(sort_indices, axis=1), offsets),
        np.full(len(shard_ids), order),
    )
    return pa.record_batch(list(columns), names=["shard", "parcel", "order"])


def _aggregate_scores(block: pa.Table, answers: pa.Table) -> pa.Table:
    column_mapping = {
        "doc_id": "doc_ids",
        "learned": "learned",
        "n_tokens": "lengths",
        "n_known": "known",
        "base_score": "unigram_scores",
    }
    columns = {name: block[source][0].values for name, source in column_mapping.items()}
    score_deltas = np.zeros(len(columns["doc_id"]), np.int64)
    payloads = answers["parcel"].combine_chunks()
    (doc_gaps, encoded_scores), offsets = unpack_rows(payloads, 2), record_borders(
        payloads, 2
    )
    cumulative_gaps = lengths_to_offsets(doc_gaps)
    doc_indices = cumulative_gaps[1:] - np.repeat(
        cumulative_gaps[offsets[:-1]], np.diff(offsets)
    )
    np.add.at(
        score_deltas,
        doc_indices,
        np.where(encoded_scores & 1, -1, 1) * (encoded_scores >> 1),
    )
    return pa.table(
        {
            **columns,
            "score": columns["base_score"].to_numpy() + _SCORE_UNIT * score_deltas,
        }
    )

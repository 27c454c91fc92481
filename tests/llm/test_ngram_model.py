"""Test the sharded trie model against a dictionary-based implementation of the same smoothing."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricloom.llm.ngram_model import NgramModel, _map_shards
from metricloom.llm.ngram_trie import NgramTrie
from metricloom.llm.vocabulary import encode_corpus
from metricloom.runtime import get_parallelism
from tests.llm.corpora import (
    create_corpus_df,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)


def quantise_probability(probability: float) -> float:
    return 10 ** (round(20 * math.log10(probability)) / 20) if probability else 0.0


class ReferenceKneserNeyModel:
    """Interpolated Kneser-Ney with a discount of 0.75."""

    def __init__(self, texts: list, order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.unigrams = Counter(ngram[-1] for ngram in counts.elements())
        self.successors = defaultdict(Counter)
        for _ in range(order - 1):
            for ngram, count in counts.items():
                self.successors[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [""] * (self.order - 1) + words_of(text, lower=True) + [""]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.unigrams[ngram[0]] + 0.1) / (
                self.unigrams.total() + 0.1 * (len(self.unigrams) + 1)
            )
        lower_order_prob = self.probability(ngram[1:])
        counts = self.successors.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounted_prob = max(counts[ngram[-1]] - 0.75, 0) / counts.total()
        backoff_weight = 0.75 * len(counts) / counts.total()
        return min(
            quantise_probability(discounted_prob)
            + quantise_probability(backoff_weight) * lower_order_prob,
            1,
        )

    def figures(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        scores = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return len(ngrams), sum(ngram[-1] in self.unigrams for ngram in ngrams), *scores


def generate_markov_text(seed: int, length: int) -> str:
    """Generate text in which a word often depends on the previous two and one bigram is very frequent."""
    rng, word_ids = random.Random(seed), [0, 1]
    while len(word_ids) < length:
        word_ids += rng.choice(
            [
                [0, 1],
                [int(rng.paretovariate(0.5))],
                *[[(3 * word_ids[-1] + word_ids[-2]) % 17]] * 3,
            ]
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


ROWS = with_edge_case_rows(
    [(seed, generate_markov_text(seed, 5 + seed)) for seed in range(1, 120)]
    + [(121, generate_markov_text(0, 4000))]
)
TRAINING_TEXTS = [text for doc_id, text in ROWS if doc_id is not None and doc_id % 10]


def assert_scores_match(
    scores: list, rows: list, reference_model: ReferenceKneserNeyModel
) -> None:
    actual = sorted(
        (row.doc_id or 0, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in scores
    )
    expected = sorted(
        (doc_id or 0, *reference_model.figures(text)) for doc_id, text in rows
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-5)


def test_saved_trie_finds_only_stored_ngrams(tmp_path):
    rng = np.random.default_rng(0)
    ngrams = np.unique(rng.integers(12, size=(3, 500)) ** 5, axis=1)
    path = f"file:{tmp_path}/with space 100%.arrow"
    NgramTrie.of(
        ngrams, np.full(ngrams.shape[1], 0.01), np.full(ngrams.shape[1], 0.1)
    ).save(path)
    queries = rng.integers(14, size=(3, 3000)) ** 5
    stored_ngrams = set(map(tuple, ngrams.T))
    contexts = set(map(tuple, ngrams[:2].T))
    expected = [
        0.01 * (ngram in stored_ngrams) + (0.1 if ngram[:2] in contexts else 1)
        for ngram in map(tuple, queries.T)
    ]
    trie = NgramTrie.open(path)
    assert not trie.probabilities.flags.writeable
    np.testing.assert_allclose(trie.interpolate(queries, np.ones(3000)), expected)


@pytest.fixture(scope="module")
def encoded(spark):
    documents_df = with_conflicting_columns(create_corpus_df(spark, ROWS))
    return encode_corpus(
        documents_df, learn_from=F.col("doc_id") % 10 != 0, block_bytes=5000
    )


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(3, 1 << 19), (3, 300), (2, 300), (4, 700)]
)
def test_scores_match_brute_force_regardless_of_sharding(encoded, order, shard_tokens):
    scores = NgramModel.train(encoded, order, shard_tokens).score(encoded).collect()
    assert_scores_match(scores, ROWS, ReferenceKneserNeyModel(TRAINING_TEXTS, order))
    held_out = [row for row in scores if not row.learned]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


@pytest.mark.parametrize(("per_usual_task", "shares"), [(3, [3]), (64, [32, 32])])
def test_shards_per_task_are_balanced_and_bounded(spark, per_usual_task, shares):
    n_shards = per_usual_task * get_parallelism(spark)
    sharded_df = spark.range(3 * n_shards).selectExpr(
        f"id % {n_shards} AS shard", "2L AS `order`"
    )
    result_df = _map_shards(
        sharded_df,
        n_shards,
        lambda _, shard, __: iter([pa.record_batch({"done": [shard]})]),
        "done long",
    )
    shards_per_task = Counter(
        task for (task,) in result_df.select(F.spark_partition_id()).collect()
    )
    assert list(shards_per_task.values()) == shares * get_parallelism(spark)


def test_loaded_model_scores_new_texts(spark, encoded, output):
    NgramModel.train(encoded, folder=output)
    model = NgramModel.load(spark, output)
    rows = [(1, generate_markov_text(999, 50)), (2, "never seen before"), (3, None)]
    scores = model.score(
        encode_corpus(create_corpus_df(spark, rows), vocabulary=model.vocabulary)
    ).collect()
    assert_scores_match(scores, rows, ReferenceKneserNeyModel(TRAINING_TEXTS, 3))
    with pytest.raises(ValueError):
        model.score(encoded)


def test_model_saves_and_loads_through_viewfs_mount_table(
    spark, encoded, tmp_path, settings
):
    settings({"fs.viewfs.mounttable.models.link./mounted": tmp_path.as_uri()})
    NgramModel.train(encoded, folder="viewfs://models/mounted/trigrams")
    model = NgramModel.load(spark, "viewfs://models/mounted/trigrams")
    rows = [(1, generate_markov_text(999, 50))]
    scores = model.score(
        encode_corpus(create_corpus_df(spark, rows), vocabulary=model.vocabulary)
    ).collect()
    assert_scores_match(scores, rows, ReferenceKneserNeyModel(TRAINING_TEXTS, 3))
    assert list(tmp_path.glob("trigrams/tries/*/*.arrow"))


def test_model_without_training_data_scores_zero(spark):
    held_out_corpus = encode_corpus(
        create_corpus_df(spark, [(1, "some words")]), learn_from=F.lit(False)
    )
    assert NgramModel.train(held_out_corpus).score(held_out_corpus).collect() == [
        (1, False, 3, 0, 0, 0)
    ]

"""Tests for collocation mining against brute-force counts, and for the Misra-Gries error bound."""

import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from metricloom.llm.collocations import mine_collocations, score_phrases
from metricloom.llm.frequent_phrases import FrequentPhrases, count_frequent_phrases
from metricloom.llm.misra_gries import MisraGries
from metricloom.runtime import create_literal_df
from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def generate_phrase_text(seed: int, num_phrases: int) -> str:
    """Generate synthetic text from fixed phrases, rare words and every kind of separator."""
    rng = random.Random(seed)
    fixed_phrases = [
        "New York",
        "new york stock exchange",
        "ad hoc",
        "ho ho ho",
        "É é\xa0É",
        "a b c d e f g",
        "new",
        "🙂 ﬁn",
    ]
    separators = "     \t.,;:!?\n\x0b\r"
    return "".join(
        rng.choice([*fixed_phrases, generate_text(rng.random(), 3)])
        + rng.choice(separators)
        for _ in range(num_phrases)
    )


ROWS = with_edge_case_rows(
    [
        (seed, generate_phrase_text(seed, 40), ["en", "de", None, "und"][seed % 4])
        for seed in range(60)
    ]
    + [(60, generate_phrase_text(60, 20_000))]
)


def count_all_ngrams(max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang, *_ in ((*row, "en") for row in ROWS):
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang or "und", *words[i : i + size])
                    for i in range(len(words) - size + 1)
                )
    return counts


@pytest.mark.parametrize(
    ("min_count", "max_words", "block_bytes"),
    [(1, 2, 1 << 20), (6, 5, 700), (300, 3, 700)],
)
def test_finds_all_frequent_phrases_with_exact_counts(
    spark, min_count, max_words, block_bytes
):
    actual = count_frequent_phrases(
        create_corpus_df(spark, ROWS), min_count, max_words, block_bytes
    ).phrases.collect()
    expected = [
        (lang, " ".join(words), n)
        for (lang, *words), n in count_all_ngrams(max_words).items()
        if n >= min_count
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_collocations_match_brute_force(spark):
    counts, expected = count_all_ngrams(5), []
    for lang in ("de", "en", "und"):
        total_words = sum(
            count for key, count in counts.items() if key[0] == lang and len(key) == 2
        )
        candidates = {
            " ".join(key[1:]): phrase_count
            for key, phrase_count in counts.items()
            if key[0] == lang and len(key) > 2 and phrase_count >= 8
        }
        rows = []
        for phrase, phrase_count in candidates.items():
            if not any(
                f" {phrase} " in f" {other} "
                and other != phrase
                and other_count >= phrase_count
                for other, other_count in candidates.items()
            ):
                words = phrase.split(" ")
                splits = (
                    (k, counts[lang, *words[:k]], counts[lang, *words[k:]])
                    for k in range(1, len(words))
                )
                score, _, *split_counts = min(
                    (
                        1000 * phrase_count * total_words // (left * right),
                        k,
                        left,
                        right,
                    )
                    for k, left, right in splits
                )
                rows.append((phrase, phrase_count, *split_counts, total_words, score))
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected += [(lang, rank, *row) for rank, row in enumerate(rows[:40], 1)]
    actual_df = mine_collocations(
        with_conflicting_columns(create_corpus_df(spark, ROWS)), min_count=8, top=40
    )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**13 - 1
    left = 10**13
    right = 10**14
    total_words = 10**15
    counts = [("en", "x y", phrase_count), ("en", "x", left), ("en", "y", right)]
    phrases_df = create_literal_df(
        spark, counts, "lang string, phrase string, count long"
    )
    (row,) = score_phrases(
        FrequentPhrases(
            phrases_df,
            create_literal_df(spark, [("en", total_words)], "lang string, n long"),
        )
    ).collect()
    assert row.score == 1000 * phrase_count * total_words // (left * right) == 9999


def test_texts_without_words_have_no_collocations(spark):
    assert (
        mine_collocations(
            create_corpus_df(spark, [(1, None), (2, " . ")]), min_count=1
        ).collect()
        == []
    )


@given(
    st.lists(st.lists(st.integers(0, 40).map(lambda key: key * key // 90)), min_size=1),
    st.integers(1, 12),
)
def test_misra_gries_retains_all_heavy_hitters(partitions, threshold):
    counts = Counter(key for partition in partitions for key in partition)
    capacity = counts.total() // threshold + 1
    summaries = (
        MisraGries.of(
            capacity, np.array(partition, np.uint32), np.ones(len(partition), np.uint8)
        )
        for partition in partitions
    )
    summary = reduce(MisraGries.merged, summaries)
    assert len(summary.keys) <= capacity and summary.lost < threshold
    assert set(summary.survivors(threshold).tolist()) >= {
        key for key, count in counts.items() if count >= threshold
    }
    assert all(
        0 <= counts[key] - count <= summary.lost
        for key, count in zip(summary.keys, summary.counts)
    )

"""Test RNN backpropagation against numerical gradients, and language identification on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.llm.languages import LanguageIdentifier, _sample_training_windows
from metricloom.llm.recurrent import ByteTagger
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    with_conflicting_columns,
    with_edge_case_rows,
)

# Synthetic languages. The first two have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "open": ["ka", "li", "mo", "su"],
    "closed": ["ak", "il", "om", "us"],
    "other": ["жа", "би", "ло"],
}


def generate_language_text(language: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    languages = ["open"] * 200 + ["closed"] * 20 + ["other"] * 20
    rows = [
        (seed, generate_language_text(language, seed, 40), language)
        for seed, language in enumerate(languages)
    ]
    rows += [
        (300, generate_language_text("closed", 0, 40), None),
        (301, None, "mute"),
        (302, "123", "mute"),
    ]
    return LanguageIdentifier.fit(
        with_conflicting_columns(create_corpus_df(spark, rows)), max_examples=60
    )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(
        *(rng.normal(0, 0.5, param.shape) for param in ByteTagger.untrained(3, 4, rng))
    )
    data = rng.integers(5, size=(7, 6))
    labels = rng.integers(3, size=6)
    weights = rng.random((7, 6))

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = tagger._replace(**{name: getattr(tagger, name) + delta})
        return -(
            weights * np.log(perturbed.probabilities(data)[:, labels, np.arange(6)])
        ).sum()

    for name, gradient in tagger.gradient(data, labels, weights)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (gradient * step).sum() == pytest.approx(
            (compute_loss(name, step) - compute_loss(name, -step)) / 2, rel=1e-5
        )


def test_identifies_language_of_held_out_texts(spark, identifier):
    rows = [
        (seed, generate_language_text(name, seed, 5 + seed % 60), name)
        for seed in range(1000, 1100)
        for name in SYLLABLES
    ]
    predictions = identifier.label(
        create_corpus_df(spark, rows).withColumnRenamed("lang", "truth")
    ).collect()
    assert identifier.languages == ("closed", "open", "other")
    assert np.mean([row.lang_pred == row.truth for row in predictions]) > 0.98


def test_score_and_byte_share_reflect_entire_text(spark, identifier):
    text = f"{generate_language_text('open', 0, 15_000)} {generate_language_text('closed', 0, 35_000)}"
    (row,) = identifier.label(create_corpus_df(spark, [(1, text)])).collect()
    assert row.lang_pred == "closed"
    assert (row.score, row.byte_share) == pytest.approx((0.7, 0.7), abs=0.06)


def test_learns_language_from_heavily_duplicated_texts(spark):
    rows = [
        (seed, generate_language_text("other", seed % 2, 40), "other")
        for seed in range(6000)
    ]
    rows += [
        (seed, generate_language_text("open", seed, 40), "open") for seed in range(600)
    ]
    identifier = LanguageIdentifier.fit(create_corpus_df(spark, rows), max_examples=20)
    predictions_df = identifier.label(
        create_corpus_df(
            spark,
            [
                (1, generate_language_text(name, 9999, 30), name)
                for name in ("open", "other")
            ],
        )
    )
    assert all(row.lang_pred == row.lang for row in predictions_df.collect())


def test_training_windows_are_sampled_across_long_text(spark):
    text = " ".join(f"w{i:05d}" for i in range(50_000))
    windows = _sample_training_windows(
        create_corpus_df(spark, [(1, text)]), max_examples=1, windows=1000, seed=0
    )
    assert {int(window.split()[1][1:]) // 2500 for _, window in windows} == set(
        range(20)
    )


def test_label_handles_edge_case_rows(spark, identifier):
    rows = with_edge_case_rows([(1, "12 + 30 🙂"), (2, "k")])
    documents_df = with_conflicting_columns(create_corpus_df(spark, rows)).withColumn(
        "score", F.lit("replaced")
    )
    predictions = identifier.label(documents_df).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (
            (row.lang_pred != "und")
            == (0 < row.score <= 1)
            == any(map(str.isalpha, row.text or ""))
        )
        assert all(row[name] == name for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize(
    ("language", "expected"), [(None, ("und", 0)), ("only", ("only", 1))]
)
def test_fit_handles_fewer_than_two_languages(spark, language, expected):
    documents_df = create_corpus_df(spark, [(1, "some words", language)])
    assert LanguageIdentifier.fit(documents_df).label(documents_df).select(
        "lang_pred", "score"
    ).collect() == [expected]

"""Language identification with a byte-level recurrent network."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import constant
from metricloom.llm.batches import flatten_bytes, ranges, run_starts
from metricloom.llm.frames import let, hash_uniform
from metricloom.llm.recurrent import ByteTagger, train
from metricloom.llm.shipping import distribute_package

UNDETERMINED = "und"

# Texts are split into consecutive fixed-size byte windows, which are scored in batches.
_WINDOW_BYTES = 64
_BATCH_SIZE = 512

_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.03
_LETTER_PATTERN = r"\p{L}"
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "byte_share": "double"}


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained byte tagger and its language labels."""

    languages: tuple[str, ...]
    tagger: ByteTagger

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_examples: int = 8000,
        hidden_size: int = 16,
        steps: int = 300,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on the rows that have a non-null ``lang`` and at least one letter in ``text``.

        Training windows are taken at random offsets from at most ``max_examples`` distinct texts. The texts are
        sampled by hash and balanced across languages as far as the data allows. Duplicate rows count once, and every
        language is represented if ``max_examples`` is large enough. With no training examples, ``languages`` is empty.
        """
        examples = _sample_training_windows(
            documents, max_examples, steps * _TRAINING_BATCH_SIZE, seed
        )
        languages, labels = np.unique(
            [language for language, _ in examples], return_inverse=True
        )
        rng = np.random.default_rng(seed)
        tagger = ByteTagger.untrained(len(languages), hidden_size, rng)
        if len(languages) > 1:
            batches = _training_batches(
                pa.array([window for _, window in examples]), labels, rng
            )
            train(
                tagger,
                batches,
                np.linspace(_LEARNING_RATE, 0, steps, endpoint=False).tolist(),
            )
        return cls(tuple(languages.tolist()), tagger)

    def label(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the language predicted from each row's full ``text``, and two confidence columns.

        ``score`` is the mean probability of that language over all bytes. ``byte_share`` is the fraction of bytes
        labelled with it, which is low for mixed-language texts. Ties are broken by language name. Null texts and
        texts without letters get ``und`` and zero scores, as do all texts if the model has no languages.

        Only ``text`` is read, no shuffle is needed, and existing columns with the output names are overwritten.
        Empty input gives empty output, and a long text needs no more memory than its own size.
        """
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
        )

        def predict(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                self._predict(texts), list(_PREDICTION_FIELDS)
            )

        distribute_package(documents.sparkSession)
        prediction = F.arrow_udf(predict, schema)(
            F.when(F.col("text").rlike(_LETTER_PATTERN), F.col("text")).otherwise("")
        )
        return documents.withColumns(
            {name: prediction[name] for name in _PREDICTION_FIELDS}
        )

    def _predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        lengths = np.diff(offsets)
        window_counts = (
            -(-lengths // _WINDOW_BYTES) if self.languages else np.zeros_like(lengths)
        )
        text_ids = np.repeat(np.arange(len(lengths)), window_counts)
        starts = offsets[text_ids] + _WINDOW_BYTES * ranges(
            np.zeros_like(window_counts), window_counts
        )

        # Probability sum and labelled byte count per text and class. Class 0 is reserved for "und" and stays zero.
        totals = np.zeros((len(lengths), 1 + len(self.languages), 2))
        for batch_start in range(0, len(text_ids), _BATCH_SIZE):
            batch_text_ids = text_ids[batch_start : batch_start + _BATCH_SIZE]
            inputs, mask = _pad_windows(
                data,
                starts[batch_start : batch_start + _BATCH_SIZE],
                offsets[batch_text_ids + 1],
            )
            probs = self.tagger.probabilities(inputs)
            is_top_class = (probs == probs.max(axis=1, keepdims=True)) & mask[:, None]
            window_sums = np.stack(
                [
                    (probs * mask[:, None]).sum(axis=0),
                    is_top_class.sum(axis=0, dtype=np.uint8),
                ]
            ).T
            text_starts = run_starts(batch_text_ids)
            totals[batch_text_ids[text_starts], 1:] += np.add.reduceat(
                window_sums, text_starts, dtype=np.float64
            )

        best_class = totals[:, :, 0].argmax(axis=1)
        score, byte_share = (
            totals[np.arange(len(best_class)), best_class].T / np.maximum(lengths, 1)
        ).round(5)
        return (
            pa.array([UNDETERMINED, *self.languages]).take(best_class),
            score,
            byte_share,
        )


def _sample_training_windows(
    documents: DataFrame, max_examples: int, windows: int, seed: int
) -> list[tuple[str, bytes]]:
    """Sample ``(language, window)`` pairs, ranking distinct texts by hash and applying the same quota to each language."""
    labelled = (
        documents.select("lang", "text")
        .dropna()
        .filter(F.col("text").rlike(_LETTER_PATTERN))
    )
    labelled = labelled.withColumn("draw", hash_uniform(F.lit(seed), "text"))
    lang_stats = labelled.groupBy("lang").agg(
        F.count_distinct("draw").alias("size"), F.min("draw").alias("first")
    )
    lang_stats = {
        row.lang: row.asDict()
        for row in lang_stats.orderBy(F.desc("size"), "lang").take(max_examples)
    }
    # Redistribute the unused quota of small languages to the larger ones.
    sizes = sorted(stats["size"] for stats in lang_stats.values())
    cumulative_sizes = accumulate(sizes, initial=0)
    quota = max(
        (
            (max_examples - used) / n_langs
            for n_langs, used in zip(range(len(sizes), 0, -1), cumulative_sizes)
        ),
        default=0,
    )

    stats = F.try_element_at(
        constant(lang_stats, "map<string, struct<size: long, first: double>>"), "lang"
    )
    approx_rank = (F.col("draw") - stats["first"]) * stats["size"]
    sampled = (
        labelled.filter(approx_rank < quota)
        .select(approx_rank.alias("place"), "lang", "text")
        .distinct()
    )
    window_ids = F.sequence(
        F.lit(1),
        F.lit(max(math.ceil(windows / max(min(sum(sizes), max_examples), 1)), 1)),
    )

    def sample_windows(text: Column) -> Column:
        n_starts = F.greatest(F.length(text) - _WINDOW_BYTES, F.lit(0)) + 1
        return F.transform(
            window_ids,
            lambda n: F.substring(
                text,
                1 + (hash_uniform("place", n) * n_starts).cast("int"),
                _WINDOW_BYTES,
            ),
        )

    examples = sampled.select(
        "place",
        "lang",
        let(F.col("text").cast("binary"), sample_windows).alias("windows"),
    )
    rows = examples.orderBy(*examples.columns).take(max_examples)
    return [(row.lang, window) for row in rows for window in row.windows]


def _training_batches(
    windows: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    data, offsets = flatten_bytes(windows)
    while True:
        for indices in np.array_split(
            rng.permutation(len(labels)), max(len(labels) // _TRAINING_BATCH_SIZE, 1)
        ):
            inputs, mask = _pad_windows(data, offsets[indices], offsets[indices + 1])
            yield inputs, labels[indices], mask / np.float32(mask.sum())


def _pad_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased, space-padded windows (one per column) and a mask of the non-padding positions."""
    positions = starts + np.arange(_WINDOW_BYTES)[:, None]
    mask = positions < ends
    return (
        np.where(
            mask, _LOWERCASE_TABLE.take(data.take(positions, mode="clip")), ord(" ")
        ),
        mask,
    )

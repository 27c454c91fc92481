"""Test that Poisson replication matches the expected distribution and the target weights."""

import math
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.llm.mixing import compute_sampling_rates, replicate
from metricloom.runtime import create_literal_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    reference_xxhash64,
    create_corpus_df,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
    with_edge_case_rows,
)


def create_rates_df(spark, rates: dict):
    return create_literal_df(spark, rates.items(), "source string, rate double")


def reference_mix(rows: list[tuple], rate: float, seed: int) -> list[tuple]:
    def hash_uniform(*values: bytes | None) -> float:
        return (reference_xxhash64(*values) >> 11) / 2**53

    keyed_rows, seen_counts = [], Counter()
    for doc_id, text in rows:
        row_key = None if doc_id is None else struct.pack("<q", doc_id), (
            None if text is None else text.encode()
        )
        draw = hash_uniform(struct.pack("<i", seed), *row_key)
        if seen_counts[row_key]:
            draw = hash_uniform(
                struct.pack("<q", seen_counts[row_key]), struct.pack("<d", draw)
            )
        seen_counts[row_key] += 1
        copy_index = 0
        while (
            sum(
                math.exp(-rate) * rate**count / math.factorial(count)
                for count in range(copy_index + 1)
            )
            <= draw
        ):
            keyed_rows.append(
                (
                    hash_uniform(
                        struct.pack("<d", draw), struct.pack("<q", copy_index)
                    ),
                    (doc_id, text, copy_index),
                )
            )
            copy_index += 1
    return [row for _, row in sorted(keyed_rows)]


def test_copies_and_order_match_brute_force_including_long_texts(spark):
    # These share an id and differ only in the last character, so the sampling hash must cover the full text.
    long_texts = [(500, f"{generate_text(0, 200_000)} {suffix}") for suffix in range(3)]
    rows = with_edge_case_rows(
        [*((doc_id, generate_text(doc_id, 5)) for doc_id in range(200)), *long_texts]
    )
    mixed_df = replicate(
        create_corpus_df(spark, rows), create_rates_df(spark, {"web": 1.7}), seed=3
    )
    assert list(
        map(tuple, mixed_df.select("doc_id", "text", "copy").collect())
    ) == reference_mix(rows, 1.7, 3)


def test_sampling_rates_match_hand_computed_values(spark):
    documents_df = create_corpus_df(
        spark,
        [
            (1, "x" * 90, "en", "big"),
            (2, "x" * 10, "en", None),
            (3, None, "en", "blank"),
        ],
    )

    def collect_rates(**kwargs) -> dict:
        return dict(
            compute_sampling_rates(documents_df, **kwargs)
            .select("source", "rate")
            .collect()
        )

    assert collect_rates() == pytest.approx({"big": 75 / 90, None: 25 / 10, "blank": 0})
    assert collect_rates(weights={None: 1, "blank": 5, "absent": 5}, epochs=2) == {
        "big": 0,
        None: 20,
        "blank": 0,
    }
    with pytest.raises(ValueError):
        collect_rates(weights={"big": -1})


def test_skewed_sources_are_resampled_to_target_weights(spark, no_broadcast):
    source_expr = (
        "CASE WHEN id % 10 < 8 THEN 'hot' WHEN id % 10 = 8 THEN 'small' END AS source"
    )
    documents_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'same text' AS text", source_expr
    )
    mixed_df = replicate(
        documents_df,
        compute_sampling_rates(documents_df, {"hot": 1, "small": 2, None: 1}),
    )
    assert not uses_python_worker(mixed_df)
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert source_counts == pytest.approx(
        {"hot": 7500, "small": 15_000, None: 7500}, rel=0.04
    )


def test_copy_counts_are_poisson_even_when_first_term_would_underflow(spark):
    documents_df = spark.range(20_200).selectExpr(
        "id AS doc_id", "'' AS text", "if(id < 200, 'rare', 'web') AS source"
    )
    mixed_df = replicate(
        documents_df, create_rates_df(spark, {"web": 1.5, "rare": 900.0})
    )
    counts = dict(mixed_df.groupBy("doc_id").count().collect())
    histogram = Counter(counts.get(doc_id, 0) for doc_id in range(200, 20_200))
    for copies in range(6):
        assert histogram[copies] / 20_000 == pytest.approx(
            math.exp(-1.5) * 1.5**copies / math.factorial(copies), abs=0.01
        )
    high_rate_counts = np.array([counts[doc_id] for doc_id in range(200)])
    assert high_rate_counts.mean() == pytest.approx(
        900, abs=8
    ) and high_rate_counts.std() == pytest.approx(30, abs=6)


def test_global_shuffle_order_is_independent_of_partitioning(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(300)]
    rates_df = create_rates_df(spark, {"web": 2.0})
    mixed_rows = replicate(create_corpus_df(spark, rows, 1), rates_df).collect()
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert (
        abs(
            np.corrcoef(range(len(mixed_rows)), [row.doc_id for row in mixed_rows])[
                0, 1
            ]
        )
        < 0.15
    )
    assert replicate(create_corpus_df(spark, rows, 5), rates_df).collect() == mixed_rows
    assert (
        replicate(create_corpus_df(spark, rows), rates_df, seed=1).collect()
        != mixed_rows
    )


def test_duplicate_rows_are_sampled_independently_and_spread_across_partitions(
    spark, no_broadcast
):
    def build_mix(n_partitions: int):
        skewed_df = spark.range(0, 12_000, 1, n_partitions).selectExpr(
            "if(id % 3 = 0, NULL, id) AS doc_id"
        )
        documents_df = skewed_df.selectExpr(
            "doc_id", "'same text' AS text", "'web' AS source"
        )
        return replicate(documents_df, create_rates_df(spark, {"web": 0.5})).withColumn(
            "task", F.spark_partition_id()
        )

    mixed_df = build_mix(5)
    assert not uses_python_worker(mixed_df)
    rows = mixed_df.collect()
    duplicates_per_partition = Counter(row.task for row in rows if row.doc_id is None)
    assert duplicates_per_partition == pytest.approx(
        dict.fromkeys(range(4), 500), rel=0.15
    )
    assert (
        len({row.shuffle_key for row in rows})
        == len(rows)
        == pytest.approx(6000, rel=0.04)
    )
    assert build_mix(1).collect() == rows


def test_edge_case_rows_and_conflicting_columns_are_preserved(spark):
    rows = with_edge_case_rows([(1, "twice"), (2, "once")])
    documents_df = with_conflicting_columns(create_corpus_df(spark, rows)).withColumn(
        "copy", F.lit("replaced")
    )
    mixed_rows = replicate(
        documents_df, create_rates_df(spark, {"web": 30.0})
    ).collect()
    assert Counter(
        (row.doc_id, row.text) for row in mixed_rows if row["copy"] == 0
    ) == Counter(rows)
    assert all(row[name] == name for row in mixed_rows for name in CONFLICTING_COLUMNS)
